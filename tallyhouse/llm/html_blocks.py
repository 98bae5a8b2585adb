"""Flatten a web page into blocks of visible text, each with a few shallow features."""

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import regex

from tallyhouse.llm.page_nesting import (
    HEADINGS,
    Block,
    Element,
    classify_block_positions,
)

# Tags grouped by their role in the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ARTICLE_TAGS = frozenset("article main".split())
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words that commonly indicate boilerplate in class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion foot footer gdpr header login masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget widgets""".split()
)
# Captions that commonly start a boilerplate section.
_BOILERPLATE_CAPTION = re.compile(
    r"(?:\d+ |no |readers? )?comments?(?: \(\d+\))?|leave a (?:reply|comment)|advertisement"
    r"|sponsored|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as 'has-sidebar' or 'tag-social' do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Match a word, or up to two characters in scripts that are written without spaces.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}"
_WORD = regex.compile(rf"[{_UNSPACED_SCRIPTS}]{{1,2}}|[^\s{_UNSPACED_SCRIPTS}]+")

# Block zones derived from the markup, from least to most likely to be part of the article.
_IN_FURNITURE, _BESIDE_ARTICLE, _DISPUTED, _UNMARKED, _IN_ARTICLE = range(5)
_BLOCK_FEATURES = ("words", "link_density", "zone", "place", "heading", "ends_sentence")
FEATURES = tuple(
    f"{prefix}{name}"
    for prefix in ("", "previous_", "next_")
    for name in _BLOCK_FEATURES
)


class _BlockParser(HTMLParser):
    """Linear-time text block parser that tolerates unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self.title = ""
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if (
            tag in _BLOCK_TAGS
            and self._open_tags["p"]
            and _IGNORED_TAGS.isdisjoint(+self._open_tags)
        ):
            self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, {tag} & {"a", "p"}):
            self._close(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len("".join(data.split())) if self._open[-1].link else 0
            self._after_break &= data.isspace()
        elif self._open[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def close(self) -> None:
        super().close()
        while self._open[-1].unseen:
            self._leave()
        self._end_block()
        while self._open:
            self._leave()

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        style = attributes.get("style", "")
        hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(style))
        )
        if not (hidden or tag in _BLOCK_TAGS or tag == "a"):
            return
        parent = self._open[-1]
        in_link = parent.link or tag == "a" and "href" in attributes
        element = Element(
            tag, parent, hidden or parent.unseen, in_link, article=parent.article
        )
        element.blocks = range(len(self.blocks), len(self.blocks))
        if tag in _BLOCK_TAGS and tag not in ("html", "body"):
            _apply_markup_hints(element, attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._leave()

    def _leave(self) -> None:
        element = self._open.pop()
        element.blocks = range(element.blocks.start, len(self.blocks))
        self._open_tags[element.tag] -= 1

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].unseen:
            if words := "".join(self._pieces).split():
                text, parent = " ".join(words), self._open[-1]
                word_count = len(words) if text.isascii() else len(_WORD.findall(text))
                link_density = self._linked / (len(text) - len(words) + 1)
                is_sentence = text.rstrip("\"')”’»").endswith((".", "!", "?", "。"))
                parent = parent.parent if parent.tag == "a" else parent
                self.blocks.append(
                    Block(text, word_count, link_density, is_sentence, parent)
                )
            self._pieces, self._linked = [], 0


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _apply_markup_hints(element: Element, attributes: dict[str, str]) -> None:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    token_sets = [
        _tokenize_name(name) for name in _MODIFIER_CLASS.sub("", names).split()
    ]
    words = set().union(*token_sets)
    element.named_article = any(
        tokens and tokens <= _ARTICLE_WORDS for tokens in token_sets
    )
    boilerplate_hints = words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
    # A header inside an article contains its headline, so it is not boilerplate.
    if element.article == 2 or words & {"article", "entry", "post", "story"}:
        boilerplate_hints.discard("header")
    element.furniture, element.classes = bool(boilerplate_hints), attributes.get(
        "class", ""
    )
    element.holds_headline = element.tag in ("h1", "main")
    is_container = element.tag == "main" or bool(words & _ARTICLE_WORDS)
    element.article = max(
        element.article, 2 if element.tag == "article" else is_container
    )


def _propagate_boilerplate(elements: list[Element], texts: list[str]) -> None:
    """Propagate the boilerplate flag from elements to their descendants.

    Wrappers around the headline and most of the page are exempt. A container that starts with a
    boilerplate caption is flagged, unless it contains the headline or the whole page. A container
    that may be the article despite a boilerplate name is flagged as `disputed` instead.
    """
    caption_indices = {
        i for i, text in enumerate(texts) if i and _BOILERPLATE_CAPTION.fullmatch(text)
    }
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.holds_headline |= element.holds_headline
        if element.blocks.start in caption_indices and len(element.blocks) > 1:
            element.furniture |= not element.holds_headline
    for element in reversed(elements[1:]):
        is_dominant = (
            element.holds_headline and 2 * element.characters > elements[0].characters
        )
        is_wrapper = is_dominant and element.tag not in _BOILERPLATE_TAGS - {"form"}
        element.furniture &= not is_wrapper
        element.parent.prose += 0 if element.furniture else element.prose
    candidates = _find_article_candidates(elements)
    for element in elements[1:]:
        is_candidate = element in candidates
        element.disputed = element.parent.disputed or is_candidate
        element.furniture = (
            element.parent.furniture or element.furniture and not is_candidate
        )


def _find_article_candidates(elements: list[Element]) -> set[Element]:
    """Find boilerplate-named containers whose headline, markup and prose suggest an article."""
    root, excluded = elements[0], set()
    for element in elements[1:]:
        if element.furniture or element.parent in excluded:
            excluded.add(element)
    has_headline = any(el.tag == "h1" and el not in excluded for el in elements)
    flagged = [
        el for el in elements if el.furniture and el.tag not in _BOILERPLATE_TAGS
    ]
    candidates = [el for el in flagged if el.holds_headline or el.named_article]
    max_prose = max((el.prose for el in candidates), default=0)

    def may_be_article(element: Element) -> bool:
        markup_score = element.named_article + (element.tag in _ARTICLE_TAGS)
        has_most_prose = element.prose == max_prose > root.prose
        if element.holds_headline:
            return (
                has_most_prose
                or markup_score == 2
                or markup_score == 1
                and not has_headline
            )
        return has_most_prose and (
            not root.prose or markup_score == 2 and not has_headline
        )

    return set(filter(may_be_article, candidates))


def _assign_zones(parents: list[Element], sizes: list[int]) -> list[int]:
    content = [
        pair for pair in zip(parents, sizes, strict=True) if not pair[0].furniture
    ]

    def is_reliable_level(level: int) -> bool:
        """Check if the markup covers the headline or over a third of the non-boilerplate text."""
        covered = [
            (parent, size) for parent, size in content if parent.article >= level
        ]
        has_enough_text = 3 * sum(size for _, size in covered) > sum(
            size for _, size in content
        )
        return has_enough_text or any(parent.tag == "h1" for parent, _ in covered[:-1])

    level = next(filter(is_reliable_level, (2, 1)), 0)

    def get_zone(parent: Element) -> int:
        if parent.furniture:
            return _IN_FURNITURE
        if parent.article < level:
            return _BESIDE_ARTICLE
        if parent.disputed:
            return _DISPUTED
        return _IN_ARTICLE if level else _UNMARKED

    return [get_zone(parent) for parent in parents]


def flatten(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's text blocks in document order, and a row of `FEATURES` for each.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    single line break counts as whitespace, and two consecutive breaks end the block.
    """
    parser = _BlockParser()
    # Browsers treat '<![' as the start of a comment, whereas Python's parser may raise an error.
    parser.feed(html.removeprefix("\N{BOM}").replace("<![", "<! ["))
    parser.close()
    if not parser.blocks:
        return [], np.zeros((0, len(FEATURES)))
    texts, word_counts, densities, sentence_flags, parents = map(
        list, zip(*parser.blocks, strict=True)
    )
    for text, is_sentence, parent in zip(texts, sentence_flags, parents, strict=True):
        parent.characters += len(text)
        parent.prose += len(text) * is_sentence
    _propagate_boilerplate(parser.elements, texts)

    zones = _assign_zones(parents, [len(text) for text in texts])
    candidates = [i for i, zone in enumerate(zones) if zone >= _DISPUTED]
    positions = classify_block_positions(
        parser.elements, parser.blocks, candidates, parser.title
    )
    headings = [(parent.tag in HEADINGS) + (parent.tag == "h1") for parent in parents]
    padded = np.zeros((len(texts) + 2, len(_BLOCK_FEATURES)))
    padded[1:-1].T[:] = (
        word_counts,
        densities,
        zones,
        positions,
        headings,
        sentence_flags,
    )
    # For a neighbour in a different zone, only the zone is informative, so mask its other features.
    is_zone = np.equal(_BLOCK_FEATURES, "zone")
    neighbours = [
        row * (is_zone | (row == padded[1:-1])[:, is_zone])
        for row in (padded[:-2], padded[2:])
    ]
    return texts, np.hstack([padded[1:-1], *neighbours])
