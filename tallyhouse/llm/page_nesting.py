"""Classify a page's text blocks by their position in the DOM, regardless of element naming.

An article's paragraphs are siblings with the same markup that follow its headline. Notices,
adverts and comments may have similar text, but they are in different containers.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Standard HTML elements that structure body text without dividing the page into sections.
_WRAPPER_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)
_STRUCTURED_TEXT_TAGS = (
    HEADINGS | _WRAPPER_TAGS | set("caption dt figcaption pre td th".split())
)
_BODY_TEXT_TAGS = _STRUCTURED_TEXT_TAGS | {"p"}
_NON_CONTAINER_TAGS = _BODY_TEXT_TAGS - {"td", "th"}
_MAX_PROSE_LINK_DENSITY = 0.5
_SENTENCE_WORDS = 12
# Minimum words in a plain-text headline; a shorter match in the title is more likely the site name.
_HEADLINE_WORDS = 4
# Word count ratio by which a later group must exceed an earlier one to make that an introduction,
# depending on whether the later group also has more paragraphs.
_RATIO_WITH_MORE, _RATIO_WITHOUT = 3, 10
# A date or a category may precede the headline.
_BLOCKS_ABOVE_HEADLINE = 2

# Block positions, from least to most likely article content: outside the article, in a container
# shared with the rest of the page, or in the article's own container.
APART, SHARED, ENCLOSED = range(3)


@dataclass(eq=False)
class Element:
    """An HTML element, its markup features, and the indices of the `blocks` it contains."""

    tag: str
    parent: "Element | None" = None
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    # Whether one of its names indicates an article, and whether it may be one despite a conflicting name.
    named_article: bool = False
    disputed: bool = False
    # 2 inside an <article>, 1 inside any other content container.
    article: int = 0
    holds_headline: bool = False
    classes: str = ""
    characters: int = 0
    # Number of characters in its sentences, excluding nested boilerplate.
    prose: int = 0
    blocks: range = range(0)


class Block(NamedTuple):
    """A span of visible text and the innermost element that contains it."""

    text: str
    words: int
    link_density: float
    ends_sentence: bool
    holder: Element


class _BlockContext(NamedTuple):
    """A block's container, and the block's effective tag and classes within it."""

    container: Element
    tag: str
    classes: str


def _get_block_contexts(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[_BlockContext]:
    """Return each block's context. A single-block wrapper counts as that block, bare text as <p>."""
    contexts = {elements[0]: _BlockContext(elements[0], "p", "")}
    for element in elements[1:]:
        parent = element.parent
        is_wrapped = (
            parent.tag in _WRAPPER_TAGS or parent.parent and len(parent.blocks) == 1
        )
        classes = "" if element.tag in _BODY_TEXT_TAGS else element.classes
        contexts[element] = (
            contexts[parent]
            if is_wrapped
            else _BlockContext(parent, element.tag, classes)
        )

    def get_context(node: Element) -> _BlockContext:
        is_bare_text = len(node.blocks) > 1 and node.tag not in _NON_CONTAINER_TAGS
        return _BlockContext(node, "p", "") if is_bare_text else contexts[node]

    return [get_context(block.holder) for block in blocks]


def _find_headline(
    blocks: Sequence[Block], candidates: Sequence[int], title: str
) -> int | None:
    """Return the index of the longest block that is an <h1> or appears in the page title, if any."""

    def is_headline_candidate(i: int) -> bool:
        text, words, link_density, _, element = blocks[i]
        is_prominent = (
            element.tag in HEADINGS or words >= _HEADLINE_WORDS and not link_density
        )
        return (
            element.tag == "h1"
            or is_prominent
            and 3 * len(text) > len(title)
            and text in title
        )

    def rank_key(i: int) -> tuple[int, bool]:
        return len(blocks[i].text), blocks[i].holder.tag in HEADINGS

    return max(
        filter(is_headline_candidate, candidates[:-1]), key=rank_key, default=None
    )


def _select_leading_groups(
    blocks: Sequence[Block], groups: list[list[int]], headline_container: Element
) -> list[list[int]]:
    """Select any introductions, followed by the body, from paragraphs grouped by context.

    The body may be outside `headline_container` only if it follows a single-paragraph group.
    """

    def count_words(group: list[int]) -> int:
        return sum(blocks[i].words for i in group)

    def is_prose(group: list[int]) -> bool:
        return count_words(group) >= _SENTENCE_WORDS or any(
            blocks[i].ends_sentence for i in group
        )

    first, *rest = list(filter(is_prose, groups)) or groups
    selected, size = [first], count_words(first)
    for group in rest:
        num_paragraphs = len(selected[-1])
        ratio = _RATIO_WITH_MORE if len(group) > num_paragraphs else _RATIO_WITHOUT
        if count_words(group) > ratio * size and (
            num_paragraphs == 1 or group[0] in headline_container.blocks
        ):
            selected = [*selected, group]
            size = count_words(group)
    return selected


def _locate_article_blocks(
    blocks: Sequence[Block],
    contexts: Sequence[_BlockContext],
    headline: int,
    following: Sequence[int],
) -> dict[int, int]:
    """Map the headline and its article's `following` blocks to positions; empty if none is prose."""
    groups = defaultdict(list)
    for i in following:
        if (
            blocks[i].link_density <= _MAX_PROSE_LINK_DENSITY
            and blocks[i].holder.tag not in HEADINGS
        ):
            groups[contexts[i]].append(i)
    if not groups:
        return {}
    headline_container = contexts[headline].container
    *introductions, body = _select_leading_groups(
        blocks, list(groups.values()), headline_container
    )
    body_context = contexts[body[0]]
    article_start_range = range(
        max(headline - _BLOCKS_ABOVE_HEADLINE, min(headline, 1)), body[0] + 1
    )

    def continues_article(container: Element) -> bool:
        start = container.blocks.start
        if container.classes and container.classes == body_context.container.classes:
            return True
        if (
            not container.parent
            or container.parent.blocks.start not in article_start_range
        ):
            return False
        is_section = container.tag == "section" or blocks[start].holder.tag == "h2"
        has_paragraphs = len(groups.get(_BlockContext(container, "p", ""), ())) > 1
        return is_section or has_paragraphs and start in headline_container.blocks

    following_containers = {contexts[i].container for i in following}
    containers = {
        headline_container,
        body_context.container,
        *filter(continues_article, following_containers),
    }

    def is_article_block(i: int) -> bool:
        container, tag, classes = contexts[i]
        matches_body = (
            classes in ("", body_context.classes)
            or tag == body_context.tag
            and len(body) == 1
        )
        is_embedded_content = (
            blocks[i].holder.tag in _STRUCTURED_TEXT_TAGS and body[0] < i < body[-1]
        )
        return matches_body and container in containers or is_embedded_content

    position = (
        ENCLOSED
        if body_context.container.blocks.start in article_start_range
        else SHARED
    )
    return dict.fromkeys(
        chain([headline], *introductions, filter(is_article_block, following)), position
    )


def classify_block_positions(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    candidates: Sequence[int],
    title: str,
) -> list[int]:
    """Return each block's position, given the indices of the blocks not excluded by their markup.

    `elements` starts with the page root and lists parents before their children. If all candidates
    are inside an <article>, they are `ENCLOSED`. Otherwise, without a headline followed by prose,
    all candidates are `SHARED`.
    """
    if all(blocks[i].holder.article == 2 for i in candidates):
        positions = dict.fromkeys(candidates, ENCLOSED)
    else:
        positions = dict.fromkeys(candidates, SHARED)
        if (headline := _find_headline(blocks, candidates, title)) is not None:
            following = [i for i in candidates if i > headline]
            positions = (
                _locate_article_blocks(
                    blocks, _get_block_contexts(elements, blocks), headline, following
                )
                or positions
            )
    return [positions.get(i, APART) for i in range(len(blocks))]
