"""Tests for article extraction on generated pages and synthetic layouts unseen in training."""

import html
import re

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decision_tree import fit_tree, predict
from tallyhouse.llm.example_pages import build_example_pages
from tallyhouse.llm.html_blocks import FEATURES, flatten
from tallyhouse.llm.main_text import extract_main_text, fit_block_tree
from tests.llm.random_pages import generate_random_page
from tests.llm.support import by_id, prose
from tests.support import read_exported_table, create_df, collect_records

FIRST, SECOND, OTHER = (f"{prose(seed, 35)}." for seed in range(3))
BODY_TAIL_HTML = f"<h2>More</h2><p>Short one.<p>{SECOND}</p>"
BODY_HTML = f"<h1>A title</h1><p>{FIRST}</p>{BODY_TAIL_HTML}"
ARTICLE_TEXT = f"A title\n{FIRST}\nMore\nShort one.\n{SECOND}"
LINKS_HTML = "".join(f"<div><a href='/{n}'>Link number {n}</a></div>" for n in range(4))


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_example_pages(spark))


def main_text(tree, page: str) -> str:
    texts, features = flatten(page)
    return "\n".join(np.array(texts, object)[predict(tree, features)])


def test_extracts_exact_article_text_from_generated_pages(spark, generated_export):
    actual = by_id(queries.page_texts(spark, generated_export), "page_id")
    for page in read_exported_table(generated_export, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        row = actual[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><main>{BODY_HTML}<aside>{OTHER}</aside></main><footer>x",
        f"<article>{BODY_HTML}<div class='commentList'><article><p>{OTHER * 9}</article></div>",
        f"<div class='page has-sidebar'><div class=post>{BODY_HTML}</div><div id=sidebar>{OTHER}</div>",
        f"<form><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div><div role=contentinfo>{OTHER}</div></form>",
        f"{LINKS_HTML}<div>{BODY_HTML}</div>{LINKS_HTML}<div>Made in 2020</div>",
        f"<table><tr><td class=menu>Start<td>{BODY_HTML}<td class=ads>{OTHER}</table>",
        f"<p class=notice>{OTHER}<article>{BODY_HTML}<p hidden>{OTHER}</p></article><p>{OTHER}",
        f"<article><header><h1>A title</h1></header>{BODY_HTML[16:]}<form>Reply</form></article>",
        f"<head><title>T</title><script>'<p>{OTHER}'</script>{BODY_HTML}<noscript><p>{OTHER}</noscript>",
    ],
)
def test_extracts_article_from_unseen_layouts(tree, page):
    assert main_text(tree, page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "article",
    [
        BODY_HTML,
        f"<div><a href=/news>News</a></div>{BODY_HTML}",
        BODY_HTML.replace("h1>", "h2>"),
        BODY_HTML.replace("<h2>", f"<div class=x>{OTHER}</div><h2>"),
        f"{BODY_HTML}<div><h2>2 comments</h2><p>{OTHER * 9}<p>{OTHER}</div>",
        f"<h1>A title</h1><div class=x>{FIRST}</div><div>{BODY_TAIL_HTML}</div>",
        f"<div><h1>A title</h1><p>{FIRST}</div><div>{LINKS_HTML}</div><div>{BODY_TAIL_HTML}</div>",
        f"<h1>A title</h1><section><p>{FIRST}</section><section>{BODY_TAIL_HTML}</section>",
        f"<div class=x><h1>A title</h1><p>{FIRST}</div><p class=ad>Buy<div class=x>{BODY_TAIL_HTML}</div>",
    ],
    ids="plain category titled advert comments lead standfirst sections parts".split(),
)
def test_nesting_distinguishes_article_from_boilerplate(tree, article):
    before = (
        f"<title>A title | Site</title><div class=a><p>{OTHER}</p></div>{LINKS_HTML}"
    )
    after = f"<div><div><b>Ana</b><p>{OTHER * 2}</div><div><b>Rui</b><p>Yes.</div></div><p>{OTHER}"
    assert main_text(tree, f"{before}<div>{article}</div>{after}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<p>{OTHER}<div><h1>Site</h1><p>A motto.</div>{LINKS_HTML}<div><p>{FIRST}{BODY_TAIL_HTML}</div>",
        f"{LINKS_HTML}<div><p>{FIRST}{BODY_TAIL_HTML}</div>{LINKS_HTML}",
        f"<article><h1>A title</h1><p>{FIRST}<p>Two.<div class=x>{SECOND}</div></article>",
        f"{LINKS_HTML}<div><h1>A title</h1><div class=x>{FIRST}</div><div class=y>{SECOND}</div></div>",
        f"<h1>A title</h1><p>{OTHER}<div class=x><pre>{FIRST}</pre></div><p>{SECOND}",
    ],
    ids=[
        "site name as headline",
        "no headline",
        "boxed text",
        "unlike classes",
        "listing",
    ],
)
def test_preserves_paragraphs_despite_misleading_nesting(tree, page):
    assert {FIRST, SECOND} <= set(main_text(tree, page).split("\n"))


@pytest.mark.parametrize(
    "article",
    [
        f"<article class='post comments-open'>{BODY_HTML}</article>",
        f"<article class='post comments-open'>{BODY_HTML.replace('h1>', 'h2>')}</article>",
        f"<main class=sponsored>{BODY_HTML}<div class=ad>{OTHER}</div></main>",
        f"<div class=sidebar-left>{BODY_HTML}</div>",
    ],
    ids=["article", "lesser headline", "main", "plain container"],
)
def test_prefers_article_with_boilerplate_class_over_longer_comment_thread(
    tree, article
):
    masthead = f"<div class=header><h1>The name of the site</h1><p>A motto.</div><nav>{LINKS_HTML}</nav>"
    comments = f"<div class=comments>{f'<article><p>{OTHER}</article>' * 9}</div>"
    assert main_text(tree, masthead + article + comments) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'>{BODY_HTML}</article><div>{f'<p>{OTHER}' * 9}</div>",
        f"<div>{BODY_HTML}</div><article class=related><h1>A longer title</h1><p>{OTHER}</article>",
        f"<div>{BODY_HTML}</div><div class='content comments'>{f'<p>{OTHER}' * 9}</div>",
    ],
    ids=["unnamed thread", "teaser", "thread named as content"],
)
def test_extracts_article_despite_conflicting_markup_hints(tree, page):
    assert main_text(tree, page) == ARTICLE_TEXT


def test_root_splits_on_most_informative_feature(spark):
    page = f"<nav><p>{FIRST}</p>{LINKS_HTML}</nav><article><p>{SECOND}</p>{LINKS_HTML}</article>"
    labelled_df = create_df(
        spark, "html string, main_text string", [(page, f"{FIRST}\n{SECOND}")]
    )
    assert (
        FEATURES[fit_block_tree(labelled_df, max_depth=1, min_leaf=1).feature]
        == "words"
    )


def test_text_matching_page_title_is_treated_as_headline(tree):
    headline = prose(3, 5)
    article = f"<td><b>{headline}</b><br><br>{FIRST}<br><br>{SECOND}"
    page = f"<title>{headline}</title><table><tr><td>{LINKS_HTML}<p>{OTHER}{article}<td>{OTHER}</table>"
    assert main_text(tree, page) == f"{headline}\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(("hinted", "least_share"), [(1, 0.99), (0.5, 0.85), (0, 0.85)])
def test_exact_match_rate_on_random_layouts_meets_threshold(tree, hinted, least_share):
    pages = [generate_random_page(seed, hinted) for seed in range(20_000, 20_300)]
    exact_matches = [
        main_text(tree, page) == "\n".join(blocks) for page, blocks in pages
    ]
    assert np.mean(exact_matches) >= least_share


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a&amp;b&nbsp;&#233;\n&#x4E2D; &lt;i&gt;</p>", ["a&b é 中 <i>"]),
        (
            "un<b>bro</b>ken<br>line<br> <br>next<!--x--><hr>end",
            ["unbroken line", "next", "end"],
        ),
        (
            "</div></p>one<![odd]><![CDATA[x]]><p>two<button>Buy</button> <b",
            ["one", "two"],
        ),
        (
            "<p>seen<span style='display: none'>unseen<p>seen again",
            ["seen", "seen again"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["references", "breaks", "damage", "unclosed hidden", "deep"],
)
def test_flattens_html_into_text_blocks(page, blocks):
    assert [text.removesuffix(" <b") for text in flatten(page)[0]] == blocks


def test_features_describe_current_and_adjacent_blocks():
    _, features = flatten(
        "<p><a href=x>ab</a> cd<p>one two three<p><a href=y>all link</a>"
    )
    middle = dict(zip(FEATURES, features[1], strict=True))
    assert [middle[f"{prefix}words"] for prefix in ("previous_", "", "next_")] == [
        2,
        3,
        2,
    ]
    assert [
        middle[f"{prefix}link_density"] for prefix in ("previous_", "", "next_")
    ] == [0.5, 0, 1]


def test_extraction_handles_edge_case_rows(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    pages = [None, "", "<nav>only a menu</nav>", BODY_HTML, BODY_HTML, long_page]
    schema = "page_id long, html string, text int"
    result_df = extract_main_text(
        create_df(spark, schema, [(None, page, 0) for page in pages]), tree
    )
    texts = [row["text"] for row in collect_records(result_df)]
    assert texts == ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n".join([FIRST] * 5000)]
    assert extract_main_text(create_df(spark, schema, []), tree).count() == 0


def test_tree_learns_from_custom_labels(spark):
    schema = "html string, main_text string"
    menu = main_text(True, LINKS_HTML)
    labelled_df = create_df(
        spark, schema, [(LINKS_HTML + BODY_HTML, menu), (None, "x"), (BODY_HTML, None)]
    )
    assert (
        main_text(fit_block_tree(labelled_df, min_leaf=1), BODY_HTML + LINKS_HTML)
        == menu
    )
    assert fit_block_tree(create_df(spark, schema, [])) is True


def test_tree_generalizes_to_held_out_rows():
    features = np.random.default_rng(0).integers(0, 10, (2000, 3))
    labels = (features[:, 0] > 3) & (features[:, 2] <= 6) | (features[:, 1] == 9)
    assert (
        predict(fit_tree(features[:1000], labels[:1000], 5), features[1000:])
        == labels[1000:]
    ).all()
