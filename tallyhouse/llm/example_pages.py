"""A small training set of labelled web pages, for users without labelled data of their own.

Synthetic articles are rendered in synthetic layouts at several paragraph lengths. The layouts
range from full semantic markup to plain tables, so that a classifier learns to extract the main
text both with and without markup cues.
"""

import re
from itertools import product, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each string is one block, and every block is main text.
_ARTICLES = (
    (
        "<h1>Harbour bridge reopens after two years of repairs</h1>",
        "<p>The old harbour bridge opened to traffic again on Monday morning, after repairs that"
        " took a year longer than planned and cost nearly twice the first estimate.</p>",
        "<p>Engineers replaced every cable and most of the deck, says <a href=/r>a report by the"
        " city</a>, which blames the delay on rust that nobody had expected to find.</p>",
        "<h2>What changes for cyclists</h2>",
        "<p>A lane of their own now runs along the western side, behind a low concrete wall.</p>",
        "<p>Tolls stay as they were.</p>",
    ),
    (
        "<h1>Barley soup</h1>",
        "<p>This is the soup that my grandmother made whenever the first frost came, and it needs"
        " nothing that is not already somewhere at the back of an ordinary kitchen cupboard.</p>",
        "<h2>Ingredients</h2>",
        "<ul><li>One cup of pearl barley",
        "<li>Two carrots",
        "<li>Salt</ul>",
        "<p>Rinse the barley, cover it with water and let it simmer for an hour, adding the"
        " carrots halfway through and the salt only at the very end</p>",
        "<p>Serve hot.</p>",
    ),
    ("<h1>Closed</h1>", "<p>The reading room is closed today.</p>"),
    (
        "<p>The ferry will run to its winter timetable from the first of November, with the last"
        " boat leaving the island at six and no crossings at all when the wind is too strong.</p>",
    ),
    (
        "<h1>Results</h1>",
        "<p><a href=/all>Full table</a></p>",
        "<p>We won.</p>",
        "<p><a href=/photos>Photographs from the day</a></p>",
        "<p>Thanks</p>",
    ),
    (
        "<h1><a href=/tides>Notes on measuring tides</a></h1>",
        "<p>Why bother?</p>",
        "<p>Printed tables are made for the nearest large port, and in a narrow inlet such as ours"
        " the water can turn a full hour later than they say, which matters to anyone with a keel."
        " So last winter we fixed a gauge to the jetty and read it every ten minutes.</p>",
        "<p><a href=/d>The readings are all here.</a></p>",
        "<blockquote>The sea keeps its own time, and it is never the time on the wall of the"
        " harbour office.</blockquote>",
        "<table><tr><td>Spring tide</td>",
        "<td>4.2 m</td></tr></table>",
        "<p>See <a href=/a>the first part</a> and <a href=/b>the second part</a> for how the gauge"
        " was built and what it cost.</p>",
    ),
    (
        "<p>Nobody in the valley remembers a drier summer than this one, and the farmers who still"
        " keep sheep on the upper slopes have started to carry water to them twice a day.</p>",
        "<h3>Outlook</h3>",
        "<p>Rain is not expected before October.</p>",
        "<p>Until then the council asks every household to leave its garden dry, and says that it"
        " will close the public baths if the reservoir falls by another metre.</p>",
    ),
)

_NAV_LINKS = "<a href=/>Home</a> | <a href=/n>News</a> | <a href=/c>Contact us</a>"
_MENU = "<ul><li><a href=/>Home</a><li><a href=/w>World news</a><li><a href=/s>Sport</a></ul>"
_RELATED_LINKS = (
    "<ul><li><a href=/1>Ten walks to take before the leaves have fallen</a>"
    "<li><a href=/2>Is the night train coming back?</a>"
    "<li><a href=/3>Market moves</a></ul>"
)
_ADVERT = "Save forty percent on garden chairs this weekend only."
_COOKIE_NOTICE = (
    "We use cookies to remember your settings and to count visits, and by reading on you agree"
    " that we and our partners may store them on your device for up to a year."
)
_COMMENT = (
    "I have lived here for thirty years and this is the first time that anyone has written about"
    " it properly, so thank you, and please do not stop at one piece."
)
_COMMENT_SECTION = (
    f"<div><div>Ana</div><p>{_COMMENT}</p></div><div><div>Rui</div><p>Agreed!</p></div>"
)
_COPYRIGHT = "© 2021 The Example Gazette"

# All text in a layout is boilerplate.
_LAYOUTS = (
    f"<header><h1>The Example Gazette</h1><p>News since 1901.</p></header><nav>{_MENU}</nav>"
    f"<div class=ad>{_ADVERT}</div><article>{{}}</article><footer>{_COPYRIGHT}. {_COOKIE_NOTICE}</footer>",
    f"<div id=cookie-notice><p>{_COOKIE_NOTICE}</p></div><main><article>{{}}<div class=share>Share this"
    f"</div><section id=comments><h2>Two comments</h2><p>{_COMMENT}<p>Agreed!</section></article>"
    f"</main><aside><h3>About us</h3><p>{_COMMENT}</p>{_RELATED_LINKS}</aside>",
    f"<div>{_COOKIE_NOTICE}</div>{_MENU}<p>{_ADVERT}</p><article>{{}}</article><h2>Your letters</h2>"
    f"<div>{_COMMENT}</div><div>Agreed!</div><div>{_COPYRIGHT}</div>",
    f"<div id=menu>{_NAV_LINKS}</div><div id=content>{{}}{_RELATED_LINKS}</div><div class=sidebar><p>{_ADVERT}"
    f"<form><p>Get our letter every Friday.</p></form></div><div id=footer>{_COPYRIGHT}</div>",
    f"<div class=navbar>{_MENU}</div><div class=promo>{_ADVERT}</div><div>{{}}</div>"
    f"<div class=comment><p>{_COMMENT}</p></div><div class=footer>{_NAV_LINKS}</div>",
    f"<div>The Example Gazette</div>{_MENU}<div>{{}}</div>{_RELATED_LINKS}<div>{_ADVERT}</div>"
    f"<div>{_NAV_LINKS}</div><div>{_COPYRIGHT}. All rights reserved.</div>",
    f"<table><tr><td><h3>Sections</h3>{_MENU}<p>Follow us</p>{_NAV_LINKS}<td>{{}}"
    f"<tr><td>{_NAV_LINKS}<td>{_COPYRIGHT}</table>",
    f"<p>{_NAV_LINKS}</p>{{}}<hr><p>{_COPYRIGHT} | <a href=/p>Privacy policy</a></p>",
    "<article>{}</article>",
    "{}",
)
# In these layouts, only the nesting around the headline distinguishes the article from other text.
_NON_SEMANTIC_LAYOUTS = (
    f"<div class=a><p>{_COOKIE_NOTICE}</p></div><div class=b>The Example Gazette</div>{_MENU}<div class=c>"
    f"{_ADVERT}</div><div class=d>{{}}{_RELATED_LINKS}</div><div class=e><h3>Letters</h3>{_COMMENT_SECTION}</div>"
    f"<div class=f><h3>About us</h3><p>{_COMMENT}</p></div><div><p>{_COPYRIGHT}.</p></div>",
    f"{_MENU}<main><div class=a>{_COOKIE_NOTICE}</div><div>{{}}</div><div>{_COMMENT_SECTION}</div><div class=b>"
    f"<h3>About us</h3><p>{_ADVERT}</p></div></main><div>{_COPYRIGHT}</div>",
)
# These layouts put the article and its headline in a container with a boilerplate-like class name.
_MISLEADING_LAYOUTS = (
    f"<nav>{_MENU}</nav><article class='entry share-enabled'>{{}}<div class=share>Share this</div>"
    f"</article><div id=comments>{_COMMENT_SECTION * 3}</div><footer>{_COPYRIGHT}</footer>",
    f"<div>{_NAV_LINKS}</div><div class='story sidebar-right'>{{}}{_RELATED_LINKS}</div><div class=sidebar><p>"
    f"{_COOKIE_NOTICE}</p></div><div>{_COMMENT_SECTION * 3}</div><div>{_COPYRIGHT}</div>",
)


def _lengthen_paragraphs(article: tuple[str, ...], times: int) -> str:
    def repeat_text(match: re.Match) -> str:
        return " ".join([match[0]] * times)

    return re.sub("(?<=<p>)[^<].*(?=</p>)", repeat_text, "\n".join(article))


def build_example_pages(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of example pages with their `html` and expected `main_text`."""
    articles = starmap(_lengthen_paragraphs, product(_ARTICLES, (1, 2, 9)))
    pages = [
        {"html": layout.format(article), "main_text": re.sub("<[^>]*>", "", article)}
        for layout, article in product(
            _LAYOUTS + _NON_SEMANTIC_LAYOUTS + _MISLEADING_LAYOUTS, articles
        )
        if layout in _LAYOUTS or article.startswith("<h1>")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))
