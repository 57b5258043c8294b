"""Tests for main text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotide.llm.html_text import extract_main_text, extract_page_text
from tests.comparison import collect_sorted_rows

PROSE = " ".join(
    ["The price of rice rose in the spring and it fell again by the autumn."] * 4
)
COMMENT_TEXT = " ".join(
    ["I think that this is one of the best of all the pieces on the site."] * 9
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
ARTICLE_HTML = f"<h1>Rice</h1><p>{PROSE}<p>Short.<p>{PROSE}<p>The end."
ARTICLE_TEXT = f"Rice\n{PROSE}\nShort.\n{PROSE}\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Bye",
        f"<main><article>{ARTICLE_HTML}<section id=comments><p>{COMMENT_TEXT}</section></article></main>",
        f"<main><article>{ARTICLE_HTML}</article><article><p>{COMMENT_TEXT}</article></main>",
        f"<div class=cookieNotice>{COMMENT_TEXT}</div><div class=x>{ARTICLE_HTML}</div><aside>{COMMENT_TEXT}</aside>",
        f"<div>{NAV_LINKS_HTML}</div><div>Buy it now</div><div>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT}</div>",
        f"<form><div class='with-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>Tags</div></form>",
        f"<article>{ARTICLE_HTML}<div class=ad>{PROSE}</div><form>Your name</form><p hidden>x</article>",
        f"<title>T</title><script>a = '</p><p>x'</script><!-- <p>y --><article>{ARTICLE_HTML}{NAV_LINKS_HTML}",
        f"<article><header><h1>Rice</h1><p>By us</header>{ARTICLE_HTML.partition('</h1>')[2]}</article>",
        f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><p>{COMMENT_TEXT}</div></div>",
        f"<section>{ARTICLE_HTML.replace('<p>Short.', '</section><section><p>Short.')}</section><p>Bye",
    ],
    ids=range(11),
)
def test_extracts_article_and_removes_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=intro>{lead}</div><div class=text>{body}</div>",
        "<div class=intro>{lead}</div><div class=share>Send</div><div class=text>{body}</div>",
        "<article>{lead}</article><article>{body}</article>",
    ],
    ids=range(3),
)
def test_keeps_content_blocks_outside_article_element(layout):
    lead = f"<h1>Rice</h1><p>{PROSE}"
    body = f"<h2>Why</h2><p>{PROSE}<p>Short.<p>{PROSE}"
    page = f"{NAV_LINKS_HTML}{layout.format(lead=lead, body=body)}<h3>More</h3>{NAV_LINKS_HTML}<p>Bye"
    assert extract_page_text(page) == "\n".join(
        ["Rice", PROSE, "Why", PROSE, "Short.", PROSE]
    )


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    near_good_text = (
        "It is a paragraph of middling length and it has a few of the usual words."
    )
    keywords = "rice price market spring autumn harvest " * 4
    blocks = [
        "Welcome",
        PROSE,
        "Between.",
        PROSE,
        near_good_text,
        "Stray",
        keywords,
        near_good_text,
        "© Us",
    ]
    page = NAV_LINKS_HTML + "".join(f"<p>{block}</p>" for block in blocks)
    assert extract_page_text(page) == "\n".join(
        [PROSE, "Between.", PROSE, near_good_text]
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute; &amp;lt;\n&#x41;<b>B</b>&nbsp;c<br>d<br> <br>e</p><td>f"
    assert extract_page_text(page) == "café &lt; AB c d\ne\nf"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a href> <article> <h1> <nav> <![x <!-- <script> & &# x < >".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    lines = extract_page_text(" ".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_returns_one_row_per_input_row(spark):
    deeply_nested_html = "<article>" + "<div>🙂" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>Hi"),
        (3, "u", "<p>Hi"),
        (None, "u", deeply_nested_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = extract_main_text(
        pages_df.withColumns({"text": F.lit(0), "n_chars": F.lit("x")})
    )
    assert collect_sorted_rows(result) == [
        (None, "u", "\n".join("🙂" * 50_000), 99_999),
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", "Hi", 2)] * 2,
    ]
