"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ochava.llm import queries
from ochava.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpora import clashes_survive, add_clashing_columns

SENTENCE = (
    "The river was high in the spring, and it took with it a part of the old bridge."
)
LONG_PARAGRAPH = " ".join([SENTENCE] * 3)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">All of the news</a></ul>'
KEYWORDS = (
    "flights hotels cars cruises deals offers discounts tickets holidays insurance"
)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<div>Short.</div><p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            f"{LINKS}<div>Short.</div>{LINKS}<p>{LONG_PARAGRAPH}</p><div>© Us</div>",
            [LONG_PARAGRAPH],
        ),
        (
            f"{LINKS}<div><h2>Title</h2><p>{LONG_PARAGRAPH}<p>End.</div><p>Imprint",
            ["Title", LONG_PARAGRAPH, "End."],
        ),
        (
            f"<p>{SENTENCE}{LINKS}<p>{LONG_PARAGRAPH}<p>{SENTENCE}{LINKS}",
            [LONG_PARAGRAPH, SENTENCE],
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><div>{KEYWORDS}</div><p><a href=x>{LONG_PARAGRAPH}</a>",
            [LONG_PARAGRAPH],
        ),
        (f"{LINKS}<p>{SENTENCE}</p>{LINKS}", [SENTENCE]),
        (
            f"<p>{LONG_PARAGRAPH}</p><article><h1>T</h1><p>{KEYWORDS}<p>Yes.</article>",
            ["T", KEYWORDS, "Yes."],
        ),
        (
            f"<main><p>{LONG_PARAGRAPH}<p>End.<h2>Read on</h2>{LINKS}</main>",
            [LONG_PARAGRAPH, "End."],
        ),
        (
            f"<h1>T</h1><div class='post-body'><p>{LONG_PARAGRAPH}</div><p>{SENTENCE}",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<article>Teaser</article>{LINKS}<div><p>{LONG_PARAGRAPH}</div>",
            [LONG_PARAGRAPH],
        ),
        (
            f"<form><div class='has-sidebar'><main><header><h1>T</h1></header>{LONG_PARAGRAPH}",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<div>{SENTENCE}</div><div><p>{LONG_PARAGRAPH}<ul><li>{KEYWORDS}</ul></div>",
            [LONG_PARAGRAPH, KEYWORDS],
        ),
        (
            f"<h1>T</h1><div>{SENTENCE}</div><div><p>{LONG_PARAGRAPH}</div>",
            ["T", SENTENCE, LONG_PARAGRAPH],
        ),
        (LINKS, []),
    ],
)
def test_classifies_blocks_individually_then_by_context(page, lines):
    assert extract_page_text(page) == "\n".join(lines)


@pytest.mark.parametrize(
    "opening",
    [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "script",
        "STYLE",
        "noscript",
        "div hidden",
    ]
    + [
        'div class="x ad-slot"',
        "div id=cookieNotice",
        "ol class='comments'",
        "p style='display: none'",
    ],
)
def test_removes_boilerplate_containing_prose(opening):
    boilerplate = f"<{opening}>Unwanted. {LONG_PARAGRAPH}</{opening.split()[0]}>"
    page = f"{boilerplate}<p>{LONG_PARAGRAPH}</p>{boilerplate}<p>End.</p>{boilerplate}"
    assert extract_page_text(page) == f"{LONG_PARAGRAPH}\nEnd."


@pytest.mark.parametrize(
    "opening",
    ["form", "div id=content-sidebar-wrap", "article class='post comments-open'"],
)
def test_article_wrapper_is_not_treated_as_boilerplate(opening):
    boilerplate = f"<div class=comments><p>Unwanted. {LONG_PARAGRAPH}</div><form><p>Unwanted. {LONG_PARAGRAPH}</form>"
    masthead = "<div class=masthead><h1><a href=/>Site</a></h1></div>"
    assert (
        extract_page_text(
            f"{masthead}<{opening}><h1>T</h1><p>{LONG_PARAGRAPH}{boilerplate}"
        )
        == f"T\n{LONG_PARAGRAPH}"
    )
    assert extract_page_text(f"{masthead}<{opening}>{boilerplate}") == ""


@pytest.mark.parametrize("opening", ["aside", "footer", "div hidden"])
def test_removes_unambiguous_boilerplate_containing_heading(opening):
    assert extract_page_text(f"<{opening}><h1>T</h1><p>{LONG_PARAGRAPH}") == ""


def test_strips_markup_and_preserves_text():
    page = (
        '<title>No</title><script>var p = "</p><article>";</script><article><!-- <p>No -->'
        '<P title="a > b">1 &lt; 2 < 3 &amp;amp;\n\t un<b>bro</b>ken'
        "<br>caf&#xE9;<br> <br>next <img src=x"
    )
    assert extract_page_text(page) == "1 < 2 < 3 &amp; unbroken café\nnext"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=& ",
                "p",
                "<p>",
                "</a>",
                "<a href>",
                "<h1>",
                "<main>",
                "<!--",
                LONG_PARAGRAPH,
            ]
        )
    )
)
def test_arbitrary_input_produces_trimmed_nonempty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "scrap", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script>", "<", "<h1>"]
)
def test_parses_malformed_markup_in_linear_time(scrap):
    start_time = time.process_time()
    extract_page_text(scrap * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, None, f"<p>{LONG_PARAGRAPH}" * 10_000),
    ]
    results = extract_main_text(
        add_clashing_columns(spark.createDataFrame(rows, schema), "text")
    ).collect()
    assert [row.text for row in results] == [
        "",
        "",
        "",
        "\n".join([LONG_PARAGRAPH] * 10_000),
    ]
    assert all(clashes_survive(row) and row.n_chars == len(row.text) for row in results)
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_query_returns_article_text_for_every_page(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, medium_dir).collect()
    }
    assert actual == {row.page_id: extract_article_text(row.html) for row in pages}
