"""Tests for main text extraction from synthetic HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm import queries
from grantbook.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import prose, read_table_rows
from tests.support import assert_same_rows, frame

FIRST = prose(1, 60)
SECOND = prose(2, 50)
OTHER = prose(3, 45)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About the company</a></ul>"
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>Short one.<h2>Part</h2><p>{SECOND}</p><p>The end.</p>"
)
ARTICLE_LINES = ["Title", FIRST, "Short one.", "Part", SECOND, "The end."]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}
        <footer>{OTHER}</footer></article><section id=comments><article><p>{OTHER}</article>
        </section></main><aside>{OTHER}</aside><form><p>{OTHER}<textarea><p></textarea></form>""",
    "named": f"""<div id='siteHeader'><h1>Site</h1></div><div class="cookie-notice">{OTHER}</div>
        <div class="page has-sidebar"><div>{ARTICLE_HTML}<div class=ad>{OTHER}</div></div>
        <div class="sidebar"><p>{OTHER[:90]}</div></div><div role=contentinfo>Imprint</div>""",
    "anonymous": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{OTHER}</div><div class=x3>{ARTICLE_HTML}
        </div><div class=x4><h3>3 thoughts</h3><p>{OTHER}</p></div><div>&copy; Site</div>""",
    "in a form": f"<form id=page>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div><div>All rights reserved</div></form>",
    "in a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>&copy; Site</table>",
    "own header": f"""<article><header><h1><a href=/t>Title</a></h1><p>By somebody</header>
        {ARTICLE_HTML.removeprefix("<h1>Title</h1>")}{NAV_LINKS_HTML}</article>""",
    "unclosed menu": f"<NAV>{NAV_LINKS_HTML}<ARTICLE>{ARTICLE_HTML}</ARTICLE><p>{OTHER}",
    "hidden parts": f"""<title>{OTHER}</title><style>p>a{{}}</style><article><!-- <p>{OTHER} -->
        {ARTICLE_HTML}<script>x="</p></article>"</script><p hidden>{OTHER}<p style="display: none">No
        </p><noscript>Enable scripts</noscript><button>Like</button></article>""",
    "named article": f"""<div class=x1>Skip</div><div class="post with-sidebar">
        <div class=post-header><h1>Title</h1>By somebody</div>
        <div class=post-body>{ARTICLE_HTML.removeprefix("<h1>Title</h1>")}</div></div><p>Imprint</p>""",
    "no headline": f"<div>Skip</div><div role=main>{ARTICLE_HTML.replace('h1', 'h2')}</div><p>Imprint",
}
FRAGMENTS = re.findall(r"<[^>]*>|[^<]{1,90}", "<![x]<".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><body>{LAYOUTS[layout]}").split("\n")
        == ARTICLE_LINES
    )


@pytest.mark.parametrize("between", ["", NAV_LINKS_HTML, "<div class=ad>Buy now</div>"])
@pytest.mark.parametrize("tag", ["div", "section", "td"])
def test_article_continues_past_headline_container(tag, between):
    intro = prose(4, 100)
    continuation = f"<h2>Final thoughts</h2><p>{SECOND}<p>Short one.<p>{OTHER}</p>"
    page = f"""{NAV_LINKS_HTML}<{tag}><h1>Title</h1><p>{intro}</p></{tag}>{between}<{tag}>{continuation}</{tag}>
        <div><h3>Comments (1)</h3><p>{OTHER}</div><div>Imprint</div>"""
    expected = ["Title", intro, "Final thoughts", SECOND, "Short one.", OTHER]
    assert main_text(page).split("\n") == expected


def test_unknown_language_article_continues_past_headline_container():
    paragraphs = ["слово " * count + "конец." for count in (40, 30, 29)]
    page = f"<div><h1>Title</h1><p>{'</div><div><p>'.join(paragraphs)}</div><div>Подвал</div>"
    assert main_text(page).split("\n") == ["Title", *paragraphs]


def test_article_starts_at_headline_before_content_container():
    page = f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>{OTHER}</div><div class=post><p>{FIRST}<p>{SECOND}</div>"
    assert main_text(page).split("\n") == ["Title", OTHER, FIRST, SECOND]


def test_classifies_short_blocks_by_neighbours_on_unstructured_pages():
    keywords = " ".join(word for word in OTHER.split() if len(word) > 4)
    blocks = [
        "Skip",
        NAV_LINKS_HTML,
        FIRST,
        "Between good",
        SECOND,
        NAV_LINKS_HTML,
        "Between bad",
        keywords,
        "Last",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page).split("\n") == [FIRST, "Between good", SECOND]


def test_locates_unknown_language_article_by_longest_paragraph():
    paragraphs = ["Заголовок", "слово " * 40 + "конец.", "Коротко."]
    page = f"{NAV_LINKS_HTML}<div><p>{'<p>'.join(paragraphs)}</div><div>Подвал</div>"
    assert main_text(page).split("\n") == paragraphs


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><p title="a>b">1 < 2 &amp;amp; &lt;b&gt; caf&eacute;&#33;&nbsp;\n
        un<b>broken</b> <a href=x>link</a><br>same block<br> <br>next block<p> </p></article>"""
    assert (
        main_text(page) == "1 < 2 &amp; <b> café! unbroken link same block\nnext block"
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!-- ", "<div>x", "</b>", '<a b="', "<script>", "&#9"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 30_000)
    assert time.process_time() - start_time < 5


def test_decodes_very_long_character_references():
    assert main_text(f"<article>&#{'9' * 5000};&#{'0' * 5000}65;</article>") == "�A"


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    lines = main_text("".join(fragments)).split("\n")
    assert lines == [""] or all(
        line and line == " ".join(line.split()) for line in lines
    )


def test_handles_nulls_duplicates_and_column_name_collision(spark):
    page = f"<article>{FIRST}</article>"
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, NAV_LINKS_HTML, 0),
        (None, page, 0),
        (None, page, 0),
    ]
    pages_df = frame(spark, rows, "page_id long, html string, text int")
    expected = [(1, ""), (2, ""), (3, ""), (None, FIRST), (None, FIRST)]
    assert_same_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_contains_article_text_for_each_page(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)
