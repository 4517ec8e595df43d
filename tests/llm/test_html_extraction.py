"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayfill.llm.html_extraction import extract_main_text, extract_page_text
from stayfill.llm.tables import CORPUS_TABLES
from tests.llm.support import generate_text, table
from tests.support import collect_sorted_tuples


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{generate_text(seed * 100 + i, 6)}, {generate_text(-seed * 100 - i, 7)}."
        for i in range(count)
    )


def render_paragraphs(texts, tag="p") -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


ARTICLE_PARAGRAPHS = [
    generate_sentences(1, 4),
    "Short.",
    generate_sentences(2, 5),
    generate_sentences(3, 3),
]
BODY = f"<h1>Title</h1>{render_paragraphs(ARTICLE_PARAGRAPHS)}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(12))
    + "</ul>"
)
LONG = generate_sentences(4, 30)
BRIEF = generate_sentences(5, 1)
COMMENTS = "".join(
    f'<div class="k7"><b>reader</b><p>{generate_sentences(i, 3)}</p></div>'
    for i in range(10, 20)
)

FRAGMENTS = "<p> </p> <div> </div> <h1> <a\thref=x> <td> <li> <svg> <![ <!-- &#x <b\thidden> </b> < x.".split(
    " "
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{BRIEF}</p></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{LONG}</p></article></section></main><aside><p>{LONG}</p></aside>
        <footer><p>{LONG}</p></footer>""",
    "class names": f"""<div class="cookieBanner"><p>{LONG}</p></div><div class="page has-sidebar"><div class="post">
        {BODY}<div class="ad-slot">{BRIEF}</div></div><div class="sidebar"><p>{LONG}</p></div></div>""",
    "no hints at all": f"""<div class="a1">{MENU}</div><div class="b2">{BRIEF}</div><div class="c3"><div class="d4">
        {BODY}</div><div class="e5"><h3>More</h3><p>{BRIEF}</p>{MENU}</div><div class="f6">{COMMENTS}</div></div>
        <div class="g8"><p>{BRIEF}</p></div>""",
    "comments that outweigh the story": f"<div>{BODY}</div><div>{f'<div><div>reader</div><p>{LONG}</div>' * 12}</div>",
    "bare divs": f"<div>{MENU}</div><div><div>{BODY}</div><div><p>{BRIEF}</p></div></div><div><p>{BRIEF}</p></div>",
    "table": f"""<table><tr><td colspan=2>{BRIEF}<tr><td>{MENU}<td>{BODY}<td><p>{BRIEF}</p><tr><td>{BRIEF}</table>""",
    "paragraphs in divs": f"""<div>{MENU}</div><div class="x"><h1>Title</h1>{render_paragraphs(ARTICLE_PARAGRAPHS, "div")}</div>
        <p>{BRIEF}</p>""",
    "wrapped paragraphs": "<div class='x'><h1>Title</h1>"
    + "".join(f"<div class='block'><p>{text}</p></div>" for text in ARTICLE_PARAGRAPHS)
    + f"</div><div class='y'><p>{BRIEF}</p></div>",
    "title apart": f"""<div class="x"><div class="t"><h1>Title</h1></div><div class="u">{render_paragraphs(ARTICLE_PARAGRAPHS)}</div></div>
        <div class="v">{COMMENTS}</div>""",
    "sections": f"""<div><h1>Title</h1><section><p>{ARTICLE_PARAGRAPHS[0]}</section><section><ul><li>{ARTICLE_PARAGRAPHS[1]}</ul></section>
        <section>{render_paragraphs(ARTICLE_PARAGRAPHS[2:])}</section></div><div><p>{BRIEF}</div>""",
    "inside a form": f"<form><nav>{MENU}</nav><div>{BODY}<label>Search</label><button>Go</button></div></form>",
    "teasers": f"<article>{BODY}{MENU}</article>"
    + f"<div><article><h2>Next</h2><p>{BRIEF}</p></article></div>" * 3,
    "unmarked advert in the story": f"""<div class="x"><h1>Title</h1>{render_paragraphs(ARTICLE_PARAGRAPHS[:2])}
        <div class="z9">{BRIEF}</div>{render_paragraphs(ARTICLE_PARAGRAPHS[2:])}</div>""",
    "unmarked comments in the story": f"<div>{MENU}</div><div class='x'>{BODY}<div class='y'>{COMMENTS}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Site</title><script>x = '<p>no</p>'</script></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{render_paragraphs(ARTICLE_PARAGRAPHS)}</div><div><article><p>{BRIEF}</p></article></div>",
        f'<div class="layout-with-sidebar"><div>{render_paragraphs(ARTICLE_PARAGRAPHS)}</div><div id="sidebar">{LONG}</div></div>',
        f"<form><nav>{MENU}</nav><div>{render_paragraphs(ARTICLE_PARAGRAPHS)}</div></form>",
    ],
)
def test_extracts_article_without_heading(page):
    assert extract_page_text(page).split("\n") == ARTICLE_PARAGRAPHS


def test_locates_article_by_page_title_when_first_heading_is_site_name():
    page = f"""<title>A long title | Site</title><div><h1>Site</h1><p>{BRIEF}</div>
        <div class="x"><h2>A long title</h2>{render_paragraphs(ARTICLE_PARAGRAPHS)}</div><div class="y"><p>{generate_sentences(6, 9)}</div>"""
    assert extract_page_text(page).split("\n") == ["A long title", *ARTICLE_PARAGRAPHS]


def test_preserves_visible_article_content_in_order():
    page = f"""<article><header><h1><a href="/">A &amp; B</a></h1></header><p>{LONG}<h2>Part&#32;two</h2>
        <p><b>bold<br>and\n <i>mo</i>re <a href="/x">link</a> &lt;p&gt;<p hidden>no</p><!-- no --><style>no</style>
        <ul><li>one<li>two</ul><blockquote><p>quote</blockquote><table><tr><td>1<td>2</table>tail</article>"""
    expected = [
        "A & B",
        LONG,
        "Part two",
        "bold and more link <p>",
        "one",
        "two",
        "quote",
        "1",
        "2",
        "tail",
    ]
    assert extract_page_text(page).split("\n") == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_extract_main_text_handles_edge_cases(spark):
    lines = [f"Line {i}." for i in range(20_000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav><footer>{BRIEF}</footer>"),
        (4, "u", "<div>" * 5000 + render_paragraphs(lines)),
        (5, "u", f"<p>&#{'9' * 5000}; is too large</p>"),
        *[(None, "u", "no markup 🌴")] * 2,
    ]
    assert collect_sorted_tuples(
        extract_main_text(table(spark, rows, CORPUS_TABLES["pages"]))
    ) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", "\n".join(lines), len("\n".join(lines))),
        (5, "u", "� is too large", 14),
        *[(None, "u", "no markup 🌴", 11)] * 2,
    ]
