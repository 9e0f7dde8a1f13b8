"""Tests for main text extraction from HTML pages, with and without semantic markup."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    smooth,
    with_main_text,
)
from civicmart.llm.tables import SCHEMAS
from tests.llm.corpus import prose, with_conflicting_columns
from tests.samples import frame, collect_tuples

BLOCKS = ["The title", prose(1), "Yes.", prose(2, 90), prose(3, 40), "The end."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = "<ul>" + '<li><a href="/">Some section</a></li>' * 6 + "</ul>"
COMMENTS_HTML = "".join(
    f"<div><b><i>Reader {n}</i></b><p><span>{prose(n, 15)}</span></p></div>"
    for n in range(4)
)
HTML_FRAGMENTS = "< </ > /> <! <![ <? -- ]]> <p> <h1> <form> div li td br svg article a script = ' \" & &# x 9 ;".split()

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style><script>write("<p>no</p>")</script></head>
        <header>{prose(4)}</header><nav>{MENU}</nav><main><article>{ARTICLE}<footer>Filed under news.</footer>
        <article>{prose(5, 400)}</article></article><aside>{prose(6, 400)}</aside></main>
        <form>{prose(7)}<button>Send</button></form><footer>{prose(8)}</footer>""",
    "named": f"""<body class="sidebar"><div id="cookieNotice">{prose(4, 300)}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE.replace("<p>Yes", '<div class="ad-slot">Buy socks.</div><p>Yes')}</div>
        <div class="sidebar">{prose(5, 300)}</div><div id="comments"><p>{prose(6, 300)}</div></div>""",
    "anonymous": f"""<div>{MENU}</div><div><b>We</b> use <i>biscuits</i>.</div><div><div>{ARTICLE}</div>
        <div><h3>More</h3>{MENU}<p>About <b>us</b></p></div></div><div>{COMMENTS_HTML}</div><div>© Example</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Weather: dry</tr><tr><td>© Example</table>",
    "sections": f"<div>{MENU}</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + "</div><p>© Example",
    "all in a form": f'<form><nav>{MENU}</nav><div class="x">{ARTICLE}</div><div id="footer">{prose(4)}</div></form>',
    "teasers": f"<div>{ARTICLE}</div><div><article><h2>Next</h2><p>{prose(4, 20)}</p></article></div>",
    "two boxes": f"<div><div>{ARTICLE.replace('<p>Yes', '</div><div><p>Yes')}</div><div>{MENU}{prose(4, 30)}",
    "long thread": f"<div>{ARTICLE}</div><div>"
    + f'<div class="x7"><i>Reader</i><p>{prose(4, 80)}</p></div>' * 5,
    "unclosed": f"<nav>{MENU}<article>"
    + "".join(f"<p><b>{block}<br>" for block in BLOCKS)
    + "</span></article>©",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_decodes_entities_and_collapses_whitespace():
    html = """<article><header><h1> Fish &amp;\n chips </h1></header><!-- <p>no</p> --><p hidden>no</p>
        <p>un<b>broken</b> &lt;p&gt; &#x1F600;&nbsp;&amp;lt;<br>next<br> <br>anew</p>
        <p><a href="/">A source</a></p><ul><li>one<li>two</ul></article>"""
    assert (
        extract_main_text(html)
        == "Fish & chips\n\nunbroken <p> 😀 &lt; next\n\nanew\n\nA source\n\none\n\ntwo"
    )


def test_smoothing_clusters_short_line_with_adjacent_long_lines():
    smoothed = smooth(
        np.array([2, 3, 2, 2, 200, 180, 3, 220, 190, 2, 1, 30, 2.0]), sigma=1
    )
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert smooth(np.full(2, 7.0), sigma=2).tolist() == pytest.approx([7, 7])


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    long_blocks = [prose(n, 10) for n in range(20_000)]
    cases = {
        None: "",
        "": "",
        "Just text": "Just text",
        f"<nav>{MENU}</nav><footer>© Example</footer>": "",
        "<div>" * 20_000 + "Deep &#" + "9" * 5000: "Deep �",
        "<p>".join(long_blocks): "\n\n".join(long_blocks),
    }
    pages = with_conflicting_columns(
        frame(spark, SCHEMAS["pages"], [(None, None, html) for html in [*cases, ""]])
    )
    extracted = collect_tuples(
        with_main_text(pages.selectExpr("*", "1 AS TEXT")), "html", "text"
    )
    assert (dict(extracted), len(extracted)) == (cases, len(cases) + 1)
