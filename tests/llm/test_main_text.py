"""Tests for main text extraction. All pages and reader comments are synthetic."""

import pytest

from orderflow.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import prose
from tests.support import assert_rows_equal, make_df

BLOCKS = [
    "The title",
    prose(1, 60),
    "A part",
    prose(2, 45),
    "Yes.",
    "one",
    "two",
    prose(3, 70),
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}<p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(
        *BLOCKS
    )
)
BODY = ARTICLE_HTML.partition("</h1>")[2]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n, 70)}</p></div>" for n in range(10, 30)
)
BLURB = f"<p>{prose(4, 25)}</p>"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style></head>
        <header><h1>Site</h1></header>
        <nav>{LINKS}</nav><main><article>{ARTICLE_HTML}<footer>{BLURB}</footer></article>
        <aside>{BLURB}</aside><section id="comments">{COMMENTS_HTML}</section></main><footer>{BLURB}""",
    "named divisions": f"""<div class="cookieNotice">{BLURB}</div><div class="page sidebar-layout">
        <div id="story">{ARTICLE_HTML}<div class="ad-slot">{BLURB}</div><form>{BLURB}</form></div>
        <div class="sidebar">{BLURB * 20}</div><div class="comment-list">{COMMENTS_HTML}</div></div>""",
    "meaningless names": f"""<div class="xa">{LINKS}</div><div class="xb"><div class="xc">{ARTICLE_HTML}
        </div><div class="xd"><h3>More</h3>{BLURB}{LINKS}</div></div>
        <div class="xe">{BLURB}</div>""",
    "numbered names": f"""<div class="c1">{BLURB}</div><div class="c2">{ARTICLE_HTML}</div>
        <div class="c3">{BLURB}</div>""",
    "no names": f"""<div>{LINKS}</div><div>{BLURB}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{BLURB}
        </div><div>Imprint, 2026</div>""",
    "table": f"""<table><tr><td colspan="3">Welcome<tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{BLURB}
        <tr><td>Imprint, 2026</table>""",
    "flat": f"<div>{LINKS}</div>{ARTICLE_HTML}<div>Imprint, 2026</div>",
    "within a form": f"<form><div class='menu'>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "title apart": f"""<article><header><h1>The title</h1><p>By somebody</p></header>
        <div class="text">{BODY}</div></article><div>{COMMENTS_HTML}</div>""",
    "unmarked comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>20 answers</h3>{COMMENTS_HTML}</div></div>",
    "link left open": f"<a href='/'>Logo<a href='/about'>About</a><div>{ARTICLE_HTML}</div>",
    "inline adverts": f"""<article>{ARTICLE_HTML}<span class="advert">Buy it, now.</span>
        <ins class="adsbygoogle">Or this.</ins><label>Your address</label><input></article>""",
    "custom elements": f"""<app-sidebar-layout><article>{ARTICLE_HTML}<cookie-banner>{BLURB}
        </cookie-banner><comment-list>{BLURB}</comment-list></article></app-sidebar-layout>""",
    "labelled parts": f"""<article>{ARTICLE_HTML}<div aria-label="Advertisement">{BLURB}</div>
        <div itemprop="comment">{BLURB}</div></article>""",
    "comments under a heading": f"""<article>{ARTICLE_HTML}<h2>2 Comments</h2><h4>Reader</h4>{BLURB}
        <h4>Another</h4>{BLURB}</article>""",
    "comments in a list": f"""<div>{ARTICLE_HTML}</div>
        <div><h3>Comments</h3><ul>{f"<li>{BLURB}" * 30}</ul></div>""",
    "copyright line": f"{ARTICLE_HTML}<p>Copyright 2026, a made-up firm. All rights reserved.</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "part, blocks",
    [
        ("<p><a href='/x'>All of it is a link.</a></p>", ["All of it is a link."]),
        ("<h2 id='side-effects'>Side effects</h2>", ["Side effects"]),
        ("<h2><a href='#part'>A part</a></h2>", ["A part"]),
        (
            "<section id='social-life'><h2>Social life</h2><p>None.</p></section>",
            ["Social life", "None."],
        ),
        (
            "<section id='related-posts'><h2>Related posts</h2><p>None.</p></section>",
            [],
        ),
        ("<h2>Advertisement</h2><p>Buy it.</p><h2>Going on</h2>", ["Going on"]),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", ["x = 1 # one"]),
        ("<p>On <relative-time>Monday</relative-time>, yes.</p>", ["On Monday, yes."]),
    ],
)
def test_distinguishes_content_from_similar_boilerplate(part, blocks):
    first, last = prose(1, 60), prose(2, 60)
    html = f"<article><p>{first}</p>{part}<p>{last}</p><p><a href='/'>Back home</a></p></article>"
    assert main_text(html).split("\n\n") == [first, *blocks, last]


def test_layout_wrapper_is_not_treated_as_sidebar():
    columns = f"<div>{BODY}</div><div class='sidebar'>{BLURB}</div>"
    html = f"<div class='content-sidebar-wrap'>{columns}</div>"
    assert main_text(html).split("\n\n") == BLOCKS[1:]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a&amp;b &lt;c&gt;\n\t&#233;&#x1F33F; <b>bo</b>ld<br>on </p>",
            "a&b <c> é🌿 bold on",
        ),
        ("<p>a<script>'</p>'</script><!-- no --><span hidden>no</span>b</p>", "ab"),
        ("<p><b>open<p>never</i> closed</div>", "open\n\nnever closed"),
        ("<p>See <a href='/x'>this page</a> for more.</p>", "See this page for more."),
        ("<p>&amp;amp; 1 < 2</p>", "&amp; 1 < 2"),
        ("<p>a<![odd[ b ]]>&#" + "9" * 5000 + ";</p>", "a\ufffd"),
        (
            "<div id='a'>Same size.</div><div id='b'>Also size.</div>",
            "Same size.\n\nAlso size.",
        ),
        ("<div>One<br>line.<br> <br>Another.</div>", "One line.\n\nAnother."),
        (
            "<div class='no-sidebar ad-free'>Text.</div><div class='ad'>Buy it.</div>",
            "Text.",
        ),
        ("<p>Cut short." + "<a " * 20_000, "Cut short."),
        ("<p>Q&A", "Q&A"),
        ("plain words", "plain words"),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(html, text):
    assert main_text(html) == text


def test_extraction_handles_edge_cases_and_empty_input(spark):
    paragraphs = [prose(n, 40) for n in range(5000)]
    expected_by_html = {
        None: "",
        "": "",
        "<p>Twice.": "Twice.",
        "<p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        (None, html, "in the way", "in the way")
        for html in [*expected_by_html, "<p>Twice."]
    ]
    pages = make_df(
        spark, "page_id bigint, html string, text string, result string", rows
    )
    expected = [(html, expected_by_html[html]) for _, html, _, _ in rows]
    assert_rows_equal(extract_main_text(pages).select("html", "text"), expected)
    assert extract_main_text(pages.where("page_id = 1")).collect() == []
