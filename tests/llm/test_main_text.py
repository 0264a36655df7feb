"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pytest

from carewalk.llm.main_text import extract_main_text, main_text
from carewalk.llm.queries import page_texts
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records

TITLE = "Harbour reopens"
ARTICLE_PARAGRAPHS = [
    "The harbour reopened on Monday, two years after the storm, and the first ferry left at dawn. Crowds watched.",
    "It rained.",
    "Repairs cost more than planned, the council said, but traders expect a good summer. Tickets are on sale now.",
]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS_HTML}"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name} and more</a>'
        for name in ("News", "Sport", "Arts")
    )
    + "</ul>"
)
REMARK = (
    "I was there, and I must say, it was a fine day; the ferry was late, though, as it always is. "
    * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer>All about us, and more.</footer>""",
    "named divisions": f"""<div id="topMenu">{LINKS}</div><div class="cookie-bar">We use cookies, as all do.</div>
        <div class="layout with-sidebar"><div class="post">{BODY}</div><div class="side_bar widget">Weather: fine.</div>
        </div><div class="comment-list"><p>{REMARK}</p><p>{REMARK}</p></div>""",
    "meaningless names": f"""<div class="x1">{LINKS}</div><div class="x2">{BODY}</div>
        <div class="x3"><div><p>{REMARK}</p></div></div><div class="x4">Contact us</div>""",
    "unmarked thread": f"""<div class="x1"><h1>{TITLE}</h1><div class="x2">{PARAGRAPHS_HTML}</div><div class="x3">
        {f'<div class="x4"><b>Ann</b> 2 hours ago<p>{REMARK}</p></div>' * 3}</div></div>""",
    "no names": f"<div>{LINKS}</div><div>{BODY}</div><div><p>{REMARK}</p></div><div>Contact us</div>",
    "table": f"<table><tr><td colspan=2>The Daily<tr><td>{LINKS}<td>{BODY}<tr><td>Contact us</table>",
    "page-wide form": f"<form><div>{LINKS}</div><div>{BODY}</div><input><button>Send</button></form>",
    "headline in a header": f"<article><header><h1>{TITLE}</h1></header><div>{PARAGRAPHS_HTML}</div></article>",
    "furniture within": f"""<article><h1>{TITLE}</h1><div class="share">Share this, please.</div>{PARAGRAPHS_HTML}
        <div class="ad-slot">{REMARK}</div><form><p>Join our list, now.</p></form>{LINKS}<p hidden>{REMARK}</p>
        <script>document.write("<p>{REMARK}</p>")</script><style>p {{ margin: 0 }}</style><!-- <p>{REMARK}</p> -->
        <footer>Filed under: harbours.</footer></article>""",
    "unclosed tags": f"<nav>{LINKS}</nav><article><h1>{TITLE}</h2><p><b>{'<br><p>'.join(ARTICLE_PARAGRAPHS)}</article><footer>Us.",
    "subjects as classes": f"""<div class="site-branding"><h1><a href="/">The Daily</a></h1><p>News, daily.</p></div>
        <article class="post tag-social category-advertising">{BODY}</article>""",
    "states as classes": f"""<nav>{LINKS}</nav><div class="post has-comments no-sidebar"><h2>{TITLE}</h2>{PARAGRAPHS_HTML}
        </div><div class="comments"><p>{REMARK}</p></div>""",
    "named header of a post": f"""<div class="header">{LINKS}</div><div><div class="entry-header"><h1>{TITLE}</h1></div>
        <div class="entry-content">{PARAGRAPHS_HTML}</div></div><div class="foot">About us.</div>""",
    "two headers": f"""<header><h1>The Daily</h1>{LINKS}</header>
        <div class="post"><header><h1>{TITLE}</h1></header>{PARAGRAPHS_HTML}</div>""",
    "inline furniture": f"""<article>{BODY}<span class="advert">Boats, cheap.</span><ins class="ad">Buy, buy.</ins>
        <span class="sr-only">Back to the top.</span><div><label>Your name, please.</label><input></div></article>""",
    "custom elements": f"<article><story-body>{BODY}</story-body><cookie-notice>We use them.</cookie-notice></article>",
    "other attributes": f"""<div>{BODY}<div aria-label="Advertisement"><p>{REMARK}</p></div>
        <p aria-hidden="true">Crowds watched.</p><div itemprop="comment"><p>{REMARK}</p></div></div>""",
    "joined names": f"""<div id="mainmenu"><p>Go here, go there.</p></div><div id="commentary">{BODY}
        <div id="commentlist"><p>{REMARK}</p></div><div id="sitefooter">About us, and more.</div></div>""",
    "announced section": f"<article>{BODY}<section><h2>2 Comments</h2><p>{REMARK}<p>{REMARK}</section></article>",
    "announced siblings": f"<div>{BODY}<h3>Related stories:</h3><p>Boats are back.<h3>Comments</h3><p>{REMARK}</div>",
    "articles within": f"<article>{BODY}<section>{f'<article><p>{REMARK}</p></article>' * 2}</section></article>",
    "lesser headline": f"<article><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</article><div>{f'<div><p>{REMARK}</div>' * 2}</div>",
    "roles": f'<div><p>{REMARK}</div><div role="main"><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</div><div><p>{REMARK}</div>',
    "headline above": f"<nav>{LINKS}</nav><h1>{TITLE}</h1><article>{PARAGRAPHS_HTML}</article><aside>{REMARK}</aside>",
    "linked headline": f'<nav>{LINKS}</nav><article><h1><a href="/harbour">{TITLE}</a></h1>{PARAGRAPHS_HTML}</article>',
    "long teasers": f"""<main><article>{BODY}</article>
        {f'<article><h1><a href="/boats">Boats</a></h1><p>{REMARK}</p></article>' * 3}</main>""",
    "page builder": f"""<header>{LINKS}</header><div><div class="page-widget"><h1>{TITLE}</h1></div>
        <div class="page-widget">{PARAGRAPHS_HTML}</div></div><footer>Us.</footer>""",
    "blog of widgets": f"""<div class="header"><h1>The Daily</h1></div><div class="widget"><h3>{TITLE}</h3>
        <div>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}</div></div><div class="sidebar"><div class="widget">{LINKS}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>The Daily</title></head><body class='has-sidebar'>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == [TITLE, *ARTICLE_PARAGRAPHS]


def test_text_density_finds_article_without_semantic_markup():
    teasers = "".join(f"<div>Teaser {i}</div>" for i in range(20))
    page = f"<div>{LINKS}</div><div><div>{PARAGRAPHS_HTML}</div></div><section>{teasers}</section><div>Contact us</div>"
    assert main_text(page).split("\n") == ARTICLE_PARAGRAPHS
    assert "Contact us" in main_text(page, threshold=0.01)


@pytest.mark.parametrize("lead", ["By Ann, 3 May", "The wait is over."])
def test_extracts_body_outside_headline_container(lead):
    page = f"<div><div><h1>{TITLE}</h1><p>{lead}</p></div><section>{PARAGRAPHS_HTML}</section></div><div>{REMARK}</div>"
    assert [line for line in main_text(page).split("\n") if line != lead] == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
    ]


def test_page_wide_form_without_headline_is_not_boilerplate():
    assert (
        main_text(
            f"<form><nav>{LINKS}</nav><div>{PARAGRAPHS_HTML}</div><footer>Us.</footer></form>"
        ).split("\n")
        == ARTICLE_PARAGRAPHS
    )
    assert main_text(f"<nav>{LINKS}</nav><form><p>Please, log in.</p></form>") == ""


def test_smoothing_keeps_short_headings_lists_and_cells_among_paragraphs():
    short_blocks = "<h2>Fares</h2><ul><li>Adults<li>Dogs</ul><table><tr><td>4</table><blockquote><p>Yes</blockquote>"
    page = f"<div><div>{PARAGRAPHS_HTML}{short_blocks}</div></div><section><div>Contact us</div></section>"
    assert main_text(page).split("\n") == [
        *ARTICLE_PARAGRAPHS,
        "Fares",
        "Adults",
        "Dogs",
        "4",
        "Yes",
    ]


@pytest.mark.parametrize("story", ["article", "div"])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<section id="{}">{}</section>',
        '<div class="{}">{}</div>',
        '<div><section id="{}">{}</section></div>',
    ],
)
def test_keeps_all_sections_of_uneven_length(story, wrapper):
    sizes = {"history": 200, "repairs": 40, "outlook": 3}
    first, *rest = [
        (name, f"<h2>{name}</h2>" + f"<p>{ARTICLE_PARAGRAPHS[0]}</p>" * size)
        for name, size in sizes.items()
    ]
    sections = '<section id="{}">{}</section>'.format(*first) + "".join(
        wrapper.format(*section) for section in rest
    )
    boilerplate = f'<div id="x">Print</div><div id="y"><h2>See also</h2>{LINKS}</div><div id="comments">{REMARK}</div>'
    page = f"<{story}><h1>{TITLE}</h1>{sections}{boilerplate}</{story}><div><p>{REMARK}</p></div>"
    expected_lines = [
        line
        for name, size in sizes.items()
        for line in [name, *[ARTICLE_PARAGRAPHS[0]] * size]
    ]
    assert main_text(page).split("\n") == [TITLE, *expected_lines]


def test_keeps_short_blocks_next_to_long_section():
    page = f"<article><header><h1>{TITLE}</h1></header><p>At last.</p><div>{PARAGRAPHS_HTML * 70}</div></article>"
    assert main_text(page).split("\n") == [TITLE, "At last.", *ARTICLE_PARAGRAPHS * 70]
    page = f"""<article><h1>{TITLE}</h1><div class="a">{PARAGRAPHS_HTML * 70}</div>
        <div class="b"><h2>Fares</h2><ul><li>Adults<li>Dogs</ul></div><div class="c">The end.</div></article>"""
    assert main_text(page).split("\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS * 70,
        "Fares",
        "Adults",
        "Dogs",
        "The end.",
    ]


def test_keeps_titled_sections_on_page_without_headline():
    page = f'<section id="a"><h2>Then</h2>{PARAGRAPHS_HTML * 70}</section><section id="b"><h2>Now</h2>{PARAGRAPHS_HTML}</section>'
    assert main_text(f"{page}<div>Contact us</div>").split("\n") == [
        "Then",
        *ARTICLE_PARAGRAPHS * 70,
        "Now",
        *ARTICLE_PARAGRAPHS,
    ]


def test_keeps_article_text_next_to_long_blockquote():
    page = f"<article>{BODY}<blockquote><p>{REMARK * 3}</p></blockquote></article>"
    assert main_text(page).split("\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
        (REMARK * 3).strip(),
    ]


def test_keeps_article_content_containing_boilerplate_keywords():
    code = '<pre><span class="comment"># Sail.</span></pre>'
    page = f'<article><h1>{TITLE}</h1><h2>Comments</h2>{PARAGRAPHS_HTML}<h2 id="social-life">Social life</h2>{code}'
    assert main_text(page).split("\n") == [
        TITLE,
        "Comments",
        *ARTICLE_PARAGRAPHS,
        "Social life",
        "# Sail.",
    ]


def test_extraction_resumes_after_advertisement_section():
    page = f"<article>{BODY}<h3>Advertisement</h3><p>{REMARK}</p><h2>Fares</h2><p>Dogs go free.</p></article>"
    assert main_text(page).split("\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
        "Fares",
        "Dogs go free.",
    ]


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<p>  Fish &amp;amp; ch<b>ips</b>,\n\t caf&eacute; &#x1F600; <a href='/'>here</a>. </p><p>a<br>b &lt;p&gt;"
    assert main_text(page) == "Fish &amp; chips, café 😀 here.\na\nb <p>"


@pytest.mark.parametrize(
    "opening",
    ["<div>" * 20_000, "<b><li>" * 20_000, "</p>" * 20_000, "<![odd[ x ]]><?php ?>"],
)
def test_handles_malformed_and_deeply_nested_markup(opening):
    assert main_text(f"{opening}Still here.") == "Still here."


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases += [
        ("&#" + "9" * 5_000 + ";", "�"),
        ("<p>On, and on.</p>" * 50_000, "\n".join(["On, and on."] * 50_000)),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "html string"), "text"
    )
    assert_rows_equal(extract_main_text(pages).select("html", "text"), cases)
    assert "Exchange" not in get_physical_plan(extract_main_text(pages))
    assert not extract_main_text(pages.limit(0)).collect()


def test_page_texts_matches_reference(spark):
    expected = []
    for page in read_records(data_dir("sf0.01"), "pages"):
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, data_dir("sf0.01")), expected)
