"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import numpy as np
import pytest

from shelfwise.llm import html_text, queries
from shelfwise.llm.html_text import extract_main_text
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, create_df, get_sample_dir

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower fields lay under water. "
    * 4
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds to the ridge while the council argued about the old dam. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>It passed.</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = "\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH.strip(),
        "It passed.",
        "After",
        SECOND_PARAGRAPH.strip(),
        "End.",
    ]
)
LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
COMMENT_TEXT = (
    "I remember the last time this happened, and nobody did anything about it either. "
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{COMMENT_TEXT * 3}</p></aside></main><footer><p>{COMMENT_TEXT}</p></footer>",
    "named": f'<div id="topMenu">{LINKS_HTML}</div><div class="cookie-notice">{COMMENT_TEXT * 2}</div>'
    f'<div class="post has-sidebar">{ARTICLE_HTML}</div><div id="comments"><p>{COMMENT_TEXT * 20}</p></div>',
    "unnamed": f'<div class="a"><ul>{LINKS_HTML}</ul></div><div class="b">Buy boots today</div>'
    f'<div class="c">{ARTICLE_HTML}</div><div class="d"><div><b>Ann</b><p>{COMMENT_TEXT}</p></div>'
    f'<div><b>Bo</b><p>{COMMENT_TEXT}</p></div></div><div class="e"><a href="/">Home</a> 2024</div>',
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>All rights kept</table>",
    "flat": f"<ul>{LINKS_HTML}</ul>{ARTICLE_HTML}<div><a href='/'>Home</a> | Imprint</div>",
    "in a form": f'<form><div class="nav">{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="ad">{COMMENT_TEXT}</div><form>Mail: <input></form><h2>'
    )
    + f'<section class="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></article>',
    "outweighed": f"<div><p>{COMMENT_TEXT * 9}</p><p>{COMMENT_TEXT * 9}</p></div><main>{ARTICLE_HTML}</main>",
    "no names": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT * 9}</p><p>Ann</p></div>",
    "loose boxes": f"<div>Buy boots</div>{ARTICLE_HTML.replace('<p>It', '<div>It')}<div>Imprint</div>".replace(
        "passed.</p>", "passed.</div>"
    ),
    "own header": '<div><div class="post-header">'
    + ARTICLE_HTML.replace("</h1>", "</h1></div>"),
    "title apart": f"<ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "unnamed advert": "<div>"
    + ARTICLE_HTML.replace(
        "<h2>", '<div><a href="/boots">Dry boots</a> at half the price</div><h2>'
    ),
    "unnamed related reading": "<div>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<div><h3>Read on</h3><ul>{LINKS_HTML * 4}</ul></div><h2>"
    ),
    "short last part": "<div>"
    + ARTICLE_HTML.replace("</h1>", '</h1><div class="c">').replace(
        "<p>End",
        f'</div><div class="d"><ul>{LINKS_HTML}</ul></div><div class="c"><p>End',
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = (
        "<head><title>T</title><style>p{}</style><script>s='</p><p>no'</script></head>"
    )
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page) == EXPECTED_TEXT
    assert extract_main_text(page.replace("><", ">\n   <")) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "parts",
    [
        "<div>{}</div><div>{}</div>",
        '<div class="lead">{}</div><div class="body">{}</div>',
        '<section>{}</section><div class="ad">Boots</div><div><div class="body">{}</div></div>',
    ],
)
@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<main>{}</main>"])
@pytest.mark.parametrize("sizes", [(2, 4), (4, 2)])
def test_extracts_full_article_split_across_different_containers(parts, around, sizes):
    first = f"<p>{FIRST_PARAGRAPH}</p>" * sizes[0]
    second = f"<p>{SECOND_PARAGRAPH}</p>" * sizes[1]
    expected = "\n".join(
        [
            "Flood",
            *[FIRST_PARAGRAPH.strip()] * sizes[0],
            *[SECOND_PARAGRAPH.strip()] * sizes[1],
        ]
    )
    title = "<h1>Flood</h1>"
    for article in (
        title + parts.format(first, second),
        parts.format(title + first, second),
    ):
        page = f"<body><ul>{LINKS_HTML}</ul>{around.format(article)}<div>Imprint</div>"
        assert extract_main_text(page) == expected


def test_heading_matching_page_title_identifies_article():
    comments_html = f"<div><h2>Views</h2><p>{COMMENT_TEXT * 9}</p></div>"
    body = f"<body><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><ul>{LINKS_HTML}</ul>{comments_html}"
    assert extract_main_text(f"<title>Flood | X</title>{body}") == EXPECTED_TEXT


def test_extracts_article_with_dense_emphasis_tags():
    emphasized = " ".join(f"<em>{word}</em>" for word in FIRST_PARAGRAPH.split())
    page = f"<div><p>{emphasized}<p>{emphasized}</div><ul>{LINKS_HTML}</ul><div><p>{COMMENT_TEXT}<p>Ann</div>"
    assert extract_main_text(page) == "\n".join([FIRST_PARAGRAPH.strip()] * 2)


def test_short_paragraph_with_link_is_not_boilerplate():
    link_paragraph = '<div>See <a href="/map">the map</a> of the valley.</div>'
    page = f"<div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div>{link_paragraph}<div>{SECOND_PARAGRAPH}</div></div>"
    assert "\nSee the map of the valley.\n" in extract_main_text(page)
    page = f'<article><h1>Flood</h1>{link_paragraph}<div class="comments">{COMMENT_TEXT * 3}</div></article>'
    assert extract_main_text(page) == "Flood\nSee the map of the valley."


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; <b>bo</b>ld </p>",
            "a&b <i> é😀 bold",
        ),
        ("<p><b>open<br><p>next</i></div><p>last", "open\nnext\nlast"),
        ("<form><p>all in</p><p>a form</p></form>", "all in\na form"),
        ("no markup at all", "no markup at all"),
        ("<p>shown<span hidden>not</span><!-- nor --><![odd[ x ]]></p>", "shown"),
        (f"&#{'0' * 5000}65;&#{'1' * 5000};", "A\ufffd"),
        ("<p>cut off" + "<a " * 30_000, "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{LINKS_HTML}</nav><script>never closed", ""),
    ],
    ids="references unclosed framed plain hidden digits unfinished deep empty".split(),
)
def test_handles_edge_case_markup(html, expected):
    assert extract_main_text(html) == expected


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = html_text.gaussian_smooth(np.eye(9)[4], 1.0)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[3] / smoothed[4] == pytest.approx(np.exp(-0.5))
    assert html_text.two_means_threshold(np.array([1, 90, 2, 3, 120, 80.0])) == 80
    assert html_text.two_means_threshold(np.array([90, 120, 80.0])) == 80


def test_extract_pages_returns_full_text_for_every_row(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 4000}</article>"
    long_text = "\n".join([FIRST_PARAGRAPH.strip()] * 4000)
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p>é😀"), (2, "u", "<p>é😀")]
    pages_df = create_df(
        spark, "page_id long, url string, html string", [*rows, (3, "v", long_page)]
    )
    pages_df = with_conflicting_columns(pages_df).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    expected = [(1, None, "", 0), (None, "u", "", 0), *[(2, "u", "é😀", 2)] * 2]
    expected.append((3, "v", long_text, len(long_text)))
    assert to_multiset(html_text.extract_pages(pages_df)) == to_multiset(expected)
    assert html_text.extract_pages(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark):
    data_dir = get_sample_dir("sf0.01")
    text_by_page_id = dict(
        queries.html_extraction(spark, data_dir).select("page_id", "text").collect()
    )
    for page_id, _, html in queries.read_pages(spark, data_dir).collect():
        article = html[html.index("<article>") : html.index("</article>")]
        lines, _ = html_text.parse_lines(article)
        assert text_by_page_id[page_id] == "\n".join(line.text for line in lines)
