"""Test main text extraction on synthetic pages, some with deliberately malformed markup."""

import html
import re

import pytest

from starmart.llm import queries
from starmart.llm.__main__ import main
from starmart.llm.main_text import extract_main_text, extract_page_text
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, with_clashing_columns

FIRST, SECOND = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 1, 20)}. {generate_text(seed + 2, 9)}."
    for seed in (1, 5)
)


def test_ratios_alone_separate_article_from_unmarked_boilerplate():
    page = f"""<body><div id=a><ul><li><a href=/>Home</a><li><a href=/n>News, today.</a></ul></div>
        <div id=b><h1>Title</h1><div class=c><p>{FIRST}<h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}
        <table><tr><td>3<td>4</table><div class=d><a href=/x>Read this, too.</a></div></div>
        <div class=e><p>Buy now.</p></div></div><div id=f>All rights reserved.</div>"""
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Part",
        "one",
        "two",
        SECOND,
        "3",
        "4",
    ]


def test_removes_marked_boilerplate_even_if_longer_than_article():
    page = f"""<html><head><title>Site</title><style>p{{}}</style><script>var end = "</p>";</script></head>
        <body class="sidebar"><header><h1>Site</h1></header><div class="cookieNotice">{FIRST}</div>
        <div class="page has-sidebar"><article class="tag-cookies"><header><h1>Brief</h1></header><p>Short.</p>
        <div class="ad-slot">{FIRST}</div><form><p>{FIRST}</p></form><p hidden>{FIRST}<p>End<!-- no --></p>
        <section id="comments"><article><p>{FIRST}</p><p>{SECOND}</p></article></section></article>
        <aside><p>{SECOND}</p></aside></div><footer>{SECOND}</footer>"""
    assert extract_page_text(page) == "Brief\n\nShort.\n\nEnd"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#x1F600; <b>bo</b>ld<br>x <a href='a>b'>y</a></p>",
            "a&b <i> 😀 bold x y",
        ),
        ("<article><p><b>open<br><p>next</i></div></article>", "open\n\nnext"),
        (
            "<form><main><p>inside a page-wide form</p></main></form>",
            "inside a page-wide form",
        ),
        (
            "<div class=sidebar-left><p>menu</p><article>wrapped</article></div>",
            "wrapped",
        ),
        ("<![strange[ x ]]>bare text", "bare text"),
        ("<nav>Home</nav><article></article><footer>Legal.</footer>", ""),
        (
            "<div class=a><p>tie.</p></div><div class=b><p>eit.</p></div>",
            "tie.\n\neit.",
        ),
    ],
)
def test_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_keeps_heading_regardless_of_anchor_id():
    page = f'<article><p>{FIRST}</p><h2 id="related-work">Related work</h2><p>{SECOND}</p></article>'
    assert extract_page_text(page).split("\n\n") == [FIRST, "Related work", SECOND]


def test_removes_boilerplate_custom_elements_and_inline_ads():
    page = f"""<cookie-banner><p>{SECOND}</p></cookie-banner><app-story><p>{FIRST}<span class="ad"> Buy now.</span></p>
        <pre>x = 1 <span class="comment"># one</span></pre></app-story><site-footer><p>{SECOND}</p></site-footer>"""
    assert extract_page_text(page).split("\n\n") == [FIRST, "x = 1 # one"]


def test_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep."
    long_html = f"<p>{FIRST}" * 5000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, nested_html, None),
        (3, nested_html, None),
        (None, long_html, None),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(
            rows, "page_id bigint, html string, text string"
        ).coalesce(2)
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "deep."),
        (3, "deep."),
        (None, "\n\n".join([FIRST] * 5000)),
    ]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.where("page_id < 0")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, tmp_path):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    main(["page_main_text", sample_dir, f"{tmp_path}/articles"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/articles")) == expected
