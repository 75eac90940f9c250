"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import re

import numpy as np
import pytest

from cleanmart.llm.__main__ import main
from cleanmart.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.support import generate_text, read_sample_column
from tests.support import to_multiset

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "A heading",
    generate_text(2, 90),
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
TITLE = ARTICLE_HTML[: ARTICLE_HTML.index("<p>")]
BODY = ARTICLE_HTML[ARTICLE_HTML.index("<p>") :]
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Entry {n}</a>' for n in range(6)) + "</ul>"
COMMENTS_HTML = f"<p>{generate_text(3, 200)}</p><p>{generate_text(4, 200)}</p>"
H2_TITLE = TITLE.replace("h1", "h2")

LAYOUTS = {
    "headed comments": f"<article>{ARTICLE_HTML}<section><h3>2 comments</h3>{COMMENTS_HTML}</section></article>",
    "loose comments": f"<main>{ARTICLE_HTML}<div><h2>Kommentare (2)</h2></div>{COMMENTS_HTML}</main>",
    "form, lesser title": f"<form><div>{MENU}</div><div>{H2_TITLE}{BODY}</div></form>Legal",
    "wrapper, lesser title": f'<div class="sidebar-left"><div class="sidebar">{generate_text(9, 30)}</div>'
    f"<div>{H2_TITLE}{BODY}</div></div>",
    "unnamed halves": f"<div>{TITLE}<div>"
    + BODY.replace("<h2>", "</div><div class=ad>Buy</div><div><h2>")
    + "</div></div><div>Legal</div>",
    "inline advert": f'<article>{TITLE}<span class="advert">Buy now</span>{BODY}</article>',
    "header of a post": '<header><h1>Site</h1></header><div class="post">'
    f"<header>{TITLE}<p>By Kim</header><div>{BODY}</div></div>",
    "lesser title apart": f'<div class="entry">{H2_TITLE}<div class="entry-text">{BODY}</div>',
    "linked teasers": f"<div>{H2_TITLE}{BODY}</div>"
    + f"<article><h3><a href=x>Next</a></h3><p>{generate_text(7, 30)}</article>" * 2,
    "elements": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}</footer>",
    "names": f'<body class="sidebar"><div id="cookieNotice">{COMMENTS_HTML}</div>'
    f'<div class="has-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="my-comments">{COMMENTS_HTML}',
    "no hints": f"<div>{MENU}</div><div>Buy now.</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{MENU}<p>{generate_text(5, 9)}</p></div><div>All rights reserved.</div>",
    "unnamed comments": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><div><b>Kim</b> <i>today</i></div><p>{generate_text(6, 25)}</p></div>"
    * 12,
    "only divs": f"<div>{MENU}</div><div>{re.sub(r'(</?)(p|h.)>', r'\1div>', ARTICLE_HTML)}</div><p>Legal",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>Advert<tr><td>Legal</table>",
    "title apart": f"<div>{MENU}</div>{TITLE}<div>{BODY}</div><div>Legal</div>",
    "interrupted": "<div class=a>"
    + ARTICLE_HTML.replace("<h2>", "</div><div>Buy</div><div class=a><h2>"),
    "furniture inside": f'<article><header>{TITLE}<p>By Kim</p></header><div class="ad">Buy</div>'
    f'{BODY}<form><label>Mail</label><input></form>{MENU}<p hidden>x</p><p style="display: none">x'
    f'</p><div id="comments"><article>{COMMENTS_HTML}</article></div></article>',
    "form around all": f"<form><nav>{MENU}</nav><main>{ARTICLE_HTML}</main></form>",
    "teasers": f"<article>{ARTICLE_HTML}</article>"
    + "<article><h2>Next</h2><p>Read on.</article>" * 3,
    "named wrapper": f'<div class="text-sidebar-wrap"><div>{ARTICLE_HTML}</div><div id="side">Hi</div>',
    "site title": f"<div><h1>Site</h1><p>All the news</p></div>{MENU}<div>{ARTICLE_HTML}</div>",
    "bare site title": f"<div><h1>Site</h1></div>{MENU}<div>{ARTICLE_HTML}<p><a href=x>Buy now</a></div>",
    "teasers only": f"<div>{ARTICLE_HTML}</div><article><h2>Next</h2><p>{generate_text(7, 40)}</article>",
    "comments within": f"<div>{ARTICLE_HTML}<div><h3>Replies</h3><p>{generate_text(8, 30)}</p></div></div>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div id=comments><div>{COMMENTS_HTML}</div></div>",
    "named header": f'<article><div class="entry-header">{TITLE}<p>By Kim</div><div>{BODY}</div>',
    "bare": f"<title>Site</title><script>a = '<p>x</p>'</script>{ARTICLE_HTML}<style>p {{}}</style>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


SPLITS = {
    "classes": "<div class=intro>{}</div><div class=body>{}</div><div class=end>{}</div>",
    "depths": "<div>{}</div><div><div>{}</div></div><section><div><div>{}</div></div></section>",
    "furniture between": "<div class=intro>{}</div><div class=ad>Buy</div><div class=body>{}</div>"
    f"<aside>{COMMENTS_HTML}</aside>{MENU}" + "<div><div class=end>{}</div></div>",
}


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize("wrapper", ["body", "main"])
@pytest.mark.parametrize("intro_words", [3, 16, 50])
def test_extracts_full_article_split_across_different_containers(
    split, wrapper, intro_words
):
    blocks = [
        "A title",
        generate_text(0, intro_words),
        *(generate_text(n, 85) for n in range(1, 5)),
    ]
    template = SPLITS[split].format("<h1>{}</h1><p>{}</p>", *["<p>{}</p><p>{}</p>"] * 2)
    page = f"<{wrapper}>{MENU}{template.format(*blocks)}<div>Legal</div></{wrapper}>"
    assert main_text(page) == "\n\n".join(blocks)


def test_keeps_dense_text_not_marked_as_boilerplate():
    page = f"<div>{ARTICLE_HTML}</div><div><div>{COMMENTS_HTML}</div></div>"
    assert main_text(page) == "\n\n".join(
        [*BLOCKS, generate_text(3, 200), generate_text(4, 200)]
    )


def test_filters_by_text_density_only_without_article_tag():
    page = f"<div>{ARTICLE_HTML}</div>{MENU}<div><p>Tags<p>Print</div>"
    assert main_text(page) == "\n\n".join(BLOCKS)
    assert main_text(f"<article>{page}</article>") == "\n\n".join(
        [*BLOCKS, "Tags", "Print"]
    )


def test_keeps_full_posts_with_linked_titles():
    page = (
        "<p>Welcome</p>"
        + f"<article><h2><a href=x>Post</a></h2>{COMMENTS_HTML}</article>" * 2
    )
    assert main_text(page).endswith(
        "\n\n".join([generate_text(3, 200), generate_text(4, 200)] * 2)
    )


def test_keeps_short_blocks_between_content_regions():
    page = f"<div class=a>{COMMENTS_HTML}</div><div><h2>List</h2><ul>{'<li>x' * 9}</ul></div>"
    long_paragraphs = [generate_text(3, 200), generate_text(4, 200)]
    expected = [*long_paragraphs, "List", *"x" * 9, *long_paragraphs]
    assert main_text(f"{page}<div class=b>{COMMENTS_HTML}</div>") == "\n\n".join(
        expected
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&amp;lt;\n\t&#233;&#x1F600; <b>bo</b>ld<br>z <!-- no --></p>",
            "a&lt; é😀 bold z",
        ),
        (
            "<article><p><b>open<p>one</b> two</div></p><p>&nbsp;</article>",
            "open\n\none two",
        ),
        (
            "<article>See <a href=x>it</a> now<ul><li>a<li>b</ul>z",
            "See it now\n\na\n\nb\n\nz",
        ),
        ("<![odd]><p>1 < 2", "1 < 2"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("a&#" + "9" * 5000 + ";b", "a\N{REPLACEMENT CHARACTER}b"),
    ],
    ids=range(8),
)
def test_parses_markup_leniently(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "heading", ["Comments on the draft", "Responses", "Discussion"]
)
def test_comment_like_heading_does_not_truncate_article(heading):
    page = f"<article>{ARTICLE_HTML.replace('A heading', heading)}</article>"
    assert main_text(page) == "\n\n".join(BLOCKS).replace("A heading", heading)


def test_smoothing_keeps_short_line_between_dense_lines():
    smoothed = smooth(np.array([1, 1, 1, 90, 99, 3, 95, 90, 1, 1, 1.0]), sigma=1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert cluster_threshold(np.ones(3)) == 1


def test_handles_null_long_and_duplicate_pages(spark):
    paragraphs = [generate_text(n, 40) for n in range(6000)]
    pages = [
        (None, None),
        (1, ""),
        (2, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (3, "<p>" + "<p>".join(paragraphs)),
    ]
    pages_df = spark.createDataFrame(
        [(*page, 7) for page in pages], "id long, html string, text int"
    )
    texts = ["", "", *["\n\n".join(BLOCKS)] * 2, "\n\n".join(paragraphs)]
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        (*p, t) for p, t in zip(pages, texts, strict=True)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_cli_extracts_articles_from_sample_pages(spark, medium_inputs, tmp_path):
    pages = read_sample_column(medium_inputs, "pages", "page_id", "html")
    main(["page_texts", medium_inputs, str(tmp_path / "result")], spark)
    rows = spark.read.parquet(str(tmp_path / "result")).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
