"""All pages in this module, including their notices and reader comments, are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from candlewick.llm.extraction import (
    default_labelled_blocks,
    label_blocks,
    extract_main_text,
    train_block_tree,
)
from candlewick.llm.html_blocks import text_blocks
from candlewick.llm.html_layouts import generate_layout_pages
from tests.llm.corpus import generate_text, with_conflicting_columns

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 60)
MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
BODY_HTML = f'<p>{FIRST}</p><h3>Next</h3><p>Short one.<p>See <a href="/x">this page</a> for more of it.</p><p>{SECOND}</p>'
EXPECTED_ARTICLE_LINES = [
    "A title",
    FIRST,
    "Next",
    "Short one.",
    "See this page for more of it.",
    SECOND,
]

PAGES = {
    "semantic": f"""<header><h1>Site name</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>A title</h1></header>
        {BODY_HTML}<aside>{REMARK}</aside></article><section id="comments"><article><p>{REMARK}</p></article></section>
        </main><footer><p>{REMARK}</p></footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieBanner"><p>{REMARK}</p></div>
        <div class="content-sidebar-wrap"><div class="entry-content"><h1>A title</h1>{BODY_HTML}<div class="ad-slot">Buy it
        now</div></div><div class="sidebar">About this site</div></div>""",
    "anonymous boxes": f"""<div>{MENU_HTML}</div><div>We use cookies on this site to give you a better time.</div>
        <div><h1>A title</h1>{BODY_HTML}</div><div><h3>Replies</h3><div><p>{REMARK}</p></div></div><div>(c) Site</div>""",
    "layout table": f"<table><tr><td>{MENU_HTML}<td><h1>A title</h1>{BODY_HTML}<tr><td>All of this is ours</table>",
    "one big form": f"<form><div>{MENU_HTML}</div><div><h1>A title</h1>{BODY_HTML}</div><button>Send</button></form>",
    "boxes for paragraphs": f"""<div>{MENU_HTML}</div><div><h1>A title</h1><div>{"</div><div>".join(EXPECTED_ARTICLE_LINES[1:])}</div>
        <div class="x7">Buy it now</div><p class="promo">{REMARK}</p></div>""",
    "sections without a headline": f"""<header><h1>Site name</h1></header><article><section><h2>A title</h2>
        <p>{FIRST}</p></section><section><p>{"<p>".join(EXPECTED_ARTICLE_LINES[2:])}</section></article><div>Ours</div>""",
    "a box around each paragraph": f"""<div>{MENU_HTML}</div><article><h1>A title</h1><div class="r"><p>
        {'</div><div class="r"><p>'.join(EXPECTED_ARTICLE_LINES[1:])}</div></article>""",
    "two halves": f"""<div class="k1"><h1>A title</h1><p>{FIRST}</div><div class="k2">Buy it now</div>
        <div class="k1"><p>{"<p>".join(EXPECTED_ARTICLE_LINES[2:])}</div><div class="k3"><p>All of this is ours</div>""",
    "links around the text": f"<article><h1>A title</h1><div><p>{MENU_HTML}</div>{BODY_HTML}<a href=/s>Share</a></article>",
    "more replies than text": f"<div><h1>A title</h1>{BODY_HTML}</div><div>{f'<div><p>{REMARK}</div>' * 20}</div>",
    "bare": f"<div>{MENU_HTML}</div><h1>A title</h1>{BODY_HTML}<footer>Ours</footer>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(default_labelled_blocks(spark))


def extract(spark, tree, pages):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in pages], "html string")
    )
    return [
        row[0]
        for row in pages_df.select(extract_main_text(F.col("html"), tree)).collect()
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;amp; b&#33; &lt;p&gt;&nbsp; \n c<b>d</b></p>",
            ["a &amp; b! <p> cd"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<p><b>one<br><p>two<br>still two<br> <br>three<hr>four",
            ["one", "two still two", "three", "four"],
        ),
        (
            '<p>a<span hidden><span>b</span>c</span>d<div style="display: none"><p>e</div>f',
            ["ad", "f"],
        ),
        ('<p title="a>b">cut off<a href="/unfin', ["cut off"]),
        ("</div><![weird]><p>1 < 2 & R&D", ["1 < 2 & R&D"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text, _ in text_blocks(html)] == blocks


def test_block_features_include_adjacent_blocks():
    _, (_, middle_features), _ = text_blocks(
        '<p><a href="/">a b</a></p><p>c <a href="/">d</a> e f</p><p>g</p>'
    )
    assert middle_features[:6] == (4, 0.25, 2, 1.0, 1, 0.0)


def test_extracts_article_from_hand_written_layouts(spark, tree):
    assert dict(zip(PAGES, extract(spark, tree, PAGES.values()))) == dict.fromkeys(
        PAGES, "\n".join(EXPECTED_ARTICLE_LINES)
    )


def test_extracts_blocks_from_held_out_layouts(spark, tree):
    pages, texts = zip(*generate_layout_pages(range(1000, 1150)))
    actual, expected = (
        set("\n".join(articles).split("\n"))
        for articles in (extract(spark, tree, pages), texts)
    )
    assert len(actual & expected) > 0.97 * len(actual | expected)


def test_handles_null_empty_duplicate_and_very_long_pages(spark, tree):
    long_page = f"<article><h1>A title</h1>{f'<p>{FIRST}' * 5000}</article>"
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav><footer>Ours</footer>",
        long_page,
        long_page,
    ]
    assert extract(spark, tree, pages) == [
        "",
        "",
        "",
        *["\n".join(["A title", *[FIRST] * 5000])] * 2,
    ]
    assert extract(spark, tree, []) == []


def test_tree_fits_labels_and_keeps_all_blocks_without_training_data(spark):
    page = f"<p>tiny<p>{FIRST}"
    labelled_df = label_blocks(
        spark.createDataFrame(
            [(page, "tiny"), (page, None), (None, "")], "html string, text string"
        )
    )
    assert extract(spark, train_block_tree(labelled_df, leaf_cost=0), [page]) == [
        "tiny"
    ]
    assert extract(spark, train_block_tree(labelled_df.limit(0)), [page]) == [
        f"tiny\n{FIRST}"
    ]
