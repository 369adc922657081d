"""Test HTML text extraction on synthetic pages, with and without semantic markup."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    parse_main_text,
    gaussian_smooth,
)
from stallwise.llm.jobs import page_texts
from tests.support import assert_same_rows

FIRST_PARAGRAPH = (
    "The river rose all night, and by morning the lower town stood in a foot of water. "
    * 3
)
SECOND_PARAGRAPH = (
    "Nobody was hurt, but the market will stay closed until the square has been cleared. "
    * 2
)
BLOCKS = [
    "Flood in town",
    FIRST_PARAGRAPH.strip(),
    "Yes.",
    SECOND_PARAGRAPH.strip(),
    "More soon.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
COMMENT = (
    "I have lived there for years and have never seen anything like it in my life. " * 9
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Daily</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main>
        <aside><p>{COMMENT}</p></aside><form><label>Mail</label></form><footer>©</footer>""",
    "class names": f"""<div class="page has-sidebar"><div class="cookieNotice">{COMMENT}</div>
        <div class="post">{ARTICLE_HTML.replace("<p>Yes", '<div class="ad-slot">Buy</div><p>Yes')}</div>
        <div id="sidebar2"><p>{COMMENT}</p></div><div class="comment-list">{COMMENT}</div></div>""",
    "names that say nothing": f"""<div class="x1"><ul>{LINKS}</ul></div>
        <div class="x2">This site stores data on your device. <a href="/ok">Fine</a></div>
        <div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>Readers</h3><div><div>Kim</div><p>{COMMENT}</p></div></div>
        <div class="x5">© The Daily</div>""",
    "only divs": f"<div><ul>{LINKS}</ul></div><div>{re.sub('(?<=[</])(p|h1)', 'div', ARTICLE_HTML)}</div>"
    "<div><span>©</span> <span>The Daily</span></div>",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><a href=x>Shop</a></table>",
    "all in the body": f"<body><div>Log in</div><ul>{LINKS}</ul>{ARTICLE_HTML}<div>© The Daily</div>",
    "form around everything": f"<form><nav>Home</nav><div>{ARTICLE_HTML}</div><footer>©</footer></form>",
    "missing end tags": f"<nav><ul><li>a<li>b</nav><div>{ARTICLE_HTML.replace('</p>', '<b>')}</div>",
    "title in a header": """<article><header><h1>{}</h1><div>5 min</div></header><div><p>{}<p>{}
        </div><aside>Also</aside><div><p>{}<p>{}</div><ul>{}</ul>""".format(
        *BLOCKS, LINKS
    ),
    "title in a named header": """<div class="main-header"><h1>The Daily</h1></div>
        <div><div class="entry-header"><h1>{}</h1><p>5 min</div>
        <div class="entry-content"><p>{}<p>{}<p>{}<p>{}</div></div>""".format(
        *BLOCKS
    ),
    "boxes beside the paragraphs": f"""<div><div><p>This site stores data.</p></div>{ARTICLE_HTML}
        <div><p>{SECOND_PARAGRAPH}</p></div><div><p>© The Daily</p></div></div>""",
    "sections": "<div><h1>{}</h1><div class=part><p>{}<p>{}</div><div><a href=x>Buy now</a></div>"
    "<div class=part><p>{}<p>{}</div></div><div>© The Daily</div>".format(*BLOCKS),
    "nameless sections": """<div><a href=x>Home</a></div><div><h1>{}</h1><p>{}<div><p>{}<p>{}</div>
        <p>{}</div><div>© The Daily</div>""".format(
        *BLOCKS
    ),
    "groups under a headline": """<div><a href=x>Home</a></div><div><h1>{}</h1><div><p>{}<p>{}</div>
        <div><p>{}<p>{}</div></div><div><p>About us<p>© The Daily</div>""".format(
        *BLOCKS
    ),
    "a name for every box": """<div><ul>{}</ul></div><div><h1>{}</h1><div class=a>{}</div>
        <div class=b>{}</div><div class=c>{}</div><div class=d>{}</div>""".format(
        LINKS, *BLOCKS
    ),
    "double breaks": f"<div><a href=x>Home</a></div><div>{'<br> <br>'.join(BLOCKS)}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "around", ["{}", f"<nav>{LINKS}</nav><main>{{}}</main><footer>©</footer>"]
)
@pytest.mark.parametrize(
    "part", ["<article>{}</article>", "<div><article>{}</article></div>"]
)
def test_extracts_multi_article_story_without_boilerplate(around, part):
    story = "<h1>{}</h1><p>{}|<p>{}<p>{}|<p>{}".format(*BLOCKS).split("|")
    teaser = f"<h2><a href=x>Drought</a></h2><p>{SECOND_PARAGRAPH}"
    boilerplate = f"<article class=comment><p>{COMMENT}</article><section><article><p>{SECOND_PARAGRAPH}</section>"
    page = around.format("".join(map(part.format, [*story, teaser])) + boilerplate)
    assert parse_main_text(page).split("\n") == BLOCKS


def test_merges_text_dense_articles_with_different_classes():
    story = "<article class=lead><h1>{}</h1><p>{}</article><article class=rest><p>{}<p>{}<p>{}"
    assert (
        parse_main_text(f"<nav>{LINKS}</nav>{story.format(*BLOCKS)}").split("\n")
        == BLOCKS
    )


def test_prefers_single_word_article_over_site_name():
    page = '<div id="content"><header><h1>The Daily Bugle</h1></header><article><p>Yes.</article>'
    assert parse_main_text(page) == "Yes."


def test_title_match_selects_short_article_over_longer_containers():
    page = f"<title>Rain - Daily</title><div><h2>Rain</h2><p>{FIRST_PARAGRAPH}</div><div><p>{COMMENT}<p>Kim"
    assert parse_main_text(page) == f"Rain\n{FIRST_PARAGRAPH.strip()}"


def test_falls_back_to_text_to_tag_ratio_without_semantic_markup():
    tagged = "".join(
        f"<div>{re.sub(r'(\w+)', r'<i>\1</i>', FIRST_PARAGRAPH)}</div>"
        for _ in range(4)
    )
    plain = f"<div>{SECOND_PARAGRAPH}</div>" * 3
    for first, second in ((tagged, plain), (plain, tagged)):
        assert (
            parse_main_text(f"<div>{first}</div><div>{second}</div>").split("\n")
            == [SECOND_PARAGRAPH.strip()] * 3
        )


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_text():
    page = """<title>No</title><style>p {}</style><article><h1> A &amp;amp; B&#x1F600;</h1>
        <p>one<b>word</b>,\n\ttwo<br>lines <!-- <p>no</p> --><script>x = "</p>no"</script>
        <span hidden>no <span>no</span> no</span><a href="x">&lt;link&gt;</a></p>
        <p style="display: none">no<p>R&D &copy 2024<ul><li>first<li>second</ul></article>"""
    expected = [
        "A &amp; B😀",
        "oneword, two lines <link>",
        "R&D © 2024",
        "first",
        "second",
    ]
    assert parse_main_text(page).split("\n") == expected


def test_malformed_markup_does_not_raise_or_leak_into_text():
    assert (
        parse_main_text(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )
    for unterminated in ("<a ", "<!--", "<![", "</x"):
        assert parse_main_text("<p>Cut off" + unterminated * 50_000) == "Cut off"


def test_smoothing_preserves_constants_and_threshold_minimizes_variance():
    assert gaussian_smooth(np.full(2, 3.0), sigma=2) == pytest.approx([3, 3])
    values = np.random.default_rng(0).exponential(size=40)

    def within_cluster_sse(threshold: float) -> float:
        clusters = values[values < threshold], values[values >= threshold]
        return sum(cluster.var() * len(cluster) for cluster in clusters)

    assert cluster_threshold(values) == min(np.sort(values)[1:], key=within_cluster_sse)


FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <nav> <li> <td> <a> </a> <br> <svg> <![ <!-- <? "
FRAGMENTS += "</ < > & &#x110000; <script> </html> <p/> <main> <header> word other"


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "<p hidden>", "<div class>"]))
)
def test_arbitrary_markup_yields_normalized_lines(fragments):
    text = parse_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_table(spark, corpus):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}"
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>Home</nav>"),
        (4, "u", "bare text"),
    ]
    pages += [(4, "u", "bare text"), (5, "u", nested_html), (6, "u", long_html)]
    texts = [
        "",
        "",
        "",
        "bare text",
        "bare text",
        "deep",
        "\n".join([SECOND_PARAGRAPH.strip()] * 20_000),
    ]
    pages_df = spark.read.parquet(f"{corpus(pages=pages)}/pages.parquet").selectExpr(
        "*", "1 AS text"
    )
    expected = [(*page[:2], text) for page, text in zip(pages, texts)]
    assert_same_rows(extract_main_text(pages_df).collect(), expected)
    assert page_texts(spark, corpus()).isEmpty()


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    data_dir, expected = sample_dir("sf0.01"), []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.search("(?s)<article>(.*)</article>", page["html"])[1].split("<p>")
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, data_dir).collect(), expected)
