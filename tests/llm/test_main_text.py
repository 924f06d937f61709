"""Tests for main text extraction. All pages and hosts are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm import queries
from squadlake.llm.main_text import select_content_paths, with_main_text
from squadlake.llm.page_outline import PageOutline
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    prose,
    read_parquet_records,
)
from tests.support.comparing import to_sorted_tuples

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
STORY, NOISE = prose(1, 60), prose(2, 20)
FRAGMENTS = [
    " ",
    *'< > </ <p <div <td <b </p> </b> </div> <!-- <script = " x & /'.split(),
]
LINKS = "".join(f"<li><a href=/{i}>Link {i}</a>" for i in range(30))


def extract_page_text(page_html: str) -> str:
    outline = PageOutline(page_html)
    return outline.text(filter(None, [outline.best()]))


def make_blog_page(page_id: int, n_words: int, n_reply_words: int) -> str:
    return f"""<body class="page-{page_id}"><div id="frame">
        <div class="k7 item-{page_id} tag-{prose(page_id, 1)}"><p>{prose(page_id, n_words)}</div>
        <div class="zz"><p>{prose(page_id + 500, n_reply_words)}</div></div>"""


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("Plain 1 < 2 text", "Plain 1 < 2 text"),
        (
            "<p>a<b>b</b>c<br>d\n\t&nbsp;e<p>f &amp;lt; &#233;&#x41; &amp",
            "abc d e f &lt; éA &",
        ),
        (
            "<title>T</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><P>yes",
            "yes",
        ),
        (
            '<p title="a > b" data-x=\'>\'>yes<img alt="no"><span hidden>no</span><a href="cut',
            "yes",
        ),
        (
            "<article>a<div class='top-ad'>no</div>b<table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            f"<nav>{NOISE}</nav><footer>{NOISE}</footer><div class=cookieBanner>{NOISE}</div>",
            "",
        ),
        (
            f"<article><p>yes<section id=comments><article>{STORY}</article></section></article>",
            "yes",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>T</h1>By X</header>{STORY}",
            f"T {STORY}",
        ),
        (
            f"<form><div class='wrap sidebar-left'><h1>T</h1><p>{STORY}</div></form>",
            f"T {STORY}",
        ),
        (f"<div><ul>{LINKS}</ul></div><div><p>{STORY}</div><div>{NOISE}</div>", STORY),
        (
            f"<div class=x><h1>T</h1><div class=entry>{STORY}</div></div><div>{NOISE}</div>",
            f"T {STORY}",
        ),
        (
            f"<main><section>{STORY}</section><aside>no</aside><section>yes</section></main>",
            f"{STORY} yes",
        ),
        ("<p>&#" + "9" * 5000 + "; &#0000000065;", "� A"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_page_text(page) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup_and_resolves_best_node_by_path(fragments):
    outline = PageOutline("".join(fragments))
    best_node = outline.best()
    assert best_node is None or best_node in outline.at(best_node.path)


def test_page_texts_extracts_each_article(spark, sample_dir):
    expected = []
    for page in read_parquet_records(sample_dir, "pages"):
        article = re.search("<article>(.*?)(</article>|$)", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, sample_dir)) == sorted(expected)


def test_host_content_path_overrides_per_page_heuristic(spark, at_any_size):
    long_reply_page = make_blog_page(99, 5, 200)
    rows = [
        (i, f"https://blog.example/{i}", make_blog_page(i, 100, 10))
        for i in range(1, 9)
    ]
    rows += [(99, "HTTP://me@Blog.example:80?x", long_reply_page)] * 20
    rows += [
        (100, "https://other.example/", long_reply_page),
        (101, None, long_reply_page),
    ]
    rows += [
        (102, "https://blog.example/own", f"<main>{STORY}</main>"),
        (None, "nonsense", None),
    ]
    pages_df = with_passthrough_columns(make_df(spark, rows, PAGES_SCHEMA))
    assert to_sorted_tuples(select_content_paths(pages_df)) == [
        ("blog.example", ["body div#frame div.item-0.k0"])
    ]
    actual = collect_and_check_passthrough(with_main_text(pages_df))
    texts = {row["page_id"]: row["text"] for row in actual}
    assert len(actual) == len(rows)
    assert (texts[3], texts[99], texts[102], texts[None]) == (
        prose(3, 100),
        prose(99, 5),
        STORY,
        "",
    )
    assert texts[100] == texts[101] == prose(599, 200)


def test_handles_empty_input(spark):
    assert with_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
