"""Tests for HTML parsing and per-host boilerplate removal. All pages are synthetic."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.sessions import get_physical_plan
from tillsight.llm import extract_main_text, html_extraction
from tillsight.llm.html_blocks import UNMARKED, extract_text_blocks

BANNER, SMALL_PRINT, PLEA, RARE_NOTICE = (generate_text(seed, 14) for seed in "abcd")

TEXT_BLOCK_CASES = {
    "<p>a <b>b</b>c\n d<br>e<p>&lt;f&gt; &amp;amp; &#233;&nbsp;": [
        "a bc d",
        "e",
        "<f> &amp; é",
    ],
    '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE>k': ["k"],
    '<!-- <p>c --><p title="a>b">k': ["k"],
    "1 < 2 </i></div><ul><li class=ad>buy<li>keep</ul><script>broken": [
        "1 < 2",
        "keep",
    ],
    "<header>h</header><nav>n</nav><aside>s</aside><form>f</form>k<footer>f": ["k"],
    "<form><article><header><h1>t</h1></header>k<form>f</form></article></form>": [
        "t",
        "k",
    ],
    '<div class="has-sidebar">k<div id=comments><article>c</article></div></div>': [
        "k"
    ],
    '<p>a <span class="ad"><span>x</span>y</span>b<p hidden>h<p style="display: none">i': [
        "a b"
    ],
    "<div><a href=/>Home</a> | <a href=/>Shop</a></div><p>see <a>this</a> page": [
        "see this page"
    ],
    '<p class="cookie-notice">c<div>k<svg/><button>b</button></div>': ["k"],
    f"&#{'9' * 5000};"
    + "<div>" * 20_000
    + "</p>" * 20_000: ["\N{REPLACEMENT CHARACTER}"],
}


def make_article(seed):
    return [
        generate_text(seed, 4),
        generate_text(seed + 5000, 40),
        "Yes.",
        generate_text(seed + 9000, 25),
    ]


def make_non_semantic_page(*blocks):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return "".join(
        f"<div>{block}</div>" for block in [BANNER, *blocks, "Top", SMALL_PRINT]
    )


def run_extraction(spark, rows):
    pages_df = make_df(spark, rows, page_id=int, url=str, html=str)
    return extract_main_text(with_conflicting_columns(pages_df))


@pytest.mark.parametrize("html", TEXT_BLOCK_CASES, ids=range(len(TEXT_BLOCK_CASES)))
def test_extracts_readable_text_blocks(html):
    (blocks,) = extract_text_blocks([html])
    assert [
        block.text for block in blocks if block.zone >= UNMARKED
    ] == TEXT_BLOCK_CASES[html]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*'<>/="&; \na', "<p", "</p>", "<svg>", "<li hidden>", "<!--"])
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    (blocks,) = extract_text_blocks(["".join(fragments)])
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_matches_naive_sort(tokens, depth):
    def get_prefix(start):
        return tokens[start : start + depth]

    order, group_offsets = html_extraction.build_suffix_array(
        np.array(tokens, np.uint64), depth
    )
    expected = [
        list(group)
        for _, group in groupby(sorted(range(len(tokens)), key=get_prefix), get_prefix)
    ]
    assert [
        order[start:end].tolist() for start, end in pairwise(group_offsets)
    ] == expected


@pytest.mark.parametrize("shard_pages", [256, 2])
def test_detects_boilerplate_by_repetition_regardless_of_host_sharding(
    spark, huge, monkeypatch, shard_pages
):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", shard_pages)
    # A block is boilerplate once it appears on three pages of a host, and only for that host.
    texts = {n: [*make_article(n), *[PLEA] * (n in (8, 9))] for n in range(30)}
    rows = [
        (
            n,
            f"http://big.test/{n}",
            make_non_semantic_page(*blocks, *[RARE_NOTICE] * (n < 3)),
        )
        for n, blocks in texts.items()
    ]
    texts[30] = [BANNER, *make_article(30), "Top", SMALL_PRINT]
    result_df = run_extraction(
        spark,
        [*rows, (30, "http://lone.test/", make_non_semantic_page(*make_article(30)))],
    )
    assert [(row[0], row[2].split("\n")) for row in collect_rows(result_df)] == list(
        texts.items()
    )
    assert (
        get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .count("MapInArrow _parse")
        == 1
    )


@pytest.mark.parametrize(
    "shard_pages, cells", [(1000, 1 << 20), (16, 1 << 20), (16, 4)]
)
def test_three_page_boilerplate_threshold_applies_to_large_hosts(
    spark, monkeypatch, shard_pages, cells
):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", shard_pages)
    monkeypatch.setattr(html_extraction, "_BUCKET_CELLS", cells)
    texts = {
        n: [" ".join(f"p{n}w{k}" for k in range(20)), *[PLEA] * (n < 2)]
        for n in range(600)
    }
    rows = [
        (
            n,
            f"http://big.test/{n}",
            make_non_semantic_page(*blocks, *[RARE_NOTICE] * (n % 200 == 7)),
        )
        for n, blocks in texts.items()
    ]
    actual = collect_rows(run_extraction(spark, rows), "page_id", "text")
    assert actual == [(n, "\n".join(blocks)) for n, blocks in texts.items()]


def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages(spark):
    texts = {n: [*make_article(n % 17), *[RARE_NOTICE] * (n % 2)] for n in range(20)}
    rows = [
        (
            n,
            "http://a.test/",
            f"<article>{'<p>'.join([*blocks, PLEA])}</article>{generate_text(n, 9)}",
        )
        for n, blocks in texts.items()
    ]
    actual = collect_rows(
        run_extraction(spark, rows), "page_id", "text", "repeated_blocks"
    )
    assert actual == [(n, "\n".join(blocks), 1) for n, blocks in texts.items()]


def test_headline_container_is_main_content_only_if_it_contains_most_text(spark):
    title, *body = make_article(0)
    heading = f"<h1>{title}</h1>"
    paragraphs = f"<p>{'<p>'.join(body)}"
    rows = [
        (0, "http://a.test/", f"<div>{heading}{paragraphs}</div><div><p>{PLEA}</div>"),
        (1, "http://b.test/", f"<div>{heading}<p>By me</div><div>{paragraphs}</div>"),
    ]
    actual = [
        text.split("\n")
        for _, text in collect_rows(run_extraction(spark, rows), "page_id", "text")
    ]
    assert actual == [[title, *body], [title, "By me", *body]]


def test_returns_text_for_all_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    duplicate_text = "\n".join(make_article(0))
    rows = [
        (None, "http://a.test", None),
        (1, "http://b.test", ""),
        (2, "x://c.test", long_text),
    ]
    rows += [(n, None, f"<p>{BANNER}<p>{n}") for n in (3, 4, 5)]
    rows += [(6, "http://d.test/", make_non_semantic_page(*make_article(0)))] * 3
    rows += [
        (n, "http://D.test/", make_non_semantic_page(*make_article(n)))
        for n in (7, 8, 9)
    ]
    assert collect_rows(run_extraction(spark, rows), "page_id", "text") == [
        *((None, ""), (1, ""), (2, long_text)),
        *((n, f"{BANNER}\n{n}") for n in (3, 4, 5)),
        *[(6, duplicate_text)] * 3,
        *((n, "\n".join(make_article(n))) for n in (7, 8, 9)),
    ]
    assert collect_rows(run_extraction(spark, [])) == []
