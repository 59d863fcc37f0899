"""Tests for the wildcard automaton and URL filtering rules. All URLs are made up."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns
from tillsight.llm import UrlRule, judge_urls, site_rules
from tillsight.llm.queries import URL_VERDICTS_SQL, url_verdicts
from tillsight.llm.texts import TextBuffer
from tillsight.llm.wildcards import NO_MATCH, WildcardAutomaton, escape

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}

URL_EDGE_CASES = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "HTTP://A.Example.ORG/es/x?q": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "://example.org/en/19#/2": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "http://a.net?u=http://b.com/de/": ("a.net", "", None, "allow"),
    "http://big-casino.example/": ("big-casino.example", "/", None, "block"),
    "http://alphabets.example/casino.": (
        "alphabets.example",
        "/casino.",
        None,
        "allow",
    ),
}


def first_match(patterns, texts):
    return (
        WildcardAutomaton(patterns)
        .first_match(TextBuffer.of(pa.array(texts, pa.string())))
        .tolist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 70),
    st.lists(st.text("ab/é*?", max_size=7), max_size=30),
    st.lists(st.text("ab/é語", max_size=6), max_size=20),
)
def test_automaton_matches_regex_reference(padding, patterns, texts):
    patterns = ["x" * (padding + 1), *patterns]
    regexes = [
        re.sub(r"\*\*|[*?]", lambda match: GLOB_TO_REGEX[match[0]], p) for p in patterns
    ]
    assert first_match(patterns, texts) == [
        next(
            (n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]


def test_pattern_spanning_machine_words_matches_without_backtracking():
    assert first_match(["*a" * 150 + "b"], ["a" * 20_000, "a" * 150 + "b"]) == [
        NO_MATCH,
        0,
    ]


def test_escaped_wildcards_are_literal():
    assert first_match([escape("a*?\\")], ["a*?\\", "abc\\"]) == [0, NO_MATCH]


def test_url_verdicts_match_reference_sql_and_edge_cases(
    spark, medium_tables, tmp_path
):
    urls = [
        *URL_EDGE_CASES,
        *pq.read_table(f"{medium_tables}/pages.parquet")["url"].to_pylist(),
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    actual = collect_rows(url_verdicts(spark, str(tmp_path)))
    assert [row[1:] for row in actual[: len(URL_EDGE_CASES)]] == list(
        URL_EDGE_CASES.values()
    )
    pages = duckdb.read_parquet(str(tmp_path / "pages.parquet"))
    assert actual == sorted(pages.query("pages", URL_VERDICTS_SQL).fetchall())


def test_assigns_verdict_to_every_row(spark):
    rows = [
        (1, "x://a.test"),
        (1, "x://a.test"),
        (None, "x://a.test/" + "p" * 20_000),
        (2, ""),
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, page_id=int, url=str))
    result_df = judge_urls(pages_df, site_rules([("allow", "A.test")]), default="block")
    expected = [(None, "allow"), (1, "allow"), (1, "allow"), (2, "block")]
    assert collect_rows(result_df, "page_id", "verdict") == expected
    assert (
        collect_rows(judge_urls(pages_df.limit(2), []), "verdict") == [("allow",)] * 2
    )
    assert collect_rows(judge_urls(pages_df.limit(0), [])) == []


def test_rejects_patterns_exceeding_per_task_limit(spark):
    with pytest.raises(ValueError, match="Too many patterns"):
        judge_urls(
            make_df(spark, [], page_id=int, url=str),
            [UrlRule("block", "x" * 100)] * 20_000,
        )
