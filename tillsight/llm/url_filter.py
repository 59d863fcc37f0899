"""Allow or block pages by matching glob rules against their canonical URLs.

A canonical URL is a dot, the lowercase host, and the path, as in ``.www.example.org/en/1``.
The leading dot lets ``*.example.org`` match both a domain and its subdomains. All rules are
evaluated in a single pass by one :mod:`automaton <tillsight.llm.wildcards>`, without a shuffle.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from tillsight.llm.arrays import to_struct_array
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.texts import TextBuffer
from tillsight.llm.wildcards import NO_MATCH, WildcardAutomaton, escape

ALLOW = "allow"
BLOCK = "block"

# Each task holds the automaton in memory, at about 72 bytes per pattern byte.
MAX_PATTERN_BYTES = 1 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A glob pattern for canonical URLs, with its verdict and an optional name for reporting."""

    verdict: str
    pattern: str
    name: str | None = None


def site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Rules from pairs of a verdict and a site such as ``example.org/es/``, the longest first.

    A site covers its host and all subdomains, for the paths that start with its own.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda rule: -len(rule[1])):
        host, slash, path = site.partition("/")
        canonical = host.encode().lower().decode() + slash + path
        suffixes = ["**"] if slash else ["", "/**"]
        rules += [
            UrlRule(verdict, f"*.{escape(canonical)}{suffix}", site)
            for suffix in suffixes
        ]
    return rules


def host_word_rules(verdict: str, keywords: Iterable[str]) -> list[UrlRule]:
    """Build unnamed rules matching hosts that contain a keyword delimited by dots or hyphens."""
    return [
        UrlRule(verdict, f"*{left_delimiter}{escape(keyword)}{right_delimiter}**")
        for keyword in keywords
        for left_delimiter in ".-"
        for right_delimiter in ".-"
    ]


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Assign each page the verdict of the first rule matching its URL, or the default.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, and the path from there to a
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Every input row is kept,
    including duplicates and rows with a null id. Other columns are dropped.

    Args:
        pages: ``page_id`` and ``url``.
        rules: Rules in order of precedence.
        default: The verdict to use when no rule matches.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (the matching rule's name), ``verdict``, and the
        rule's ``pattern``.
    """
    if sum(len(rule.pattern.encode()) for rule in rules) > MAX_PATTERN_BYTES:
        raise ValueError(
            "Too many patterns. Join a list of plain hosts to the pages instead"
        )
    automaton = WildcardAutomaton([rule.pattern for rule in rules])
    fields = {
        field: pa.array([getattr(rule, field) for rule in rules], pa.string())
        for field in ("name", "verdict", "pattern")
    }

    def match_first_rule(urls: pa.Array) -> pa.StructArray:
        rule_indices = automaton.first_match(TextBuffer.of(urls))
        rule_indices = pa.array(rule_indices, mask=rule_indices == NO_MATCH)
        return to_struct_array(
            **{field: values.take(rule_indices) for field, values in fields.items()}
        )

    match_udf = make_blockwise_udf(
        match_first_rule, "name string, verdict string, pattern string"
    )
    return (
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            _extract_url_part("url", 2).alias("path"),
        )
        .withColumn("match", match_udf(concat(lit("."), "host", "path")))
        .select(
            "page_id",
            "host",
            "path",
            col("match.name").alias("rule"),
            coalesce("match.verdict", lit(default)).alias("verdict"),
            "match.pattern",
        )
    )


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host from a URL column, or an empty string if there is none."""
    return translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return regexp_extract(
        coalesce(col(url_col).cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )
