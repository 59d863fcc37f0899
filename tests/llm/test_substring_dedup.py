"""Tests for suffix sorting and substring deduplication against brute-force references."""

import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.sessions import get_physical_plan
from tillsight.llm import cut_repeated_substrings, repeated_substrings, substring_dedup
from tillsight.llm.hashing import PrefixHashes
from tillsight.llm.suffix_sort import SuffixArray


def reference_substring_dedup(texts, length):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


def generate_overlapping_texts(seed, count):
    """Generate texts from overlapping substrings of earlier texts, keyed by random IDs."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 200)]
    for i in range(count):
        snippets = [
            rng.choice(texts)[rng.randrange(200) :][: rng.randint(60, 260)]
            for _ in "abc"
        ]
        texts.append(generate_text(i, rng.randrange(4)).join(snippets))
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@settings(deadline=None, max_examples=150)
@given(
    st.text("ab\0", min_size=1, max_size=40),
    st.sets(st.integers(1, 39)),
    st.sampled_from([1, 3, 257]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(text, split_points, base):
    # With base 1, all anagrams have the same hash.
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text))
    bucket_offsets = [
        0,
        *sorted(i for i in split_points if i < len(text))[:2],
        len(text),
    ]
    ends = np.full(len(text), len(text))
    suffix_array = SuffixArray(
        data, starts, ends, np.array(bucket_offsets), PrefixHashes(data, base)
    )
    for first, end in pairwise(bucket_offsets):
        suffixes = sorted(text[start:] for start in range(first, end))
        assert [text[start:] for start in suffix_array.order[first:end]] == suffixes
        lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(suffixes)]
        assert suffix_array.shared[first:end].tolist() == [0, *lcp_lengths]


def test_deduplication_matches_brute_force_on_edge_cases(spark):
    unique = "".join(f"{n:04}" for n in range(200))
    texts = generate_overlapping_texts(1, 150) | {
        1: None,
        2: "",
        3: "a" * 100,
        4: "b" * 101,
        5: "aé" * 40_000,
    }
    texts |= {6: unique[:100], 7: f"x{unique[:99]}y", 8: f"x{unique[:100]}y"}
    texts |= {9: unique[200:250], 10: unique[250:300], 11: unique[200:300]}
    texts |= {
        12: generate_text(2, 30_000)
        + generate_text(3, 30_000)
        + generate_text(2, 20_000)
    }
    docs_df = make_documents_df(
        spark, [*texts.items(), (6, texts[6]), (None, texts[11])]
    )
    assert collect_rows(
        repeated_substrings(with_conflicting_columns(docs_df))
    ) == reference_substring_dedup(texts, 100)


@pytest.mark.parametrize("length", [1, 13])
def test_short_repeats_match_brute_force_on_binary_alphabet(spark, length):
    texts = {n: generate_text(n, n % 20, "ab").replace(" ", "") for n in range(200)}
    result_df = repeated_substrings(make_documents_df(spark, texts.items()), length)
    assert collect_rows(result_df) == reference_substring_dedup(texts, length)


def test_hot_anchor_splitting_is_exact_and_reuses_text_shuffle(
    spark, huge, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "HOT_OCCURRENCES", (30, 30))
    boilerplate = generate_text(7, 17)
    texts = generate_overlapping_texts(2, 40) | {
        n: f"{generate_text(n, 9)} {boilerplate} {generate_text(n % 9, 9)}"
        for n in range(150)
    }
    texts |= dict.fromkeys(range(150, 250), generate_text(8, 60))
    result_df = repeated_substrings(make_documents_df(spark, texts.items()))
    assert collect_rows(result_df) == reference_substring_dedup(texts, 100)
    assert "explode(sequence(0" in get_physical_plan(result_df)
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#", get_physical_plan(result_df)
    )


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(4, 60)
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, passage), (4, None), (5, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0], (None, "stray")])
    )
    deduplicated_df = cut_repeated_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "©è"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(repeated_substrings(make_documents_df(spark, []))) == []
