"""Tests for local alignment and benchmark contamination detection. All items are synthetic."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import (
    LeakRules,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tillsight.llm.alignment import Sequences, align
from tillsight.llm.decontamination import SeedIndex

STOCK_PHRASE = "which of the following"
ITEM_SYLLABLES = "xa xe xi xo xu ya ye yi".split()
ITEMS = {
    n: f"{STOCK_PHRASE} {generate_text(n, 36, ITEM_SYLLABLES)}" for n in range(1, 9)
}
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(passage, item):
    scores = np.zeros((len(passage) + 1, len(item) + 1), int)
    for i, j in product(range(len(passage)), range(len(item))):
        diagonal = scores[i, j] + (2 if passage[i] == item[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def as_sequences(lists):
    lengths = np.array([len(words) for words in lists])
    return Sequences(np.concatenate(lists), lengths.cumsum() - lengths, lengths)


def items(spark, rows):
    return make_df(spark, rows, item_id=int, text=str)


def inside_prose(passage, seed=0):
    return f"{generate_text(seed, 80)} {passage} {generate_text(seed + 1, 80)}"


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=5))
def test_alignment_matches_smith_waterman_reference(pairs):
    alignments = align(*map(as_sequences, zip(*pairs)))
    for (passage, item), score, start, end in zip(pairs, *alignments):
        assert (
            score
            == reference_alignment_score(passage, item)
            == reference_alignment_score(passage[start:end], item)
        )


def test_flags_exact_edited_and_partial_copies_but_not_clean_texts(spark):
    words = {item_id: text.split() for item_id, text in ITEMS.items()}
    copies = {
        1: ITEMS[1],
        2: ",\n".join(words[2]).upper(),
        3: " ".join("other" if n % 6 == 5 else word for n, word in enumerate(words[3])),
        4: " ".join(
            f"{word} and so" if n % 7 == 3 else word for n, word in enumerate(words[4])
        ),
        5: " ".join(word for n, word in enumerate(words[5]) if n % 8),
        6: " ".join(words[6][10:25]),
        7: " ".join(words[7][20:] + words[7][:20]),
    }
    clean_passages = [
        STOCK_PHRASE,
        " ".join(words[1][10:17]),
        " ".join(reversed(words[2])),
    ]
    texts = {
        n: inside_prose(passage, n)
        for n, passage in [*copies.items(), *enumerate(clean_passages, 8)]
    }
    report_df = contamination_report(
        make_documents_df(spark, texts.items()), items(spark, ITEMS.items())
    )
    actual = collect_by_key(report_df, "doc_id")
    matched_items = {n: row.item_id for n, row in actual.items() if row.contaminated}
    assert matched_items == {n: n for n in copies}
    assert [texts[n][actual[n].start : actual[n].end] for n in (1, 2)] == [
        copies[1],
        copies[2],
    ]
    assert [actual[n].score for n in (1, 2, 3, 6, 8)] == pytest.approx(
        [1, 1, 62 / 80, 15 / 40, 0]
    )


def test_detects_widely_leaked_item_regardless_of_block_size(spark):
    leak = " ".join(ITEMS[1].split()[:18])
    passages = [f"{leak} {ITEMS[8]}", *[leak] * 59]
    docs = make_documents_df(
        spark, [(n, inside_prose(passage, n)) for n, passage in enumerate(passages)]
    )
    expected = [(0, 1), (0, 8), *((n, 1) for n in range(1, 60))]
    for rules in (LeakRules(), LeakRules(block_bytes=1000)):
        matches_df = benchmark_matches(docs, items(spark, ITEMS.items()), rules)
        assert collect_rows(matches_df, "doc_id", "item_id") == expected


@pytest.mark.parametrize("copies", [1, 11, 1000])
def test_detects_leak_with_few_seeds_regardless_of_copy_count(spark, copies):
    words = [f"w{n}" for n in range(1, 17)]
    benchmark = {1: " ".join(words), 2: "xa ye xi yo", 3: "ya xe yi xo yu", 4: ITEMS[4]}
    edited = " ".join(
        "other" if word in ("w4", "w8", "w13") else word for word in words
    )
    passages = [edited, benchmark[2], benchmark[3], STOCK_PHRASE]
    docs = make_documents_df(
        spark, list(enumerate([inside_prose(text) for text in passages] * copies))
    )
    matches_df = benchmark_matches(docs, items(spark, benchmark.items()))
    assert collect_rows(matches_df, "doc_id", "item_id", "score") == [
        (4 * copy + n, n + 1, score)
        for copy in range(copies)
        for n, score in enumerate([23 / 32, 1, 1])
    ]


@settings(deadline=None, max_examples=200)
@given(
    *[st.lists(st.text("abc", max_size=24).map(" ".join), min_size=1, max_size=5)] * 2
)
def test_matches_are_independent_of_seed_rarity(texts, benchmark):
    index = SeedIndex(
        pa.table({"item_id": range(len(benchmark)), "text": benchmark}), LeakRules()
    )
    is_rare = np.ones(len(index.seeds), bool)
    assert index.matches(pa.array(texts), is_rare) == index.matches(
        pa.array(texts), ~is_rare
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_bytes=10_000)])
def test_shared_passage_matches_all_items_containing_it(spark, rules):
    shared_passage = generate_text(0, 30, ITEM_SYLLABLES)
    questions_df = items(
        spark, [(n, f"{shared_passage} what does line {n} mean") for n in range(65)]
    )
    excerpts = [" ".join(shared_passage.split()[:length]) for length in (12, 13)]
    docs = make_documents_df(spark, list(enumerate(map(inside_prose, excerpts))))
    matches_df = benchmark_matches(docs, questions_df, rules)
    assert collect_rows(matches_df, "doc_id", "item_id") == [(1, n) for n in range(65)]


def test_memory_is_bounded_when_many_items_and_texts_share_a_phrase():
    benchmark = [f"{STOCK_PHRASE} is {n}" for n in range(2000)]
    index = SeedIndex(
        pa.table({"item_id": range(2000), "text": benchmark}), LeakRules()
    )
    tracemalloc.start()
    matches = index.matches(
        pa.array(benchmark[::-2]), np.zeros(len(index.seeds), bool)
    ).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [match["item_id"] for (match,) in matches] == list(range(1999, 0, -2))
    assert peak_bytes < 96 << 20


def test_edge_case_rows_are_filtered_independently(spark, huge):
    short_item = "xa ye xi yo xu"
    clean_rows = [
        (None, "stray"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "shares an id"),
    ]
    clean_rows += [(6, "xa ye xi"), (7, "yo xu")]
    contaminated_rows = [
        (4, ITEMS[1]),
        (None, ITEMS[2]),
        (5, f"{generate_text(5, 400_000)} {short_item}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    edge_case_items = [
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (None, ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "twice"),
    ]
    cleaned_df = drop_contaminated(
        docs,
        with_conflicting_columns(items(spark, [*edge_case_items, (6, short_item)])),
    )
    assert cleaned_df.columns == docs.columns
    assert collect_rows(cleaned_df, "doc_id", "text") == clean_rows


def test_memory_is_bounded_when_seed_repeats_in_item_and_text():
    index = SeedIndex(pa.table({"item_id": [1], "text": ["0 " * 60]}), LeakRules())
    tracemalloc.start()
    matches = index.matches(pa.array(["0 " * 100_000]), is_rare=np.array([False]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches.to_pylist() == [[{"item_id": 1, "score": 1, "start": 0, "end": 119}]]
    assert peak_bytes < 64 << 20


def test_breaks_ties_by_smallest_item_id(spark):
    identical_items_df = items(spark, [(n, ITEMS[1]) for n in range(90, 10, -1)])
    report_df = contamination_report(
        make_documents_df(spark, [(1, ITEMS[1])]), identical_items_df
    )
    assert collect_rows(report_df, "n_matches", "item_id") == [(80, 11)]


def test_empty_tables_produce_no_matches(spark):
    assert (
        collect_rows(
            contamination_report(
                make_documents_df(spark, []), items(spark, ITEMS.items())
            )
        )
        == []
    )
    report_df = contamination_report(
        make_documents_df(spark, [(1, ITEMS[1])]), items(spark, [])
    )
    assert collect_rows(report_df) == [(1, False, 0, 0.0, None, None, None)]
