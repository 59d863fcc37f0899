"""Tests for tokenisation and sequence packing with the minimum bin slack heuristic."""

import os
import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import assemble_sequences, pack_documents, place_pieces, token_pieces
from tillsight.llm.packing import (
    solve_subset_sum,
    plan_splits,
    histogram_after_splits,
    packing_patterns,
)
from tillsight.llm.tokens import Encoder

WHITESPACE_CHARS = "  \n\t\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}"
FRAGMENTS = [*WHITESPACE_CHARS, *"'sa1.é語", "\n\n", " the", "<|endoftext|>"]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_pieces_df(spark, lengths):
    rows = [(n // 2 or None, 0, length) for n, length in enumerate(lengths)]
    return make_df(spark, rows, doc_id=int, start=int, length=int)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer_json = get_tokenizer_path(name).read_text()
    ((_, ids, offsets),) = Encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(available, capacity):
    chosen = solve_subset_sum(available, capacity)
    choices = product(
        *(range(0, size * count + 1, size) for size, count in available.items())
    )
    assert chosen <= Counter(available)
    assert sum(chosen.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_minimum_slack_needs_two_sequences_where_first_fit_needs_three():
    patterns = list(packing_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert patterns == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_trillion_piece_plan_has_few_patterns_and_high_utilisation():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**10) // (1 + length // 100)
        for length in range(1, 1025)
    }
    patterns = list(packing_patterns(histogram, 1024))
    placed_counts = Counter()
    for pattern, repeats in patterns:
        placed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert placed_counts == histogram
    assert len(patterns) < 4 * 1024
    total_tokens = sum(length * count for length, count in histogram.items())
    assert total_tokens > 0.999 * 1024 * sum(repeats for _, repeats in patterns)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), max_size=6),
    st.integers(60, 67),
    st.sampled_from([0, 0.005, 0.1]),
)
def test_split_plan_respects_padding_limit(histogram, capacity, max_padding):
    splits = plan_splits(histogram, capacity, max_padding)
    assert all(
        sum(sizes) == length and min(sizes) > 0 for length, sizes in splits.items()
    )
    patterns = packing_patterns(histogram_after_splits(histogram, splits), capacity)
    total_capacity = capacity * sum(repeats for _, repeats in patterns)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert total_capacity - total_tokens <= max_padding * total_capacity + capacity


def test_splits_only_lengths_that_cannot_be_combined():
    splits = plan_splits({1024: 500, 900: 50, 124: 50, 600: 100}, 1024, 0.005)
    assert splits == {1024: [1024], 900: [900], 124: [124], 600: [512, 88]}


def test_remainders_just_over_half_capacity_pack_with_low_padding(spark):
    rng = random.Random(0)
    texts = [
        (n or None, "".join(rng.choices([" the", " of", " a"], k=1623)))
        for n in range(60)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts * 2))
    pieces = (
        pack_documents(docs_df, str(get_tokenizer_path()))
        .sort("sequence_id", "offset")
        .collect()
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = {
        doc_id: np.array([*tokenizer.encode(t).ids, 0], "<u4") for doc_id, t in texts
    }
    token_coverage = {doc_id: np.zeros(1624) for doc_id in expected}
    sequence_lengths = Counter()
    for piece in pieces:
        span = slice(piece.start, piece.start + piece.length)
        ids = expected[piece.doc_id][span].tobytes()
        assert (piece.ids, piece.ids_crc32, piece.doc_tokens) == (
            ids,
            zlib.crc32(ids),
            1624,
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        token_coverage[piece.doc_id][span] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    assert all((counts == 2).all() for counts in token_coverage.values())
    assert max(sequence_lengths.values()) == 1024
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {n: generate_text(n, n * 3) for n in range(80)}
    texts |= {None: "stray", 80: None, 81: generate_text(1, 30_000)}
    docs_df = with_conflicting_columns(make_documents_df(spark, texts.items()))
    placed_df = place_pieces(
        token_pieces(docs_df, get_tokenizer_path().as_uri(), 200), 200
    )
    sequences = assemble_sequences(placed_df, 200, pad_id=-1).toArrow().to_pylist()

    pieces_by_doc = {doc_id: {} for doc_id in texts}
    for sequence in sequences:
        ids, end = sequence["input_ids"], 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == end
            end += piece["length"]
            pieces_by_doc[piece["doc_id"]][piece["start"]] = ids[piece["offset"] : end]
        assert ids[end:] == ([] if end.bit_count() == 1 else [-1] * (200 - end))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text in texts.items():
        ids = [
            token
            for start in sorted(pieces_by_doc[doc_id])
            for token in pieces_by_doc[doc_id][start]
        ]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.99 * 200 * len(
        sequences
    )


def test_tied_and_duplicate_pieces_get_unique_positions(spark, huge):
    placed_df = place_pieces(
        with_conflicting_columns(make_pieces_df(spark, [3] * 200 + [4] * 100)), 10
    )
    assert collect_rows(placed_df, "sequence_id", "offset", "length", "slot") == [
        (sequence_id, offset, length, "extra")
        for sequence_id in range(100)
        for offset, length in ((0, 4), (4, 3), (7, 3))
    ]


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        place_pieces(make_pieces_df(spark, [3, 11]), 10)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = token_pieces(
        make_documents_df(spark, []), str(get_tokenizer_path()), 1024
    )
    assert collect_rows(assemble_sequences(place_pieces(pieces_df))) == []
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), str(get_tokenizer_path()))
        )
        == []
    )
