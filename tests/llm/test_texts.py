"""Tests for the array helpers used by the corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tillsight.llm.batches import split_by_size, rebatch_by_key
from tillsight.llm.frames import deduplicate_by_id
from tillsight.llm.hashing import HashSet, PrefixHashes, mix64
from tillsight.llm.learning import collect_stratified_sample, minimize
from tillsight.llm.texts import TextBuffer, WordSpans


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9É語 _,\n«…。😀\N{NO-BREAK SPACE}", max_size=12))
)
def test_word_spans_match_alphanumeric_runs(values):
    texts = TextBuffer.of(pa.array(["skipped", *values], pa.string())[1:])
    words = WordSpans.of(texts)
    text_indices = words.owners(np.arange(len(words)))
    tokens = words.vocabulary.to_arrow().take(words.codes).cast(pa.string()).to_pylist()
    starts, ends = (
        texts.in_characters(offsets, text_indices)
        for offsets in (words.starts, words.ends)
    )
    assert list(zip(text_indices, starts, ends, tokens)) == [
        (i, *word.span(), word[0].lower())
        for i, text in enumerate(values)
        for word in re.finditer(r"[^\W_]+", text or "")
    ]


def test_word_spans_handle_invalid_utf8():
    # The input is deliberately invalid UTF-8.
    words = WordSpans.of(TextBuffer.of(pa.array([b"ab\xff c\xe2", b"\xf0"])))
    assert words.offsets.tolist() == [0, 2, 3]


def test_substring_hash_is_position_independent():
    hashes = PrefixHashes(np.frombuffer(b"abcab\0abc", np.uint8))
    actual = hashes.of(np.array([0, 6, 3, 3]), np.array([3, 9, 5, 6])).tolist()
    assert actual[0] == actual[1]
    assert len(set(actual)) == 3


def test_hash_set_lookup_is_exact():
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    hash_set = HashSet(np.tile(hashes[::7], 2))
    query_indices, member_indices = hash_set.find(hashes)
    assert query_indices.tolist() == list(range(0, 5000, 7))
    assert (hash_set.hashes[member_indices] == hashes[query_indices]).all()
    assert not len(HashSet(hashes[:0]).find(hashes)[0])


def test_split_by_size_covers_every_row_once():
    slices = split_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_no_key_is_split_between_batches(keys, size):
    batches = (
        pa.record_batch({"key": keys[i : i + size]}) for i in range(0, len(keys), size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30, 900])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 50
    )
    assert np.allclose(solution, 2, atol=1e-2)


def test_stratified_sample_respects_limits_and_keeps_all_rare_examples(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 300, 20)) for n in range(400)]
    )
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id % 300 < 5, 'rare', 'common') AS label"
    )
    sample = collect_stratified_sample(
        docs_df, labels_df, max_documents=100, max_bytes=4000
    )
    assert (
        3500
        < sum(len(text.encode()) for text in set(sample["text"].to_pylist()))
        <= 4000
    )
    assert sample["label"].to_pylist().count("rare") == 5
    assert (
        collect_stratified_sample(docs_df.repartition(3), labels_df, 12, 4000)
        == sample[:12]
    )


def test_deduplicate_keeps_one_row_per_id(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (1, "a"), (2, "b"), (2, None), (None, "c")])
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "rank") == [
        (1, "extra"),
        (2, "extra"),
    ]
