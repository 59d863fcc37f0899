"""Tests for content-defined chunking and containment scores."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import chunk_fingerprint, containment, fingerprint_documents
from tillsight.llm.chunk_fingerprints import _GEAR_TABLE, to_hex, chunk_offsets
from tillsight.llm.texts import TextBuffer


def reference_chunks(text):
    """Chunk a text byte by byte, resetting the rolling hash at each chunk boundary."""
    data = (text or "").encode()
    gear_table = _GEAR_TABLE.tolist()
    bounds, rolling_hash = [0], 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 2) + gear_table[byte]) % 2**32
        size = end - bounds[-1]
        is_boundary = size >= 16 and rolling_hash >> (25 if size <= 64 else 27) == 0
        if is_boundary or size == 256 or end == len(data):
            bounds.append(end)
            rolling_hash = 0
    return [data[start:end] for start, end in pairwise(bounds)]


def reference_fingerprint(text):
    chunk_keys = {
        xxhash.xxh64_intdigest(chunk) >> 16 << 16 | len(chunk)
        for chunk in reference_chunks(text)
    }
    return sorted((key + 2**63) % 2**64 - 2**63 for key in chunk_keys)


def test_fingerprints_match_reference_on_edge_case_rows(spark):
    rows = [(n, generate_text(n, n * 7)) for n in range(30)]
    rows += [
        (29, generate_text(29, 203)),
        (30, None),
        (31, "a" * 5000),
        (32, generate_text(1, 400_000)),
    ]
    rows = [(None, "stray"), *rows]
    actual = collect_rows(
        fingerprint_documents(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert actual == [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert collect_rows(fingerprint_documents(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("usual", [64, 512])
def test_chunk_sizes_are_close_to_target_size(usual):
    sizes = np.diff(
        chunk_offsets(TextBuffer.of(pa.array([generate_text(2, 100_000)])), usual)
    )[:-1]
    assert usual // 4 <= sizes.min() and sizes.max() <= 4 * usual
    assert 0.9 * usual < sizes.mean() < 1.4 * usual
    assert sizes.std() < 0.7 * usual


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(3, 2000)
    other_text = generate_text(4, 2000)
    cases = [
        (text, text, 1, 1),
        (text, f"shifted {text}", 0.97, 1),
        (text, other_text + text + other_text, 0.95, 1),
        (text + other_text, text, 0.45, 0.52),
        (text, text[5000:] + text[:5000], 0.93, 1),
        (text, other_text, 0, 0.01),
        ("", None, 1, 1),
        ("", text, 0, 0),
        (text, "", 0, 0),
    ]
    pairs_df = make_df(spark, cases, part=str, whole=str)
    part_fp = chunk_fingerprint("part")
    whole_fp = chunk_fingerprint("whole")
    actual = pairs_df.select(containment(part_fp, whole_fp), to_hex(part_fp)).collect()
    for (score, part_hex), (part_text, _, min_score, max_score) in zip(
        actual, cases, strict=True
    ):
        assert min_score <= score <= max_score
        assert part_hex == "".join(
            f"{key % 2**64:016x}" for key in reference_fingerprint(part_text)
        )


def test_rejects_non_power_of_two_chunk_size():
    with pytest.raises(ValueError, match="power of two"):
        chunk_fingerprint("text", 100)
