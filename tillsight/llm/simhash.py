"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is reduced to a 64-bit fingerprint, which all later stages operate on. Fingerprints are
deduplicated before the :mod:`similarity search <tillsight.llm.pigeonhole>`, so any number of exact
duplicates costs no more to search than a single document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, xxhash64

from tillsight.llm.arrays import lengths_to_offsets, segmented_reduce, expand_ranges
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.frames import select_id_and_text, deduplicate_by_id
from tillsight.llm.hashing import xxh64_ranges
from tillsight.llm.pigeonhole import find_near_duplicate_edges
from tillsight.llm.texts import TextBuffer
from tillsight.operators.components import find_connected_components
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_ASCII_LOWER_CASE = bytes(range(256)).lower()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, and repeated shingles count each time. A shorter text forms
    a single shingle. A null text or a text with no words has fingerprint 0.
    """
    return make_blockwise_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components by the Hamming distance of their fingerprints.

    Null and empty texts have fingerprint 0 and are matched like any other text. Rows with a null
    id are dropped, rows with the same id count as one document (see
    :func:`~tillsight.llm.frames.deduplicate_by_id`), and other columns are ignored.

    Returns:
        ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component).
    """
    doc_fingerprints, nodes, memberships = _linked(docs, shingle_words, max_distance)
    components = nodes.join(memberships, "id", "left").select(
        "fingerprint", coalesce("group_id", "id").alias("component_id")
    )
    clustered = lookup_join(doc_fingerprints, materialize(components), "fingerprint")
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row for the smallest id in each near-duplicate group, preserving all columns."""
    _, nodes, memberships = _linked(docs, shingle_words, max_distance)
    representatives = nodes.join(memberships, "id", "left_anti")
    docs = deduplicate_by_id(docs)
    return docs.join(
        representatives, docs["doc_id"] == representatives["id"], "left_semi"
    )


def _linked(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document fingerprints, the smallest ``id`` per fingerprint, and their components."""
    hashed = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    hashed = hashed.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(
        hashed.groupBy("doc_id").agg(
            max_by("fingerprint", "digest").alias("fingerprint")
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    memberships = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("member", "id")
    return doc_fingerprints, nodes, memberships


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> pa.Array:
    texts = TextBuffer.of(column)
    starts, ends = texts.between_blanks()
    lowercased = TextBuffer(texts.translated(_ASCII_LOWER_CASE), texts.offsets)
    # Append a space to each word so that every shingle is a contiguous byte range.
    words = TextBuffer.of(lowercased.cut(starts, ends)).wrapped(b"", b" ")
    word_offsets = starts.searchsorted(texts.offsets)
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    shingle_counts = np.diff(word_offsets) - widths + (widths > 0)
    shingle_starts = expand_ranges(word_offsets[:-1], shingle_counts)
    ranges = (
        words.offsets[shingle_starts],
        words.offsets[shingle_starts + widths.repeat(shingle_counts)] - 1,
    )
    return pa.array(
        _bitwise_majority_vote(
            xxh64_ranges(words.data, *ranges, _SEED), shingle_counts
        ).view(np.int64)
    )


def _bitwise_majority_vote(digests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's digests. Sums pack two 32-bit counters."""
    offsets = lengths_to_offsets(counts)
    threshold = (counts // 2).astype(np.uint64)
    majority = np.zeros(len(counts), np.uint64)
    for bit in range(32):
        votes = segmented_reduce(np.add, digests >> bit & 0x1_0000_0001, offsets)
        majority |= (votes & 0xFFFF_FFFF > threshold).astype(np.uint64) << bit
        majority |= (votes >> 32 > threshold).astype(np.uint64) << bit + 32
    return majority
