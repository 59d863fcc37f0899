"""Exact substring deduplication using a sparse suffix array over the whole corpus.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier: in a document
with a smaller id, or at a lower offset in the same document. A full suffix array would be many
times the size of the corpus, so only suffixes at :mod:`anchors <tillsight.llm.anchors>` are sorted:

1. Count the anchor hashes. Most windows have an anchor that occurs only once, so they are unique.
2. Shuffle the segment around each remaining anchor by anchor hash. Identical segments are
   pre-aggregated to their first occurrence, so any number of duplicates costs one copy per task.
3. :mod:`Sort <tillsight.llm.suffix_sort>` the suffixes at the anchors and the reversed prefixes
   before them. Two windows are equal if their common prefixes are long enough in both directions.
   Join the first occurrence of each distinct window back to its document.
4. Remove from each document the windows from step 2 that are not first occurrences.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillsight.llm.anchors import MAX_WINDOW_BYTES, Segments, segments
from tillsight.llm.arrays import (
    group_by_parent_index,
    merge_ranges,
    lengths_to_offsets,
    run_offsets,
    expand_ranges,
    to_struct_array,
)
from tillsight.llm.batches import (
    BLOCK_BYTES,
    make_blockwise_udf,
    split_by_size,
    rebatch_by_key,
)
from tillsight.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    unique_column_name,
)
from tillsight.llm.hashing import HashSet
from tillsight.llm.suffix_sort import SuffixArray
from tillsight.llm.texts import TextBuffer, is_utf8_continuation
from tillsight.operators.joins import lookup_join, get_shuffle_partitions
from tillsight.sources.scratch import materialize

MIN_BYTES = 100

# An anchor is a hot key if its occurrences would fill half a shuffle partition. That threshold is
# clamped to this (min, max) range; the maximum bounds how much is sorted at once.
HOT_OCCURRENCES = (1 << 11, 1 << 16)

# Number of segments that a task pre-aggregates at a time.
_SEGMENTS_PER_CHUNK = 1 << 18

_DEDUP_RESULT_TYPE = "kept binary, spans array<struct<start: bigint, end: bigint>>"


def repeated_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find each document's UTF-8 byte spans covered by repeats of at least ``min_bytes``.

    The first occurrence is kept. Repeats may overlap their source, never cross document boundaries,
    and are detected on the original input. A null text is treated as empty. Rows with a null id are
    dropped, rows with the same id count as one document (see
    :func:`~tillsight.llm.frames.deduplicate_by_id`), and other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end`` byte offsets of each maximal
        removed span) and the ``kept`` bytes, which may contain partial characters.
    """
    docs, result_col = _with_dedup_result(
        select_id_and_text(docs), min_bytes, whole_characters=False
    )
    size = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.select(
        "doc_id", size.alias("n_bytes"), f"{result_col}.spans", f"{result_col}.kept"
    )


def cut_repeated_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove :func:`repeated_substrings` from each document's text, preserving all columns.

    A character is removed only if all its bytes are, so texts remain valid UTF-8. Documents whose
    entire text is removed are dropped, while null and empty texts pass through unchanged.
    """
    docs, result_col = _with_dedup_result(docs, min_bytes, whole_characters=True)
    is_unchanged = F.size(f"{result_col}.spans") == 0
    deduped_bytes = col(f"{result_col}.kept")
    return (
        docs.filter(is_unchanged | (F.length(deduped_bytes) > 0))
        .withColumn(
            "text",
            when(is_unchanged, col("text")).otherwise(deduped_bytes.cast("string")),
        )
        .drop(result_col)
    )


def _with_dedup_result(
    docs: DataFrame, length: int, whole_characters: bool
) -> tuple[DataFrame, str]:
    """Return one row per document with an added ``_DEDUP_RESULT_TYPE`` column, and its name."""
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    keys_col, first_ranges_col, result_col = (
        unique_column_name(docs, name) for name in ("keys", "firsts", "cut")
    )
    text = col("text").cast("string")

    duplicate_anchors = materialize(
        _find_duplicate_anchors(select_id_and_text(docs), length)
    )
    keys_by_doc = duplicate_anchors.groupBy("doc_id").agg(
        collect_set("key").alias(keys_col)
    )
    docs = _left_join_on_doc_id(deduplicate_by_id(docs), keys_by_doc)
    candidates = docs.filter(col(keys_col).isNotNull())
    candidates = candidates.select(
        col("doc_id").cast("bigint"), text, col(keys_col).alias("keys")
    )
    first_occurrences = _find_first_occurrences(
        candidates, _find_hot_keys(duplicate_anchors), length
    )
    ranges = collect_list(struct("start", "end")).alias(first_ranges_col)
    docs = _left_join_on_doc_id(docs, first_occurrences.groupBy("doc_id").agg(ranges))

    remove_spans = partial(
        _remove_duplicate_spans, length=length, whole_characters=whole_characters
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_spans = make_blockwise_udf(
        remove_spans, _DEDUP_RESULT_TYPE
    ).asNondeterministic()
    return (
        docs.withColumn(
            result_col, remove_spans(text, keys_col, first_ranges_col)
        ).drop(keys_col, first_ranges_col),
        result_col,
    )


def _left_join_on_doc_id(docs: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join on ``doc_id``, preserving the column order of ``docs``."""
    right_id_col = unique_column_name(docs, "other_id")
    right_df = right_df.withColumnRenamed("doc_id", right_id_col)
    return docs.join(right_df, col("doc_id") == col(right_id_col), "left").drop(
        right_id_col
    )


def _find_duplicate_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Return ``key``, ``doc_id`` and occurrence counts for anchors that occur more than once.

    One row per chunk holds an anchor's count for that chunk in ``seen``. The chunk's other rows for
    the anchor are already known to be duplicates, so they are salted by document id. Documents are
    sorted first so that a retried task produces the same chunks.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in segments(
                TextBuffer.of(batch["text"]), length, _SEGMENTS_PER_CHUNK
            ):
                order = np.argsort(chunk.keys, kind="stable")
                keys = chunk.keys[order].view(np.int64)
                doc_indices = chunk.owners[order]
                key_offsets = run_offsets(keys)
                rows = run_offsets(keys, doc_indices)[:-1]
                counts = np.zeros(len(keys), np.int64)
                counts[key_offsets[:-1]] = np.diff(key_offsets)
                doc_ids = batch["doc_id"].take(doc_indices[rows])
                yield pa.record_batch(
                    {"key": keys[rows], "doc_id": doc_ids, "seen": counts[rows]}
                )

    anchor_window = Window.partitionBy("key", when(col("seen") == 0, col("doc_id")))
    return (
        docs.filter(col("doc_id").isNotNull())
        .sortWithinPartitions("doc_id")
        .mapInArrow(count_anchors, "key bigint, doc_id bigint, seen bigint")
        .withColumn("occurrences", F.sum("seen").over(anchor_window))
        .filter("occurrences != 1")
    )


def _find_hot_keys(duplicate_anchors: DataFrame) -> DataFrame:
    total = duplicate_anchors.agg(F.sum("seen")).first()[0] or 0
    threshold = int(
        np.clip(
            total // (2 * get_shuffle_partitions(duplicate_anchors)), *HOT_OCCURRENCES
        )
    )
    return materialize(
        duplicate_anchors.filter(col("occurrences") >= threshold)
        .select("key")
        .distinct()
    )


def _find_first_occurrences(
    candidates: DataFrame, hot_keys: DataFrame, length: int
) -> DataFrame:
    """Return the start-offset ranges of first occurrences among windows at duplicate anchors."""
    segments_df = candidates.mapInArrow(
        partial(_extract_segment_bytes, length=length),
        "key bigint, lead bigint, piece binary, doc_id bigint, start bigint",
    )
    if not hot_keys.isEmpty():
        segments_df = _split_hot_segments(segments_df, hot_keys, length)
    return (
        segments_df.repartition("key")
        .groupBy("key", "lead", "piece")
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select("key", "lead", "piece", "earliest.*")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_suffix_sort_segments, length=length),
            "doc_id bigint, start bigint, end bigint",
        )
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each segment at a duplicate anchor; ``lead`` bytes precede the anchor."""
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for chunk in _iter_candidate_segments(texts, batch["keys"], length):
            chunk = chunk.only(np.argsort(doc_ids[chunk.owners], kind="stable"))
            segment_bytes = _copy_byte_ranges(
                texts, chunk.starts, chunk.ends - chunk.starts + length - 1
            )
            encoded = segment_bytes.dictionary_encode().combine_chunks()
            chunk = chunk.only(
                np.unique(encoded.indices.to_numpy(), return_index=True)[1]
            )
            yield pa.record_batch(
                {
                    "key": chunk.keys.view(np.int64),
                    "lead": chunk.anchors - chunk.starts,
                    "piece": encoded.dictionary.cast(pa.binary()),
                    "doc_id": doc_ids[chunk.owners],
                    "start": chunk.starts - texts.offsets[chunk.owners],
                }
            )


def _copy_byte_ranges(
    texts: TextBuffer, starts: np.ndarray, sizes: np.ndarray
) -> pa.ChunkedArray:
    chunks = [
        TextBuffer(
            texts.data[expand_ranges(starts[block], sizes[block])],
            lengths_to_offsets(sizes[block]),
        ).to_arrow()
        for block in split_by_size(sizes, BLOCK_BYTES // 8)
    ]
    return pa.chunked_array(chunks, pa.large_binary())


def _iter_candidate_segments(
    texts: TextBuffer, keys: pa.ListArray, length: int
) -> Iterator[Segments]:
    duplicate_keys = HashSet(keys.flatten().to_numpy().view(np.uint64))
    for chunk in segments(texts, length, _SEGMENTS_PER_CHUNK):
        if len(match_indices := duplicate_keys.find(chunk.keys)[0]):
            yield chunk.only(match_indices)


def _split_hot_segments(
    segments_df: DataFrame, hot_keys: DataFrame, length: int
) -> DataFrame:
    """Explode hot-key segments into one row per window, keyed by the hash of the whole window.

    A common phrase appears in many contexts, so its segments neither deduplicate nor fit in one
    task. Rekeying by window removes the skew while keeping equal windows in the same partition.
    """
    segments_df = lookup_join(
        segments_df, hot_keys.withColumn("is_hot", lit(True)), "key", "left"
    )
    is_hot = col("is_hot")
    max_shift = when(is_hot, F.length("piece") - length).otherwise(0)
    window = substring("piece", col("shift") + 1, length)
    return segments_df.withColumn("shift", explode(sequence(lit(0), max_shift))).select(
        when(is_hot, xxhash64(window)).otherwise(col("key")).alias("key"),
        when(is_hot, 0).otherwise(col("lead")).alias("lead"),
        when(is_hot, window).otherwise(col("piece")).alias("piece"),
        "doc_id",
        (col("start") + col("shift")).alias("start"),
    )


def _suffix_sort_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "key"):
        buffer = TextBuffer.of(batch["piece"])
        keys, prefix_lengths, doc_ids, starts = (
            batch[c].to_numpy() for c in ("key", "lead", "doc_id", "start")
        )
        segment_starts = buffer.offsets[:-1]
        segment_ends = buffer.offsets[1:]
        size = len(buffer.data)
        anchors = segment_starts + prefix_lengths
        buckets = run_offsets(keys)
        suffixes = SuffixArray(buffer.data, anchors, segment_ends, buckets)
        reversed_prefixes = SuffixArray(
            buffer.data[::-1].copy(), size - anchors, size - segment_starts, buckets
        )

        corpus_order = np.lexsort((starts + prefix_lengths, doc_ids))
        is_first_occurrence = np.zeros(size, bool)
        for prefix_length in range(prefix_lengths.max() + 1):
            candidates = corpus_order[
                (
                    (prefix_lengths >= prefix_length)
                    & (anchors - prefix_length + length <= segment_ends)
                )[corpus_order]
            ]
            class_ids = reversed_prefixes.classes(prefix_length) * (
                len(batch) + 1
            ) + suffixes.classes(length - prefix_length)
            first_occurrences = candidates[
                np.unique(class_ids[candidates], return_index=True)[1]
            ]
            is_first_occurrence[anchors[first_occurrences] - prefix_length] = True

        run_starts, run_ends = buffer.runs(is_first_occurrence)
        segment_indices = buffer.owners(run_starts)
        shift = (starts - segment_starts)[segment_indices]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[segment_indices],
                "start": run_starts + shift,
                "end": run_ends + shift,
            }
        )


def _remove_duplicate_spans(
    column: pa.Array,
    keys: pa.ListArray,
    firsts: pa.ListArray,
    length: int,
    whole_characters: bool,
) -> pa.StructArray:
    texts = TextBuffer.of(column)
    candidates = Segments.joined(_iter_candidate_segments(texts, keys, length))
    text_starts = np.repeat(
        texts.offsets[:-1], firsts.value_lengths().fill_null(0).to_numpy()
    )
    first_starts, first_ends = (
        text_starts + field.to_numpy() for field in firsts.flatten().flatten()
    )
    # First occurrences are a subset of the candidate windows, so the gaps are the duplicates.
    starts = np.sort(np.concatenate([candidates.starts, first_ends]))
    ends = np.sort(np.concatenate([first_starts, candidates.ends]))
    starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
    runs = merge_ranges(starts, ends, texts.owners(starts))
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]
    if whole_characters:
        starts, ends = _trim_to_char_boundaries(texts, starts, ends)

    doc_indices = texts.owners(starts)
    bytes_removed = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    deduped = TextBuffer.of(
        texts.cut(np.append(0, ends), np.append(starts, len(texts.data)))
    )
    deduped = TextBuffer(
        deduped.data, texts.offsets - lengths_to_offsets(bytes_removed)
    )
    spans = to_struct_array(
        start=starts - texts.offsets[doc_indices], end=ends - texts.offsets[doc_indices]
    )
    return to_struct_array(
        kept=deduped.to_arrow().cast(pa.binary()),
        spans=group_by_parent_index(spans, doc_indices, len(texts)),
    )


def _trim_to_char_boundaries(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append(is_utf8_continuation(texts.data), False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts[starts < ends], ends[starts < ends]
