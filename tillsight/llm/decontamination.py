"""Detect benchmark contamination in training text, including edited or paraphrased items.

Word n-grams (seeds) join passages to items, and :mod:`Smith-Waterman <tillsight.llm.alignment>`
scores each pair, ignoring case and punctuation. A first pass counts the benchmark's n-grams across
the corpus. Passages with one rare n-gram or three frequent ones go straight to alignment. The rest
usually contain a common phrase, and are pruned if their word overlap with the item is too low to
reach the score threshold. N-gram frequency therefore only affects performance: the result for a
document never depends on other documents.

The benchmark is sent to tasks in size-bounded blocks, so the search does not shuffle corpus text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tillsight.llm.alignment import MATCH, Sequences, align
from tillsight.llm.arrays import (
    group_by_parent_index,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segmented_reduce,
    run_offsets,
    expand_ranges,
    to_struct_array,
)
from tillsight.llm.batches import blocks, make_blockwise_udf, split_by_size
from tillsight.llm.frames import (
    select_id_and_text,
    aggregate_counts,
    unique_column_name,
)
from tillsight.llm.hashing import HashSet, PrefixHashes, mix64
from tillsight.llm.texts import TextBuffer, WordSpans
from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_positions
from tillsight.sources.scratch import materialize

# A passage with this seed score is likely a match, so the word overlap filter would save no work.
_MIN_CANDIDATE_SCORE = 3

# Approximate number of pairs per batch when joining seeds to items.
_PAIRS_PER_BATCH = 1 << 18

# Approximate number of words per batch when aligning passages.
_WORDS_PER_BATCH = 1 << 16

_MATCH_TYPE = (
    "array<struct<item_id: bigint, score: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a passage to a benchmark item.

    Attributes:
        seed_words: N-gram length. Shorter items are ignored because they could match by chance.
        rare_per_million: Maximum frequency of a rare n-gram, per million corpus words. N-grams
            with at most ten occurrences are always rare. Does not affect results.
        template_uses: N-grams that occur more often than this in a block's items still act as
            seeds, but add nothing to a passage's seed score. Does not affect results.
        min_share: Alignment score threshold, as a fraction of the item's exact-match score.
        min_words: Lower bound on the threshold, as the length of an exact match in words. Shorter
            items must match in full.
        enough_words: Upper bound on the threshold, as the length of an exact match in words.
        block_bytes: Maximum benchmark text held by a task. Each block scans the corpus twice.
    """

    seed_words: int = 4
    rare_per_million: float = 1.0
    template_uses: int = 64
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    block_bytes: int = 16 << 20


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Search the full text of each document for passages that match a benchmark item.

    Each row of ``docs`` is searched independently, including duplicates and rows with a null id.
    Null or empty texts and items never match. Duplicate items count once, items with a null id
    match with a null ``item_id``, and other columns are ignored.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        rules: Matching thresholds.

    Returns:
        ``doc_id``, ``item_id``, the alignment ``score`` (1 for an exact match of the whole item),
        and the passage's ``start`` and ``end`` offsets in code points.
    """
    return _find_matches(select_id_and_text(docs), "doc_id", benchmark, rules)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Aggregate :func:`benchmark_matches` to one row per non-null ``doc_id``.

    Returns:
        ``doc_id``, ``contaminated``, ``n_matches``, and the ``score`` (0 without a match),
        ``item_id``, ``start`` and ``end`` of the best match. Ties go to the lowest item id.
    """
    best_match = F.min(struct((-col("score")).alias("rank"), "item_id", "start", "end"))
    match_stats = (
        benchmark_matches(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_matches"),
            F.max("score").alias("score"),
            best_match.alias("best"),
        )
    )
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").select(
        "doc_id",
        col("n_matches").isNotNull().alias("contaminated"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
        coalesce("score", lit(0.0)).alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which :func:`benchmark_matches` finds a match, preserving all columns."""
    key_col = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    keyed_texts = keyed_docs.select(key_col, col("text").cast("string"))
    matched_keys = materialize(
        _find_matches(keyed_texts, key_col, benchmark, rules).select(key_col).distinct()
    )
    return lookup_join(keyed_docs, matched_keys, key_col, "left_anti").drop(key_col)


def _find_matches(
    docs: DataFrame, key_col: str, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    def match_block(items: pa.Table) -> DataFrame:
        index = SeedIndex(items, rules)
        counts = aggregate_counts(
            docs.select("text"), index.count, len(index.seeds) + 1
        )
        is_rare = counts[:-1] <= max(counts[-1] * rules.rare_per_million / 1e6, 10)
        match_udf = make_blockwise_udf(
            partial(index.matches, is_rare=is_rare), _MATCH_TYPE
        )
        # Nondeterministic so Spark does not evaluate the UDF again to filter rows without matches.
        return docs.select(key_col, inline(match_udf.asNondeterministic()("text")))

    return reduce(
        DataFrame.unionByName,
        map(match_block, _iter_benchmark_blocks(benchmark, rules.block_bytes)),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    items = (
        items.dropna(subset="text")
        .distinct()
        .withColumn("size", octet_length("text") + 8)
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items = materialize(with_positions(items, [], ["item_id", "text"], weight="size"))
    for start in range(0, total_bytes, block_bytes):
        yield items.filter(
            col("position").between(start + 1, start + block_bytes)
        ).toArrow()


class SeedIndex:
    """Inverted index from seed n-grams to their word positions in a block of benchmark items."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        words = WordSpans.of(TextBuffer.of(items["text"].combine_chunks()))
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.lengths = np.diff(words.offsets)
        required_words = np.clip(
            rules.min_share * self.lengths, rules.min_words, rules.enough_words
        )
        self.needed_scores = MATCH * np.minimum(required_words, self.lengths)

        item_word_hashes = _hash_item_words(
            offsets_to_parent_indices(self.offsets), self.words
        )
        item_word_hashes, self.word_counts = np.unique(
            item_word_hashes, return_counts=True
        )
        self.item_words = HashSet(item_word_hashes)

        ngrams_per_item = np.maximum(self.lengths - rules.seed_words + 1, 0)
        positions = expand_ranges(words.offsets[:-1], ngrams_per_item)
        ngram_hashes = PrefixHashes(self.words).of_windows(rules.seed_words)[positions]
        self.seeds = HashSet(ngram_hashes)
        seed_ids = self.seeds.find(ngram_hashes)[1]
        self.places = positions[np.argsort(seed_ids, kind="stable")]
        self.place_offsets = lengths_to_offsets(
            np.bincount(seed_ids, minlength=len(self.seeds))
        )

    def count(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the count of each seed in a batch of texts, followed by the total word count."""
        counts = np.zeros(len(self.seeds) + 1, np.int64)
        for block in blocks(batch["text"]):
            words = WordSpans.of(TextBuffer.of(batch["text"][block]))
            np.add.at(counts, self._hits(words, words.hashes())[1], 1)
            counts[-1] += len(words)
        return counts

    def matches(self, column: pa.Array, is_rare: np.ndarray) -> pa.ListArray:
        """Return, for each text, the seeded passages that reach their item's score threshold."""
        texts = TextBuffer.of(column)
        words = WordSpans.of(texts)
        hashes = words.hashes()
        alignments = [
            self._copies(hashes, self._candidates(hashes, passages))
            for passages in self._passages(words, *self._hits(words, hashes), is_rare)
        ]
        alignments = np.hstack([np.zeros((4, 0), np.int64), *alignments])
        items, starts, ends, scores = alignments[
            :, np.argsort(words.owners(alignments[1]), kind="stable")
        ]
        doc_indices = words.owners(starts)
        match_structs = to_struct_array(
            item_id=self.item_ids.take(items),
            score=scores / (MATCH * self.lengths[items]),
            start=texts.in_characters(words.starts[starts], doc_indices),
            end=texts.in_characters(words.ends[ends - 1], doc_indices),
        )
        return group_by_parent_index(match_structs, doc_indices, len(texts))

    def _hits(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and seed id of each seed hit in the texts."""
        hits, seed_ids = self.seeds.find(
            PrefixHashes(hashes).of_windows(self.rules.seed_words)
        )
        in_bounds = (
            hits + self.rules.seed_words <= words.offsets[words.owners(hits) + 1]
        )
        return hits[in_bounds], seed_ids[in_bounds]

    def _passages(
        self,
        words: WordSpans,
        hits: np.ndarray,
        seed_ids: np.ndarray,
        is_rare: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the item index, word range and seed score of each seeded passage, batched by item.

        Batching avoids holding all text-item pairs in memory, even when many items share a seed.
        """
        hits = hits[np.argsort(seed_ids, kind="stable")]
        seed_ids, hit_counts = np.unique(seed_ids, return_counts=True)
        posting_counts = self.place_offsets[seed_ids + 1] - self.place_offsets[seed_ids]
        weights = np.where(is_rare[seed_ids], _MIN_CANDIDATE_SCORE, 1) * (
            posting_counts <= self.rules.template_uses
        )
        positions = self.places[
            expand_ranges(self.place_offsets[seed_ids], posting_counts)
        ]
        posting_stats = np.stack(
            [lengths_to_offsets(hit_counts)[:-1], hit_counts, weights]
        ).repeat(posting_counts, axis=1)
        order = np.argsort(positions)
        positions, (hit_offsets, hit_counts, weights) = (
            positions[order],
            posting_stats[:, order],
        )

        def build_ranges(indices: np.ndarray) -> np.ndarray:
            repeats = hit_counts[indices]
            expanded = positions[indices].repeat(repeats), weights[indices].repeat(
                repeats
            )
            return _merge_candidate_ranges(
                self._reaches(
                    words, hits[expand_ranges(hit_offsets[indices], repeats)], *expanded
                )
            )

        item_offsets = run_offsets(self.offsets.searchsorted(positions, "right"))
        for item_batch in split_by_size(
            segmented_reduce(np.add, hit_counts, item_offsets), _PAIRS_PER_BATCH
        ):
            posting_indices = np.arange(
                item_offsets[item_batch.start], item_offsets[item_batch.stop]
            )
            ranges = np.zeros((4, 0), np.int64)
            for batch in split_by_size(hit_counts[posting_indices], _PAIRS_PER_BATCH):
                ranges = _merge_candidate_ranges(
                    np.hstack([ranges, build_ranges(posting_indices[batch])])
                )
            yield np.vstack([ranges[0] % len(self.item_ids), ranges[1:]])

    def _candidates(self, hashes: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return the item index and word range of passages that could reach the score threshold."""
        items, starts, ends, seed_scores = passages
        lengths = ends - starts
        is_candidate = seed_scores >= _MIN_CANDIDATE_SCORE
        low_score_indices = np.flatnonzero(~is_candidate)
        for batch in split_by_size(lengths[low_score_indices], _WORDS_PER_BATCH):
            indices = low_score_indices[batch]
            overlap = self._shared_words(
                Sequences(hashes, starts[indices], lengths[indices]), items[indices]
            )
            is_candidate[indices] = (
                MATCH * overlap >= self.needed_scores[items[indices]]
            )
        return passages[:3, is_candidate]

    def _shared_words(self, passages: Sequences, items: np.ndarray) -> np.ndarray:
        """Count the words each passage shares with its item, an upper bound on aligned matches."""
        passage_indices = offsets_to_parent_indices(
            lengths_to_offsets(passages.lengths)
        )
        word_hashes = passages.words[expand_ranges(passages.starts, passages.lengths)]
        hits, word_ids = self.item_words.find(
            _hash_item_words(items[passage_indices], word_hashes)
        )
        pair_keys, counts = np.unique(
            word_ids * len(items) + passage_indices[hits], return_counts=True
        )
        word_ids, passage_indices = np.divmod(pair_keys, len(items))
        return np.bincount(
            passage_indices, np.minimum(counts, self.word_counts[word_ids]), len(items)
        )

    def _copies(self, hashes: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return the item index, word range and score of alignments that reach the threshold."""
        items, starts, ends = passages
        lengths = ends - starts
        alignments = np.zeros((3, len(items)), np.int64)
        for batch in split_by_size(lengths, _WORDS_PER_BATCH):
            alignments[:, batch] = align(
                Sequences(hashes, starts[batch], lengths[batch]),
                Sequences(
                    self.words, self.offsets[items[batch]], self.lengths[items[batch]]
                ),
            )
        is_match = alignments[0] >= self.needed_scores[items]
        return np.vstack([items, starts + alignments[1:], alignments[0]])[:, is_match]

    def _reaches(
        self,
        words: WordSpans,
        hits: np.ndarray,
        item_positions: np.ndarray,
        seed_scores: np.ndarray,
    ) -> np.ndarray:
        """Return the text-item key, word range and seed score for each (hit, item position) pair.

        The range extends twice as far from the seed as the item does, to allow for insertions.
        """
        items = self.offsets.searchsorted(item_positions, "right") - 1
        doc_indices = words.owners(hits)
        starts = np.maximum(
            hits - 2 * (item_positions - self.offsets[items]),
            words.offsets[doc_indices],
        )
        ends = np.minimum(
            hits + 2 * (self.offsets[items + 1] - item_positions),
            words.offsets[doc_indices + 1],
        )
        return np.stack(
            [doc_indices * len(self.item_ids) + items, starts, ends, seed_scores]
        )


def _hash_item_words(items: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each (item index, word) pair."""
    return mix64(word_hashes ^ mix64(items.astype(np.uint64)))


def _merge_candidate_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges for each text-item pair and sum their seed scores."""
    pair_keys, starts, ends, seed_scores = ranges[:, np.lexsort((ranges[1], ranges[0]))]
    group_offsets = merge_ranges(starts, ends, pair_keys)
    ends = segmented_reduce(np.maximum, ends, group_offsets)
    seed_scores = segmented_reduce(np.add, seed_scores, group_offsets)
    return np.stack(
        [pair_keys[group_offsets[:-1]], starts[group_offsets[:-1]], ends, seed_scores]
    )
