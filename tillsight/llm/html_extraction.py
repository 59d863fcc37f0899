"""Extract the main text of web pages using per-host template detection.

Each page is tokenized into words and block tags. A host's token streams are concatenated, and a
suffix array finds the long runs (token n-grams) that repeat across pages. Blocks covered by these
runs are removed as the host's template. Unique runs are kept unless the markup identifies them as
boilerplate that repetition cannot detect, such as user comments or one-off ads.

Large hosts are split into shards, each with its own suffix array. Pages that share a template may
all land in different shards, so runs are counted across the whole host. Since most runs are unique,
they are first counted approximately in cells, indexed by a short hash that compresses to a byte or
two. Collisions can only overcount. Runs in frequent cells are then counted exactly and the totals
are joined back to their shards, so the result does not depend on the sharding. Approximate
counting, exact counting and template removal all reuse the same shuffle of the pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.arrays import (
    group_by_parent_index,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segmented_reduce,
    run_offsets,
    sliding_window_reduce,
)
from tillsight.llm.batches import blocks
from tillsight.llm.hashing import HashSet, PrefixHashes, mix64
from tillsight.llm.html_blocks import (
    ARTICLE,
    HEADLINED,
    MAIN,
    TAG_IDS,
    UNMARKED,
    extract_text_blocks,
)
from tillsight.llm.texts import TextBuffer
from tillsight.llm.url_filter import extract_host
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

# Target pages per shard. Shards hold fewer pages if their HTML would exceed the byte target.
SHARD_PAGES = 256
SHARD_BYTES = 16 << 20

# Each host has as many cell buckets as shards. Fewer cells only mean more runs to count exactly.
_BUCKET_CELLS = 1 << 20

_SHARD_KEYS = ("host", "shard")
_PAGE_SCHEMA = """
    page_id bigint, url string, host string, shard bigint, shards bigint, host_pages bigint,
    lines binary, tags binary, zones binary
"""
_CELL_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "needed": pa.int64(),
        "bucket": pa.int64(),
        "cells": pa.binary(),
    }
)
_RUN_SCHEMA = "host string, shard bigint, needed bigint, run bigint, pages bigint"
_RESULT_SCHEMA = "page_id bigint, url string, text string, repeated_blocks bigint"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting a host's template.

    Attributes:
        run_tokens: Minimum length of a repeated run, in tokens (words and tags).
        min_pages: Minimum number of pages containing a run. Lowered to two for two-page hosts.
        article_pages: Minimum number of pages for a run in a zone marked as content.
        article_share: Minimum fraction of pages for such a run, as articles may quote each other.
    """

    run_tokens: int = 8
    min_pages: int = 3
    article_pages: int = 8
    article_share: float = 0.8


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Extract the main text of each page, one block per line in document order.

    Every input row produces a result, including duplicates and rows with a null id. Null HTML is
    treated as empty. Pages without a host are classified by markup alone. Duplicate pages keep
    their text, because template text must be at least twice as frequent as a page's rarest words.
    Other columns are dropped.

    Args:
        pages: Pages with ``page_id``, ``url`` and ``html`` columns.
        rules: Template detection thresholds.

    Returns:
        ``page_id``, ``url``, ``text`` (empty if there is none), and ``repeated_blocks``: the number
        of template blocks removed.
    """
    parsed_pages = (
        _assign_shards(pages)
        .mapInArrow(_parse_pages, _PAGE_SCHEMA)
        .repartition(*_SHARD_KEYS)
    )

    def group_by_shard() -> GroupedData:
        # Assign new column ids to avoid ambiguity when cogrouping with derived DataFrames.
        return parsed_pages.toDF(*parsed_pages.columns).groupBy(*_SHARD_KEYS)

    cell_schema = from_arrow_schema(_CELL_SCHEMA)
    cells = group_by_shard().applyInArrow(
        lambda shard: _bucket_cells(shard, rules), cell_schema
    )
    frequent_cells = cells.groupBy("host", "bucket").applyInArrow(
        _filter_frequent_cells, cell_schema
    )
    run_counts = group_by_shard().cogroup(frequent_cells.groupBy(*_SHARD_KEYS))
    run_counts = run_counts.applyInArrow(
        lambda shard, cells: _count_pages_per_run(shard, cells, rules), _RUN_SCHEMA
    )
    shards_with_runs = group_by_shard().cogroup(_aggregate_host_counts(run_counts))
    return shards_with_runs.applyInArrow(
        lambda shard, runs: _extract_shard_text(shard, runs, rules), _RESULT_SCHEMA
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers).

    Returns:
        The suffix start positions in sorted order, and the offsets of the groups that share a
        ``depth``-token prefix. Suffixes within a group are ordered by position.
    """
    ranks, prefix_len = tokens, 1
    while prefix_len < depth:
        ranks = np.unique(ranks, return_inverse=True)[1] + 1
        step = min(prefix_len, depth - prefix_len)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:]
        ranks = ranks * (len(tokens) + 1) + next_ranks
        prefix_len = prefix_len + step
    order = np.argsort(ranks, kind="stable")
    return order, run_offsets(ranks[order])


def _assign_shards(pages: DataFrame) -> DataFrame:
    """Add each page's host and shard. ``host_pages`` is null if the host has only one shard."""
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        extract_host("url").alias("host"),
        col("html").cast("string"),
    )
    shards_by_size = least(F.sum(octet_length("html")) / SHARD_BYTES, count("html"))
    host_stats = pages.groupBy("host").agg(
        ceil(greatest(count("*") / SHARD_PAGES, shards_by_size)).alias("shards"),
        count("*").alias("host_pages"),
    )
    pages = lookup_join(
        pages, materialize(host_stats.where("shards > 1")), "host", "left"
    )
    shard = pmod(xxhash64("page_id", "url"), "shards").alias("shard")
    pages = pages.fillna({"shards": 1})
    return pages.select("page_id", "url", "host", shard, "shards", "host_pages", "html")


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace HTML with compressed text (one line per block) and per-block tag and zone bytes."""
    for batch in batches:
        for rows in blocks(batch["html"]):
            pages = list(extract_text_blocks(batch["html"][rows].to_pylist()))
            lines = ["".join([f"{block.text}\n" for block in page]) for page in pages]
            lines = [_compress(text.encode()) for text in lines]
            tags = [bytes([block.tag for block in page]) for page in pages]
            zones = [bytes([block.zone for block in page]) for page in pages]
            passthrough = {
                name: batch[name][rows] for name in batch.column_names if name != "html"
            }
            yield pa.record_batch(
                {**passthrough, "lines": lines, "tags": tags, "zones": zones}
            )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)


def _delta_encode(cells: np.ndarray) -> bytes:
    """Delta-encode a bucket's sorted cells, group the bytes by significance, and compress them."""
    deltas = np.diff(cells, prepend=0).astype("<u4")
    return _compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())


def _delta_decode(data: bytes) -> np.ndarray:
    deltas = np.frombuffer(_decompress(data), np.uint8).reshape(4, -1).T.tobytes()
    return np.frombuffer(deltas, "<u4").cumsum(dtype=np.int64)


def _aggregate_host_counts(run_counts: DataFrame) -> GroupedData:
    """Sum each run's page counts per host, drop runs below the threshold, and regroup by shard."""
    totals = run_counts.withColumn(
        "pages", F.sum("pages").over(Window.partitionBy("host", "run"))
    )
    return totals.where("pages >= needed").drop("needed").groupBy(*_SHARD_KEYS)


class _TokenStream:
    """Concatenated tokens of a shard's pages: the start tag, words and end tag of each block."""

    def __init__(self, shard: pa.Table, run_tokens: int):
        text = TextBuffer.of(
            pa.array(map(_decompress, shard["lines"].to_pylist()), pa.binary())
        )
        tags, zones = (
            TextBuffer.of(shard[column].combine_chunks())
            for column in ("tags", "zones")
        )
        self.tags = tags.data
        self.zones = zones.data
        self.page_blocks = tags.offsets
        self.lines = TextBuffer(
            text.data, np.append(0, np.flatnonzero(text.data == ord("\n")) + 1)
        )
        starts, ends = self.lines.between_blanks()
        self.block_offsets = lengths_to_offsets(
            np.diff(starts.searchsorted(self.lines.offsets)) + 2
        )
        self.page_offsets = self.block_offsets[self.page_blocks]

        tokens = np.zeros(self.block_offsets[-1], np.uint64)
        tokens[self.block_offsets[:-1]] = 2 * self.tags + 1
        tokens[self.block_offsets[1:] - 1] = 2 * self.tags + 2
        self.is_word = tokens == 0
        tokens[self.is_word] = PrefixHashes(text.data).of(starts, ends)
        self.tokens = mix64(tokens)
        self.run_tokens = run_tokens
        self.pages = offsets_to_parent_indices(self.page_offsets)

    def is_run(self, starts: np.ndarray) -> np.ndarray:
        """Return whether a full run fits between each start position and the end of its page."""
        return starts + self.run_tokens <= self.page_offsets[self.pages[starts] + 1]

    def run_hashes(self) -> np.ndarray:
        """Return the hash of the run starting at each token, used as its key across shards."""
        return PrefixHashes(self.tokens).of_windows(self.run_tokens)

    def find(self, runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching run and its row index in ``runs``."""
        hashes = runs["run"].to_numpy().view(np.uint64)
        starts, set_indices = HashSet(hashes).find(self.run_hashes())
        in_bounds = self.is_run(starts)
        return starts[in_bounds], np.argsort(hashes)[set_indices[in_bounds]]


def _get_host_page_count(shard: pa.Table) -> int:
    return pc.max(shard["host_pages"]).as_py() or len(shard)


def _min_template_pages(shard: pa.Table, rules: TemplateRules) -> int:
    """Return the minimum number of host pages a run must appear on to be template in any zone."""
    return max(2, min(rules.min_pages, _get_host_page_count(shard)))


def _get_shard_metadata(shard: pa.Table, rules: TemplateRules) -> dict:
    """Return the host, shard id and page threshold attached to a shard's cell and run rows."""
    keys = {name: shard[name][0].as_py() for name in _SHARD_KEYS}
    return {**keys, "needed": _min_template_pages(shard, rules)}


def _hash_to_cells(run_hashes: np.ndarray, shards: int) -> np.ndarray:
    return (run_hashes % np.uint64(shards * _BUCKET_CELLS)).view(np.int64)


def _bucket_cells(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    """Hash a shard's runs to cells and group them by bucket. Single-shard hosts are skipped.

    Each cell is emitted once per occurrence, capped at the page threshold.
    """
    metadata = _get_shard_metadata(shard, rules)
    num_shards = shard["shards"][0].as_py()
    if num_shards == 1 or metadata["host"] == "":
        return _CELL_SCHEMA.empty_table()
    stream = _TokenStream(shard, rules.run_tokens)
    starts = np.flatnonzero(stream.is_run(np.arange(len(stream.tokens))))
    cells, counts = np.unique(
        _hash_to_cells(stream.run_hashes()[starts], num_shards), return_counts=True
    )
    buckets, cells = np.divmod(
        cells.repeat(np.minimum(counts, metadata["needed"])), _BUCKET_CELLS
    )
    rows = [
        {**metadata, "bucket": buckets[start], "cells": _delta_encode(cells[start:end])}
        for start, end in pairwise(run_offsets(buckets))
    ]
    return pa.Table.from_pylist(rows, _CELL_SCHEMA)


def _filter_frequent_cells(bucket: pa.Table) -> pa.Table:
    """Filter each shard's cells to those frequent enough to contain a template run."""
    cells_by_shard = [_delta_decode(cells) for cells in bucket["cells"].to_pylist()]
    is_frequent = (
        np.bincount(np.concatenate(cells_by_shard)) >= bucket["needed"][0].as_py()
    )
    frequent_cells = [
        _delta_encode(np.unique(cells[is_frequent[cells]])) for cells in cells_by_shard
    ]
    return bucket.drop_columns("cells").append_column(
        "cells", pa.array(frequent_cells, pa.binary())
    )


def _count_pages_per_run(
    shard: pa.Table, frequent_cells: pa.Table, rules: TemplateRules
) -> pa.Table:
    """Count the pages in the shard that contain each candidate template run."""
    stream = _TokenStream(shard, rules.run_tokens)
    suffix_array, group_offsets = build_suffix_array(stream.tokens, rules.run_tokens)
    in_bounds = stream.is_run(suffix_array)
    starts = suffix_array[in_bounds]
    group_ids = offsets_to_parent_indices(group_offsets)[in_bounds]
    first_per_page = run_offsets(group_ids, stream.pages[starts])[:-1]
    group_offsets = run_offsets(group_ids[first_per_page])
    run_hashes = stream.run_hashes()[starts[first_per_page[group_offsets[:-1]]]]
    page_counts = np.diff(group_offsets)

    metadata = _get_shard_metadata(shard, rules)
    num_shards = shard["shards"][0].as_py()
    if num_shards == 1:
        candidates = np.flatnonzero(
            (page_counts >= metadata["needed"]) & (metadata["host"] != "")
        )
    else:
        cells = [
            _delta_decode(row["cells"]) + row["bucket"] * _BUCKET_CELLS
            for row in frequent_cells.to_pylist()
        ]
        cells = np.concatenate([np.zeros(0, np.int64), *cells])
        candidates = np.flatnonzero(
            np.isin(_hash_to_cells(run_hashes, num_shards), cells)
        )
    columns = {
        name: pa.repeat(value, len(candidates)) for name, value in metadata.items()
    }
    return pa.table(
        {
            **columns,
            "run": run_hashes[candidates].view(np.int64),
            "pages": page_counts[candidates],
        }
    )


def _extract_shard_text(
    shard: pa.Table, runs: pa.Table, rules: TemplateRules
) -> pa.Table:
    stream = _TokenStream(shard, rules.run_tokens)
    is_template = _is_template(shard, stream, runs, rules)
    content_indices = np.flatnonzero(_filter_content_blocks(stream, ~is_template))
    lines = stream.lines.cut(
        stream.lines.offsets[content_indices],
        stream.lines.offsets[content_indices + 1] - 1,
    )
    lines = group_by_parent_index(
        lines.cast(pa.string()),
        offsets_to_parent_indices(stream.page_blocks)[content_indices],
        len(shard),
    )
    return (
        shard.select(["page_id", "url"])
        .append_column("text", pc.binary_join(lines, "\n"))
        .append_column(
            "repeated_blocks",
            [segmented_reduce(np.add, is_template, stream.page_blocks)],
        )
    )


def _is_template(
    shard: pa.Table, stream: _TokenStream, runs: pa.Table, rules: TemplateRules
) -> np.ndarray:
    """Flag blocks in which most words are covered by runs that meet the page thresholds."""
    starts, row_indices = stream.find(runs)
    counts_at_run_end = np.ones(len(stream.tokens) + rules.run_tokens - 1, np.int64)
    counts_at_run_end[starts + rules.run_tokens - 1] = runs["pages"].to_numpy()[
        row_indices
    ]
    token_page_counts = sliding_window_reduce(
        np.maximum, counts_at_run_end, rules.run_tokens
    )

    host_page_count = _get_host_page_count(shard)
    zones = stream.zones[offsets_to_parent_indices(stream.block_offsets)]
    content_page_counts = np.where(
        stream.is_word & (zones >= UNMARKED), token_page_counts, host_page_count
    )
    duplicate_counts = segmented_reduce(
        np.minimum, content_page_counts, stream.page_offsets
    )[stream.pages]
    article_threshold = max(rules.article_pages, rules.article_share * host_page_count)
    is_covered = (
        stream.is_word
        & (
            token_page_counts
            >= np.maximum(2 * duplicate_counts, _min_template_pages(shard, rules))
        )
        & ((zones <= UNMARKED) | (token_page_counts >= article_threshold))
    )
    word_counts = np.diff(stream.block_offsets) - 2
    return 2 * segmented_reduce(np.add, is_covered, stream.block_offsets) > word_counts


def _filter_content_blocks(stream: _TokenStream, is_unique: np.ndarray) -> np.ndarray:
    """Return a mask of the unique blocks that the markup does not exclude from the main content.

    Content is restricted to the main or article zone if it contains the headline or at least a
    quarter of the page's unique text. A headline outside the zone is kept if the zone has none.
    The headline's container is a weaker signal, so it must contain at least half of the text.
    """
    page_indices = offsets_to_parent_indices(stream.page_blocks)
    block_sizes = np.diff(stream.lines.offsets)
    is_headline = stream.tags == TAG_IDS["h1"]

    def sum_over_page(values: np.ndarray) -> np.ndarray:
        return segmented_reduce(np.add, values, stream.page_blocks)[page_indices]

    is_content = is_unique & (stream.zones >= UNMARKED)
    for zone in (HEADLINED, MAIN, ARTICLE):
        in_zone = is_content & (stream.zones >= zone)
        has_headline = sum_over_page(in_zone & is_headline) > 0
        text_ratio = sum_over_page(block_sizes * in_zone) / np.maximum(
            sum_over_page(block_sizes * is_content), 1
        )
        is_content_zone = (
            text_ratio >= 0.5
            if zone == HEADLINED
            else has_headline | (text_ratio >= 0.25)
        )
        is_content &= in_zone | ~is_content_zone | is_headline & ~has_headline
    return is_content
