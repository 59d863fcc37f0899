"""Pack token pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Packing depends only on the number of pieces of each length, and the sequence capacity bounds the
number of distinct lengths. The whole corpus is therefore planned at once from a length histogram.
Each sequence starts with the longest remaining piece (Fleszar and Hindi, 2002). A subset-sum search
over the other lengths fills it as close to capacity as possible, and that pattern is repeated while
enough pieces remain. Each piece is assigned by its row number among pieces of the same length.

Some lengths pack poorly, for example when every document fills just over half a sequence. These
are detected up front from the histogram, and only pieces of those lengths are split further.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.arrays import lengths_to_offsets
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.frames import unique_column_name
from tillsight.llm.texts import TextBuffer
from tillsight.llm.tokens import ID_BYTES, token_pieces
from tillsight.operators.joins import get_shuffle_partitions
from tillsight.sources.scratch import materialize

CAPACITY = 1024
MAX_PADDING = 0.005

# A slot covers the pieces of one length with row numbers in [``first``, ``end``). It assigns
# ``together`` pieces at ``offset`` to each consecutive sequence, starting from ``sequence``.
_SLOT_FIELDS = ("length", "first", "end", "together", "sequence", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise and pack full documents, keeping padding low for any length distribution.

    A null or empty text yields only the end-of-text token id 0. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are dropped, and empty input
    produces no pieces.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        tokenizer_path: See :func:`~tillsight.llm.tokens.token_pieces`.
        capacity: Maximum number of tokens per sequence.
        max_padding: Maximum fraction of unused token positions, with a tolerance of less than one
            sequence. Documents are split only at multiples of the capacity if that meets the limit.

    Returns:
        One row per piece with ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
        ``ids``, ``sequence_id`` and ``offset``. ``ids`` is shuffled only if it is selected.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity))
    histogram = _collect_length_histogram(pieces, capacity)
    split_plan = plan_splits(histogram, capacity, max_padding)
    pieces = _split_pieces(pieces, split_plan).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    placed_pieces = _assign_to_sequences(
        pieces, histogram_after_splits(histogram, split_plan), capacity
    )
    return placed_pieces.select(*pieces.columns, "sequence_id", "offset")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are contiguous within a sequence. Every row is placed without splitting, including
    duplicates and rows with a null id. Pieces of equal length are placed in a deterministic order
    based on ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns are preserved.

    Args:
        pieces: DataFrame with ``doc_id``, ``start`` and ``length``, as returned by
            :func:`~tillsight.llm.tokens.token_pieces`. It is computed once and materialised.
        capacity: Maximum number of tokens per sequence.

    Raises:
        ValueError: If a length is null or not between 1 and the capacity.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    return _assign_to_sequences(
        pieces, _collect_length_histogram(pieces, capacity), capacity
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of placed pieces into one row per sequence.

    Returns:
        ``sequence_id``, ``n_tokens``, ``input_ids`` padded according to :func:`padding_length`, and
        ``pieces``: each one's ``offset``, ``length``, ``doc_id`` and ``start``, for attention masks.
    """
    fields = ("offset", "length", "doc_id", "start")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*fields, "ids"))).alias("pieces"),
    )
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = array_repeat(
        lit(pad_id), padding_length(col("n_tokens"), capacity).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            make_blockwise_udf(_unpack_token_ids, "array<int>")(packed_ids), padding
        ).alias("input_ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def padding_length(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Return the padding needed to reach capacity, or 0 if ``n_tokens`` is a power of two."""
    return when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> dict[int, list[int]]:
    """Map each piece length to the split sizes that keep padding within the limit.

    While padding exceeds the limit, the longest piece of each underfilled pattern is split so that
    one more copy fits in a sequence. The short remainders fill the gaps in other patterns.
    """
    if max_padding < 0:
        raise ValueError("max_padding must not be negative")

    def split_length(length: int) -> tuple[int, int]:
        head = capacity // (capacity // length + 1)
        return head, length - head

    split_plan = {length: [length] for length in histogram}
    while True:
        total_excess, new_splits = 0, {}
        for pattern, repeats in packing_patterns(
            histogram_after_splits(histogram, split_plan), capacity
        ):
            excess_padding = capacity - sum(pattern.elements()) - max_padding * capacity
            total_excess += excess_padding * repeats
            if excess_padding > 0:
                new_splits[max(pattern)] = split_length(max(pattern))
        if total_excess < capacity:
            return split_plan
        for length, sizes in split_plan.items():
            split_plan[length] = [
                part for size in sizes for part in new_splits.get(size, [size])
            ]


def histogram_after_splits(
    histogram: Mapping[int, int], split_plan: Mapping[int, list[int]]
) -> Counter:
    """Return the number of pieces of each length after applying the split plan."""
    counts = Counter()
    for length, count in histogram.items():
        for size in split_plan[length]:
            counts[size] += count
    return counts


def packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences using it."""
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= {length: count * repeats for length, count in pattern.items()}
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Copies of a length are added in
    groups of 1, 2, 4 and so on, which can represent any count. Long pieces are tried first and the
    search stops at an exact fit, which saves the short ones for gaps that are hard to fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining and not reachable >> capacity:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _collect_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    return histogram


def _split_pieces(pieces: DataFrame, split_plan: Mapping[int, list[int]]) -> DataFrame:
    splits = (
        (length, offset, size)
        for length, sizes in split_plan.items()
        for offset, size in zip(accumulate(sizes, initial=0), sizes)
    )
    splits = _create_plan_df(pieces.sparkSession, splits, ("length", "skipped", "size"))
    return pieces.join(broadcast(splits), "length").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "size AS length",
        "doc_tokens",
        f"substring(ids, int(skipped * {ID_BYTES} + 1), int(size * {ID_BYTES})) AS ids",
    )


def _assign_to_sequences(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    row_number_col = unique_column_name(pieces, "number")
    slot_col = unique_column_name(pieces, "slot")
    slots = _create_plan_df(
        pieces.sparkSession, _generate_slots(histogram, capacity), _SLOT_FIELDS
    )
    length, first, end, pieces_per_sequence, first_sequence_id, offset = (
        col(slot_col)[f] for f in _SLOT_FIELDS
    )
    join_condition = (
        (col("length") == length)
        & (col(row_number_col) >= first)
        & (col(row_number_col) < end)
    )
    index_in_slot = col(row_number_col) - first
    return (
        _with_row_number_per_length(pieces, histogram, row_number_col)
        .join(broadcast(slots.select(struct("*").alias(slot_col))), join_condition)
        .withColumn(
            "sequence_id",
            first_sequence_id
            + call_function("div", index_in_slot, pieces_per_sequence),
        )
        .withColumn("offset", offset + index_in_slot % pieces_per_sequence * length)
        .drop(row_number_col, slot_col)
    )


def _create_plan_df(
    spark: SparkSession, rows: Iterable[tuple], fields: Sequence[str]
) -> DataFrame:
    """Create a plan DataFrame. It has only a few rows per length, so the capacity bounds its size."""
    schema = pa.schema(dict.fromkeys(fields, pa.int64()))
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in packing_patterns(histogram, capacity):
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.items(), reverse=True):
            first = assigned_counts[length]
            assigned_counts[length] += pieces_per_sequence * repeats
            yield length, first, assigned_counts[
                length
            ], pieces_per_sequence, sequence_id, offset
            offset += pieces_per_sequence * length
        sequence_id += repeats


def _with_row_number_per_length(
    pieces: DataFrame, histogram: Mapping[int, int], row_number_col: str
) -> DataFrame:
    """Add a zero-based row number within each piece length.

    The data can be heavily skewed towards full-length pieces, so each length is salted into shards
    of at most a quarter of a task's share of rows. Each shard is numbered independently, then offset
    by the sizes of the preceding shards. There is at most one shard per length plus four per task.
    """
    shard_size = sum(histogram.values()) // (4 * get_shuffle_partitions(pieces)) + 1
    shard_counts = (
        histogram.get(n, 0) // shard_size + 1
        for n in range(max(histogram, default=0) + 1)
    )
    num_shards = expr(f"array({', '.join(map(str, shard_counts))})[int(length)]")
    shard_col = unique_column_name(pieces, "shard")
    pieces = pieces.withColumn(shard_col, pmod(xxhash64("doc_id", "start"), num_shards))

    shard_sizes = pieces.groupBy("length", shard_col).count().toArrow()
    shard_sizes = shard_sizes.sort_by(
        [("length", "ascending"), (shard_col, "ascending")]
    )
    offsets = lengths_to_offsets(shard_sizes["count"].to_numpy())[:-1]
    lengths = shard_sizes["length"].to_numpy()
    shard_offsets = shard_sizes.set_column(
        2, row_number_col, [offsets - offsets[lengths.searchsorted(lengths)]]
    )
    shard_offsets = broadcast(pieces.sparkSession.createDataFrame(shard_offsets))
    shard_row_number = row_number().over(
        Window.partitionBy("length", shard_col).orderBy("doc_id", "start")
    )
    joined = pieces.join(shard_offsets, ["length", shard_col])
    return joined.withColumn(
        row_number_col, col(row_number_col) + shard_row_number - 1
    ).drop(shard_col)


def _unpack_token_ids(column: pa.Array) -> pa.ListArray:
    ids = TextBuffer.of(column)
    return pa.ListArray.from_arrays(
        (ids.offsets // ID_BYTES).astype("int32"), ids.data.view("<i4")
    )
