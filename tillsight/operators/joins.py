"""Many-to-one joins that handle large lookup tables and skew, such as one key in a third of rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from tillsight.functions.constants import isin_literals

# Tables up to this size, such as the calendar and the store list, are broadcast even if the session
# has automatic broadcast joins disabled.
ALWAYS_BROADCAST_BYTES = 128 * 1024

# A key is salted across all shuffle partitions if a sample suggests that it would fill half a
# partition and that it has at least this many rows.
HOT_KEY_ROWS = 100_000
PROBE_FRACTION = 0.001

# Bloom filter sizing: the number of keys per 64-bit word, and the maximum number of words.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

JoinKey = str | Sequence[str]


class HotKeys:
    """The hot values of a DataFrame's join keys, detected lazily in a single sampling pass.

    If no keys are given, it reports no hot values and reads no data.
    """

    def __init__(self, rows: DataFrame | None = None, *keys: JoinKey):
        self._rows = rows
        self._keys = [_key_columns(key) for key in keys]

    def hashes(self, key: JoinKey) -> list[int]:
        """Return the hashes of a key's hot values, at most two per shuffle partition."""
        return self._found[self._keys.index(_key_columns(key))] if self._keys else []

    def is_frequent(self, key: JoinKey) -> Column:
        """Return a predicate matching a key's hot values, using the sampled DataFrame's columns."""
        return isin_literals(
            _key_hash_sql(self._rows, _key_columns(key)), self.hashes(key)
        )

    @cached_property
    def _found(self) -> list[list[int]]:
        max_hot_values = 2 * get_shuffle_partitions(self._rows)
        # The last position holds a constant, whose count is the sample size.
        hashes = array(
            *(expr(_key_hash_sql(self._rows, key)) for key in self._keys), lit(0)
        )
        sample = self._rows.sample(PROBE_FRACTION, 0).select(posexplode(hashes))
        counts = sample.groupBy("pos", "col").count()
        counts = counts.filter(col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
        counts = counts.orderBy(desc("count")).take(
            max_hot_values * len(self._keys) + 1
        )
        hot_hashes = [[] for _ in range(len(self._keys) + 1)]
        for position, key_hash, count in counts:
            if count * max_hot_values >= counts[0]["count"]:
                hot_hashes[position].append(key_hash)
        return hot_hashes


NO_HOT_KEYS = HotKeys()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for a DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def size_in_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table, derived from its files."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table's size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(table) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKey,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: rows
    with hot keys are salted across all partitions, and their lookup rows are replicated for each
    salt. The choice of keys to salt affects only partitioning, never the result.

    Args:
        rows: The large side of the join.
        lookup: The side with unique keys. Pass a derived table through ``materialize`` first, or
            its size is unknown and it is never broadcast.
        on: The join key columns, which must have the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: The hot keys of ``rows``. By default they are detected in an extra pass over ``rows``,
            so a job with several large joins should share one instance.
    """
    keys = _key_columns(on)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)

    hot_hashes = [] if rows.isStreaming else (hot or HotKeys(rows, keys)).hashes(keys)
    if not hot_hashes:
        return rows.join(lookup, keys, how)

    is_hot = isin_literals(_key_hash_sql(rows, keys), hot_hashes)
    num_salts = get_shuffle_partitions(rows)
    # Salting by input partition also spreads identical rows and is deterministic on task retry.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        rows.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, on: JoinKey) -> DataFrame:
    """Drop most rows with no match in ``lookup``, without a shuffle. Matching rows are always kept.

    Each lookup key sets three bits in one word of a broadcast Bloom filter. The filter's size is
    capped, so its false positive rate rises beyond a few tens of millions of keys.
    """
    num_words = min(lookup.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = _key_hash_sql(rows, _key_columns(on))
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int({key_hash} >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(rows: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that hashes columns, cast to their types in ``rows`` so narrower types match."""
    types = dict(rows.dtypes)
    return (
        f"xxhash64({', '.join(f'cast({name} AS {types[name]})' for name in columns)})"
    )
