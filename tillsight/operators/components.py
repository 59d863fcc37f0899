"""Connected components of a graph of ids.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). As in Park et al., "Partition Aware Connected Component
Computation in Distributed Systems" (2016), each task merges whole components within its partition,
not just the neighbours of single nodes, which saves most iterations. No step increases the number
of edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

# Each task merges its edges in chunks of about this size to bound memory usage.
LINKS_PER_MERGE = 4_000_000

EDGE_SCHEMA = "high bigint, low bigint"


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id (``member``) to the minimum id in its component (``group_id``).

    ``links`` is an edge list with two id columns. Isolated ids and each component's minimum id get
    no row. Iterates until convergence, so the result is exact regardless of path length.
    """
    endpoints = [F.col(name).cast("bigint") for name in links.columns]
    edges = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(
        _merge_within_partitions(edges.filter("high != low").distinct())
    )
    while not _has_converged(edges):
        # An id is the high endpoint of at most one edge per chunk, so this shuffle has no hot key.
        partitioned = (
            _compress_paths(edges).repartition("high").sortWithinPartitions("high")
        )
        edges = materialize(_merge_within_partitions(partitioned))
    return edges.toDF("member", "group_id")


def with_group_id(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group_id``: the minimum id in the customer's component, or their own id if unlinked.

    Expects one row per customer.
    """
    components = find_connected_components(links).withColumnRenamed(
        "member", "customer_id"
    )
    return customers.join(components, "customer_id", "left").withColumn(
        "group_id", coalesce("group_id", "customer_id")
    )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Convert in-memory edges to star edges, linking each id to the minimum id in its component."""
    ids, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(positions, 2)
    root = np.arange(len(ids))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_member = ids[root] != ids
    return pa.record_batch({"high": ids[is_member], "low": ids[root[is_member]]})


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every id that is a high endpoint appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    is_unconverged = (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("id").agg(is_unconverged).filter("unsettled").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is lower."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    return lookup_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star edges to the minimum id of each local component."""
    return edges.mapInArrow(_merge_in_chunks, EDGE_SCHEMA)


def _merge_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(col.to_numpy() for col in pa.Table.from_batches(chunk).columns)
        )

    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= LINKS_PER_MERGE:
            # Carry over the highest id's edge to merge it with any of its edges in the next chunk.
            merged = merge_chunk(chunk)
            yield merged[:-1]
            chunk = [merged[-1:]]
    if chunk:
        yield merge_chunk(chunk)
