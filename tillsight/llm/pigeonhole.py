"""Hamming distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. For any such allocation, two fingerprints within the distance are within
the threshold of at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
Correlated bits are grouped, which concentrates skew in some partitions and keeps the others
selective. Thresholds are then allocated per fingerprint by dynamic programming on the expected
number of candidates: -1 skips a partition, and higher thresholds probe more of its buckets.

The statistics affect only performance. The results are exact regardless of the estimates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.llm.arrays import offsets_to_parent_indices, run_offsets
from tillsight.llm.batches import rebatch_by_key
from tillsight.llm.frames import aggregate_counts
from tillsight.llm.hashing import mix64
from tillsight.operators.components import EDGE_SCHEMA, build_star_edges
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

BITS = 64

# Fingerprints in buckets with more rows than this are matched by Hamming neighbourhood instead.
MAX_BUCKET_ROWS = 1024

# Shuffling one more row costs about as much as verifying this many candidates.
_ROW_COST = 50

# Exact histograms are computed on partition slices of at most this many bits.
_BITS_PER_SLICE = 11

_ROWS_PER_BATCH = 1 << 18
_BUCKET_ROW_SCHEMA = (
    "bucket bigint, id bigint, fingerprint bigint, is_probe boolean, is_entry boolean"
)

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, split into slices with exact histograms.

    Attributes:
        slices: Bit positions in each slice.
        shares: For each slice, indexed by value and distance, the fraction of fingerprints whose
            slice is at that Hamming distance from the value.
    """

    slices: list[np.ndarray]
    shares: list[np.ndarray]

    @classmethod
    def of(
        cls, slices: list[np.ndarray], histograms: list[np.ndarray], distance: int
    ) -> Self:
        """Build a partition from the value histogram of each slice."""
        shares = []
        for bits, counts in zip(slices, histograms):
            values = np.arange(1 << len(bits))
            flip_masks = [
                values[np.bitwise_count(values) == d] for d in range(distance + 1)
            ]
            neighbour_counts = [
                counts[values[:, None] ^ masks].sum(axis=1) for masks in flip_masks
            ]
            shares.append(np.column_stack(neighbour_counts) / max(counts.sum(), 1))
        return cls(slices, shares)

    @property
    def bits(self) -> list[int]:
        """All bit positions in the partition."""
        return np.concatenate(self.slices).tolist()

    def costs(self, fingerprints: np.ndarray, population: int) -> np.ndarray:
        """Estimate the cost per fingerprint for each threshold, starting at -1.

        Slices are assumed to be independent, so their distance distributions are convolved.
        """
        num_distances = self.shares[0].shape[1]
        distance_pmf = np.eye(1, num_distances).repeat(len(fingerprints), axis=0)
        for bits, shares in zip(self.slices, self.shares):
            slice_pmf = shares[_extract_bits(fingerprints, bits)]
            distance_pmf = np.column_stack(
                [
                    (distance_pmf[:, : d + 1] * slice_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
            )
        extra_probes = np.array(
            [_hamming_ball_size(len(self.bits), d) - 1 for d in range(num_distances)],
            float,
        )
        costs = population * distance_pmf.cumsum(axis=1) + _ROW_COST * extra_probes
        return np.pad(costs, [(0, 0), (1, 0)])


def find_near_duplicate_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``distance``.

    Each task reduces its verified pairs to a spanning forest, so the number of edges grows only
    linearly with the number of rows.

    Args:
        fingerprints: Materialised DataFrame with ``id`` and ``fingerprint``, both unique.
        distance: Maximum Hamming distance between matching fingerprints.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}")
    population = fingerprints.count()
    partitions = _build_bit_partitions(fingerprints, population, distance)
    generate_rows = partial(
        _generate_index_and_probe_rows, partitions=partitions, population=population
    )
    bucket_rows = _map_to_bucket_rows(fingerprints, generate_rows)
    bucket_sizes = bucket_rows.groupBy("bucket").count()
    skewed_buckets = materialize(
        bucket_sizes.filter(col("count") > MAX_BUCKET_ROWS).select("bucket")
    )
    if not skewed_buckets.isEmpty():
        skewed_rows = (
            lookup_join(bucket_rows, skewed_buckets, "bucket", "left_semi")
            .select("id", "fingerprint")
            .distinct()
        )
        bucket_rows = lookup_join(
            bucket_rows, skewed_buckets, "bucket", "left_anti"
        ).unionByName(
            _map_to_bucket_rows(
                skewed_rows, partial(_generate_neighbourhood_rows, distance=distance)
            )
        )
    bucket_rows = bucket_rows.repartition("bucket").sortWithinPartitions("bucket")
    return bucket_rows.mapInArrow(
        partial(_verify_candidate_pairs, distance=distance), EDGE_SCHEMA
    )


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each."""
    affinity = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for group_slots in np.array_split(np.arange(BITS), num_groups):
        group = []
        while len(group) < len(group_slots):
            scores = affinity[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return minimum-cost thresholds that miss no matches, indexed by partition and fingerprint.

    ``costs[p][f, u]`` is the cost of threshold ``u - 1``, for ``u`` up to ``distance + 1``.
    The units ``u`` must sum to ``distance + 1`` across partitions.
    """
    num_fingerprints, num_thresholds = costs[0].shape
    min_costs, choices = np.full((num_fingerprints, num_thresholds), np.inf), []
    min_costs[:, 0] = 0
    for cost in costs:
        options = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(num_thresholds)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])

    remaining_units = np.full(num_fingerprints, num_thresholds - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(num_fingerprints), remaining_units]
        thresholds.append(units - 1)
        remaining_units -= units
    return np.stack(thresholds[::-1])


def _build_bit_partitions(
    fingerprints: DataFrame, population: int, distance: int
) -> list[BitPartition]:
    """Choose the bit partitions and compute their slice histograms, both from all fingerprints."""
    correlation = _compute_bit_correlation(fingerprints, population)
    groups = group_correlated_bits(correlation, _partition_count(population, distance))
    group_slices = [
        np.array_split(bits, -(-len(bits) // _BITS_PER_SLICE)) for bits in groups
    ]
    all_slices = [bits for slices in group_slices for bits in slices]

    def count_slice_values(batch: pa.RecordBatch) -> np.ndarray:
        values = (_extract_bits(_get_fingerprints(batch), bits) for bits in all_slices)
        return np.concatenate(
            [np.bincount(v, minlength=1 << _BITS_PER_SLICE) for v in values]
        )

    counts = aggregate_counts(
        fingerprints, count_slice_values, len(all_slices) << _BITS_PER_SLICE
    )
    histograms = iter(np.split(counts, len(all_slices)))
    return [
        BitPartition.of(slices, [next(histograms) for _ in slices], distance)
        for slices in group_slices
    ]


def _compute_bit_correlation(fingerprints: DataFrame, population: int) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (
            _get_fingerprints(batch)[:, None] >> np.arange(BITS, dtype=np.uint64) & 1
        ).astype(float)
        return (bits.T @ bits).ravel().astype(np.int64)

    joint_probs = aggregate_counts(
        fingerprints, count_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS) / max(population, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _partition_count(population: int, distance: int) -> int:
    """Return the cheapest number of bit partitions, assuming random bits. Larger inputs use fewer."""

    def estimate_cost(num_partitions: int) -> float:
        bit_width = BITS // num_partitions
        radii = [
            len(units) - 1
            for units in np.array_split(np.arange(distance + 1), num_partitions)
        ]
        num_buckets = sum(_hamming_ball_size(bit_width, radius) for radius in radii)
        return num_buckets * (_ROW_COST + population / 2**bit_width)

    return min(range(1, distance + 2), key=estimate_cost)


def _map_to_bucket_rows(
    fingerprints: DataFrame, generate_rows: Callable[[pa.RecordBatch], _Batches]
) -> DataFrame:
    return fingerprints.mapInArrow(
        lambda batches: (rows for batch in batches for rows in generate_rows(batch)),
        _BUCKET_ROW_SCHEMA,
    )


def _generate_index_and_probe_rows(
    batch: pa.RecordBatch, partitions: list[BitPartition], population: int
) -> _Batches:
    """Index each fingerprint in one bucket per partition and probe buckets within its thresholds."""
    thresholds = allocate_thresholds(
        [p.costs(_get_fingerprints(batch), population) for p in partitions]
    )
    for partition, row_thresholds in zip(partitions, thresholds):
        for threshold in np.unique(row_thresholds).tolist():
            yield from _generate_hamming_ball_rows(
                batch.filter(row_thresholds == threshold), partition.bits, threshold, 0
            )


def _generate_neighbourhood_rows(batch: pa.RecordBatch, distance: int) -> _Batches:
    """Generate meet-in-the-middle rows, limiting each bucket to one Hamming neighbourhood."""
    return _generate_hamming_ball_rows(
        batch, list(range(BITS)), distance - distance // 2, distance // 2
    )


def _generate_hamming_ball_rows(
    batch: pa.RecordBatch, bits: list[int], probe_radius: int, entry_radius: int
) -> _Batches:
    """Emit a row per fingerprint for each bucket in its Hamming ball over the given bits."""
    radii = range(max(probe_radius, entry_radius) + 1)
    flip_masks = np.array(
        [_bit_mask(subset) for r in radii for subset in combinations(bits, r)],
        np.uint64,
    )
    flip_counts = np.bitwise_count(flip_masks).astype(int)
    partition_mask = np.uint64(_bit_mask(bits))
    chunk_size = max(_ROWS_PER_BATCH // len(flip_masks), 1)
    for start in range(0, len(batch), chunk_size):
        chunk = batch[start : start + chunk_size]
        buckets = (
            mix64(_get_fingerprints(chunk)[:, None] & partition_mask ^ flip_masks)
            + partition_mask
        )
        yield pa.record_batch(
            {
                "bucket": buckets.ravel().view(np.int64),
                "id": chunk["id"].to_numpy().repeat(len(flip_masks)),
                "fingerprint": chunk["fingerprint"].to_numpy().repeat(len(flip_masks)),
                "is_probe": np.tile(flip_counts <= probe_radius, len(chunk)),
                "is_entry": np.tile(flip_counts <= entry_radius, len(chunk)),
            }
        )


def _verify_candidate_pairs(batches: _Batches, distance: int) -> _Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = _get_fingerprints(batch)
        ids = batch["id"].to_numpy()
        is_probe, is_entry = (
            np.asarray(batch[flag_col]) for flag_col in ("is_probe", "is_entry")
        )
        bucket_offsets = run_offsets(batch["bucket"].to_numpy())
        entries = np.flatnonzero(is_entry)
        probes = np.flatnonzero(is_probe)
        entry_offsets = entries.searchsorted(bucket_offsets)
        probe_buckets = offsets_to_parent_indices(bucket_offsets)[probes]
        # Vectorised scan: each iteration advances every probe to the next entry in its bucket.
        cursors = entry_offsets[probe_buckets]
        ends = entry_offsets[probe_buckets + 1]
        pairs = [np.zeros((2, 0), np.int64)]
        while (is_active := cursors < ends).any():
            probes = probes[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]
            candidates = entries[cursors]
            is_match = (
                np.bitwise_count(fingerprints[probes] ^ fingerprints[candidates])
                <= distance
            )
            pairs.append(
                np.stack([probes, candidates])[:, is_match & (probes != candidates)]
            )
            cursors += 1
        yield build_star_edges(*ids[np.concatenate(pairs, axis=1)])


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    bit_values = (fingerprints[:, None] >> bits.astype(np.uint64) & 1).view(np.int64)
    return bit_values @ (1 << np.arange(len(bits)))


def _bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(radius + 1))
