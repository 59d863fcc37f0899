"""Sparse suffix array construction using merge sort and prefix hashes.

Two suffixes are compared by binary searching their hashes for the longest common prefix (LCP) and
then comparing the next byte, which takes logarithmic time however long that prefix is. Equal
strings always have equal hashes, so the LCP can only be overestimated. Adjacent suffixes in the
sorted order are therefore verified byte by byte, and if a hash collision broke the order, the sort
is repeated with every comparison verified. The result is always exact.
"""

from collections.abc import Callable

import numpy as np

from tillsight.llm.arrays import lengths_to_offsets, expand_ranges
from tillsight.llm.hashing import PrefixHashes

_PairFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixArray:
    """The suffixes ``data[starts[i]:ends[i]]``, sorted within contiguous buckets.

    Attributes:
        order: Suffix indices in sorted order. The sort is stable.
        shared: The LCP array: for each suffix in sorted order, the length of its common prefix with
            the previous suffix, or 0 for the first suffix in a bucket.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray,
        hashes: PrefixHashes | None = None,
    ):
        comparator = _SuffixComparator(
            data, starts, ends - starts, hashes or PrefixHashes(data)
        )
        bucket_positions = expand_ranges(0, np.diff(buckets))
        successors = np.flatnonzero(bucket_positions)
        self.shared = np.zeros(len(starts), np.int64)
        for lcp_fn in (comparator.hashed_extension, comparator.verified_extension):
            self.order = _mergesort(bucket_positions, comparator.comparison(lcp_fn))
            left = self.order[successors - 1]
            right = self.order[successors]
            self.shared[successors] = comparator.verified_extension(left, right)
            if comparator.in_order(left, right, self.shared[successors]).all():
                break

    def classes(self, length: int) -> np.ndarray:
        """Return class ids that are equal within a bucket when the first ``length`` bytes match."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids


class _SuffixComparator:
    """Vectorized comparisons between pairs of suffixes, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: PrefixHashes,
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.hashes = hashes

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        high = np.minimum(self.lengths[left], self.lengths[right])
        low = np.zeros_like(high)
        left = self.starts[left]
        right = self.starts[right]
        while (low < high).any():
            mid = (low + high + 1) >> 1
            hashes_match = self.hashes.of(left, left + mid) == self.hashes.of(
                right, right + mid
            )
            low = np.where(hashes_match, mid, low)
            high = np.where(hashes_match, high, mid - 1)
        return low

    def verified_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = self.hashed_extension(left, right)
        offsets = lengths_to_offsets(lengths)
        left, right = (
            self.data[expand_ranges(self.starts[side], lengths)]
            for side in (left, right)
        )
        mismatches = np.flatnonzero(left != right)
        pair_indices = offsets.searchsorted(mismatches, "right") - 1
        np.minimum.at(lengths, pair_indices, mismatches - offsets[pair_indices])
        return lengths

    def comparison(self, lcp_fn: _PairFunction) -> _PairFunction:
        return lambda left, right: self.in_order(left, right, lcp_fn(left, right))

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        return self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at each offset, or -1 past the end so shorter suffixes sort first."""
        values = self.data.take(self.starts[suffixes] + offsets, mode="clip").astype(
            np.int16
        )
        return np.where(offsets < self.lengths[suffixes], values, -1)


def _mergesort(bucket_positions: np.ndarray, in_order: _PairFunction) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up. ``bucket_positions`` restarts at 0 in each bucket.

    To merge two runs, binary search the left run for the insertion point of each element of the
    right run, then fill the remaining slots with the left run.
    """
    order, width = np.arange(len(bucket_positions)), 1
    while len(right_indices := np.flatnonzero(bucket_positions & width)):
        rank_in_run = bucket_positions[right_indices] % width
        high = right_indices - rank_in_run
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            sorts_after = in_order(order[mid], order[right_indices[active]])
            low[active[sorts_after]] = mid[sorts_after] + 1
            high[active[~sorts_after]] = mid[~sorts_after]
        # The running maximum keeps slots distinct even if a hash collision corrupted a comparison.
        slots = np.maximum.accumulate(low) + rank_in_run
        is_free = np.ones(len(order), bool)
        is_free[slots] = False
        merged = np.empty_like(order)
        merged[slots], merged[is_free] = (
            order[right_indices],
            order[bucket_positions & width == 0],
        )
        order, width = merged, 2 * width
    return order
