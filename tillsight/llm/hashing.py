"""Vectorized substring hashing and hash set lookups."""

from itertools import repeat

import numpy as np
import xxhash

# 2**64 divided by the golden ratio. Must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects the high output bits."""
    values = values * np.uint64(_BASE)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_BASE)
    return values


def xxh64_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 digest of each byte range."""
    chunks = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, chunks, repeat(seed)), np.uint64, len(starts)
    )


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, for hashing any substring in constant time.

    A substring's hash is the sum of ``(symbol + 1) * base ** position`` modulo 2**64. Positions are
    relative to the start of the substring, so the hash does not depend on its offset.
    """

    def __init__(self, symbols: np.ndarray, base: int = _BASE):
        self._sums = _powers(base, len(symbols) + 1)
        self._sums[1:] *= symbols + np.uint64(1)
        np.cumsum(self._sums, out=self._sums)
        self._to_origin = _powers(pow(base, -1, 2**64), len(symbols) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each substring."""
        return (self._sums[ends] - self._sums[starts]) * self._to_origin[starts]

    def of_windows(self, width: int) -> np.ndarray:
        """Return the mixed hash of each sliding window of ``width`` symbols."""
        return mix64(self.of(slice(None, -width), slice(width, None)))


class HashSet:
    """Set of uniformly distributed 64-bit hashes. A table of their top bits rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        sorted_hashes = np.sort(hashes)
        self.hashes = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        prefix_bits = min(len(self.hashes).bit_length() + 4, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the hashes that are present, and their indices in the set."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_match = self.hashes[set_indices] == hashes[positions]
        return positions[is_match], set_indices[is_match]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)
