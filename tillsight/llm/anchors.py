"""Content-defined anchor selection for finding long repeated substrings.

A *window* is any ``length`` consecutive bytes of one text. Its *anchor* is the short substring in
it with the lowest hash, the leftmost on a tie (winnowing, Schleimer et al., 2003). Equal windows
have the same anchor at the same offset, and adjacent windows usually share an anchor. A *segment*
is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from tillsight.llm.arrays import run_offsets, sliding_window_reduce
from tillsight.llm.hashing import PrefixHashes
from tillsight.llm.texts import TextBuffer

# Anchors of this size rarely repeat by chance. Longer anchors would be more densely spaced.
_ANCHOR_BYTES = 32

# Scan _STRIDE windows at a time so that the arrays fit in the CPU cache.
_POSITION_BITS = 16
_STRIDE = (1 << _POSITION_BITS) // 2
MAX_WINDOW_BYTES = _STRIDE


class Segments(NamedTuple):
    """Runs of windows that share an anchor. Positions are byte offsets into the text buffer.

    Attributes:
        owners: Index of the text that contains the segment.
        starts: Start offset of the first window.
        ends: One past the start offset of the last window.
        anchors: Start offset of the anchor.
        keys: Hash of the anchor.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        """Concatenate batches of segments in order."""
        empty = cls(*np.zeros((4, 0), np.int64), np.zeros(0, np.uint64))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def only(self, selection: np.ndarray | slice) -> Self:
        """Select segments by boolean mask, index array or slice."""
        return Segments(*(field[selection] for field in self))


def segments(texts: TextBuffer, length: int, batch_size: int) -> Iterator[Segments]:
    """Yield segments covering every window once, in order, in batches of about ``batch_size``."""
    parts, count = [], 0
    for base in range(0, len(texts.data) - length + 1, _STRIDE):
        parts.append(_compute_segments(texts, base, length))
        count += len(parts[-1].keys)
        if count >= batch_size:
            yield Segments.joined(parts)
            parts, count = [], 0
    yield Segments.joined(parts)


def _compute_segments(texts: TextBuffer, base: int, length: int) -> Segments:
    anchor_bytes = min(_ANCHOR_BYTES, length // 3 + 1)
    data = texts.data[base : base + _STRIDE + length - 1]
    hashes = PrefixHashes(data).of_windows(anchor_bytes)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_minima = sliding_window_reduce(
        np.minimum, packed_hashes, length - anchor_bytes + 1
    )

    runs = run_offsets(window_minima)
    anchors = (window_minima[runs[:-1]] & position_mask).view(np.int64)
    # Keep only the windows that fall entirely within the text containing the anchor.
    text_indices = texts.owners(base + anchors)
    starts = np.maximum(base + runs[:-1], texts.offsets[text_indices])
    ends = np.minimum(base + runs[1:], texts.offsets[text_indices + 1] - length + 1)
    return Segments(text_indices, starts, ends, base + anchors, hashes[anchors]).only(
        starts < ends
    )
