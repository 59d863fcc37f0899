"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    segmented_reduce,
    expand_ranges,
)

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignments(NamedTuple):
    """The best alignment score for each pair and the matching word range in the passage."""

    scores: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Sequences(NamedTuple):
    """Word sequences stored as ranges of a flat array."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def align(passages: Sequences, items: Sequences) -> Alignments:
    """Align each passage with the item at the same index.

    The score matrices of all pairs are concatenated horizontally and filled row by row, so only one
    row is kept in memory. Each cell packs its score in the high bits and its alignment's start
    column in the low bits. Horizontal gaps are computed with a running maximum. Ties go to the
    alignment that ends first.
    """
    # Sort by descending item length so that the active pairs always form a prefix.
    order = np.argsort(-items.lengths, kind="stable")
    heights = items.lengths[order]
    widths = passages.lengths[order] + 1
    offsets = lengths_to_offsets(widths)
    columns = expand_ranges(0, widths)
    pair_indices = offsets_to_parent_indices(offsets)
    words = passages.words.take(
        passages.starts[order][pair_indices] + columns - 1, mode="clip"
    )
    item_starts = items.starts[order][pair_indices]

    score_scale = 1 << int(widths.max(initial=1)).bit_length()
    # The step between pairs is large enough to stop the running maximum carrying into the next.
    pair_step = MATCH * heights.max(initial=0) + 1
    scan_bias = (pair_indices * pair_step - GAP * np.arange(len(columns))) * score_scale
    cells, best = columns, columns.copy()
    for row in range(heights.max(initial=0)):
        n_active = np.count_nonzero(heights > row)
        size = offsets[n_active]
        prev_row = cells[:size]
        is_match = words[1:size] == items.words[item_starts[1:size] + row]
        cells = np.maximum(prev_row + GAP * score_scale, columns[:size])
        diagonal = prev_row[:-1] + np.where(
            is_match, MATCH * score_scale, MISMATCH * score_scale
        )
        np.maximum(cells[1:], diagonal, out=cells[1:])
        cells[offsets[:n_active]] = 0
        cells = np.maximum.accumulate(cells + scan_bias[:size]) - scan_bias[:size]
        np.maximum(best[:size], cells, out=best[:size])

    scores = segmented_reduce(np.maximum, best, offsets) // score_scale
    peaks = np.flatnonzero(best // score_scale == scores[pair_indices])
    peaks = peaks[peaks.searchsorted(offsets[:-1])]
    inverse = np.argsort(order)
    return Alignments(
        scores[inverse], best[peaks][inverse] % score_scale, columns[peaks][inverse]
    )
