"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand integer ranges and concatenate them into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all keys."""
    is_start = np.ones(len(keys[0]) + 1, bool)
    is_start[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def segmented_reduce(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each sequence along the first axis, returning zero for empty sequences."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = operation.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def sliding_window_reduce(
    operation: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute a sliding minimum or maximum over ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = operation(values[:-step], values[step:])
        current_width += step
    return values


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, parent_indices: np.ndarray
) -> np.ndarray:
    """Return the offsets of groups of overlapping or adjacent ranges with the same parent.

    The ranges must be non-negative and sorted by parent index and start.
    """
    shift = offsets_to_parent_indices(run_offsets(parent_indices)) * (
        ends.max(initial=0) + 1
    )
    is_start = np.ones(len(starts) + 1, bool)
    is_start[1:-1] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    return np.flatnonzero(is_start)


def group_by_parent_index(
    values: pa.Array, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group values, already sorted by parent index, into one list for each of ``count`` parents."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
