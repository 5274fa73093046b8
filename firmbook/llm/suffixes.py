"""Suffix arrays and longest previous factors (Crochemore and Ilie, 2008) within one partition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any earlier suffix.

    ``suffixes`` has one row of bytes per suffix, truncated to the maximum match length of interest.
    The LCP never increases with distance in suffix order, so the best earlier match is the nearest
    suffix with a smaller position on either side.
    """
    order = suffix_array(suffixes)
    sorted_suffixes = suffixes[order]
    sorted_positions = positions[order]
    left_lcp = _lcp_with_previous_smaller(sorted_suffixes, sorted_positions)
    right_lcp = _lcp_with_previous_smaller(
        sorted_suffixes[::-1], sorted_positions[::-1]
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def suffix_array(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically by their bytes."""
    num_rows, width = suffixes.shape
    rows = pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(suffixes)]
    )
    return pc.array_sort_indices(rows).to_numpy().view(np.int64)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each value, or -1 if none.

    Uses binary lifting over a sparse table of range minima: each index skips back over ranges of
    halving length that contain no smaller value.
    """
    sparse_table = [np.concatenate([[np.iinfo(np.int64).min], values])]
    while (length := 1 << (len(sparse_table) - 1)) < len(values):
        prev_level = sparse_table[-1]
        next_level = prev_level.copy()
        np.minimum(prev_level[length:], prev_level[:-length], out=next_level[length:])
        sparse_table.append(next_level)
    indices = np.arange(len(values))
    unresolved = np.flatnonzero(sparse_table[0][:-1] >= values)
    cursors = indices[unresolved]
    query_values = values[unresolved]
    for level in reversed(range(len(sparse_table))):
        cursors -= (sparse_table[level][cursors] >= query_values) << level
    indices[unresolved] = cursors
    return indices - 1


def _lcp_with_previous_smaller(
    suffixes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    prev_indices = previous_smaller(positions)
    mismatches = suffixes != suffixes[prev_indices]
    first_diff = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_diff)), first_diff],
        first_diff,
        suffixes.shape[1],
    )
    return np.where(prev_indices < 0, 0, lcp)
