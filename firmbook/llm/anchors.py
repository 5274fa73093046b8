"""Split texts into spans so that identical windows always get the same key.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer (Roberts et al., 2004): the smallest hash of any seed (short substring) it contains. The
anchor therefore depends only on the window's bytes. Adjacent windows usually share an anchor and
are grouped into one *span*.
"""

from typing import NamedTuple

import numpy as np

from firmbook.llm.arrays import HASH_MULTIPLIER, members, sliding_uint64, mix64

SEED_BYTES = 32


class AnchorSpans(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor's seed occurs twice in the span, so the span may contain duplicate windows.
    periodic: np.ndarray


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, indexed by start position."""
    hashed_len = min(length, 8)
    hashes = mix64(sliding_uint64(data) << np.uint64(64 - 8 * hashed_len))
    while hashed_len < length:
        step = min(hashed_len, length - hashed_len)
        combined_hashes = hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * hashed_len))
        combined_hashes += hashes[step:]
        hashes = combined_hashes
        hashed_len = hashed_len + step
    return hashes[: max(len(data) - length + 1, 0)].view(np.int64)


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> AnchorSpans:
    """Return spans that cover every window of the texts delimited by ``offsets`` exactly once."""
    seed_hashes = hash_substrings(data, min(SEED_BYTES, window))
    width = window - min(SEED_BYTES, window) + 1
    anchors = _sliding_minimum(seed_hashes, width)

    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1 : len(anchors)])
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    run_lengths = np.where(boundaries[:-1] < ends[text_idx], np.diff(boundaries), 0)

    # Periodic text can keep the same anchor indefinitely, so split runs every ``width`` windows.
    run_idx, chunk_idx = members(-(-run_lengths // width))
    starts = boundaries[run_idx] + chunk_idx * width
    num_windows = np.minimum(run_lengths[run_idx] - chunk_idx * width, width)
    repeats = np.flatnonzero(seed_hashes[width:] == anchors[:-1])
    is_periodic = np.searchsorted(repeats, starts + num_windows - 1) > np.searchsorted(
        repeats, starts
    )
    return AnchorSpans(
        text_idx[run_idx],
        starts - offsets[text_idx[run_idx]],
        num_windows,
        anchors[starts],
        is_periodic,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
