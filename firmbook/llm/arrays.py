"""NumPy and Arrow helpers for code that runs on executors."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier that propagates small input differences to all higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given contiguous group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that total roughly ``target_size`` each.

    A slice may exceed the target, but by less than the size of its last item.
    """
    chunk_starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return itertools.starmap(slice, itertools.pairwise([*chunk_starts, len(sizes)]))


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` to bound intermediate array sizes."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``target_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], target_bytes)
    )
