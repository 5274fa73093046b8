"""Vectorized word tokenization and hashing that ignores case, punctuation and whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmbook.llm.arrays import (
    sizes_to_offsets,
    flatten_to_bytes,
    members,
    sliding_uint64,
    mix64,
)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# UTF-8 lead bytes for Latin-1 symbols, general punctuation and symbols, and East Asian scripts.
_LATIN_SYMBOL_LEAD_BYTE = 0xC2
_SYMBOL_LEAD_BYTE = 0xE2
_IDEOGRAPH_LEAD_BYTES = range(0xE3, 0xEA)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray
    lengths: np.ndarray
    # Offset of each text's first word, followed by the end offset of the last text.
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize valid UTF-8 texts into alphanumeric words and hash them.

    Each ideograph is a separate word. Hashes are never zero.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    lead_indices = np.flatnonzero(
        (data == _LATIN_SYMBOL_LEAD_BYTE) | (data >= _SYMBOL_LEAD_BYTE)
    )
    for lead_byte, size in ((_LATIN_SYMBOL_LEAD_BYTE, 2), (_SYMBOL_LEAD_BYTE, 3)):
        in_word[
            lead_indices[data[lead_indices] == lead_byte, None] + np.arange(size)
        ] = False
    is_boundary[
        lead_indices[np.isin(data[lead_indices], _IDEOGRAPH_LEAD_BYTES), None] + [0, 3]
    ] = True

    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return Words(
        _hash_words(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_words] - 1) // 8
    word_idx, chunk_idx = members(tail_chunk_counts)
    word_idx = long_words[word_idx]
    offsets = 8 * chunk_idx + 8
    tail = (
        chunks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    tail_hashes = mix64(mix64(tail) + offsets.view(np.uint64))
    hashes[long_words] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1]
    )
    return mix64(hashes) | np.uint64(1)


def get_word_windows(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` word hashes per (text, start word) pair, zero-padded outside the text."""
    indices = (words.bounds[text_idx] + starts)[:, None] + np.arange(width)
    in_bounds = (indices >= words.bounds[text_idx, None]) & (
        indices < words.bounds[text_idx + 1, None]
    )
    return words.hashes.take(indices, mode="clip") * in_bounds
