"""Passage features for the quality model: character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from firmbook.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    flatten_to_bytes,
    members,
    mix64,
)
from firmbook.llm.words import split_words

PASSAGE_BYTES = 400

_BYTE_CLASSES = [
    *(char.encode() for char in string.punctuation + " \n"),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xE0)),
    bytes(range(0xE0, 0x100)),
    bytes(range(0x100)),
]
_CLASS_OF_BYTE = np.array(
    [
        next(class_id for class_id, chars in enumerate(_BYTE_CLASSES) if byte in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 16
_VOCABULARY_BITS = 6

NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTHS + (1 << _VOCABULARY_BITS) + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Texts must be valid UTF-8 and are split into passages of roughly equal length. An empty or null
    text produces one passage.
    """
    data, offsets = flatten_to_bytes(texts)
    text_sizes = np.diff(offsets)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    text_idx, position = members(passage_counts)
    split_offsets = np.append(
        offsets[text_idx] + text_sizes[text_idx] * position // passage_counts[text_idx],
        len(data),
    )
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    while is_continuation_byte[split_offsets].any():
        split_offsets += is_continuation_byte[split_offsets]

    words = split_words(to_binary_array(data, split_offsets).view(pa.string()))
    passage_sizes = np.diff(split_offsets)
    word_counts = np.diff(words.bounds)
    passage_idx = np.repeat(np.arange(len(text_idx)), word_counts)
    prev_hashes = np.roll(words.hashes, 1)
    word_position = np.arange(len(passage_idx)) - words.bounds[passage_idx]
    trigrams = mix64(mix64(np.roll(prev_hashes, 1)) + prev_hashes) + words.hashes
    repeat_flags = [
        (words.hashes == prev_hashes) & (word_position > 0),
        _is_repeat_in_group(words.hashes, passage_idx),
        _is_repeat_in_group(
            np.where(word_position > 1, trigrams, 0), text_idx[passage_idx]
        )
        & (word_position > 1),
    ]
    features = [
        _category_fractions(_CLASS_OF_BYTE[data], len(_BYTE_CLASSES), passage_sizes),
        _category_fractions(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, word_counts
        ),
        _category_fractions(
            words.hashes >> (64 - _VOCABULARY_BITS), 1 << _VOCABULARY_BITS, word_counts
        )
        / 16,
        *(_category_fractions(flags, 2, word_counts)[:, 1:] for flags in repeat_flags),
        passage_sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), passage_counts


def _category_fractions(
    categories: np.ndarray, num_categories: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each category within consecutive groups of the given sizes."""
    bins = np.repeat(np.arange(len(group_sizes)) * num_categories, group_sizes)
    np.add(bins, categories, out=bins, dtype=np.int64, casting="unsafe")
    counts = np.bincount(bins, minlength=len(group_sizes) * num_categories).reshape(
        -1, num_categories
    )
    return counts / np.maximum(group_sizes, 1)[:, None]


def _is_repeat_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return whether each hash occurred earlier in its group."""
    index_bits = np.uint64(len(hashes).bit_length())
    keys = (hashes + group_ids.view(np.uint64) * HASH_MULTIPLIER) << index_bits
    keys = np.sort(keys | np.arange(len(keys), dtype=np.uint64))
    duplicate_keys = keys[1:][keys[1:] >> index_bits == keys[:-1] >> index_bits]
    is_repeat = np.zeros(len(keys), bool)
    is_repeat[duplicate_keys & ((1 << index_bits) - 1)] = True
    return is_repeat
