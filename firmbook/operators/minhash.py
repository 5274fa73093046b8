"""Per-task similarity join: generate candidate pairs with MinHash LSH and verify them exactly."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# False negative rate for a pair exactly at the threshold. It drops steeply at higher similarity.
MISS_RATE = 0.02

# Each extra hash per band makes collisions of unrelated names about 17 times rarer but requires
# more bands. Use five for a few million names, six for tens of millions and eight for billions.
HASHES_PER_BAND = 5

_VALUES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme: two sets are candidates if all MinHash values match in any one band."""

    threshold: float
    hashes_per_band: int = HASHES_PER_BAND

    @property
    def bands(self) -> int:
        """The number of bands needed to stay within ``MISS_RATE``."""
        return math.ceil(-math.log(MISS_RATE) / self.threshold**self.hashes_per_band)

    def keys(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one key per band and set from flattened tokens and each set's start offset."""
        shape = (self.bands, self.hashes_per_band)
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
        )
        values = tokens.astype(np.uint32)
        keys = np.zeros((self.bands, len(offsets)), np.uint64)
        for band_keys, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                band_keys *= np.uint64(0x9E3779B97F4A7C15)
                band_keys += np.minimum.reduceat(values * multiplier, offsets)
        return keys


class MinHashSets:
    """Token sets, each with LSH band keys and a 256-bit bitmap in which every token flips one bit.

    A pair is assigned to its first matching band, and only pairs assigned to ``bands`` are found.
    """

    def __init__(
        self, tokens: pa.ChunkedArray, banding: LshBanding, bands: Sequence[int]
    ):
        self._bands = bands
        token_lists = tokens.combine_chunks()
        encoded = token_lists.flatten().dictionary_encode()
        hashes = encoded.dictionary.to_numpy().view(np.uint64)
        self._codes = encoded.indices.to_numpy()
        self._sizes = token_lists.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._keys = np.empty((banding.bands, len(token_lists)), np.uint64)
        self._bits = np.empty((4, len(token_lists)), np.uint64)
        for chunk in _iter_chunks(self._sizes):
            offsets = self._starts[chunk] - self._starts[chunk.start]
            chunk_hashes = hashes[
                self._codes[_concat_ranges(self._starts[chunk], self._sizes[chunk])]
            ]
            self._keys[:, chunk] = banding.keys(chunk_hashes, offsets)
            for word, bits in enumerate(self._bits):
                masks = (chunk_hashes >> 62 == word).astype(np.uint64) << (
                    chunk_hashes >> 56 & 63
                )
                bits[chunk] = np.bitwise_xor.reduceat(masks, offsets)

    def similar(
        self, left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (a, b, similarity) chunks of similar left and right sets, without duplicate pairs.

        ``thresholds[a]`` is set ``a``'s minimum similarity. The caller may raise it between chunks.
        """
        for band in self._bands:
            for a, b in self._plausible(self._keys[band], left, right, thresholds):
                for previous_keys in self._keys[:band]:
                    is_new = previous_keys[a] != previous_keys[b]
                    a, b = a[is_new], b[is_new]
                for chunk in _iter_chunks(self._sizes[a] + self._sizes[b]):
                    similarity = self._jaccard(a[chunk], b[chunk])
                    is_match = similarity >= thresholds[a[chunk]]
                    yield a[chunk][is_match], b[chunk][is_match], similarity[is_match]

    def _plausible(
        self,
        keys: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = left[np.argsort(keys[left])]
        right = right[np.argsort(keys[right])]
        left_keys, right_keys = keys[left], keys[right]
        starts = np.searchsorted(right_keys, left_keys)
        counts = np.searchsorted(right_keys, left_keys, "right") - starts
        left = left[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        right_bits = self._bits.take(right, axis=1)
        right_sizes = self._sizes[right]
        for chunk in _iter_chunks(counts):
            a = left[chunk]
            repeats = counts[chunk]
            right_indices = _concat_ranges(starts[chunk], counts[chunk])
            # Hamming distance is a lower bound on differing tokens and prunes most false positives.
            hamming_distance = np.zeros(len(right_indices), np.int16)
            for left_word, right_word in zip(self._bits, right_bits):
                hamming_distance += np.bitwise_count(
                    left_word[a].repeat(repeats) ^ right_word[right_indices]
                )
            max_diff_ratio = ((1 - thresholds[a]) / (1 + thresholds[a]) + 1e-9).repeat(
                repeats
            )
            max_distance = max_diff_ratio * (
                self._sizes[a].repeat(repeats) + right_sizes[right_indices]
            )
            candidates = np.flatnonzero(hamming_distance <= max_distance)
            a = a.repeat(repeats)[candidates]
            b = right[right_indices[candidates]]
            yield a[a != b], b[a != b]

    def _jaccard(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        set_indices = np.stack([a, b], axis=1).ravel()
        sizes = self._sizes[a] + self._sizes[b]
        codes = self._codes[
            _concat_ranges(self._starts[set_indices], self._sizes[set_indices])
        ]
        packed = np.sort(np.arange(len(a)).repeat(sizes) << 32 | codes)
        intersection = np.bincount(
            packed[1:][packed[1:] == packed[:-1]] >> 32, minlength=len(a)
        )
        return intersection / (sizes - intersection)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + (starts - np.cumsum(sizes) + sizes).repeat(sizes)


def _iter_chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices of items whose sizes sum to about ``_VALUES_PER_CHUNK``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // _VALUES_PER_CHUNK
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*chunk_starts, len(sizes)]))
