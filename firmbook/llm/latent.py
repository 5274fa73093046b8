"""Latent semantic analysis of passages using a distributed randomised SVD of their TF-IDF matrix.

Each text is split into *blocks* of 16 words, and every two adjacent blocks form a passage. Words
are hashed to a fixed number of terms. Term frequency is the number of blocks containing the term,
so a heavily repeated word doesn't outweigh the words around it.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmbook.llm.arrays import (
    sizes_to_offsets,
    members,
    find_run_starts,
    split_batches,
)
from firmbook.llm.sums import sum_over_tasks
from firmbook.llm.words import Words, split_words

PASSAGE_STRIDE = 16
PASSAGE_WORDS = 2 * PASSAGE_STRIDE
TEXT_BYTES_PER_STEP = 1 << 18

# Term 0 is reserved for padding and has zero weight.
_TERM_BITS = 14
NUM_TERMS = (1 << _TERM_BITS) + 1

_OVERSAMPLING = 16
_ROWS_PER_SUM = 256


class Passages(NamedTuple):
    """The passages of a batch of texts, with their sparse term-frequency matrix."""

    text: np.ndarray
    first_word: np.ndarray
    # A passage consists of the blocks in rows ``half`` and ``half + 1`` of ``terms``.
    half: np.ndarray
    terms: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the term-frequency matrix by ``dense``, which has one row per term."""
        block_sums = _sum_selected_rows(dense, self.terms)
        return block_sums[self.half] + block_sums[self.half + 1]

    def add_transposed_times(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Multiply the transposed matrix by ``dense`` (one row per passage) and add to ``out``."""
        block_sums = np.zeros((len(self.terms) + 1, dense.shape[1]), dense.dtype)
        block_sums[self.half] = dense
        block_sums[self.half + 1] += dense
        order = np.argsort(self.terms, axis=None, kind="stable")
        terms = self.terms.ravel()[order]
        starts = find_run_starts(terms)
        counts = np.diff(starts, append=len(terms))

        # Sum terms of similar frequency in one batch, padding with the all-zero row.
        widths = np.where(
            terms[starts] == 0, 0, 1 << np.ceil(np.log2(counts)).astype(int)
        )
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            rows = (
                order.take(starts[bucket, None] + np.arange(width), mode="clip")
                // PASSAGE_STRIDE
            )
            rows[np.arange(width) >= counts[bucket, None]] = len(self.terms)
            out[terms[starts[bucket]]] += _sum_selected_rows(block_sums, rows)

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row after applying the term weights."""
        passage_terms = np.sort(
            np.hstack([self.terms[self.half], self.terms[self.half + 1]], dtype="i4")
        )
        squares = np.square(weights)[passage_terms]
        repeated_squares = squares[:, 1:] * (
            passage_terms[:, 1:] == passage_terms[:, :-1]
        )
        return np.sqrt(squares.sum(axis=1) + 2 * repeated_squares.sum(axis=1))


def _sum_selected_rows(dense: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, sum the rows of ``dense`` that it selects."""
    sums = np.empty((len(indices), dense.shape[1]), dense.dtype)
    batch_size = max(1, 4 * _ROWS_PER_SUM // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        selected = dense.take(indices[start : start + batch_size].T, axis=0)
        selected.sum(axis=0, out=sums[start : start + batch_size])
    return sums


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TERM_BITS)) + 1


def split_passages(words: Words) -> Passages:
    """Split texts into overlapping passages so that any span of up to 17 words lies within one."""
    word_counts = np.diff(words.bounds)
    block_counts = np.where(
        word_counts > 0, np.maximum(-(-word_counts // PASSAGE_STRIDE), 2), 0
    )
    block_offsets = sizes_to_offsets(block_counts)
    terms = np.zeros((block_offsets[-1], PASSAGE_STRIDE), np.int32)
    padding = np.repeat(
        block_offsets[:-1] * PASSAGE_STRIDE - words.bounds[:-1], word_counts
    )
    terms.ravel()[np.arange(len(padding)) + padding] = hashes_to_term_ids(words.hashes)
    terms.sort()
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    text_idx, position = members(np.maximum(block_counts - 1, 0))
    return Passages(
        text_idx,
        position * PASSAGE_STRIDE,
        block_offsets[text_idx] + position,
        terms.astype(np.uint16),
    )


class LatentSpace(NamedTuple):
    idf: np.ndarray
    # Right singular vectors, with each term's row scaled by its IDF weight.
    projection: np.ndarray
    # L2 norm of the TF-IDF vector of an average corpus passage.
    usual_norm: float

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        return passages.times(self.projection) / passages.norms(self.idf)[:, None]


class Sketch(NamedTuple):
    """The TF-IDF Gram matrix multiplied by random probe vectors, averaged over passages."""

    idf: np.ndarray
    usual_norm: float
    products: np.ndarray
    seed: int


def sketch_corpus(corpus: DataFrame, rank: int, seed: int = 0) -> Sketch:
    """Sketch all passages of the ``text`` column, in one pass for IDF and one for the products."""
    idf, typical_norm = _compute_idf(corpus)

    def accumulate_products(products: np.ndarray, batch: pa.RecordBatch) -> None:
        chunks = split_batches([batch], 4 * TEXT_BYTES_PER_STEP)
        passage_batches = (
            split_passages(split_words(chunk["text"])) for chunk in chunks
        )
        _accumulate_gram_products(products, passage_batches, idf, seed)

    products = sum_over_tasks(
        corpus, accumulate_products, (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    products /= max(products[0, 0], 1)
    return Sketch(idf, typical_norm, products, seed)


def fit_latent_space(corpus: Sketch, queries: Passages) -> LatentSpace:
    """Compute the leading right singular vectors of the corpus passages and queries combined.

    The queries get the same total weight as the corpus; otherwise the space would barely represent
    them. The Nyström method recovers the vectors from the sketch (Tropp et al., 2017), so a space
    can be fitted for new queries without another pass over the corpus.
    """
    idf, typical_norm, products, seed = corpus
    width = products.shape[1]
    products = products * len(queries.half)
    _accumulate_gram_products(products, [queries], idf, seed)
    core = _weighted_probes(idf, width, seed).T @ products
    products *= idf[:, None]
    basis = _top_eigenvectors(products, core, width - _OVERSAMPLING)
    return LatentSpace(idf, np.multiply(basis, idf[:, None], out=basis), typical_norm)


def _weighted_probes(idf: np.ndarray, width: int, seed: int) -> np.ndarray:
    probes = np.random.default_rng(seed).standard_normal((NUM_TERMS, width), np.float32)
    return np.multiply(probes, idf[:, None], out=probes)


def _accumulate_gram_products(
    out: np.ndarray, passage_batches: Iterable[Passages], idf: np.ndarray, seed: int
) -> None:
    probes = _weighted_probes(idf, out.shape[1], seed)
    for passages in passage_batches:
        projections = passages.times(probes) / np.square(passages.norms(idf))[:, None]
        passages.add_transposed_times(projections, out)
        # Store the passage count in the padding term's otherwise unused row.
        out[0, 0] += len(projections)


def _compute_idf(corpus: DataFrame) -> tuple[np.ndarray, float]:
    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches([batch], TEXT_BYTES_PER_STEP):
            terms = split_passages(split_words(chunk["text"])).terms
            counts += np.bincount(terms.ravel(), minlength=NUM_TERMS)

    counts = sum_over_tasks(corpus, accumulate_counts, (NUM_TERMS,))
    num_blocks = counts.sum() / PASSAGE_STRIDE
    idf = np.log((num_blocks + 2) / (counts + 1))
    idf[0] = 0
    return idf.astype(np.float32), float(
        np.sqrt(2 * counts @ np.square(idf) / max(num_blocks, 1))
    )


def _top_eigenvectors(sketch: np.ndarray, core: np.ndarray, rank: int) -> np.ndarray:
    """Approximate the leading eigenvectors of a Gram matrix G from G P and P' G P, for probes P."""
    factor = sketch @ _inverse_sqrt(core)
    return factor @ _inverse_sqrt(factor.T @ factor)[:, :rank]


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return eigenvectors divided by sqrt(eigenvalue), in descending order of eigenvalue.

    Components whose eigenvalues are small enough to be numerical noise are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    significant = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1]
    return (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])).astype(
        gram.dtype
    )
