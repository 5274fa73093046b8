"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent space
(see ``latent``). A candidate is a leak if the document contains most of the item's passage in
order, or about half of it with most of the item's answer nearby. The corpus is never shuffled. It
is scanned twice to fit the latent space, and once per benchmark block.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.llm.arrays import split_batches
from firmbook.llm.corpus import exclude_ids
from firmbook.llm.latent import (
    PASSAGE_STRIDE,
    PASSAGE_WORDS,
    TEXT_BYTES_PER_STEP,
    LatentSpace,
    Passages,
    Sketch,
    fit_latent_space,
    sketch_corpus,
    split_passages,
    hashes_to_term_ids,
)
from firmbook.llm.words import Words, split_words, get_word_windows
from firmbook.operators.frames import union_all
from firmbook.sources.scratch import materialize

logger = logging.getLogger(__name__)

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, cosine double, lcs_share double, answer_found boolean"

_QUERY_BATCH_SIZE = 1024
_CANDIDATE_BATCH_SIZE = 4096

# An item without an answer is treated as a cloze test, with this many trailing words as the answer.
_CLOZE_WORDS = 4


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving candidate passages and confirming them as leaks."""

    rank: int = 128
    # Minimum cosine similarity for a candidate, relative to a verbatim copy in typical text.
    cosine_share: float = 0.4
    # Minimum longest common subsequence (LCS) length as a fraction of the item's passage, without
    # and with a matching answer.
    lcs_share: float = 0.75
    lcs_share_with_answer: float = 0.5
    # Fraction of an answer's words that must appear in order within a window twice its length.
    answer_share: float = 0.75
    # Minimum number of matching words. Shorter matches are common phrases, not evidence of a leak.
    min_words: int = 8
    # Minimum fraction of the passage's squared IDF that the shared words must cover. This rules
    # out matches made up of frequent words.
    weight_share: float = 0.25


class _BenchmarkIndex(NamedTuple):
    space: LatentSpace
    item_ids: pa.Array
    # Per item: the answer's word hashes and its maximum distance from a match, in words.
    answers: list[np.ndarray]
    reach: np.ndarray
    # Per benchmark passage.
    item: np.ndarray
    words: np.ndarray
    weight_shares: np.ndarray
    directions: np.ndarray
    min_cosines: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Return the best match per leaked pair as (doc_id, item_id, cosine, lcs_share, answer_found).

    ``documents`` has (doc_id, text); ``benchmark`` has (item_id, text) and optionally ``answer``.
    Matching ignores case, punctuation and whitespace. The benchmark is broadcast in blocks of about
    ``block_bytes``, and the corpus is scanned once per block.

    Items with fewer than ``min_words`` words have their answer appended before the search, so a
    passage from that answer also counts as a leak. Items that are still too short never match, and
    their count is logged as a warning.

    Null documents never match. Texts are never truncated. Rows with the same id, including null,
    are reported together. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    corpus = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
        F.make_valid_utf8(answer.cast("string")).alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 64)
    ).first()[0]
    if not total_bytes:
        return documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    sketch = sketch_corpus(corpus.select("text"), criteria.rank)
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_expr = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    leak_dfs, num_too_short = [], 0
    for block in range(num_blocks):
        block_items = _append_answers_to_short_items(
            items.filter(block_expr == block).toArrow(), criteria
        )
        num_too_short += np.count_nonzero(_is_short(block_items, criteria))
        leak_dfs.append(_search_corpus(corpus, sketch, block_items, criteria))
    if num_too_short:
        logger.warning(
            "%d benchmark items have too few words to be searched for", num_too_short
        )
    best_match = F.max(F.struct("lcs_share", "answer_found", "cosine")).alias("best")
    return (
        union_all(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select(
            "doc_id", "item_id", "best.cosine", "best.lcs_share", "best.answer_found"
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_leaks``, preserving all columns."""
    contaminated_ids = (
        find_leaks(documents, benchmark, criteria).select("doc_id").distinct()
    )
    return exclude_ids(documents, materialize(contaminated_ids))


def _is_short(items: pa.Table, criteria: LeakCriteria) -> np.ndarray:
    return (
        np.diff(split_words(items["text"].combine_chunks()).bounds) < criteria.min_words
    )


def _append_answers_to_short_items(items: pa.Table, criteria: LeakCriteria) -> pa.Table:
    """Append the answer to the text of each item with fewer than ``min_words`` words."""
    text, answer = (
        items[name].cast(pa.string()).fill_null("") for name in ("text", "answer")
    )
    text_with_answer = pc.binary_join_element_wise(text, answer, " ")
    query_text = pc.if_else(
        pa.array(_is_short(items, criteria)), text_with_answer, text
    )
    return items.drop_columns("text").append_column("text", query_text)


def _search_corpus(
    corpus: DataFrame, sketch: Sketch, items: pa.Table, criteria: LeakCriteria
) -> DataFrame:
    spark = corpus.sparkSession
    words = split_words(items["text"].combine_chunks())
    if not len(words.hashes):
        return spark.createDataFrame([], _LEAKS_SCHEMA)
    broadcast_index = spark.sparkContext.broadcast(
        cloudpickle.dumps(_index(sketch, items, words, criteria))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = cloudpickle.loads(broadcast_index.value)
        for batch in split_batches(batches, TEXT_BYTES_PER_STEP):
            yield from _find_batch_leaks(batch, index, criteria)

    leaks = materialize(corpus.mapInArrow(search_partition, _LEAKS_SCHEMA))
    broadcast_index.destroy()
    return leaks


def _index(
    sketch: Sketch, items: pa.Table, words: Words, criteria: LeakCriteria
) -> _BenchmarkIndex:
    passages = split_passages(words)
    space = fit_latent_space(sketch, passages)
    embeddings = space.embed(passages)
    self_cosines = np.maximum(
        np.linalg.norm(embeddings, axis=1), np.finfo(np.float32).tiny
    )
    norms = passages.norms(space.idf)
    verbatim_cosines = self_cosines * norms / np.maximum(norms, space.usual_norm)

    answer_words = split_words(items["answer"].combine_chunks())
    answers = [
        answer if len(answer) else text[-_CLOZE_WORDS:]
        for text, answer in zip(
            np.split(words.hashes, words.bounds[1:-1]),
            np.split(answer_words.hashes, answer_words.bounds[1:-1]),
        )
    ]
    windows = get_word_windows(words, passages.text, passages.first_word, PASSAGE_WORDS)
    has_min_words = np.count_nonzero(windows, axis=1) >= criteria.min_words
    weights = np.square(space.idf)[hashes_to_term_ids(windows)] * (windows != 0)
    return _BenchmarkIndex(
        space,
        items["item_id"].combine_chunks(),
        answers,
        reach=np.diff(words.bounds) + np.diff(answer_words.bounds) + 2 * PASSAGE_WORDS,
        item=passages.text[has_min_words],
        words=windows[has_min_words],
        weight_shares=(weights / weights.sum(axis=1, keepdims=True))[has_min_words],
        directions=(embeddings / self_cosines[:, None])[has_min_words],
        min_cosines=criteria.cosine_share * verbatim_cosines[has_min_words],
    )


def _find_candidates(
    passages: Passages, index: _BenchmarkIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidates in batches of (passage index, benchmark passage index, cosine) arrays."""
    embeddings = index.space.embed(passages)
    for query_start in range(0, len(index.item), _QUERY_BATCH_SIZE):
        queries = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        cosines = embeddings @ index.directions[queries].T
        candidates = np.flatnonzero(cosines >= index.min_cosines[queries])
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
            passage_idx, query_idx = np.unravel_index(batch, cosines.shape)
            yield passage_idx, query_start + query_idx, cosines[passage_idx, query_idx]


def _find_batch_leaks(
    batch: pa.RecordBatch, index: _BenchmarkIndex, criteria: LeakCriteria
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    passages = split_passages(words)

    def has_answer(doc_idx: int, offset: int, item_idx: int) -> bool:
        doc_words = words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
        context = doc_words[
            max(offset - index.reach[item_idx], 0) : offset + index.reach[item_idx]
        ]
        return contains_answer(context, index.answers[item_idx], criteria.answer_share)

    for passage_idx, query_idx, cosine in _find_candidates(passages, index):
        doc_idx, offsets, item_idx = (
            passages.text[passage_idx],
            passages.first_word[passage_idx],
            index.item[query_idx],
        )
        windows = get_word_windows(
            words, doc_idx, offsets - PASSAGE_STRIDE, 2 * PASSAGE_WORDS
        )
        lcs_ratios = _compute_lcs_ratios(
            index.words[query_idx], index.weight_shares[query_idx], windows, criteria
        )
        answer_mask = lcs_ratios >= min(
            criteria.lcs_share_with_answer, criteria.lcs_share
        )
        answer_mask[answer_mask] = list(
            map(
                has_answer,
                doc_idx[answer_mask],
                offsets[answer_mask],
                item_idx[answer_mask],
            )
        )
        if (is_leak := answer_mask | (lcs_ratios >= criteria.lcs_share)).any():
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "item_id": index.item_ids.take(item_idx),
                    "cosine": cosine.astype(np.float64),
                    "lcs_share": lcs_ratios,
                    "answer_found": answer_mask,
                }
            ).filter(is_leak)


def _compute_lcs_ratios(
    patterns: np.ndarray,
    weight_shares: np.ndarray,
    texts: np.ndarray,
    criteria: LeakCriteria,
) -> np.ndarray:
    """Return LCS length over pattern length, or 0 if the shared words are too few or too common."""
    lcs_lengths = common_subsequence_lengths(patterns, texts)
    significant = lcs_lengths >= criteria.min_words
    is_shared = (patterns[significant, :, None] == texts[significant, None, :]).any(
        axis=2
    )
    significant[significant] = (weight_shares[significant] * is_shared).sum(
        axis=1
    ) >= criteria.weight_share
    return lcs_lengths * significant / np.count_nonzero(patterns, axis=1)


def contains_answer(text: np.ndarray, answer: np.ndarray, share: float) -> bool:
    """Return whether ``text`` contains at least the fraction ``share`` of ``answer``.

    Both are arrays of word hashes. Long answers are matched in chunks.
    """
    if answer.tobytes() in text.tobytes():
        return True
    num_matched = 0
    for chunk in np.array_split(answer, math.ceil(len(answer) / PASSAGE_WORDS)):
        starts = np.flatnonzero((text[:, None] == chunk).any(axis=1))
        width = 2 * len(chunk)
        windows = np.pad(text, (0, width))[starts[:, None] + np.arange(width)]
        patterns = np.tile(
            np.pad(chunk, (0, PASSAGE_WORDS - len(chunk))), (len(starts), 1)
        )
        num_matched += int(common_subsequence_lengths(patterns, windows).max(initial=0))
    return num_matched >= share * len(answer)


def common_subsequence_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute row-wise LCS lengths with a bit-parallel algorithm (Hyyrö, 2004).

    Zeros are padding. ``patterns`` must have ``PASSAGE_WORDS`` columns.
    """
    equal = (texts[:, :, None] == patterns[:, None, :]) & (patterns != 0)[:, None, :]
    unmatched = np.full(len(patterns), 0xFFFFFFFF, np.uint32)
    for match_masks in (
        np.packbits(equal, axis=2, bitorder="little").view("<u4")[:, :, 0].T
    ):
        hits = unmatched & match_masks
        unmatched = (unmatched + hits) | (unmatched - hits)
    return np.bitwise_count(~unmatched)
