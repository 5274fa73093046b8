"""Document quality classifier that learns passage weights from document-level labels.

Each passage is encoded and weighted by gated attention (see ``attention``), so a low-quality section
can determine a long document's score without passage-level labels. Scoring takes a single pass with
no shuffle and reads only the text column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    split_batches,
    chunk_texts,
)
from firmbook.llm.attention import GatedAttention, fit
from firmbook.llm.features import NUM_FEATURES, PASSAGE_BYTES, extract_passage_features

QUALITY_THRESHOLD = 0.7

_TEXT_BYTES_PER_STEP = 1 << 17


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 60_000,
    steps: int = 1500,
    seed: int = 0,
) -> GatedAttention:
    """Train a model on (doc_id, text) rows that have a (doc_id, quality) label of 0 or 1.

    Whole documents are sampled by hash, up to ``max_documents`` documents and ``max_passages``
    passages in total. Training is deterministic for a given set of rows. Null ids and other label
    values are ignored, duplicate rows count once, and conflicting labels for an id resolve to 0.
    With no negative examples, the model accepts every document.
    """
    texts = documents.select("doc_id", _to_valid_utf8("text").alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text", F.lit(seed)))
    num_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    candidates = (
        texts.select("doc_id", "draw", num_passages.alias("passages"))
        .join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct(),
            "doc_id",
        )
        .groupBy("draw", "passages")
        .agg(F.min("quality").alias("label"))
        .filter(F.col("passages") <= max_passages)
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    sample = candidates.filter(
        np.cumsum(candidates["passages"].to_numpy()) <= max_passages
    )
    sample_keys = F.broadcast(
        documents.sparkSession.createDataFrame(sample.select(["draw"]))
    )
    encoded = (
        texts.join(sample_keys, "draw", "left_semi")
        .dropDuplicates(["draw"])
        .mapInArrow(_encode_features, "draw bigint, features binary")
        .toArrow()
        .sort_by("draw")
    )
    data, offsets = flatten_to_bytes(encoded["features"].combine_chunks())
    features = data.view(np.float16).reshape(-1, NUM_FEATURES)
    passage_counts = np.diff(offsets) // (NUM_FEATURES * features.itemsize)
    return fit(features, passage_counts, sample["label"].to_numpy(), steps, seed)


def quality_score(model: GatedAttention, text: Column | str) -> Column:
    """Return the predicted probability that a text has label 1.

    Texts are never truncated, and identical texts get the same score. Null and empty texts are
    scored as a single empty passage.
    """

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in chunk_texts(texts, _TEXT_BYTES_PER_STEP):
            scores[chunk] = model.forward(
                *extract_passage_features(texts[chunk])
            ).scores
        return pa.array(scores)

    return score_texts(_to_valid_utf8(text))


def drop_low_quality_documents(
    documents: DataFrame, model: GatedAttention, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns.

    Each row, including duplicates, is scored on its text alone. Empty input returns an empty result.
    """
    return documents.filter(quality_score(model, "text") >= threshold)


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
        features, passage_counts = extract_passage_features(batch["text"])
        packed = features.astype(np.float16).view(np.uint8)
        encoded = to_binary_array(
            packed.ravel(), sizes_to_offsets(passage_counts) * packed.shape[1]
        )
        yield pa.record_batch({"draw": batch["draw"], "features": encoded})
