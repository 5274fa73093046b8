"""Queries that run the corpus operators with production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.llm.attention import GatedAttention
from firmbook.llm.chat import render_per_participant
from firmbook.llm.corpus import read_table
from firmbook.llm.decontamination import find_leaks
from firmbook.llm.embedding_dedup import find_near_duplicate_vectors
from firmbook.llm.extraction import extract_main_text
from firmbook.llm.mixing import MixtureConfig, plan_mixture
from firmbook.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from firmbook.llm.repeats import remove_repeated_substrings
from firmbook.llm.sharding import shuffle_into_shards
from firmbook.llm.simhash import find_near_duplicate_documents
from firmbook.llm.warc import read_archive, write_archive
from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize, scratch_path

MIXTURE_CONFIG = MixtureConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
NUM_SHARDS = 16


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label (cosine similarity >= 0.93)."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.93
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report its strongest match."""
    documents = read_table(spark, folder, "documents")
    leaks = find_leaks(documents, read_table(spark, folder, "benchmark"))
    best_match = F.max(F.struct("lcs_share", "cosine", "item_id")).alias("leak")
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    top_leaks = materialize(leaks.groupBy(join_key).agg(best_match))
    flagged = lookup_join(documents.select(join_key), top_leaks, on=["key"], how="left")
    return flagged.selectExpr(
        "key.doc_id", "leak IS NOT NULL AS contaminated", "leak.*"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a scratch archive, read it back and return each record's metadata."""
    archive_path = scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0)
    return read_archive(spark, archive_path).drop("url", "payload")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_mixture(read_table(spark, folder, "documents"), MIXTURE_CONFIG)


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_per_participant(read_table(spark, folder, "conversations"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_documents(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    documents = read_table(spark, folder, "documents")
    score = quality_score(quality_model(documents, folder), "text").alias("score")
    scored = documents.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document stats and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_model(documents: DataFrame, folder: str) -> GatedAttention:
    """Train a quality model on the folder's labels, holding out a fixed quarter for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return train_quality_model(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
