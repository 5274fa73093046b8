"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains the labels and benchmark tables. Stage output is materialized as Parquet before the
next stage starts. Input columns, including extra ones, pass through unchanged; see each operator
for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.llm.corpus import read_table
from firmbook.llm.decontamination import drop_contaminated
from firmbook.llm.mixing import mix_documents
from firmbook.llm.quality import drop_low_quality_documents
from firmbook.llm.queries import MIXTURE_CONFIG, NUM_SHARDS, quality_model
from firmbook.llm.sharding import shuffle_into_shards
from firmbook.llm.simhash import drop_near_duplicates
from firmbook.session import build_session
from firmbook.sources.scratch import discard, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality_documents(docs, quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicate or empty texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample or truncate documents to meet each source's target. Drop texts with no words."""
    return mix_documents(docs, MIXTURE_CONFIG).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``. Duplicates are assigned independently."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. At most two stage outputs are materialized at a time."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            discard(previous_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards, one subfolder each")
    args = parser.parse_args()
    shards_df = run(build_session(), args.corpus).sortWithinPartitions("shard", "slot")
    shards_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
