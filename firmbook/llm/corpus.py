"""Read corpus tables, and filter or deduplicate their rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.joins import broadcast_if_small
from firmbook.sources.files import escape_glob
from firmbook.sources.scratch import materialize_observing

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``ids``, a materialized single-column DataFrame (null-safe)."""
    return _join_on_ids(df, ids, "left_anti")


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each id, dropping null ids.

    Only the id column and rows with duplicate ids are shuffled.
    """
    df = df.filter(F.col(id_column).isNotNull())
    counts = df.groupBy(id_column).count()
    duplicate_ids, num_duplicates = materialize_observing(
        counts.filter("count > 1").drop("count"), F.count("*")
    )
    if not num_duplicates:
        return df
    max_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("row")
    deduplicated = (
        _join_on_ids(df, duplicate_ids, "left_semi").groupBy(id_column).agg(max_row)
    )
    return exclude_ids(df, duplicate_ids).union(deduplicated.select("row.*"))


def _join_on_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (join_key,) = ids.columns
    return df.join(broadcast_if_small(ids), df[join_key].eqNullSafe(ids[join_key]), how)
