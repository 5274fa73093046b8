"""SparkSession helpers and configuration tuned for the registry jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Performance tuning for large jobs; none of these settings affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Whole-stage codegen over wide rows can generate methods too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Ten tables and iterative jobs exceed the default cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning is CPU-intensive, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Every runtime plan update generates explain output for listeners, which is slow for wide rows.
    "spark.sql.ui.explainMode": "simple",
    # Avoid launching one file listing task per month partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The lookup streams keep every request ID in state, which must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Jobs also run on any other session, unmodified."""
    builder = SparkSession.builder.appName("firmbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session in the same application, copying the config with ``settings`` overrides."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a cloned session so that it executes with the given settings."""
    spark = df.sparkSession
    database = spark.conf.get("spark.sql.globalTempDatabase")
    view = f"firmbook_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return clone_session(spark, settings).table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
