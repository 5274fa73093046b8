"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

They are Parquet tables rather than cached blocks, so they outlive executors, cut lineage, allow
column pruning and give the optimizer true sizes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from firmbook.session import with_settings
from firmbook.sources.files import escape_glob, resolve_hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmbook-"))
    return sc.getCheckpointDir()


def _run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    shared_folder = _get_shared_folder(spark).rstrip("/")
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/firmbook-{uuid.uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders[run_key] = folder
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the current scope or application ends."""
    parent = _scope_folder.get() or _run_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate tables to a new folder and delete it when the block exits."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove(spark, folder)


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once."""
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.partitionBy(*partition_by).parquet(path)
    return _read_materialized(spark, path, frame.schema)


def extend(
    materialized_df: DataFrame, new_rows_df: DataFrame, *partition_by: str
) -> DataFrame:
    """Append rows to a DataFrame returned by ``materialize``. Missing columns are read as null."""
    path = _table_paths[materialized_df]
    new_rows_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return _read_materialized(
        materialized_df.sparkSession, path, materialized_df.schema
    )


def materialize_freeing_shuffles(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files as soon as it is written."""
    cleanup_enabled_df = with_settings(frame, {_SHUFFLE_CLEANUP: "true"})
    return reopen(materialize(cleanup_enabled_df), frame.sparkSession)


def materialize_observing(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric during the same write."""
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


def reopen(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a DataFrame returned by ``materialize`` into another session."""
    return _read_materialized(
        spark, _table_paths[materialized_df], materialized_df.schema
    )


def discard(materialized_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``materialize``. It must not be read again."""
    _remove(materialized_df.sparkSession, _table_paths.pop(materialized_df))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can free finished jobs' shuffle files before its periodic cleanup."""
    spark._jvm.System.gc()


def _read_materialized(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    materialized_df = spark.read.schema(schema).parquet(escape_glob(path))
    _table_paths[materialized_df] = path
    return materialized_df


def _remove(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
