"""File metadata helpers that use the Hadoop FileSystem API to support any path Spark can read."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_MAX_FOOTERS_READ = 32


class FileInfo(NamedTuple):
    path: str
    size_bytes: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified path to a PyArrow file system URI."""
    return quote(qualified_path, safe="/:@").replace("s3a://", "s3://")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in matches)


def walk(spark: SparkSession, folder: str) -> Iterator[FileInfo]:
    """Recursively yield every file in a folder, including hidden and empty files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        path = status.getPath().toString()
        if status.isDirectory():
            yield from walk(spark, path)
        else:
            yield FileInfo(path, status.getLen())


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the Spark part files in a folder, excluding subfolders."""
    file_system, pattern = resolve_hadoop_path(spark, f"{escape_glob(folder)}/part-*")
    return sum(status.getLen() for status in file_system.globStatus(pattern))


def input_bytes(df: DataFrame) -> float:
    """Return the total size of a DataFrame's input files, or infinity if it has a non-file source.

    Sizes come from Spark's existing file listing.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        (
            int(node.stats().sizeInBytes())
            if node.nodeName() == "LogicalRelation"
            else math.inf
        )
        for node in map(leaf_nodes.apply, range(leaf_nodes.size()))
    )


def row_group_sizes(df: DataFrame, max_bytes: int) -> list[int] | None:
    """Return the row count of each row group in a DataFrame's input, from the Parquet footers.

    Return None if the files aren't known to be Parquet, exceed ``max_bytes`` in total, or are so
    numerous that a Spark job would be faster than reading their footers sequentially.
    """
    if input_bytes(df) > max_bytes:
        return None
    paths = [unquote(uri) for uri in df.inputFiles()]
    if len(paths) > _MAX_FOOTERS_READ or not all(
        path.endswith(".parquet") for path in paths
    ):
        return None
    reader = getattr(
        df.sparkSession._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    row_counts = []
    for path in paths:
        file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        row_groups = reader.readFooter(file_system.getConf(), hadoop_path).getBlocks()
        row_counts += [
            row_groups.get(index).getRowCount() for index in range(row_groups.size())
        ]
    return row_counts
