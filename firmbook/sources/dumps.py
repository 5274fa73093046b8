"""Read dump files of any size into a DataFrame of numbered lines, using parallel input splits.

A first pass counts the lines in each split to compute line number offsets. The data is not copied,
so the files must not change while a job runs.
"""

import io
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmbook.operators.frames import create_small_dataframe, union_all
from firmbook.operators.joins import broadcast_if_small
from firmbook.session import clone_session
from firmbook.sources.files import FileInfo, arrow_uri, escape_glob, exists
from firmbook.sources.scratch import materialize, reopen

READ_ATTEMPTS = 3
RANGE_BYTES = 64 * 1024 * 1024

# Spark's line reader strips the UTF-8 BOM at the start of a file.
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Matches the names of files that Spark's line reader would skip or decompress.
_SPECIAL_NAME = re.compile(
    r"(/_[^/]*|\.(_copying_|gz|gzip|bz2|deflate|lz4|snappy|zstd?))$", re.I
)

_SCAN_SCHEMA = (
    "path string, size_bytes bigint, split bigint, position bigint, conteudo binary"
)


class DumpLines(NamedTuple):
    """The (path, linha, conteudo) rows and line counts of the files that were fully read."""

    lines: DataFrame
    line_counts: dict[str, int]


def read_dump_lines(
    spark: SparkSession, files: Sequence[FileInfo], attempts: int = READ_ATTEMPTS
) -> DumpLines:
    """Read each file as LF-delimited lines of raw bytes, regardless of its name.

    Missing or partially read files are retried. After the last attempt they are skipped entirely,
    without failing the job.
    """
    # Pin the splits, which otherwise depend on the executor count and may change between passes.
    min_partitions = str(spark.sparkContext.defaultParallelism)
    scan_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": min_partitions}
    )
    materialized_df = materialize(
        _get_complete_file_splits(_scan(scan_session, files, tolerant=True))
    )
    splits_df = reopen(materialized_df, spark)
    line_counts = dict(
        splits_df.filter("lines_before = 0").select("path", "line_count").collect()
    )
    if len(line_counts) == len(files):
        return DumpLines(
            _add_line_numbers(splits_df, _scan(scan_session, files, tolerant=False)),
            line_counts,
        )

    results = [
        read_dump_lines(
            spark, [file for file in files if file.path in line_counts], attempts
        )
    ]
    if attempts > 1:
        failed_files = [file for file in files if file.path not in line_counts]
        results.append(read_dump_lines(spark, failed_files, attempts - 1))
    merged_counts = {
        path: count for result in results for path, count in result.line_counts.items()
    }
    return DumpLines(union_all(result.lines for result in results), merged_counts)


def _add_line_numbers(splits_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    line_number = (
        F.col("lines_before") + F.col("position") - F.col("first_position") + 1
    )
    bom = F.when(F.col("lost_mark") & (line_number == 1), _BYTE_ORDER_MARK).otherwise(
        b""
    )
    content = F.concat(bom, "conteudo")
    # A trailing line feed implies a final empty line, which the readers omit.
    needs_trailing_line = F.col("ends_with_line_feed") & (
        line_number == F.col("line_count") - 1
    )
    contents = F.when(needs_trailing_line, F.array(content, F.lit(b""))).otherwise(
        F.array(content)
    )
    return (
        broadcast_if_small(splits_df)
        .join(lines_df.hint("merge"), ["path", "split"])
        .select("path", line_number.alias("linha"), F.posexplode(contents))
        .selectExpr("path", "linha + pos AS linha", "col AS conteudo")
    )


def _scan(spark: SparkSession, files: Sequence[FileInfo], tolerant: bool) -> DataFrame:
    """Read lines with their input split and a consecutive position within that split.

    Both are deterministic across scans of the same files. A ``tolerant`` scan skips unreadable data.
    """
    special_files = {
        file
        for file in files
        if _SPECIAL_NAME.search(file.path) or file.size_bytes == len(_BYTE_ORDER_MARK)
    }
    lines_df = _scan_as_text(
        spark, [file.path for file in files if file not in special_files], tolerant
    )
    return (
        lines_df.union(_scan_ranges(spark, sorted(special_files), tolerant))
        if special_files
        else lines_df
    )


def _scan_as_text(
    spark: SparkSession, paths: Sequence[str], tolerant: bool
) -> DataFrame:
    reader = spark.read.options(
        ignoreCorruptFiles=tolerant, ignoreMissingFiles=tolerant
    )
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    try:
        lines_df = reader.text([escape_glob(path) for path in paths], lineSep="\n")
    except AnalysisException:
        existing_paths = [path for path in paths if exists(spark, path)]
        if not tolerant or len(existing_paths) == len(paths):
            raise
        return _scan_as_text(spark, existing_paths, tolerant)
    return lines_df.select(
        F.url_decode(encoded_path).alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").cast("binary").alias("conteudo"),
    )


def _scan_ranges(
    spark: SparkSession, files: Sequence[FileInfo], tolerant: bool
) -> DataFrame:
    """Read files directly with PyArrow. Each task reads the lines that start in its byte range."""

    def read_range(
        path: str, uri: str, size: int, start: int
    ) -> Iterator[pa.RecordBatch]:
        file_system, file_path = FileSystem.from_uri(uri)
        with io.BufferedReader(file_system.open_input_file(file_path), 1 << 20) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            lines_read = 0
            while (remaining_bytes := start + RANGE_BYTES - file.tell()) > 0:
                if not (
                    block := file.read(min(remaining_bytes, 1 << 20) - 1)
                    + file.readline()
                ):
                    break
                lines = block.removesuffix(b"\n").split(b"\n")
                constants = (
                    pa.repeat(value, len(lines)) for value in (path, size, start)
                )
                columns = [
                    *constants,
                    pa.array(range(lines_read, lines_read + len(lines))),
                    pa.array(lines),
                ]
                yield pa.record_batch(columns, re.findall(r"(\w+) \w+", _SCAN_SCHEMA))
                lines_read += len(lines)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from read_range(**byte_range)
            except OSError:
                if not tolerant:
                    raise

    ranges = [
        (path, arrow_uri(path), size, start)
        for path, size in files
        for start in range(0, size, RANGE_BYTES)
    ]
    ranges_df = create_small_dataframe(
        spark, ranges, "path string, uri string, size bigint, start bigint"
    )
    return ranges_df.repartition(len(ranges)).mapInArrow(read_partition, _SCAN_SCHEMA)


def _get_complete_file_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line offset, keeping only files whose bytes read match the file size."""
    splits_df = lines_df.groupBy("path", "size_bytes", "split").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("lines"),
        F.sum(F.length("conteudo") + 1).alias("bytes_with_line_feeds"),
    )
    file_window = Window.partitionBy("path")
    unread_bytes = F.col("size_bytes") - F.sum("bytes_with_line_feeds").over(
        file_window
    )
    ends_with_line_feed = unread_bytes.isin(0, len(_BYTE_ORDER_MARK))
    ends_without_line_feed = (unread_bytes + 1).isin(0, len(_BYTE_ORDER_MARK))
    return splits_df.select(
        "path",
        "split",
        "first_position",
        (F.sum("lines").over(file_window.orderBy("split")) - F.col("lines")).alias(
            "lines_before"
        ),
        (F.sum("lines").over(file_window) + ends_with_line_feed.cast("int")).alias(
            "line_count"
        ),
        ends_with_line_feed.alias("ends_with_line_feed"),
        (unread_bytes > 0).alias("lost_mark"),
        (ends_with_line_feed | ends_without_line_feed).alias("is_complete"),
    ).filter("is_complete")
