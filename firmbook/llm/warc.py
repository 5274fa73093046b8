"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive is a directory containing ``bundles/*.warc.zst`` and ``index``, a Parquet table that maps
each record id to its bundle, frame and offset within the frame. Reading one record requires only
the bundle's seek table and one frame. Any file system accessible to both Spark and pyarrow works.

Bundles are content-addressed, published atomically and visible only through the index, which Spark
commits. Failed or duplicate task attempts therefore cannot corrupt an archive.
"""

import datetime
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmbook.llm.corpus import deduplicate_by_id
from firmbook.llm.seekable import BundleReader, BundleWriter
from firmbook.llm.warc_records import (
    CAPTURE_SCHEMA,
    RECORD_ID_PREFIX,
    decode_record,
    encode_record,
)
from firmbook.operators.joins import broadcast_if_small, lookup_join, restrict_to
from firmbook.sources import files
from firmbook.sources.scratch import materialize

_INDEX_SCHEMA = (
    "record_id string, frame bigint, offset bigint, length bigint, bundle string"
)

# Number of consecutive frames in a bundle that are assigned to the same read task.
_FRAMES_PER_READ = 8


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 * 1024,
    bundle_bytes: int = 64 * 1024 * 1024,
) -> None:
    """Write one record per (page_id, url, html) row to a new archive, with html as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records that refer to it.
    Records are timestamped with ``captured_at``, which defaults to the current time.

    Null html is written as an empty payload, and payloads are never split across frames. A missing
    url is read back as null, and characters that are invalid in a URI are percent-encoded. Rows
    with a null id are dropped, and for duplicate ids the greatest (payload, url) is kept. Other
    columns are ignored. Empty input produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = deduplicate_by_id(
        pages.select("page_id", "url", payload), "page_id", "payload", "url"
    )
    revisits = broadcast_if_small(_find_revisits(df, min_revisit_bytes))
    bundles_uri = _bundle_folder(pages.sparkSession, archive_dir)
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, entries = BundleWriter(frame_bytes), []
        for page_id, url, content, refers_to in _iter_rows(batches):
            record = encode_record(page_id, url, content, refers_to, warc_date)
            entries.append(
                (f"{RECORD_ID_PREFIX}{page_id}", *bundle.add(record), len(record))
            )
            if len(bundle.compressed) >= bundle_bytes:
                yield _write_bundle(bundle, entries, bundles_uri)
                bundle, entries = BundleWriter(frame_bytes), []
        if entries:
            yield _write_bundle(bundle, entries, bundles_uri)

    index = df.join(revisits, "page_id", "left").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index as (record_id, frame, offset, length, bundle).

    Offsets are relative to the start of the decompressed frame.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        files.escape_glob(f"{archive_dir}/index")
    )


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read records as ``warc_records.Capture`` rows, optionally filtered by ``record_ids``.

    ``record_ids`` is a single-column DataFrame. Only the frames containing the requested records
    are read, and checksums and digests are verified.
    """
    index = read_index(spark, archive_dir)
    if record_ids is not None:
        index = restrict_to(index, materialize(record_ids.toDF("record_id")))
    bundles_uri = _bundle_folder(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
        for bundle_name, bundle_entries in itertools.groupby(
            _iter_rows(batches), itemgetter(0)
        ):
            with file_system.open_input_file(f"{path}/{bundle_name}") as file:
                bundle = BundleReader(file)
                for frame_index, entries in itertools.groupby(
                    bundle_entries, itemgetter(1)
                ):
                    frame = bundle.frame(frame_index)
                    captures = [
                        decode_record(frame[pos : pos + size])
                        for _, _, pos, size in entries
                    ]
                    yield pa.record_batch(list(zip(*captures)), schema=schema)

    # The index is tiny relative to the data it references, so its partitions must not be
    # coalesced by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", F.expr(f"frame DIV {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, CAPTURE_SCHEMA)
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive as (page_id, url, html), resolving revisits to their response payloads."""
    records = materialize(read_archive(spark, archive_dir))
    pages = records.selectExpr(
        "page_id", "url", "coalesce(refers_to, page_id) AS response"
    )
    responses = records.where("refers_to IS NULL").selectExpr(
        "page_id AS response", "payload"
    )
    resolved_pages = lookup_join(pages, responses, on=["response"])
    return resolved_pages.selectExpr("page_id", "url", "string(payload) AS html")


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, refers_to) for pages that duplicate the payload of a smaller page id.

    Only digests are shuffled. Uses SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible = df.where(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    min_page_id = F.min("page_id").alias("refers_to")
    group_size = F.count("*").alias("size")
    groups = digests.groupBy("digest").agg(min_page_id, group_size)
    duplicates = lookup_join(
        digests, materialize(groups.where("size > 1")), on=["digest"]
    )
    return materialize(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to")
    )


def _bundle_folder(spark: SparkSession, archive_dir: str) -> str:
    return files.arrow_uri(files.qualify_path(spark, f"{archive_dir}/bundles"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _write_bundle(
    bundle: BundleWriter, entries: list[tuple], bundles_uri: str
) -> pa.RecordBatch:
    """Write a bundle and return its index rows."""
    content = bundle.finish()
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    file_system, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{bundle_name}")
    columns = [*map(list, zip(*entries)), [bundle_name] * len(entries)]
    return pa.record_batch(
        columns, ["record_id", "frame", "offset", "length", "bundle"]
    )
