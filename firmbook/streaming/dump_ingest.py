"""Stage dump files incrementally as they arrive in a folder.

Spark's file source ignores files and folders that start with '_' or '.', so the stream lists the
folder itself on every trigger and tracks processed files in the store. Each batch of files is
first claimed, then appended to each table under the claim's batch ID, and then marked as arrived.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmbook.operators.frames import (
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from firmbook.plans.ingest.dump import Dump
from firmbook.plans.ingest.routing import FAILED, LOAD, route_files
from firmbook.plans.ingest.staging import to_staging_rows, staging_schema
from firmbook.sources.files import FileInfo, qualify_path, walk
from firmbook.sources.store import TableStore
from firmbook.streaming.runner import start_stream
from firmbook.tables import TABLES, Table

ARRIVALS_PREFIX = "arrivals_"
CLAIMED_FILES = "claimed_files"
ARRIVED_FILES = "arrived_files"

_FILE_SCHEMA = "caminho string, size_bytes bigint"


def start_dump_ingest(
    dump_folder: str,
    store: TableStore,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the records of each new file in a folder tree to its all-string staging table.

    Files must appear atomically, for example by renaming a hidden file. They are read in splits, so
    a large file is spread across tasks. An unreadable file fails the stream after the other files
    are staged, and is retried on the next start.
    """
    spark = store.spark
    folder = qualify_path(spark, str(dump_folder))

    def stage_new_files(*_) -> None:
        next_batch_id = max(store.versions(ARRIVED_FILES), default=0) + 1
        if claim_path := store.versions(CLAIMED_FILES).get(next_batch_id):
            claimed_files = store.read_version(claim_path, _FILE_SCHEMA).collect()
            _stage_batch(folder, store, next_batch_id, claimed_files, resumed=True)
            next_batch_id += 1
        new_files = _find_new_files(folder, store)
        failed = []
        for batch_id, i in enumerate(
            range(0, len(new_files), files_per_batch), next_batch_id
        ):
            failed += _stage_batch(
                folder, store, batch_id, new_files[i : i + files_per_batch]
            )
        _require_readable(failed)

    triggers = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(triggers, store, None, stage_new_files, interval)


def _find_new_files(folder: str, store: TableStore) -> list[tuple[str, int]]:
    listing = (
        (path.removeprefix(f"{folder}/"), size)
        for path, size in walk(store.spark, folder)
    )
    routed_df = route_files(create_small_dataframe(store.spark, listing, _FILE_SCHEMA))
    new_df = routed_df.join(
        store.read_batches(ARRIVED_FILES, _FILE_SCHEMA), "caminho", "left_anti"
    )
    return sorted(
        new_df.filter(F.col("decision") == LOAD)
        .select("caminho", "size_bytes")
        .collect()
    )


def _stage_batch(
    folder: str,
    store: TableStore,
    batch_id: int,
    files: Sequence[tuple],
    resumed: bool = False,
) -> list[str]:
    """Stage a batch of files and return the unreadable paths. A resumed batch fails on any."""
    listing = [FileInfo(f"{folder}/{path}", size) for path, size in files]
    dump = Dump.from_files(store.spark, folder, listing).parsed()
    outcomes = dump.outcomes().collect()
    failed_paths = [file.caminho for file in outcomes if file.decision == FAILED]
    if resumed:
        _require_readable(failed_paths)
    targets = {file.tabela for file in outcomes if file.decision == LOAD}
    readable_df = (
        dump.outcomes()
        .filter(F.col("decision") == LOAD)
        .select("caminho", "size_bytes")
    )

    def stage_table(table: Table) -> None:
        store.append_batch(
            ARRIVALS_PREFIX + table.name, batch_id, to_staging_rows(dump.records, table)
        )

    store.append_batch(CLAIMED_FILES, batch_id, readable_df)
    run_concurrently(
        store.spark, stage_table, [table for table in TABLES if table.name in targets]
    )
    store.append_batch(ARRIVED_FILES, batch_id, readable_df)
    return failed_paths


def _require_readable(failed_paths: Sequence[str]) -> None:
    if failed_paths:
        raise OSError(f"Dump files could not be read: {failed_paths}")


def read_staged_arrivals(store: TableStore, table: Table) -> DataFrame:
    """Read all rows staged for a table so far."""
    return store.read_batches(ARRIVALS_PREFIX + table.name, staging_schema(table))


def staged_files(store: TableStore) -> DataFrame:
    """Return per-file counts of staged rows, padded rows, truncated rows and characters."""
    staged_df = union_all(
        read_staged_arrivals(store, table).selectExpr(
            "caminho",
            f"'{table.name}' AS tabela",
            f"fields_found - {len(table.fields)} AS surplus",
            f"length(concat_ws('', {', '.join(table.field_names)})) AS characters",
        )
        for table in TABLES
    )
    return staged_df.groupBy("caminho", "tabela").agg(
        F.count("*").alias("staged"),
        F.count_if(F.col("surplus") < 0).alias("short_records"),
        F.count_if(F.col("surplus") > 0).alias("long_records"),
        F.sum("characters").alias("characters"),
    )
