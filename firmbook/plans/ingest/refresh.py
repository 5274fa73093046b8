"""Monthly refresh of the typed tables from a folder of dump files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.frames import union_all
from firmbook.plans.ingest.dump import Dump, sum_counts_by_table
from firmbook.plans.ingest.loading import load_tables
from firmbook.plans.ingest.reconciliation import count_stored_rows, verify
from firmbook.plans.ingest.records import to_raw_rows
from firmbook.plans.storage.sizes import table_sizes
from firmbook.plans.storage.statistics import refresh_statistics
from firmbook.sources.store import TableStore
from firmbook.tables import ESTABLISHMENTS, TABLES, TABLES_BY_NAME, Table

logger = logging.getLogger(__name__)

FILE_REPORT = "file_report"
LOAD_REPORT = "load_report"


def write_file_report(dump: Dump, store: TableStore) -> DataFrame:
    """Write and return a report of record counts per loadable file, plus any failed files."""
    return store.replace(
        FILE_REPORT, union_all([dump.counts_per_file(), dump.failed_files()])
    )


def load_dump(
    dump: Dump, store: TableStore, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Overwrite tables with a dump's cleaned records and refresh their statistics.

    Returns the stored load report, which compares each table's source counts (including failed
    files) with its row count, non-null value count and size in bytes after the load.
    """
    dump = dump.parsed()
    file_report = write_file_report(dump, store)
    load_stats = load_tables(
        lambda table: to_raw_rows(dump.records, table), store, tables
    )
    is_source_col = F.col("column_name") != ESTABLISHMENTS.key
    stored_stats = (
        refresh_statistics(store, tables)
        .groupBy("tabela")
        .agg(
            F.max("row_count").alias("stored"),
            F.sum(
                F.when(is_source_col, F.col("row_count") - F.col("null_count"))
            ).alias("filled"),
        )
    )
    report = sum_counts_by_table(file_report, tables)
    for metrics in (
        load_stats.drop("read", "stored"),
        stored_stats,
        table_sizes(store, tables),
    ):
        report = report.join(metrics, "tabela")
    return verify(
        store.replace(LOAD_REPORT, report), "records = keyless + repeated + stored"
    )


def full_refresh(spark: SparkSession, dump_folder: str, store_folder: str) -> DataFrame:
    """Rebuild all ten tables from the dump files in a folder tree and reconcile record counts.

    Hidden, empty and unrelated files are skipped. Unreadable files are excluded and listed in the
    store's file report. Each table is replaced atomically, so the job is safe to rerun after an
    interruption.
    """
    report = load_dump(
        Dump.from_folder(spark, dump_folder), TableStore(spark, store_folder)
    )
    totals = report.agg(*map(F.sum, ("stored", "size_bytes", "failed_files"))).first()
    logger.info("The store holds %d rows in %d bytes; %d files failed", *totals)
    return report.select(
        "tabela", "files", "records", "keyless", "repeated", "stored", "filled"
    )


def reload_tables(
    spark: SparkSession, dump_folder: str, store_folder: str, table_names: Sequence[str]
) -> DataFrame:
    """Reload the named tables, reading only their source files, and report on all ten tables."""
    store = TableStore(spark, store_folder)
    tables = [TABLES_BY_NAME[name] for name in dict.fromkeys(table_names)]
    counts_before = count_stored_rows(store).withColumnRenamed("stored", "rows_before")
    load_report = load_dump(Dump.from_folder(spark, dump_folder, tables), store, tables)
    return (
        counts_before.join(load_report.select("tabela", "files"), "tabela", "left")
        .join(_get_stored_key_stats(store), "tabela", "left")
        .select(
            "tabela",
            F.col("files").isNotNull().alias("reloaded"),
            F.zeroifnull("files").alias("files_read"),
            "rows_before",
            F.zeroifnull("stored").alias("rows_after"),
            "least_key",
            "greatest_key",
        )
    )


def _get_stored_key_stats(store: TableStore) -> DataFrame:
    """Return the row count and key range of each non-empty stored table."""
    keys = union_all(
        store.read(table.name, table.schema).selectExpr(
            f"'{table.name}' AS tabela", f"{table.key} AS row_key"
        )
        for table in TABLES
        if store.holds(table.name)
    )
    return keys.groupBy("tabela").agg(
        F.count("*").alias("stored"),
        F.min("row_key").alias("least_key"),
        F.max("row_key").alias("greatest_key"),
    )
