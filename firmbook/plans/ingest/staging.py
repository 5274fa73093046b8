"""Load string-typed staging tables and repair them after an interrupted import."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.frames import run_concurrently, create_small_dataframe
from firmbook.plans.ingest.dump import Dump, sum_counts_by_table
from firmbook.plans.ingest.reconciliation import OK, reconcile
from firmbook.plans.ingest.records import to_raw_rows
from firmbook.plans.ingest.refresh import write_file_report
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.tables import TABLES, Table

logger = logging.getLogger(__name__)

STAGING_PREFIX = "staging_"
MAX_REPAIR_ATTEMPTS = 3


def staging_schema(table: Table) -> str:
    return f"caminho string, linha bigint, fields_found int, {table.raw_schema}"


def to_staging_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return one row per record, padded or truncated to the table's width, with lineage columns."""
    with_field_count = records.withColumn("fields_found", F.size("fields"))
    return to_raw_rows(with_field_count, table, "caminho", "linha", "fields_found")


def stage_tables(
    records: DataFrame, store: TableStore, tables: Sequence[Table] = TABLES
) -> None:
    """Overwrite the staging tables with the given records."""

    def stage_table(table: Table) -> None:
        store.replace(STAGING_PREFIX + table.name, to_staging_rows(records, table))

    run_concurrently(store.spark, stage_table, tables)


def repair_staging(
    spark: SparkSession,
    dump_folder: str,
    store_folder: str,
    max_attempts: int = MAX_REPAIR_ATTEMPTS,
) -> DataFrame:
    """Reload staging tables that are unreadable or whose row counts don't match the dump files.

    All tables are reconciled again after each attempt. Returns one row per table with its status
    before and after. Tables that still fail reconciliation are also logged, including any with an
    unreadable source file; those files are listed in the store's file report.
    """
    store = TableStore(spark, store_folder)
    dump = Dump.from_folder(spark, dump_folder).parsed()
    expected = materialize(sum_counts_by_table(write_file_report(dump, store)))

    def reconcile_staging() -> dict[str, Row]:
        return {
            row.tabela: row
            for row in reconcile(expected, store, STAGING_PREFIX).collect()
        }

    before = after = reconcile_staging()
    reloads = Counter()
    for _ in range(max_attempts):
        failed_tables = [table for table in TABLES if after[table.name].status != OK]
        if not failed_tables:
            break
        stage_tables(dump.records, store, failed_tables)
        reloads.update(table.name for table in failed_tables)
        after = reconcile_staging()

    report = []
    for name, final in after.items():
        if final.status != OK:
            logger.error(
                "%s still has %d rows for %d records", name, final.stored, final.records
            )
        initial = (before[name].stored, before[name].status)
        report.append(
            (name, final.records, *initial, reloads[name], final.stored, final.status)
        )
    return create_small_dataframe(
        spark,
        report,
        "tabela string, records bigint, rows_before bigint, status_before string, reloads int, "
        "rows_after bigint, status_after string",
    )
