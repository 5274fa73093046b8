"""Roll a live store over to a new monthly dump and report the changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.frames import union_all
from firmbook.plans.ingest.reconciliation import verify
from firmbook.plans.ingest.refresh import LOAD_REPORT, full_refresh
from firmbook.plans.storage.statistics import COLUMN_STATISTICS
from firmbook.sources.store import TableStore
from firmbook.tables import CODE_LISTS, MAIN_TABLES, TABLES, TABLES_BY_NAME, Table

ROLLOVER_REPORT = "rollover_report"

_CHANGE_COUNT_COLUMNS = ("rows_before", "rows_after", "added", "removed", "changed")

# Large tables are shuffled separately; the small code lists are batched to share shuffles.
_COMPARISON_GROUPS = (*((table,) for table in MAIN_TABLES), CODE_LISTS)

Release = Mapping[Table, DataFrame]


def roll_over(spark: SparkSession, dump_folder: str, store_folder: str) -> DataFrame:
    """Refresh all ten tables, diff them against their previous versions, and prune those versions.

    Returns each table's row counts before and after, its added, removed and changed counts, and its
    current null count and size in bytes. Old versions written by another run are only logged, since
    a job never deletes data it didn't write.
    """
    store = TableStore(spark, store_folder)
    existing_tables = [table for table in TABLES if store.holds(table.name)]
    previous = {
        table: store.read(table.name, table.schema) for table in existing_tables
    }
    full_refresh(spark, dump_folder, store_folder)
    current = {table: store.read(table.name, table.schema) for table in TABLES}

    changes = (
        count_changes(previous, current, tables) for tables in _COMPARISON_GROUPS
    )
    null_counts = store.read(COLUMN_STATISTICS).selectExpr(
        "tabela", "null_count AS null_values"
    )
    sizes = store.read(LOAD_REPORT).select("tabela", "size_bytes")
    metrics = union_all([*changes, null_counts, sizes]).filter(
        F.col("tabela").isin(*TABLES_BY_NAME)
    )
    totals = metrics.groupBy("tabela").agg(
        *_sum_columns(*_CHANGE_COUNT_COLUMNS, "null_values", "size_bytes")
    )
    report = store.replace(ROLLOVER_REPORT, totals)
    verify(report, "rows_after = rows_before + added - removed")
    for name in (*TABLES_BY_NAME, COLUMN_STATISTICS):
        store.prune(name)
    return report


def count_changes(old: Release, new: Release, tables: Sequence[Table]) -> DataFrame:
    """Count row changes per ``tabela`` for a single table or a batch of uniquely keyed tables.

    Tables with no rows are omitted from a batch's result. Rows are matched by unique key, or
    one-to-one with identical rows if there is none. Only keys and hashes are shuffled, and
    duplicate rows are pre-aggregated before the shuffle.
    """
    hashed_rows = union_all(
        _hash_rows(release[table], table).withColumn("is_new", F.lit(is_new))
        for is_new, release in enumerate((old, new))
        for table in tables
        if table in release
    )
    group_cols = ["tabela"] if len(tables) > 1 else []
    counts = (
        hashed_rows.groupBy(*group_cols, "key", "digest")
        .agg(F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new"))
        .withColumn("same", F.least("old", "new"))
    )
    if tables[0].unique:
        counts = counts.groupBy(*group_cols, "key").agg(
            *_sum_columns("old", "new", "same")
        )
    before = F.col("old")
    after = F.col("new")
    matched = F.least("old", "new")
    metrics = (
        before,
        after,
        after - matched,
        before - matched,
        matched - F.col("same"),
    )
    changes = counts.withColumns(dict(zip(_CHANGE_COUNT_COLUMNS, metrics)))
    totals = changes.groupBy(*group_cols).agg(*_sum_columns(*_CHANGE_COUNT_COLUMNS))
    return (
        totals
        if group_cols
        else totals.select(F.lit(tables[0].name).alias("tabela"), "*")
    )


def _hash_rows(df: DataFrame, table: Table) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("tabela"),
        F.col(table.key).alias("key"),
        F.unhex(F.sha2(F.to_json(F.struct(*table.columns)), 256)).alias("digest"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]
