"""Column statistics of the stored tables, for data profiling and for Spark's optimizer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import union_all
from firmbook.plans.storage.layout import write_laid_out
from firmbook.sources.store import TableStore
from firmbook.tables import TABLES, Table

COLUMN_STATISTICS = "column_statistics"


def column_statistics(store: TableStore, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return each column's row count, null count, max text length and estimated distinct count."""
    return union_all(_compute_column_statistics(store, table) for table in tables)


def _compute_column_statistics(store: TableStore, table: Table) -> DataFrame:
    """Aggregate all columns in a single pass, then unpivot the results to one row per column."""
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({name}) AS null_count,"
        f" {f'max(length({name}))' if data_type == 'string' else 'int(NULL)'} AS max_length,"
        f" zeroifnull(hll_sketch_estimate(hll_sketch_agg(string({name})))) AS distinct_estimate)"
        for name, data_type in table.column_types.items()
    )
    stats = store.read(table.name, table.schema).selectExpr(
        f"array({stats_sql}) AS figures"
    )
    return stats.selectExpr(f"'{table.name}' AS tabela", "inline(figures)")


def refresh_statistics(
    store: TableStore, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Recompute and store statistics for ``tables``, preserving those of the other tables."""
    stats = column_statistics(store, tables)
    if store.holds(COLUMN_STATISTICS):
        is_stale = F.col("tabela").isin([table.name for table in tables])
        stats = stats.union(
            store.read(COLUMN_STATISTICS, stats.schema).filter(~is_stale)
        )
    return store.replace(COLUMN_STATISTICS, stats)


def register_in_catalog(store: TableStore, database: str) -> None:
    """Point external catalog tables at the current data and analyze them, for SQL users."""
    spark = store.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in TABLES:
        store.compact(table.name, partial(write_laid_out, table=table, store=store))
        sql_args = {
            "name": f"{database}.{table.name}",
            "path": store.location(table.name),
        }
        if spark.catalog.tableExists(sql_args["name"]):
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", sql_args)
        else:
            spark.catalog.createTable(sql_args["name"], sql_args["path"], "parquet")
        spark.sql(
            "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS FOR ALL COLUMNS",
            sql_args,
        )
