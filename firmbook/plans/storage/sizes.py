"""Row counts and sizes in bytes of the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.labels import readable_size
from firmbook.operators.frames import create_small_dataframe
from firmbook.plans.ingest.reconciliation import count_stored_rows
from firmbook.sources.store import TableStore
from firmbook.tables import TABLES, Table


def table_sizes(store: TableStore, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return ``size_bytes`` for each ``tabela``, excluding its search-optimized copy."""
    sizes = [(table.name, store.size_bytes(table.name)) for table in tables]
    return create_small_dataframe(
        store.spark, sizes, "tabela string, size_bytes bigint"
    )


def storage_report(store: TableStore, top_n: int = 5) -> DataFrame:
    """Report row count and size per table and in total, ranking the ``top_n`` largest tables.

    An unreadable table is reported with zero rows.
    """
    with_total = (
        table_sizes(store)
        .join(count_stored_rows(store), "tabela")
        .rollup("tabela")
        .agg(
            F.sum(F.greatest("stored", F.lit(0))).alias("row_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    is_table = F.col("tabela").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy(is_table).orderBy(F.desc("size_bytes"), "tabela")
    )
    return with_total.select(
        F.coalesce("tabela", F.lit("total")).alias("tabela"),
        "row_count",
        "size_bytes",
        readable_size(F.col("size_bytes")).alias("size_text"),
        F.when(is_table & (rank <= top_n), rank).alias("size_rank"),
    )
