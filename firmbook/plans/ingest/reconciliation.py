"""Reconcile dump file record counts with stored table row counts."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import run_concurrently, create_small_dataframe
from firmbook.sources.store import MissingTableError, TableStore
from firmbook.tables import TABLES, Table

logger = logging.getLogger(__name__)

# These status labels match the ones that import operators already know.
OK = "OK"
DIVERGENT = "DIVERGENTE"
UNREADABLE = "ERRO DB"

UNREADABLE_COUNT = -1


class LoadVerificationError(RuntimeError):
    """Raised when the stored rows don't match what a load just wrote."""


def count_stored_rows(store: TableStore, prefix: str = "") -> DataFrame:
    """Return the ``stored`` row count per ``tabela``, using -1 for unreadable tables."""

    def count_rows(table: Table) -> tuple[str, int]:
        try:
            return (
                table.name,
                store.read(prefix + table.name, f"{table.key} string").count(),
            )
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            logger.warning("%s can't be read: %s", prefix + table.name, error)
            return table.name, UNREADABLE_COUNT

    counts = run_concurrently(store.spark, count_rows, TABLES)
    return create_small_dataframe(store.spark, counts, "tabela string, stored bigint")


def reconcile(
    source_counts: DataFrame, store: TableStore, prefix: str = ""
) -> DataFrame:
    """Compare each table's source record count with its stored row count and assign a ``status``.

    A table with an unreadable source file is never marked OK.
    """
    difference = F.col("records") - F.col("stored")
    status = (
        F.when(F.col("stored") == UNREADABLE_COUNT, UNREADABLE)
        .when((difference == 0) & (F.col("failed_files") == 0), OK)
        .otherwise(DIVERGENT)
    )
    return source_counts.join(count_stored_rows(store, prefix), "tabela").select(
        "tabela",
        "files",
        "physical_lines",
        "records",
        "valid_records",
        "stored",
        difference.alias("difference"),
        status.alias("status"),
    )


def verify(report: DataFrame, condition: str) -> DataFrame:
    """Return the load report, or raise with sample rows if any violate the SQL condition."""
    violations = report.filter(f"NOT ({condition})").take(len(TABLES))
    if violations:
        raise LoadVerificationError(f"Expected {condition}, but found {violations}")
    return report
