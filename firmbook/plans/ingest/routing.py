"""Route dump files to their target tables by file name."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.frames import all_of
from firmbook.tables import TABLES

LOAD = "load"
SKIP_EMPTY = "skip_empty"
IGNORE = "ignore"
FAILED = "failed"


@functools.cache
def table_of_file(path: str) -> Column:
    """Return the first table whose tokens all appear in the file name, ignoring case.

    The result is null for hidden or unmatched files.
    """
    file_name = F.upper(F.substring_index(path, "/", -1))
    target = F.when(file_name.startswith("."), None)
    for table in TABLES:
        target = target.when(
            all_of(map(file_name.contains, table.file_tokens)), table.name
        )
    return target


def route_files(files: DataFrame) -> DataFrame:
    """Add the target ``tabela`` and routing ``decision`` to (caminho, size_bytes) rows."""
    decision = (
        F.when(F.col("tabela").isNull(), IGNORE)
        .when(F.col("size_bytes") == 0, SKIP_EMPTY)
        .otherwise(LOAD)
    )
    return files.withColumn("tabela", table_of_file("caminho")).withColumn(
        "decision", decision
    )
