"""Deliveries: full establishment rows that are resent in a later dump."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.cleansing import clean_rows
from firmbook.tables import ESTABLISHMENTS

# Deliveries are ordered by dump date and then delivery id, never by arrival time.
VERSION_COLUMNS = ("referencia", "entrega_id")

# The columns a delivery can update: all non-key columns.
ATTRIBUTE_COLUMNS = [
    name for name in ESTABLISHMENTS.field_names if name not in ESTABLISHMENTS.key_parts
]


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Clean and cast raw deliveries, dropping rows with a null key. Duplicates are preserved."""
    return clean_rows(
        raw, ESTABLISHMENTS, keep=[*VERSION_COLUMNS, "recebido_em"]
    ).dropna(subset="cnpj")


def get_latest_deliveries(
    deliveries: DataFrame,
    keys: Sequence[str] = ("cnpj",),
    columns: Sequence[str] = tuple(ESTABLISHMENTS.field_names),
) -> DataFrame:
    """Return the version and ``columns`` of the latest delivery for each value of ``keys``."""
    struct_fields = ", ".join(
        name for name in (*VERSION_COLUMNS, *columns) if name not in keys
    )
    return (
        deliveries.groupBy(*keys)
        .agg(F.expr(f"max(struct({struct_fields})) AS newest"))
        .select(*keys, "newest.*")
    )
