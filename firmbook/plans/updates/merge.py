"""Merge deliveries into the stored establishment table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.plans.storage.layout import write_laid_out
from firmbook.plans.updates.deliveries import (
    ATTRIBUTE_COLUMNS,
    VERSION_COLUMNS,
    get_latest_deliveries,
)
from firmbook.sources.scratch import materialize_observing
from firmbook.sources.store import TableStore
from firmbook.tables import ESTABLISHMENTS

# The version columns are null for rows from a full load.
_VERSIONED_SCHEMA = f"{ESTABLISHMENTS.schema}, referencia date, entrega_id bigint"


def read_stored_establishments(store: TableStore) -> DataFrame:
    """Read the establishment table, including the version of each row's source delivery."""
    return store.read(ESTABLISHMENTS.name, _VERSIONED_SCHEMA)


def merge_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery per CNPJ if it is newer than the stored row, and return the table.

    The merge is idempotent and independent of delivery batching and order. The table is updated
    atomically, and the write is skipped if nothing is newer.
    """
    target_df = read_stored_establishments(store)
    versions_df = target_df.dropna(subset="entrega_id").select(
        "cnpj", F.struct(*VERSION_COLUMNS).alias("applied")
    )
    upserts_df, upsert_count = materialize_observing(
        get_latest_deliveries(deliveries)
        .join(versions_df, "cnpj", "left")
        .filter(F.isnull("applied") | (F.struct(*VERSION_COLUMNS) > F.col("applied")))
        .selectExpr(*target_df.columns),
        F.count("*"),
    )
    if upsert_count:
        write_fn = partial(write_laid_out, table=ESTABLISHMENTS, store=store)
        store.upsert(ESTABLISHMENTS.name, upserts_df, write_fn)
    return read_stored_establishments(store)


def classify_merge_outcomes(baseline_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each merged row by comparing delivered rows with the baseline."""
    previous_df = baseline_df.select(
        "cnpj", F.struct(*ATTRIBUTE_COLUMNS).alias("earlier")
    )
    outcome = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.struct(*ATTRIBUTE_COLUMNS) == F.col("earlier"), "unchanged")
        .otherwise("updated")
    )
    is_from_delivery = F.isnotnull("entrega_id")
    delivered_df = merged_df.filter(is_from_delivery).join(previous_df, "cnpj", "left")
    return (
        merged_df.filter(~is_from_delivery)
        .withColumn("outcome", F.lit("unchanged"))
        .unionByName(delivered_df.withColumn("outcome", outcome).drop("earlier"))
        .drop("entrega_id")
    )
