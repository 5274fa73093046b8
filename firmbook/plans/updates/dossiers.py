"""A materialized dossier table that is refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.text import NUL
from firmbook.plans.dossiers.assembly import build_dossiers
from firmbook.plans.updates.deliveries import ATTRIBUTE_COLUMNS
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize, materialize_observing
from firmbook.sources.store import TableStore
from firmbook.tables import ROOT

DOSSIERS = "dossies"

# Hash of the establishment row that a stored dossier was built from, used for change detection.
SOURCE_HASH_COLUMN = "built_from"


def _with_source_hash(establishments: DataFrame) -> DataFrame:
    # Cleaned values are never empty and contain no NUL, so distinct rows give distinct hash inputs.
    values = F.expr(
        f"array({', '.join(f'string({name})' for name in ATTRIBUTE_COLUMNS)})"
    )
    return establishments.withColumn(
        SOURCE_HASH_COLUMN, F.unhex(F.md5(F.array_join(values, NUL, "")))
    )


def store_dossiers(registry: Registry, store: TableStore) -> DataFrame:
    """Build dossiers for all establishments and overwrite the stored table."""
    establishments = _with_source_hash(registry.establishments())
    return store.replace(
        DOSSIERS, build_dossiers(registry, establishments, keep=[SOURCE_HASH_COLUMN])
    )


def refresh_dossiers(
    registry: Registry, store: TableStore, current: DataFrame
) -> DataFrame:
    """Rebuild and upsert the dossiers that are missing or stale relative to the ``current`` rows.

    ``current`` has one row per id: the merged establishment table, or just its delivered rows.
    Returns the rebuilt dossiers with their ``outcome``, so a rerun returns no rows.
    """
    stored_hashes = store.read(DOSSIERS).select(
        "cnpj", F.col(SOURCE_HASH_COLUMN).alias("stored_digest")
    )
    stale, stale_count = materialize_observing(
        _with_source_hash(current)
        .join(stored_hashes, "cnpj", "left")
        .filter(~F.equal_null(SOURCE_HASH_COLUMN, "stored_digest"))
        .withColumn(
            "outcome",
            F.when(F.isnull("stored_digest"), "inserted").otherwise("updated"),
        ),
        F.count("*"),
    )
    rebuilt = materialize(
        build_dossiers(
            registry,
            stale,
            keep=["outcome", SOURCE_HASH_COLUMN],
            roots=stale.select(ROOT),
        )
    )
    if stale_count:
        store.upsert(DOSSIERS, rebuilt.drop("outcome"))
    return rebuilt.drop(SOURCE_HASH_COLUMN)
