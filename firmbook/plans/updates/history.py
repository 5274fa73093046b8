"""Change feed, SCD Type 2 history and point-in-time lookups for establishments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.dates import to_epoch_minutes
from firmbook.operators.frames import union_all
from firmbook.operators.joins import restrict_to
from firmbook.operators.running import max_before, max_overall, with_running_aggregates
from firmbook.plans.requests import id_lookups
from firmbook.plans.updates.deliveries import (
    ATTRIBUTE_COLUMNS,
    VERSION_COLUMNS,
    get_latest_deliveries,
)
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore

HISTORY = "estabelecimentos_historico"
TRACKED_COLUMNS = ("situacao_cadastral", "cnae_fiscal", "municipio")

# Deliveries are first deduplicated by CNPJ and dump, which keeps per-CNPJ window partitions small.
_DUMP_DEDUP_KEY = ("cnpj", "referencia")

_CHANGES_TYPE = (
    "array<struct<column_name: string, old_value: string, new_value: string>>"
)
_MIN_MINUTE_SENTINEL = -(2**62)


def build_change_feed(registry: Registry, deliveries: DataFrame) -> DataFrame:
    """Return one row per CNPJ, dump and column whose value changed from the previous version.

    A new establishment appears as a single change to the ``cnpj`` column.
    """
    latest_df = materialize(
        get_latest_deliveries(deliveries, _DUMP_DEDUP_KEY, ATTRIBUTE_COLUMNS)
    )
    baseline_df = registry.establishments(
        "cnpj", *ATTRIBUTE_COLUMNS, among=latest_df.select("cnpj")
    )
    string_casts = ", ".join(f"string({name})" for name in ATTRIBUTE_COLUMNS)
    previous_state = F.lag("state").over(
        Window.partitionBy("cnpj").orderBy("referencia")
    )
    value_pairs = F.when(
        F.isnull("previous"),
        F.expr("array(('cnpj', string(NULL), cnpj))").cast(_CHANGES_TYPE),
    ).otherwise(
        F.arrays_zip(F.lit(ATTRIBUTE_COLUMNS), "previous", "state").cast(_CHANGES_TYPE)
    )
    return (
        union_all([latest_df, baseline_df])
        .selectExpr("cnpj", "referencia", f"array({string_casts}) AS state")
        .withColumn("previous", previous_state)
        .dropna(subset="referencia")
        .select("cnpj", "referencia", F.inline(value_pairs))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def write_history(
    registry: Registry,
    deliveries: DataFrame,
    store: TableStore,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Overwrite the SCD Type 2 history table with one row per version of the tracked columns.

    ``valid_from`` is null for the full load; ``valid_to`` is exclusive and null for current rows.
    """
    states_df = union_all(
        [
            get_latest_deliveries(deliveries, _DUMP_DEDUP_KEY, tracked_columns),
            registry.establishments("cnpj", *tracked_columns),
        ]
    )
    history_window = Window.partitionBy("cnpj").orderBy("referencia")
    state = F.struct(*tracked_columns)
    versions_df = (
        states_df.withColumn(
            "continues", state.eqNullSafe(F.lag(state).over(history_window))
        )
        .filter("NOT continues")
        .select(
            "cnpj",
            F.row_number().over(history_window).alias("version_number"),
            F.col("referencia").alias("valid_from"),
            F.lead("referencia").over(history_window).alias("valid_to"),
            *tracked_columns,
        )
    )
    return store.replace(HISTORY, versions_df)


def lookups_as_of(
    registry: Registry, deliveries: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the status as of request time and the current status for each well-formed CNPJ lookup.

    Lookups and states are unioned into one timeline per CNPJ to avoid a range join. The timeline is
    bucketed by minute to spread hot keys across tasks.
    """
    lookups_df = materialize(id_lookups(requests, "momento").dropna().distinct())
    lookup_keys_df = lookups_df.select("cnpj")
    updates_df = deliveries.selectExpr(
        "cnpj", "recebido_em AS momento", *VERSION_COLUMNS, "situacao_cadastral"
    )
    baseline_df = registry.establishments(
        "cnpj", "situacao_cadastral", among=lookup_keys_df
    )
    is_lookup = F.isnotnull("requisicao_id")
    state = F.when(~is_lookup, F.struct(*VERSION_COLUMNS, "situacao_cadastral"))
    timeline_df = with_running_aggregates(
        union_all([lookups_df, restrict_to(updates_df, lookup_keys_df), baseline_df]),
        keys=["cnpj"],
        bucket=F.coalesce(to_epoch_minutes("momento"), F.lit(_MIN_MINUTE_SENTINEL)),
        order=["momento", is_lookup],
        then=max_before(state),
        now=max_overall(state),
    )
    return timeline_df.filter(is_lookup).select(
        "requisicao_id",
        "cnpj",
        F.isnotnull("then").alias("known_then"),
        "then.entrega_id",
        F.col("then.situacao_cadastral").alias("status_then"),
        F.col("now.situacao_cadastral").alias("status_now"),
        (~F.equal_null("then.situacao_cadastral", "now.situacao_cadastral")).alias(
            "changed"
        ),
    )
