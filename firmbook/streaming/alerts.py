"""Alert clients when an establishment they looked up is reported as suspended, unfit or closed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmbook.functions.dates import to_epoch_minutes
from firmbook.operators.frames import run_concurrently, union_all
from firmbook.operators.joins import find_hot_keys, restrict_to, salted_join
from firmbook.operators.running import max_before, sum_before, with_running_aggregates
from firmbook.plans.requests import id_lookups
from firmbook.plans.updates.deliveries import clean_deliveries
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.streaming.runner import start_stream
from firmbook.tables import CLOSED, SUSPENDED, UNFIT

WATCH_EVENTS = "watch_events"
ALERTS = "watch_alerts"

WARNING_STATUSES = (SUSPENDED, UNFIT, CLOSED)
WATCH_DAYS = 30

_EVENT_SCHEMA = (
    "cnpj string, momento timestamp_ntz, requisicao_id bigint, cliente_id bigint, "
    "entrega_id bigint, situacao_cadastral string"
)
_ALERT_SCHEMA = (
    "cliente_id bigint, entrega_id bigint, cnpj string, situacao_cadastral string, "
    "lookups bigint, last_requisicao_id bigint"
)
_ALERT_KEY = ("cliente_id", "entrega_id", "cnpj", "situacao_cadastral")


def start_watch_alerts(
    requests: DataFrame,
    raw_deliveries: DataFrame,
    store: TableStore,
    watch_days: int = WATCH_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per client and warning received within ``watch_days`` after a lookup.

    Either input can be arbitrarily late, so a stream-stream join would have unbounded state and put
    each hot CNPJ in a single partition. Instead, events and alerts are logged in periods of
    ``watch_days``. Each micro-batch reads only its own and adjacent periods, recomputes the alerts
    for its CNPJs, and writes those that are new or changed. Each period's small batches are
    compacted as they accumulate, which bounds the number of files a micro-batch opens.
    """
    lookups = id_lookups(requests, "cliente_id", "momento").dropna()
    warnings = (
        clean_deliveries(raw_deliveries)
        .filter(F.col("situacao_cadastral").isin(*WARNING_STATUSES))
        .selectExpr(
            "cnpj", "recebido_em AS momento", "entrega_id", "situacao_cadastral"
        )
    )
    period = _period_index(watch_days)

    def append_by_period(
        name: str, batch_id: int, df: DataFrame, merge_fn: Callable
    ) -> None:
        materialized = materialize(df, "period")

        def append_period(period_id: int) -> None:
            period_df = materialized.filter(F.col("period") == period_id).drop("period")
            store.append_batch(f"{name}/{period_id}", batch_id, period_df)
            store.merge_batches(f"{name}/{period_id}", period_df.schema, merge_fn)

        run_concurrently(
            store.spark,
            append_period,
            _collect_distinct_periods(materialized.select("period")),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.withColumn("period", period)
        append_by_period(WATCH_EVENTS, batch_id, new_events, lambda df: df.distinct())
        lookahead = F.isnotnull("requisicao_id").cast("int")
        affected_periods = _collect_distinct_periods(
            batch_df.select(F.explode(F.sequence(period, period + lookahead)))
        )
        periods_to_read = sorted(
            {*affected_periods, *(p - 1 for p in affected_periods)}
        )
        event_log = store.read_batches(WATCH_EVENTS, _EVENT_SCHEMA, periods_to_read)
        events = event_log.filter(
            F.isnotnull("requisicao_id") | period.isin(affected_periods)
        )
        affected_events = materialize(
            restrict_to(events, batch_df.select("cnpj")).distinct()
        )
        alert_log = store.read_batches(ALERTS, _ALERT_SCHEMA, affected_periods)
        changed = _match_events(affected_events, watch_days).join(
            alert_log, alert_log.columns, "left_anti"
        )
        append_by_period(ALERTS, batch_id, changed, _get_latest_alerts)

    return start_stream(
        union_all([lookups, warnings]), store, ALERTS, process_batch, interval
    )


def watch_alerts(store: TableStore) -> DataFrame:
    """Return the current alerts."""
    return _get_latest_alerts(store.read_batches(ALERTS, _ALERT_SCHEMA, parts=["*"]))


def _get_latest_alerts(log: DataFrame) -> DataFrame:
    """Return the latest row per alert: the maximum, since late lookups only increase the count."""
    return (
        log.groupBy(*_ALERT_KEY)
        .agg(F.max(F.struct("lookups", "last_requisicao_id")).alias("latest"))
        .select(*_ALERT_KEY, "latest.*")
    )


def _match_events(events: DataFrame, watch_days: int) -> DataFrame:
    """Count each client's lookups in the window before each warning, without a range join.

    The start and end of each warning's window are added to the timeline of every client with a
    lookup in the same or previous period. The result is the difference between the running lookup
    counts at those two boundaries.
    """
    is_lookup = F.isnotnull("requisicao_id")
    lookups = events.filter(is_lookup)
    period = _period_index(watch_days)
    watched_periods = F.explode(F.array(period, period + 1)).alias("period")
    watchers = lookups.select("cnpj", "cliente_id", watched_periods).distinct()
    warnings = events.filter(~is_lookup).drop("cliente_id").withColumn("period", period)
    hot_keys = find_hot_keys(events.withColumn("period", period), ["cnpj", "period"])
    bounds = salted_join(
        warnings, watchers, on=["cnpj", "period"], hot_keys=hot_keys
    ).selectExpr(
        *_ALERT_KEY,
        "period",
        f"stack(2, momento - INTERVAL {watch_days} DAYS, -1, momento, 1) AS (momento, sign)",
    )
    timeline = with_running_aggregates(
        union_all([lookups, bounds]),
        keys=["cnpj", "cliente_id"],
        bucket=to_epoch_minutes("momento"),
        order=["momento", is_lookup],
        earlier_lookups=sum_before(is_lookup.cast("int")),
        last_lookup=max_before(F.when(is_lookup, F.struct("momento", "requisicao_id"))),
    )
    return (
        timeline.filter(~is_lookup)
        .groupBy(*_ALERT_KEY, "period")
        .agg(
            F.sum(F.col("sign") * F.col("earlier_lookups")).alias("lookups"),
            F.max("last_lookup")["requisicao_id"].alias("last_requisicao_id"),
        )
        .filter("lookups > 0")
    )


def _period_index(watch_days: int) -> Column:
    return F.floor(F.unix_date(F.to_date("momento")) / watch_days)


def _collect_distinct_periods(periods_df: DataFrame) -> list[int]:
    """Collect the distinct periods of a one-column DataFrame. The date range keeps this small."""
    return [period_id for (period_id,) in periods_df.distinct().collect()]
