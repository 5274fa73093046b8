"""Run the streaming jobs over all available input in a data folder, using a temporary store."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.ingest.loading import open_stored_registry
from firmbook.registry import open_registry
from firmbook.sources.extracts import DELIVERIES, REQUESTS, stream_extract
from firmbook.sources.store import TableStore
from firmbook.streaming import alerts, lookups, upserts
from firmbook.tables import CODE_LISTS, COMPANIES, ESTABLISHMENTS


def stream_establishment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed deliveries into the establishment table and summarize each delivered CNPJ."""
    store = TableStore.temporary(spark)
    store.replace(ESTABLISHMENTS.name, open_registry(spark, folder).establishments())
    deliveries = stream_extract(spark, folder, DELIVERIES)
    upserts.start_establishment_upsert(deliveries, store).awaitTermination()
    return upserts.summarize_delivered_establishments(store)


def stream_lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer streamed CNPJ lookups from the registry, once per request."""
    store = TableStore.temporary(spark)
    requests = stream_extract(spark, folder, REQUESTS)
    registry = open_stored_registry(
        spark, folder, [COMPANIES, ESTABLISHMENTS, *CODE_LISTS]
    )
    lookups.start_lookup_answers(requests, registry, store).awaitTermination()
    return lookups.lookup_answers(store)


def stream_lookup_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed requests per client and day, including each day's peak hour."""
    store = TableStore.temporary(spark)
    lookups.start_daily_usage(
        stream_extract(spark, folder, REQUESTS), store
    ).awaitTermination()
    return lookups.daily_usage(store)


def stream_watch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert clients when a CNPJ they recently looked up is reported suspended, unfit or closed."""
    store = TableStore.temporary(spark)
    requests = stream_extract(spark, folder, REQUESTS)
    deliveries = stream_extract(spark, folder, DELIVERIES)
    alerts.start_watch_alerts(requests, deliveries, store).awaitTermination()
    return alerts.watch_alerts(store)
