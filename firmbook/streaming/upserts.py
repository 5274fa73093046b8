"""Upsert a stream of deliveries into the stored establishment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmbook.operators.joins import restrict_to, salted_join
from firmbook.plans.updates.deliveries import clean_deliveries
from firmbook.plans.updates.merge import merge_deliveries, read_stored_establishments
from firmbook.sources.store import TableStore
from firmbook.streaming.runner import start_stream
from firmbook.tables import ESTABLISHMENTS

DELIVERY_LOG = "delivery_log"
_LOG_SCHEMA = "cnpj string, entrega_id bigint, was_stored boolean"


def start_establishment_upsert(
    raw_deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the establishment table and log its deliveries.

    Every stored row is versioned, so late, duplicate and replayed deliveries need neither a
    watermark nor streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = restrict_to(
            read_stored_establishments(store), batch_df.select("cnpj")
        )
        log_df = salted_join(
            batch_df.select("cnpj", "entrega_id"),
            existing_df.selectExpr("cnpj", "true AS was_stored"),
            on=["cnpj"],
            how="left",
        )
        store.append_batch(DELIVERY_LOG, batch_id, log_df.fillna(False))
        merge_deliveries(store, batch_df)
        store.prune(ESTABLISHMENTS.name, spare=1)

    deliveries = clean_deliveries(raw_deliveries)
    return start_stream(
        deliveries, store, "establishment_upsert", process_batch, interval
    )


def summarize_delivered_establishments(store: TableStore) -> DataFrame:
    """Return each delivered CNPJ with its applied delivery, delivery count and ``is_new`` flag."""
    delivery_stats = (
        store.read_batches(DELIVERY_LOG, _LOG_SCHEMA)
        .groupBy("cnpj")
        .agg(
            F.count_distinct("entrega_id").alias("deliveries"),
            (~F.bool_and("was_stored")).alias("is_new"),
        )
    )
    upserted_df = read_stored_establishments(store).filter(F.isnotnull("entrega_id"))
    return upserted_df.select(
        "cnpj",
        "entrega_id",
        "referencia",
        "situacao_cadastral",
        "cnae_fiscal",
        "municipio",
    ).join(delivery_stats, "cnpj")
