"""Answer a stream of client lookups and aggregate daily usage.

A duplicate request can arrive arbitrarily late, so request IDs are deduplicated without a
watermark and stay in the state store (RocksDB by default).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmbook.functions.codes import extract_cnpj_root
from firmbook.operators.joins import salted_join
from firmbook.plans.requests import ID_ROUTE, id_lookup_status, id_lookups
from firmbook.registry import Registry
from firmbook.sources.store import TableStore
from firmbook.streaming.runner import start_stream
from firmbook.tables import ROOT

ANSWERS = "lookup_answers"
USAGE = "daily_usage"

_ANSWER_COLUMNS = ("razao_social", "situacao_cadastral", "municipio_desc", "cnae_desc")
_ANSWER_SCHEMA = "requisicao_id bigint, status int, cnpj string, " + ", ".join(
    f"{name} string" for name in _ANSWER_COLUMNS
)
_USAGE_SCHEMA = (
    "request_day date, cliente_id bigint, requests bigint, id_lookups bigint, "
    "peak_hour int, peak_requests bigint"
)


def start_lookup_answers(
    requests: DataFrame,
    registry: Registry,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append exactly one answer per CNPJ lookup request to the answer table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_batch(ANSWERS, batch_id, _build_answers(registry, batch_df))

    unique_lookups = id_lookups(requests).dropDuplicates(["requisicao_id"])
    return start_stream(unique_lookups, store, ANSWERS, process_batch, interval)


def _build_answers(registry: Registry, lookups: DataFrame) -> DataFrame:
    columns = ("cnpj", ROOT, "situacao_cadastral", "cnae_fiscal", "municipio")
    establishments = registry.establishments(*columns, among=lookups.select("cnpj"))
    roots = lookups.select(extract_cnpj_root("cnpj").alias(ROOT))
    companies = registry.companies(ROOT, "razao_social", among=roots)
    enriched_df = registry.code_lists.describe(
        registry.join_by_root(establishments, companies),
        municipio_desc="municipio",
        cnae_desc="cnae_fiscal",
    )
    status = id_lookup_status(found=F.isnotnull(ROOT))
    return salted_join(lookups, enriched_df, on=["cnpj"], how="left").select(
        "requisicao_id", status.alias("status"), "cnpj", *_ANSWER_COLUMNS
    )


def lookup_answers(store: TableStore) -> DataFrame:
    """Return all answers written so far."""
    return store.read_batches(ANSWERS, _ANSWER_SCHEMA)


def start_daily_usage(
    requests: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily request counts per client. Each micro-batch writes only updated rows."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    usage = (
        requests.drop("chave")
        .withColumns({"request_day": F.to_date("momento"), "hour": F.hour("momento")})
        .dropDuplicates(["requisicao_id"])
        .groupBy("request_day", "cliente_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("rota") == ID_ROUTE).alias("id_lookups"),
            F.expr(f"array({hourly_counts_sql}) AS per_hour"),
        )
        .selectExpr(
            "* EXCEPT (per_hour)",
            "int(array_position(per_hour, array_max(per_hour)) - 1) AS peak_hour",
            "array_max(per_hour) AS peak_requests",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_batch(USAGE, batch_id, batch_df)

    return start_stream(
        usage, store, USAGE, process_batch, interval, output_mode="update"
    )


def daily_usage(store: TableStore) -> DataFrame:
    """Return the latest counts per day and client: the maximum, since counts only increase."""
    latest = F.max(F.struct("requests", "id_lookups", "peak_hour", "peak_requests"))
    return (
        store.read_batches(USAGE, _USAGE_SCHEMA)
        .groupBy("request_day", "cliente_id")
        .agg(latest.alias("latest"))
        .select("request_day", "cliente_id", "latest.*")
    )
