"""Validate client-submitted establishment ids against the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_cnpj_root, typed_cnpj
from firmbook.functions.text import strip
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.plans.requests import ID_ROUTE
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.tables import ACTIVE, ROOT

QUARANTINE = "malformed_requests"


def screen_ids(registry: Registry, requests: DataFrame, store: TableStore) -> DataFrame:
    """Return a ``verdict`` and request count for each client and requested id.

    Ids are parsed strictly: only surrounding whitespace and '.', '/' and '-' are ignored. The
    store's quarantine table is overwritten with the raw malformed requests, which are counted under
    a null id. For an unknown or inactive id, the company's lowest active id is the alternative.
    """
    cnpj = typed_cnpj(strip("chave"), strict=True).alias("cnpj")
    id_requests = requests.filter(F.col("rota") == ID_ROUTE).select("*", cnpj)
    store.replace(
        QUARANTINE, id_requests.filter("cnpj IS NULL").drop("cnpj").distinct()
    )
    requested_ids = materialize(
        id_requests.groupBy(
            "cliente_id", "cnpj", extract_cnpj_root("cnpj").alias(ROOT)
        ).agg(F.count_distinct("requisicao_id").alias("requests"))
    )

    status_cols = ("situacao_cadastral", "data_situacao")
    matched = registry.establishments(
        "cnpj", *status_cols, among=requested_ids.select("cnpj")
    )
    alternatives = (
        registry.establishments(
            "cnpj", ROOT, "situacao_cadastral", among=requested_ids.select(ROOT)
        )
        .filter(F.col("situacao_cadastral") == ACTIVE)
        .groupBy(ROOT)
        .agg(F.min("cnpj").alias("alternative"))
    )
    joined = salted_join(
        salted_join(
            requested_ids,
            matched.withColumn("known", F.lit(True)),
            on=["cnpj"],
            how="left",
        ),
        registry.companies(ROOT, "razao_social", among=requested_ids.select(ROOT)),
        alternatives,
        on=[ROOT],
        how="left",
        hot_keys=find_hot_keys(requested_ids, [ROOT]),
    )
    verdict = (
        F.when(F.isnull("cnpj"), "malformed")
        .when(F.isnull("known"), "unknown")
        .when(F.col("situacao_cadastral") == ACTIVE, "active")
        .otherwise("not_active")
    )
    return joined.select(
        "cliente_id",
        "cnpj",
        "requests",
        verdict.alias("verdict"),
        *status_cols,
        F.when(F.col("known"), F.col("razao_social")).alias("razao_social"),
        F.when(verdict != "active", F.col("alternative")).alias("alternative_cnpj"),
    )
