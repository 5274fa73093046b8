"""Searches and lookups in the activity and city code lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.labels import lookup_value
from firmbook.functions.text import empty_to_null
from firmbook.operators.joins import broadcast_if_small
from firmbook.plans.requests import found_status
from firmbook.plans.search.batch import SearchBatch, is_on_page, filter_valid_searches
from firmbook.plans.search.filters import (
    in_array,
    contains_terms,
    contains_text,
    equals,
    searchable_text,
)
from firmbook.registry import Registry
from firmbook.tables import ACTIVITIES, CITIES

# Code lists that clients can query. Each list's name is its route.
SERVED_LISTS = (ACTIVITIES, CITIES)
ROUTES = tuple(table.name for table in SERVED_LISTS)


def code_list_search(
    registry: Registry, searches: DataFrame, wildcards: bool = True
) -> DataFrame:
    """Return each search's page of entries whose description contains ``q``, ordered by code.

    ``uf`` filters to cities referenced by at least one establishment in that state.
    """
    states_by_city = (
        registry.establishments("municipio", "uf")
        .distinct()
        .groupBy(F.lit(CITIES.name).alias("tabela"), F.col("municipio").alias("codigo"))
        .agg(F.collect_list("uf").alias("states"))
    )
    entries = registry.code_list_rows().join(
        states_by_city, ["tabela", "codigo"], "left"
    )
    state = F.when(F.col("rota") == CITIES.name, F.upper(empty_to_null("uf")))
    filters = [
        contains_text("descricao", wildcards=wildcards),
        in_array("uf", state, "states"),
        equals("tabela", F.col("rota")),
    ]
    # The code width bounds a list's size, so a single task can rank all of a search's matches.
    rank = F.row_number().over(Window.partitionBy("busca_id").orderBy("codigo"))
    batch = SearchBatch(filter_valid_searches(searches, *ROUTES), filters)
    return (
        batch.matches(entries)
        .join(batch.searches.select("busca_id", "page", "page_size"), "busca_id")
        .withColumn("place", rank.cast("bigint"))
        .filter(is_on_page(F.col("place")))
        .select("busca_id", "place", "codigo", "descricao")
    )


def code_list_term_search(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return entries whose code or description contains all of a search's terms, ignoring case."""
    entries = registry.code_list_rows().withColumn(
        "text", searchable_text("codigo", "descricao")
    )
    filters = [contains_terms("text"), equals("tabela", F.col("rota"))]
    batch = SearchBatch(searches.filter(F.col("rota").isin(*ROUTES)), filters)
    return batch.matches(entries).select("busca_id", "codigo", "descricao")


def code_lookup(registry: Registry, requests: DataFrame) -> DataFrame:
    """Look up each requested code's description. Keys are truncated to width but not padded."""
    width = lookup_value(
        "rota", {table.name: table.field("codigo").width for table in SERVED_LISTS}
    )
    lookups = (
        requests.filter(F.col("rota").isin(*ROUTES))
        .select("requisicao_id", "rota", F.substring("chave", 1, width).alias("codigo"))
        .distinct()
    )
    entries = registry.code_list_rows().selectExpr(
        "tabela AS rota", "codigo", "descricao", "true AS found"
    )
    return lookups.join(broadcast_if_small(entries), ["rota", "codigo"], "left").select(
        "requisicao_id",
        "rota",
        "codigo",
        found_status(F.col("found")).alias("status"),
        "descricao",
    )
