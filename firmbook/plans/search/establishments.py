"""Searches that filter only the establishment table, by text and codes or by activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import (
    ACTIVITY_WIDTH,
    digits_only,
    digits_or_null,
    typed_cnpj,
)
from firmbook.functions.text import empty_to_null, strip
from firmbook.plans.search.batch import PagedResults, SearchBatch, filter_valid_searches
from firmbook.plans.search.filters import Filter, contains_text, equals, has_activity
from firmbook.plans.search.results import (
    join_hits_to_dossiers,
    join_hits_to_establishments,
    select_search_candidates,
    with_summary,
)
from firmbook.registry import Registry
from firmbook.tables import ESTABLISHMENTS, ROOT

ESTABLISHMENT_ROUTE = "estabelecimentos"
ACTIVITY_ROUTE = "atividade"

# Lowercase values that a boolean parameter accepts as true.
TRUTHY_VALUES = ("true", "1", "yes", "on")

_TOTAL_COLUMNS = ("total_count", "total_pages")


def establishment_search(
    registry: Registry, searches: DataFrame, wildcards: bool = True
) -> DataFrame:
    """Return a page of flat rows and the totals for each establishment search.

    ``q`` is matched against the trade name and the id. Parameters aren't trimmed, but codes are
    padded or truncated to their column's width.
    """
    filters = [
        equals("cnpj", typed_cnpj("cnpj")),
        _equals_padded(ROOT),
        _equals_truncated("cnae_fiscal"),
        contains_text("nome_fantasia", "cnpj", wildcards=wildcards),
        _equals_truncated("municipio"),
        _equals_truncated("uf", F.upper("uf")),
        _equals_padded("situacao_cadastral"),
        _equals_truncated("matriz_filial"),
    ]
    batch = SearchBatch(filter_valid_searches(searches, ESTABLISHMENT_ROUTE), filters)
    totals, hits = batch.pages(select_search_candidates(registry, batch), "cnpj")
    return with_summary(
        join_hits_to_establishments(registry, hits),
        totals.select("busca_id", *_TOTAL_COLUMNS),
    )


def _equals_truncated(column: str, parameter: Column | None = None) -> Filter:
    value = empty_to_null(column if parameter is None else parameter)
    return equals(column, F.substring(value, 1, ESTABLISHMENTS.field(column).width))


def _equals_padded(column: str) -> Filter:
    return equals(
        column, F.lpad(empty_to_null(column), ESTABLISHMENTS.field(column).width, "0")
    )


def activity_search(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return a page of flat rows per activity search, using the input's first seven digits."""
    code = F.substring(digits_only("cnae_fiscal"), 1, ACTIVITY_WIDTH)
    totals, hits = _paginate_activity_searches(registry, searches, code)
    return with_summary(
        join_hits_to_establishments(registry, hits),
        totals.select("busca_id", *_TOTAL_COLUMNS),
    )


def activity_search_dossiers(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return a page of dossiers per activity search. The code must be exactly seven digits."""
    totals, hits = _paginate_activity_searches(registry, searches, strip("cnae_fiscal"))
    summary = totals.select(
        "busca_id",
        F.coalesce("cnae_fiscal", "any_activity").alias("cnae"),
        F.isnotnull("any_activity").alias("cnae_sec"),
        *_TOTAL_COLUMNS,
    )
    return with_summary(join_hits_to_dossiers(registry, hits), summary)


def _paginate_activity_searches(
    registry: Registry, searches: DataFrame, input_code: Column
) -> PagedResults:
    """Match the main activity, or any with ``cnae_sec``. Drop searches without a valid code."""
    code = digits_or_null(input_code, ACTIVITY_WIDTH)
    include_secondary = F.coalesce(
        F.lower("cnae_sec").isin(*TRUTHY_VALUES), F.lit(False)
    )
    filters = [
        equals("cnae_fiscal", F.when(~include_secondary, code)),
        has_activity("any_activity", F.when(include_secondary, code), or_main=True),
    ]
    batch = SearchBatch(
        filter_valid_searches(searches, ACTIVITY_ROUTE).filter(code.isNotNull()),
        filters,
    )
    return batch.pages(select_search_candidates(registry, batch), "cnpj")
