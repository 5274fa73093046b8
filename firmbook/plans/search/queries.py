"""Queries that run a data folder's saved searches and logged lookups against its registry."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.ingest.loading import open_stored_registry
from firmbook.plans.search import (
    code_lists,
    demand,
    establishments,
    facets,
    general,
    names,
)
from firmbook.plans.search.responses import export_responses
from firmbook.registry import Registry, open_registry
from firmbook.sources.extracts import REQUESTS, SAVED_SEARCHES, read_extract
from firmbook.sources.store import TableStore

CUSTOM_SOFTWARE_DEVELOPMENT = "6201501"


def general_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of dossiers for each saved multi-filter search."""
    return general.general_search(*_load_registry_and_searches(spark, folder))


def general_search_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact match count and page summary for each saved multi-filter search."""
    return general.general_search_totals(*_load_registry_and_searches(spark, folder))


def search_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dossiers of all custom software developers to scratch space and return them."""
    registry = open_registry(spark, folder)
    store = TableStore.temporary(spark)
    return general.export_search(
        registry, store, cnae_fiscal=CUSTOM_SOFTWARE_DEVELOPMENT
    )


def search_response_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the response document of every saved multi-filter search to scratch space."""
    searches = read_extract(spark, folder, SAVED_SEARCHES)
    return export_responses(
        open_stored_registry(spark, folder), searches, TableStore.temporary(spark)
    )


def establishment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of flat rows and the totals for each saved search by text and codes."""
    return establishments.establishment_search(
        *_load_registry_and_searches(spark, folder)
    )


def activity_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of flat rows and the totals for each saved activity search."""
    return establishments.activity_search(*_load_registry_and_searches(spark, folder))


def activity_search_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of dossiers and the totals for each saved activity search."""
    return establishments.activity_search_dossiers(
        *_load_registry_and_searches(spark, folder)
    )


def name_term_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of establishments whose names contain all terms of each saved name search."""
    return names.name_term_search(*_load_registry_and_searches(spark, folder))


def partner_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of partners whose name contains all terms of each saved name search."""
    return names.partner_name_search(*_load_registry_and_searches(spark, folder))


def fuzzy_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten establishments by name similarity for each saved name search."""
    return names.fuzzy_name_search(*_load_registry_and_searches(spark, folder))


def code_list_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of activities or cities for each saved search by description and state."""
    return code_lists.code_list_search(*_load_registry_and_searches(spark, folder))


def code_list_term_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities or cities that match all terms of each saved code list search."""
    return code_lists.code_list_term_search(*_load_registry_and_searches(spark, folder))


def code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the logged activity and city lookups to descriptions."""
    requests = read_extract(spark, folder, REQUESTS)
    return code_lists.code_lookup(open_registry(spark, folder), requests)


def search_facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches for every combination of state, status, size band and tax option."""
    return facets.search_facet_counts(open_registry(spark, folder))


def approx_most_requested_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the establishment ids that are requested often enough to be worth caching."""
    return demand.most_requested_ids(read_extract(spark, folder, REQUESTS))


def _load_registry_and_searches(
    spark: SparkSession, folder: str
) -> tuple[Registry, DataFrame]:
    return open_registry(spark, folder), read_extract(spark, folder, SAVED_SEARCHES)
