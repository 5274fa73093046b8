"""Entry points for running dossier jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.dossiers import (
    documents,
    partners,
    parts,
    screening,
    serving,
    views,
)
from firmbook.plans.ingest.loading import open_stored_registry
from firmbook.registry import open_registry
from firmbook.sources.extracts import REQUESTS, read_extract
from firmbook.sources.store import TableStore
from firmbook.tables import COMPANIES, ESTABLISHMENTS, ROOT


def dossier_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every establishment's dossier as JSON to scratch space and return the dossiers."""
    return documents.export_all_dossiers(
        open_registry(spark, folder), TableStore.temporary(spark)
    )


def dossier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve logged id lookups to dossiers, distinguishing malformed from unknown ids."""
    requests = read_extract(spark, folder, REQUESTS)
    return serving.resolve_id_lookups(open_registry(spark, folder), requests)


def strict_id_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Report which ids submitted by each client are malformed, unknown or inactive."""
    registry = open_stored_registry(spark, folder, [COMPANIES, ESTABLISHMENTS])
    requests = read_extract(spark, folder, REQUESTS)
    return screening.screen_ids(registry, requests, TableStore.temporary(spark))


def dossier_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate all dossiers in id order, 1,000 per page."""
    return serving.paginate_dossiers(open_registry(spark, folder))


def establishments_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flat table of establishments with company, tax options and code descriptions."""
    return views.enrich_establishments(open_registry(spark, folder))


def company_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nested establishment view with typed dates and partner fields grouped by topic."""
    return views.build_detail_view(open_registry(spark, folder))


def partner_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List each company's partners with age band, role, country and representative descriptions."""
    registry = open_registry(spark, folder)
    return partners.build_partner_lists(registry.partners(), registry.code_lists)


def tax_option_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's tax regimes as a struct. Regimes with no option flag are null."""
    tax_options = open_registry(spark, folder).tax_options()
    return tax_options.select(ROOT, parts.build_tax_struct().alias("simples"))


def secondary_activity_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each establishment's secondary activities as an ordered array with descriptions."""
    registry = open_registry(spark, folder)
    establishments = registry.establishments("cnpj", "cnae_fiscal_secundaria")
    with_activities = parts.with_secondary_activities(
        establishments, registry.code_lists
    )
    return with_activities.select("cnpj", "secundarios")
