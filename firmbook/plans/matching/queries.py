"""Entry points for running name matching on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.matching import companies, persons
from firmbook.registry import open_registry
from firmbook.sources.extracts import REQUESTS, read_extract


def near_duplicate_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies in the same city with near-duplicate legal names."""
    return companies.near_duplicate_company_names(open_registry(spark, folder))


def name_to_company_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best registry match for each legal name in the request log, allowing for typos."""
    requests = read_extract(spark, folder, REQUESTS)
    return companies.match_names_to_companies(open_registry(spark, folder), requests)


def partner_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve partner name variants that share a masked document number to identities."""
    return persons.partner_name_resolution(open_registry(spark, folder))
