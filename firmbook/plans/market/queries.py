"""Entry points for running market reports on a data folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.market import (
    cities,
    concentration,
    demography,
    profiles,
    prospects,
    size,
)
from firmbook.registry import open_registry
from firmbook.sources.extracts import SNAPSHOT_DAY
from firmbook.sources.store import TableStore


def openings_closures_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return openings, closures and the running total of establishments per state and month."""
    return demography.openings_closures_monthly(open_registry(spark, folder))


def cohort_survival(
    spark: SparkSession, folder: str, as_of: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute one- to ten-year survival rates by opening year and size band."""
    return demography.cohort_survival(open_registry(spark, folder), as_of.year)


def tax_regime_by_year(
    spark: SparkSession, folder: str, as_of: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Count companies joining, leaving and enrolled in each tax regime per state and year."""
    return demography.tax_regime_by_year(open_registry(spark, folder), as_of.year)


def market_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up active establishments, companies and capital by state, city and division."""
    return size.market_size_rollup(open_registry(spark, folder))


def approx_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct company counts per state and activity division, with totals."""
    return size.approx_company_counts(open_registry(spark, folder))


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate share capital quantiles per legal nature and size band."""
    return size.approx_capital_quantiles(open_registry(spark, folder))


def city_activity_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's three most overrepresented activity divisions relative to the country."""
    return cities.city_activity_specialisation(open_registry(spark, folder))


def largest_companies_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's top ten active companies by capital, with their share of its total."""
    return cities.largest_companies_per_city(open_registry(spark, folder))


def group_market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market concentration per activity and city, by company and by economic group."""
    return concentration.group_market_concentration(open_registry(spark, folder))


def prospect_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export active companies that have their own phone number or email to scratch space."""
    return prospects.export_prospects(
        open_registry(spark, folder), TableStore.temporary(spark)
    )


def company_branch_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the footprint and growth of each company with multiple establishments."""
    return profiles.company_branch_footprint(open_registry(spark, folder))


def partner_age_profile(
    spark: SparkSession, folder: str, as_of: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return age groups and median tenure of individual partners per activity division."""
    return profiles.partner_age_profile(open_registry(spark, folder), as_of)


def activity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find activity pairs that establishments declare together, with confidence and lift."""
    return profiles.activity_cooccurrence(open_registry(spark, folder))
