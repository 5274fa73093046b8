"""Entry points for running network analyses on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.network import addresses, groups, ownership, persons
from firmbook.registry import open_registry


def shared_addresses_and_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses, phone numbers and email addresses shared by three or more companies."""
    return addresses.shared_addresses_and_contacts(open_registry(spark, folder))


def successor_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Find establishments opened within 180 days of another company's closure at that address."""
    return addresses.successor_establishments(open_registry(spark, folder))


def partner_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the companies in which each person is a partner."""
    return persons.partner_portfolios(open_registry(spark, folder))


def recurring_partner_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of persons who are partners together in multiple companies."""
    return persons.recurring_partner_pairs(open_registry(spark, folder))


def economic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies connected through ownership or shared individual partners."""
    return groups.economic_groups(open_registry(spark, folder))


def distance_to_unfit_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the partner or ownership hops from each company to the nearest one declared unfit."""
    return groups.distance_to_unfit_companies(open_registry(spark, folder))


def ultimate_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top-level holding companies of each owned company."""
    return ownership.ultimate_owners(open_registry(spark, folder))


def ownership_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies that own themselves through other companies."""
    return ownership.ownership_cycles(open_registry(spark, folder))


def ownership_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score each company's influence in the ownership graph using PageRank."""
    return ownership.ownership_influence(open_registry(spark, folder))
