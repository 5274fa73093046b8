"""Person-level analyses of the partner table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.overlap import count_shared_members, find_overlapping_pairs
from firmbook.plans.network.links import (
    PERSON_KEYS,
    get_individual_partners,
    get_partnerships,
    split_person_id,
)
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ACTIVE, MONEY_TOTAL_TYPE, PARTNERS, ROOT


def partner_portfolios(registry: Registry) -> DataFrame:
    """Aggregate each person's distinct companies, active count, total capital and entry dates."""
    entry_date_col = "data_entrada_sociedade"
    holdings = (
        get_individual_partners(registry)
        .groupBy(*PERSON_KEYS, ROOT)
        .agg(
            F.min(entry_date_col).alias("first_entry"),
            F.max(entry_date_col).alias("last_entry"),
        )
    )
    active_roots = (
        registry.establishments(ROOT, "situacao_cadastral")
        .filter(F.col("situacao_cadastral") == ACTIVE)
        .distinct()
    )
    share_capital = registry.companies(ROOT, "capital_social")
    return (
        registry.join_by_root(holdings, active_roots, share_capital, of=PARTNERS)
        .groupBy(*PERSON_KEYS)
        .agg(
            F.count("*").alias("companies"),
            F.sort_array(F.collect_list(ROOT)).alias("roots"),
            F.count("situacao_cadastral").alias("active_companies"),
            F.zeroifnull(F.sum("capital_social"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("capital_total"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
        )
    )


def recurring_partner_pairs(registry: Registry) -> DataFrame:
    """Find all pairs of persons who are partners together in at least two companies."""
    memberships = materialize(get_partnerships(registry).toDF("node", "member"))
    pairs = materialize(find_overlapping_pairs(memberships))
    document_a, name_a = split_person_id("node")
    document_b, name_b = split_person_id("target")
    return count_shared_members(pairs, memberships).select(
        document_a.alias("document_a"),
        name_a.alias("name_a"),
        document_b.alias("document_b"),
        name_b.alias("name_b"),
        F.col("shared").alias("shared_companies"),
        F.col("least_shared").alias("first_root"),
        (F.col("shared") / F.col("either")).alias("overlap"),
    )
