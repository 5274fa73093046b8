"""Local market concentration, consolidating companies under common ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.plans.network.groups import economic_groups
from firmbook.registry import Registry
from firmbook.tables import ACTIVE, ROOT

MARKET_KEYS = ("municipio", "cnae_fiscal")


def group_market_concentration(registry: Registry) -> DataFrame:
    """Compute the Herfindahl index by company and economic group for each city and main activity.

    Market shares are based on active establishment counts. The difference between the two indices
    is the concentration due to common ownership. Ties for leading group go to the lowest CNPJ root.
    """
    company_sizes = (
        registry.establishments(ROOT, "situacao_cadastral", *MARKET_KEYS)
        .filter(F.col("situacao_cadastral") == ACTIVE)
        .dropna()
        .groupBy(ROOT, *MARKET_KEYS)
        .agg(F.count("*").alias("size"))
    )
    total = F.sum("size")
    sum_squares = F.sum(F.pow("size", 2))
    group_sizes = (
        registry.join_by_root(
            company_sizes, economic_groups(registry).select(ROOT, "group_root")
        )
        .groupBy(*MARKET_KEYS, F.coalesce("group_root", ROOT).alias("owner"))
        .agg(
            total.alias("size"),
            F.count("*").alias("companies"),
            sum_squares.alias("squares"),
        )
    )
    return group_sizes.groupBy(*MARKET_KEYS).agg(
        total.alias("establishments"),
        F.sum("companies").alias("companies"),
        F.count("*").alias("owner_groups"),
        (F.sum("squares") / F.pow(total, 2)).alias("company_index"),
        (sum_squares / F.pow(total, 2)).alias("group_index"),
        F.min(F.struct(-F.col("size"), "owner"))["owner"].alias("leading_group"),
        (F.max("size") / total).alias("leading_share"),
    )
