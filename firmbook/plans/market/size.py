"""Market size metrics: establishment counts, company counts and capital."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import declared_activities, extract_activity_division
from firmbook.operators.joins import lookup_join
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize_observing
from firmbook.tables import ACTIVE, MONEY_TOTAL_TYPE, ROOT

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Amounts below this limit keep cent precision when cast to double.
_EXACT_DOUBLE_LIMIT = 10**13


def market_size_rollup(registry: Registry) -> DataFrame:
    """Roll up active establishments, companies and capital by state, city and division.

    Subtotals are computed per company first, so a company and its capital are counted once in
    every group where it is active.
    """
    levels = ["uf", "municipio", "division"]
    grouping_sets = [[ROOT, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = sum(1 - F.grouping(level) for level in levels)
    per_company = (
        registry.establishments(
            ROOT, "situacao_cadastral", "cnae_fiscal", "uf", "municipio"
        )
        .filter(F.col("situacao_cadastral") == ACTIVE)
        .withColumn("division", extract_activity_division("cnae_fiscal"))
        .groupingSets(grouping_sets, ROOT, *levels)
        .agg(depth.alias("depth"), F.count("*").alias("establishments"))
    )
    return (
        registry.join_by_root(per_company, registry.companies(ROOT, "capital_social"))
        .groupBy("depth", *levels)
        .agg(
            F.sum("establishments").alias("establishments"),
            F.count("*").alias("companies"),
            F.zeroifnull(F.sum("capital_social"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("capital_total"),
        )
    )


def approx_company_counts(registry: Registry) -> DataFrame:
    """Estimate distinct companies per state and division of any declared activity, with totals.

    Totals are computed by merging the finest-grained HLL sketches, which avoids a second scan.
    """
    sketches = (
        registry.establishments(ROOT, "cnae_fiscal", "cnae_fiscal_secundaria", "uf")
        .dropna(subset="uf")
        .select(ROOT, "uf", F.explode(declared_activities()).alias("activity"))
        .groupBy("uf", extract_activity_division("activity").alias("division"))
        .agg(F.hll_sketch_agg(ROOT, _SKETCH_PRECISION).alias("sketch"))
    )
    scopes = F.lit(["state_division", "state", "division", "all"])
    scope = F.get(scopes, F.grouping_id().cast("int"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("uf", "division")
        .agg(scope.alias("scope"), estimate.alias("companies_estimate"))
        .select("scope", "uf", "division", "companies_estimate")
    )


def approx_capital_quantiles(
    registry: Registry, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate capital quantiles per legal nature and size band, using values from each group."""
    capitals = (
        registry.companies("natureza_juridica", "capital_social", "porte")
        .dropna(subset="capital_social")
        .select(F.struct("natureza_juridica", "porte").alias("peers"), "capital_social")
    )
    capital_double = F.col("capital_social").cast("double")
    estimates = F.percentile_approx(
        capital_double, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summary, max_estimate = materialize_observing(
        capitals.groupBy("peers").agg(
            F.count("*").alias("companies"), estimates.alias("at")
        ),
        F.zeroifnull(F.max(F.array_max("at"))),
    )
    quantile_cols = {name: F.col("at")[index] for index, name in enumerate(quantiles)}
    if max_estimate < _EXACT_DOUBLE_LIMIT:
        money_type = capitals.schema["capital_social"].dataType
        result = summary.withColumns(
            {name: value.cast(money_type) for name, value in quantile_cols.items()}
        )
    else:
        # Very large amounts lose precision as doubles, so look up the original values.
        original_value_aggs = (
            F.max(F.when(capital_double == value, F.col("capital_social"))).alias(name)
            for name, value in quantile_cols.items()
        )
        with_estimates = lookup_join(capitals.distinct(), summary, on=["peers"])
        result = with_estimates.groupBy("peers", "companies").agg(*original_value_aggs)
    return result.select("peers.*", "companies", *quantiles)
