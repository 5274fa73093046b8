"""Activity specialisation and largest companies by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_activity_division
from firmbook.operators.frames import top_n_per_group
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize_observing
from firmbook.tables import ACTIVE, ROOT


def _get_active_establishments(registry: Registry, *columns: str) -> DataFrame:
    return (
        registry.establishments("situacao_cadastral", "municipio", *columns)
        .filter(F.col("situacao_cadastral") == ACTIVE)
        .dropna()
    )


def city_activity_specialisation(
    registry: Registry, top_n: int = 3, min_establishments: int = 3
) -> DataFrame:
    """Return each city's top activity divisions by location quotient (local / national share)."""
    counts, national_total = materialize_observing(
        _get_active_establishments(registry, "cnae_fiscal")
        .groupBy(
            "municipio", extract_activity_division("cnae_fiscal").alias("division")
        )
        .agg(F.count("*").alias("establishments")),
        F.zeroifnull(F.sum("establishments")),
    )
    city_total = F.sum("establishments").over(Window.partitionBy("municipio"))
    division_total = F.sum("establishments").over(Window.partitionBy("division"))
    # Rank on a single ratio of integers so that floating-point error can't break ties.
    shares = counts.withColumns(
        {
            "of_division": F.col("establishments") / division_total,
            "of_all": city_total / national_total,
        }
    ).filter(F.col("establishments") >= min_establishments)
    ranked = top_n_per_group(
        shares, ["municipio"], [F.desc("of_division"), "division"], top_n
    )
    return registry.code_lists.describe(ranked, municipio_desc="municipio").selectExpr(
        "municipio",
        "place",
        "municipio_desc",
        "division",
        "establishments",
        "of_division / of_all AS quotient",
    )


def largest_companies_per_city(registry: Registry, top_n: int = 10) -> DataFrame:
    """Return each city's top active companies by capital, with their share of the city total."""
    city_companies = (
        _get_active_establishments(registry, ROOT)
        .groupBy(ROOT, "municipio")
        .agg(F.count("*").alias("establishments"))
        .join(registry.companies(ROOT, "razao_social", "capital_social"), ROOT)
        .filter("capital_social > 0")
    )
    city_capital = city_companies.groupBy("municipio").agg(
        F.sum("capital_social").alias("in_city")
    )
    return (
        top_n_per_group(
            city_companies, ["municipio"], [F.desc("capital_social"), ROOT], top_n
        )
        .join(city_capital, "municipio")
        .selectExpr(
            "municipio",
            "place",
            ROOT,
            "razao_social",
            "capital_social",
            "establishments",
            "double(capital_social) / double(in_city) AS capital_share",
        )
    )
