"""Company branch footprints, partner age profiles and activity co-occurrence."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.codes import declared_activities, extract_activity_division
from firmbook.operators.baskets import count_pairs
from firmbook.registry import Registry
from firmbook.tables import ACTIVE, HEAD_OFFICE, INDIVIDUAL_PARTNER, ROOT

# Maps each age profile column to the age band codes it counts.
AGE_GROUPS = {
    "up_to_30": ("1", "2", "3"),
    "from_31_to_50": ("4", "5"),
    "from_51_to_70": ("6", "7"),
    "over_70": ("8", "9"),
}


def company_branch_footprint(registry: Registry) -> DataFrame:
    """Summarise the locations and opening dates of each company with multiple establishments.

    Each company is pre-aggregated to one row per state, per city and per opening date, so collected
    arrays are bounded by the cardinality of those dimensions regardless of branch count.
    """
    dimensions = ("uf", "municipio", "data_inicio")
    dimension_counts = (
        registry.establishments(
            "cnpj", ROOT, "matriz_filial", "situacao_cadastral", *dimensions
        )
        .groupingSets(
            [[ROOT, dimension] for dimension in dimensions], ROOT, *dimensions
        )
        .agg(
            (F.grouping("uf") == 0).alias("by_state"),
            F.count("*").alias("rows"),
            F.count_if(F.col("situacao_cadastral") == ACTIVE).alias("active"),
            F.min(F.when(F.col("matriz_filial") == HEAD_OFFICE, F.col("cnpj"))).alias(
                "head_cnpj"
            ),
        )
    )
    is_state_level = F.col("by_state")
    row_count = F.col("rows")
    city_sort_key = F.when(F.isnotnull("municipio"), F.struct(-row_count, "municipio"))
    return (
        dimension_counts.groupBy(ROOT)
        .agg(
            F.sum(F.when(is_state_level, row_count)).alias("establishments"),
            F.sum(F.when(is_state_level, F.col("active"))).alias("active"),
            F.min("head_cnpj").alias("head_cnpj"),
            F.sort_array(F.collect_list("uf")).alias("states"),
            F.count("municipio").alias("cities"),
            F.min(city_sort_key)["municipio"].alias("main_city"),
            F.min("data_inicio").alias("first_opened"),
            F.max("data_inicio").alias("last_opened"),
            F.when(
                F.sum(F.when(F.isnotnull("data_inicio"), row_count)) > 1,
                _longest_gap(F.sort_array(F.collect_list("data_inicio"))),
            ).alias("longest_pause_days"),
        )
        .filter("establishments > 1")
    )


def _longest_gap(sorted_dates: Column) -> Column:
    next_dates = F.slice(sorted_dates, 2, F.size(sorted_dates))
    return F.zeroifnull(F.array_max(F.zip_with(next_dates, sorted_dates, F.date_diff)))


def partner_age_profile(registry: Registry, as_of: datetime.date) -> DataFrame:
    """Return age group counts and exact median tenure of individual partners by activity division.

    The median is computed from counts per entry date, so no task holds all a division's partners.
    """
    entry_date = F.col("data_entrada_sociedade")
    partners = (
        registry.partners()
        .filter(F.col("identificador_socio") == INDIVIDUAL_PARTNER)
        .groupBy(
            ROOT,
            "faixa_etaria",
            F.when(entry_date <= as_of, entry_date).alias("entered"),
        )
        .agg(F.count("*").alias("rows"))
    )
    main_activities = registry.head_offices("cnae_fiscal").dropna()
    row_count = F.col("rows")
    tenure_histogram = (
        partners.join(main_activities, ROOT)
        .groupBy(
            extract_activity_division("cnae_fiscal").alias("division"),
            F.date_diff(F.lit(as_of), "entered").alias("tenure"),
        )
        .agg(
            F.sum(row_count).alias("partners"),
            *(
                F.sum(
                    F.when(F.col("faixa_etaria").isin(*bands), row_count).otherwise(0)
                ).alias(group)
                for group, bands in AGE_GROUPS.items()
            ),
        )
    )

    window = Window.partitionBy("division")
    tenure_count = F.sum(F.when(F.isnotnull("tenure"), F.col("partners")))
    cumulative = tenure_count.over(window.orderBy("tenure"))
    is_median = (tenure_count.over(window) / 2).between(
        cumulative - F.col("partners"), cumulative
    )
    return (
        tenure_histogram.withColumn("middle", F.when(is_median, F.col("tenure")))
        .groupBy("division")
        .agg(
            *(F.sum(name).alias(name) for name in ("partners", *AGE_GROUPS)),
            (F.sum("partners") - sum(map(F.sum, AGE_GROUPS))).alias("age_unknown"),
            F.avg("middle").alias("median_tenure_days"),
        )
    )


def activity_cooccurrence(registry: Registry, min_pair_count: int = 5) -> DataFrame:
    """Return pairs of activities declared by the same establishment, with confidence and lift."""
    establishments = registry.establishments("cnae_fiscal", "cnae_fiscal_secundaria")
    pairs, basket_count = count_pairs(
        establishments, declared_activities(), min_pair_count
    )
    return pairs.selectExpr(
        "item_a AS cnae_a",
        "item_b AS cnae_b",
        "together",
        "count_a",
        "count_b",
        "together / count_a AS confidence_ab",
        "together / count_b AS confidence_ba",
        f"double(together) * {basket_count} / (double(count_a) * count_b) AS lift",
    )
