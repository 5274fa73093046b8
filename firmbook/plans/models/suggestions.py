"""Secondary activity recommendations based on co-occurrence with the main activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import declared_activities, extract_activity_division
from firmbook.operators.frames import top_n_per_group
from firmbook.operators.joins import lookup_join
from firmbook.plans.models.training import is_test_company
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize, materialize_observing
from firmbook.tables import ROOT


def secondary_activity_suggestions(
    registry: Registry, num_suggestions: int = 5
) -> DataFrame:
    """Recommend activities that each establishment has not declared, most likely first.

    For test companies, the last secondary activity is ``held_out`` from the training and scoring
    inputs, so the model can be evaluated by its hit rate on those activities.
    """
    has_holdout = is_test_company() & (F.size("declared") > 1)
    establishments, max_activities = materialize_observing(
        registry.establishments("cnpj", ROOT, "cnae_fiscal", "cnae_fiscal_secundaria")
        .dropna(subset="cnae_fiscal")
        .withColumn("declared", declared_activities())
        .select(
            "cnpj",
            "cnae_fiscal",
            F.when(has_holdout, F.element_at("declared", -1)).alias("held_out"),
            F.slice("declared", 1, F.size("declared") - has_holdout.cast("int")).alias(
                "visible"
            ),
        ),
        F.zeroifnull(F.max(F.size("visible"))),
    )
    rankings = materialize(
        _rank_cooccurring_activities(
            establishments, length=num_suggestions + max_activities
        )
    )
    candidates = F.array_except(
        F.slice("ranking", 1, F.size("visible") + num_suggestions), "visible"
    )
    return lookup_join(establishments, rankings, on=["cnae_fiscal"]).select(
        "cnpj", "held_out", F.slice(candidates, 1, num_suggestions).alias("suggestions")
    )


def _rank_cooccurring_activities(establishments: DataFrame, length: int) -> DataFrame:
    """Return the top ``length`` co-occurring codes for each main activity.

    If there are too few, fall back to the top codes for its division, then the top codes overall.
    """
    cooccurrences = materialize(
        establishments.select("cnae_fiscal", F.explode("visible").alias("code"))
        .groupBy(
            "cnae_fiscal",
            extract_activity_division("cnae_fiscal").alias("division"),
            "code",
        )
        .count()
    )

    def get_top_codes(output_col: str, *keys: str) -> DataFrame:
        code_counts = cooccurrences.groupBy(*keys, "code").agg(
            F.sum("count").alias("uses")
        )
        return (
            top_n_per_group(code_counts, keys, [F.desc("uses"), "code"], length)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "code")))["code"].alias(
                    output_col
                )
            )
        )

    ranking = F.concat("of_activity", "of_division", get_top_codes("overall").scalar())
    return (
        get_top_codes("of_activity", "cnae_fiscal", "division")
        .join(get_top_codes("of_division", "division"), "division")
        .select(
            "cnae_fiscal",
            F.slice(F.array_distinct(ranking), 1, length).alias("ranking"),
        )
    )
