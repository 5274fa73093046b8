"""Classifiers for closure risk, size band and activity division."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_activity_division
from firmbook.plans.models.bayes import with_predicted_label
from firmbook.plans.models.training import (
    is_test_company,
    log_scale_bucket,
    training_label,
    with_class_probabilities,
)
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ACTIVE, CLOSED, HEAD_OFFICE, ROOT

STATED_SIZE_BANDS = ["01", "03", "05"]


def closure_risk(registry: Registry, as_of: datetime.date) -> DataFrame:
    """Predict the probability of being closed for each active or closed establishment.

    Features cover age, activity and company attributes, excluding anything that leaks the status.
    """
    status = F.col("situacao_cadastral")
    establishments = registry.establishments(
        "cnpj",
        ROOT,
        "matriz_filial",
        "situacao_cadastral",
        "data_inicio",
        "cnae_fiscal",
    ).filter(status.isin(ACTIVE, CLOSED) & F.isnotnull("data_inicio"))
    age_in_years = F.greatest(F.date_diff(F.lit(as_of), "data_inicio"), F.lit(0)) / 365
    examples = registry.join_by_root(
        establishments,
        registry.companies(ROOT, "natureza_juridica", "capital_social", "porte"),
        registry.partner_counts(),
    ).select(
        "cnpj",
        is_test_company().alias("is_test"),
        (status == CLOSED).cast("int").alias("label"),
        "matriz_filial",
        "natureza_juridica",
        "porte",
        extract_activity_division("cnae_fiscal").alias("division"),
        log_scale_bucket("capital_social", 1).alias("capital"),
        F.round(F.log1p(age_in_years), 1).alias("age"),
        F.round(F.log1p("qtd_socios")).alias("partners"),
    )
    scored = with_class_probabilities(
        examples,
        categorical=[
            "matriz_filial",
            "natureza_juridica",
            "porte",
            "division",
            "capital",
        ],
        numeric=["age", "partners"],
    )
    return scored.selectExpr(
        "cnpj",
        "is_test",
        "label = 1 AS closed",
        "zeroifnull(get(probabilities, 1)) AS risk",
    )


def size_band_imputation(registry: Registry) -> DataFrame:
    """Predict each company's size band from its capital, legal nature and structure."""
    bands = F.lit(STATED_SIZE_BANDS)
    stated_band = F.when(F.col("porte").isin(STATED_SIZE_BANDS), F.col("porte"))
    examples = (
        registry.companies(ROOT, "natureza_juridica", "capital_social", "porte")
        .join(registry.establishments(ROOT).groupBy(ROOT).count(), ROOT, "left")
        .join(registry.partner_counts(), ROOT, "left")
        .select(
            ROOT,
            is_test_company().alias("is_test"),
            stated_band.alias("stated"),
            (F.array_position(bands, stated_band) - 1).alias("label"),
            "natureza_juridica",
            log_scale_bucket("capital_social", 4).alias("capital"),
            log_scale_bucket("count", 4).alias("establishments"),
            log_scale_bucket("qtd_socios", 4).alias("partners"),
        )
    )
    features = ["natureza_juridica", "capital", "establishments", "partners"]
    best_position = F.expr(
        "coalesce(int(array_position(probabilities, array_max(probabilities))), 1)"
    )
    return with_class_probabilities(examples, features).select(
        ROOT, "is_test", "stated", F.element_at(bands, best_position).alias("predicted")
    )


def activity_from_names(registry: Registry) -> DataFrame:
    """Predict the division from trade and legal names for each head office with a trade name."""
    head_offices = registry.establishments(
        "cnpj", ROOT, "matriz_filial", "nome_fantasia", "cnae_fiscal"
    ).filter((F.col("matriz_filial") == HEAD_OFFICE) & F.isnotnull("nome_fantasia"))
    names = F.upper(F.concat_ws(" ", "nome_fantasia", "razao_social"))
    examples = materialize(
        registry.join_by_root(
            head_offices, registry.companies(ROOT, "razao_social")
        ).select(
            "cnpj",
            is_test_company().alias("is_test"),
            extract_activity_division("cnae_fiscal").alias("label"),
            F.array_distinct(F.regexp_extract_all(names, F.lit(r"\p{L}+"), 0)).alias(
                "words"
            ),
        )
    )
    scored = with_predicted_label(
        examples, examples.filter(training_label().isNotNull()), "cnpj"
    )
    return scored.selectExpr("cnpj", "is_test", "label AS division", "predicted")
