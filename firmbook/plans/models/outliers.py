"""Outlier scoring to flag potential shell companies for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join, salted_join
from firmbook.plans.models.training import log_scale_bucket
from firmbook.plans.network.addresses import address_key
from firmbook.plans.network.links import get_partnerships
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import CLOSED, ROOT

# Shell company signal -> (feature, direction), where 1 flags high values and -1 flags low values.
OUTLIER_SIGNALS = {
    "high_capital": ("capital_social", 1),
    "low_capital": ("capital_social", -1),
    "many_partners": ("qtd_socios", 1),
    "serial_partner": ("partner_companies", 1),
    "crowded_address": ("address_companies", 1),
    "short_life": ("lifespan_days", -1),
}

PEER_COLUMNS = ("natureza_juridica", "porte", "tax_regime")

_STEPS_PER_DECADE = 10


def unusual_company_scores(
    registry: Registry, tail_threshold: float = 0.05
) -> DataFrame:
    """Return each company with its features, an outlier ``score`` and the ``reasons`` for it.

    Peers have the same legal nature, size band and tax regime. A signal's tail probability is the
    fraction of peers that are at least as extreme. The score sums -log10 of these probabilities,
    so 3 means about one company in a thousand. The reasons are the signals whose probability is at
    most ``tail_threshold``. Null features and companies in small peer groups are never flagged.
    """
    companies = materialize(
        _compute_company_features(registry).withColumn("peers", F.struct(*PEER_COLUMNS))
    )
    strengths = F.array(
        *(
            log_scale_bucket(feature, _STEPS_PER_DECADE) * direction
            for feature, direction in OUTLIER_SIGNALS.values()
        )
    )
    with_tails = lookup_join(
        companies, _compute_tail_probabilities(companies, strengths), on=["peers"]
    )
    tail_probabilities = F.zip_with(
        "tails",
        strengths,
        lambda tail, strength: F.coalesce(F.try_element_at(tail, strength), F.lit(1.0)),
    )
    score = F.aggregate(
        "shares", F.lit(0.0), lambda acc, probability: acc - F.log10(probability)
    )
    reasons = F.filter(
        F.lit(list(OUTLIER_SIGNALS)),
        lambda _, index: F.get("shares", index) <= tail_threshold,
    )
    return with_tails.withColumn("shares", tail_probabilities).select(
        *companies.drop("peers").columns, score.alias("score"), reasons.alias("reasons")
    )


def _compute_tail_probabilities(companies: DataFrame, strengths: Column) -> DataFrame:
    """Compute each peer group's ``tails``: one map from strength to tail probability per signal."""
    signal_window = Window.partitionBy("peers", "sign")
    tail_count = F.sum("count").over(
        signal_window.orderBy(F.desc_nulls_last("strength"))
    )
    entry = F.when(F.isnotnull("strength"), F.struct("strength", "share"))
    sorted_entries = F.sort_array(F.collect_list(F.struct("sign", "entries")))[
        "entries"
    ]
    return materialize(
        companies.select("peers", F.posexplode(strengths).alias("sign", "strength"))
        .groupBy("peers", "sign", "strength")
        .count()
        .withColumn("share", tail_count / F.sum("count").over(signal_window))
        .groupBy("peers", "sign")
        .agg(F.collect_list(entry).alias("entries"))
        .groupBy("peers")
        .agg(F.transform(sorted_entries, F.map_from_entries).alias("tails"))
    )


def _compute_company_features(registry: Registry) -> DataFrame:
    """Compute each company's peer columns and features. Lifespan is null unless fully closed."""
    lifecycle_cols = ("situacao_cadastral", "data_situacao", "data_inicio")
    establishments = materialize(
        registry.establishments(ROOT, *lifecycle_cols, "numero", "cep").select(
            ROOT, *lifecycle_cols, address_key().alias("address")
        )
    )
    lifespan_days = F.date_diff(F.max("data_situacao"), F.min("data_inicio"))
    is_closed = F.bool_and(F.col("situacao_cadastral").eqNullSafe(CLOSED)) & (
        lifespan_days >= 0
    )
    regime = F.when(F.col("opcao_mei") == "S", "mei").when(
        F.col("opcao_simples") == "S", "simples"
    )
    company_addresses = establishments.select("address", ROOT).dropna().distinct()
    feature_dfs = [
        registry.tax_options().select(ROOT, regime.alias("tax_regime")),
        registry.partner_counts(),
        _max_companies_per_value(
            get_partnerships(registry), "person", "partner_companies"
        ),
        _max_companies_per_value(company_addresses, "address", "address_companies"),
        establishments.groupBy(ROOT).agg(
            F.when(is_closed, lifespan_days).alias("lifespan_days")
        ),
    ]
    companies = registry.companies().drop(
        "qualificacao_do_responsavel", "ente_federativo"
    )
    for feature_df in feature_dfs:
        companies = companies.join(feature_df, ROOT, "left")
    return companies.fillna({"qtd_socios": 0})


def _max_companies_per_value(
    pairs: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Return each root's maximum company count per value, given distinct (value, root) pairs."""
    pairs = materialize(pairs)
    with_counts = salted_join(pairs, pairs.groupBy(value_col).count(), on=[value_col])
    return with_counts.groupBy(ROOT).agg(F.max("count").alias(output_col))
