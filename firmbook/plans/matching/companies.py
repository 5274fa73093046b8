"""Fuzzy matching of legal names by word trigram similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.trigrams import word_trigrams
from firmbook.operators.joins import find_hot_keys, lookup_join, salted_join
from firmbook.operators.similarity import (
    LshBanding,
    find_best_matches,
    find_similar_pairs,
)
from firmbook.plans.requests import NAME_ROUTE
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ROOT


def _hash_trigrams(name_col: str) -> Column:
    """Return a name's sorted trigram hashes, which are independent of case and word order."""
    hashes = F.transform(word_trigrams(name_col), lambda trigram: F.xxhash64(trigram))
    return F.sort_array(hashes).alias("tokens")


def _has_words(name_col: str) -> Column:
    return F.col(name_col).rlike(r"[\p{L}\p{Nd}]")


def near_duplicate_company_names(
    registry: Registry, banding: LshBanding = LshBanding(0.7)
) -> DataFrame:
    """Find company pairs with the same head office city whose name similarity meets the threshold.

    Every candidate pair is verified. Identical trigrams always match; LSH may miss a few others.
    """
    names = materialize(
        registry.companies(ROOT, "razao_social")
        .filter(_has_words("razao_social"))
        .join(registry.head_offices("municipio").dropna(), ROOT)
        .select(ROOT, "municipio", _hash_trigrams("razao_social"))
    )
    name_keys = ["municipio", "tokens"]
    distinct_names = materialize(
        names.groupBy(*name_keys).agg(
            F.min(ROOT).alias("id"), F.count("*").alias("companies")
        )
    )
    similar_pairs = find_similar_pairs(distinct_names, banding, ["municipio"])
    duplicate_names = materialize(distinct_names.filter("companies > 1"))
    exact_pairs = duplicate_names.select("id", "id", F.lit(1.0))

    with_name_ids = lookup_join(names, duplicate_names, on=name_keys, how="left")
    companies = materialize(
        with_name_ids.select(F.coalesce("id", ROOT).alias("id"), ROOT, "municipio")
    )
    hot_keys = find_hot_keys(companies, ["id"])
    left = companies.toDF("id_a", "root_a", "municipio")
    right = companies.drop("municipio").toDF("id_b", "root_b")
    left_matches = salted_join(
        left, similar_pairs.union(exact_pairs), on=["id_a"], hot_keys=hot_keys
    )
    pairs = salted_join(right, left_matches, on=["id_b"], hot_keys=hot_keys)
    return pairs.filter("id_a != id_b OR root_a < root_b").selectExpr(
        "least(root_a, root_b) AS root_a",
        "greatest(root_a, root_b) AS root_b",
        "municipio",
        "similarity",
    )


def match_names_to_companies(
    registry: Registry, requests: DataFrame, banding: LshBanding = LshBanding(0.6)
) -> DataFrame:
    """Return each name request's best company match found at or above the threshold, or nulls.

    A company whose trigrams exactly match the request's is always found.
    """
    companies = materialize(
        registry.companies(ROOT, "razao_social")
        .filter(_has_words("razao_social"))
        .groupBy(_hash_trigrams("razao_social"))
        .agg(F.min(ROOT).alias("id"))
    )
    name_requests = materialize(
        requests.filter(F.col("rota") == NAME_ROUTE)
        .select("requisicao_id", "chave")
        .distinct()
        .select("requisicao_id", _hash_trigrams("chave"))
    )
    distinct_names = materialize(
        name_requests.filter("size(tokens) > 0")
        .groupBy("tokens")
        .agg(F.min("requisicao_id").alias("id"))
    )
    best_matches = find_best_matches(distinct_names, companies, banding).toDF(
        "id", ROOT, "similarity"
    )
    result = salted_join(
        name_requests,
        distinct_names.join(best_matches, "id"),
        on=["tokens"],
        how="left",
    )
    return result.select("requisicao_id", ROOT, "similarity")
