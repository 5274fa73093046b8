"""Searches over trade names, legal names and partner names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import ROOT_WIDTH, extract_cnpj_root
from firmbook.functions.trigrams import jaccard, set_similarity, word_trigrams
from firmbook.operators.frames import top_n_per_group
from firmbook.operators.joins import broadcast_if_small
from firmbook.plans.search.batch import SearchBatch, filter_valid_searches
from firmbook.plans.search.filters import contains_terms, searchable_text
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ROOT

ROUTE = "nomes"
NAME_COLUMNS = ("nome_fantasia", "razao_social")


def _get_establishment_names(registry: Registry) -> DataFrame:
    return registry.join_by_root(
        registry.establishments("cnpj", ROOT, "nome_fantasia"),
        registry.companies(ROOT, "razao_social"),
    ).select("cnpj", *NAME_COLUMNS)


def name_term_search(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return each search's page of establishments whose names contain all terms, ignoring case."""
    batch = SearchBatch(
        filter_valid_searches(searches, ROUTE), [contains_terms("names")]
    )
    candidates = _get_establishment_names(registry).withColumn(
        "names", searchable_text(*NAME_COLUMNS)
    )
    hits = batch.pages(candidates, "cnpj").hits.withColumn(
        ROOT, extract_cnpj_root("cnpj")
    )
    trade_names = registry.establishments(
        "cnpj", "nome_fantasia", among=hits.select("cnpj")
    )
    legal_names = registry.companies(ROOT, "razao_social", among=hits.select(ROOT))
    hits_with_names = registry.join_by_root(hits.join(trade_names, "cnpj"), legal_names)
    return hits_with_names.select(
        "busca_id", "place", "total_count", "cnpj", *NAME_COLUMNS
    )


def partner_name_search(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return each search's page of partners whose name contains all terms, with their companies.

    Partner names are deduplicated per company. Matches are ordered by CNPJ root, then by name.
    """
    batch = SearchBatch(
        filter_valid_searches(searches, ROUTE), [contains_terms("name")]
    )
    candidates = (
        registry.partners(ROOT, "nome_socio")
        .dropna()
        .distinct()
        .withColumns(
            {"key": F.concat(ROOT, "nome_socio"), "name": searchable_text("nome_socio")}
        )
    )
    key_parts = {
        ROOT: extract_cnpj_root("key"),
        "nome_socio": F.substr("key", F.lit(ROOT_WIDTH + 1)),
    }
    hits = batch.pages(candidates, "key").hits.withColumns(key_parts)
    companies = registry.companies(ROOT, "razao_social", among=hits.select(ROOT))
    return hits.join(companies, ROOT, "left").select(
        "busca_id", "place", "total_count", ROOT, "razao_social", "nome_socio"
    )


def fuzzy_name_search(
    registry: Registry,
    searches: DataFrame,
    top_n: int = 10,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Return the ``top_n`` establishments for each name search, ranked by trigram similarity.

    Uses prefix filtering: a similar name can miss only a limited number of the query's trigrams, so
    only matches on the first few need to be kept. Common word-boundary trigrams are ordered last.
    """
    searches = searches.filter(F.col("rota") == ROUTE)
    ordered_trigrams = F.array_union(
        F.filter("wanted", lambda trigram: ~trigram.contains(" ")), "wanted"
    )
    query_trigrams = materialize(
        searches.select("busca_id", word_trigrams("q").alias("wanted")).select(
            "*", F.posexplode(ordered_trigrams).alias("position", "trigram")
        )
    )
    name_trigrams = (
        _get_establishment_names(registry)
        .select("cnpj", F.explode(F.array(*NAME_COLUMNS)).alias("name"))
        .select("cnpj", word_trigrams("name").alias("offered"))
        .withColumn("trigram", F.explode_outer("offered"))
    )
    upper_bound = jaccard(
        F.size("wanted") - F.col("position"), F.size("wanted"), F.size("offered")
    )
    matches = (
        name_trigrams.join(broadcast_if_small(query_trigrams), "trigram")
        .withColumn("similarity", set_similarity("wanted", "offered"))
        .filter(
            (upper_bound >= min_similarity) & (F.col("similarity") >= min_similarity)
        )
        .groupBy("busca_id", "cnpj")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_n_per_group(
        matches, ["busca_id"], [F.desc("similarity"), "cnpj"], top_n
    )
    return ranked.select("busca_id", "place", "cnpj", "similarity")
