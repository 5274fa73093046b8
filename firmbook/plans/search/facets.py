"""Facet counts for every combination of the most common search filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.registry import Registry
from firmbook.tables import ROOT

ESTABLISHMENT_FACETS = ("uf", "situacao_cadastral")
COMPANY_FACETS = ("porte", "opcao_simples")


def search_facet_counts(registry: Registry) -> DataFrame:
    """Return exact establishment and distinct company counts for each facet combination.

    A company has one value per company facet, so counts are additive across those facets. Only the
    establishment facets need to be cubed per company, which expands the rows 4x instead of 16x.
    """
    per_company = (
        registry.establishments(ROOT, *ESTABLISHMENT_FACETS)
        .groupingSets(
            _build_grouping_sets(*ESTABLISHMENT_FACETS, always=[ROOT]),
            ROOT,
            *ESTABLISHMENT_FACETS
        )
        .agg(
            F.count("*").alias("establishments"),
            _grouping_set_label(ESTABLISHMENT_FACETS).alias("leading"),
        )
        .join(registry.companies(ROOT, "porte"), ROOT, "left")
        .join(registry.tax_options(ROOT, "opcao_simples"), ROOT, "left")
    )
    base_keys = ["leading", *ESTABLISHMENT_FACETS]
    facets = F.btrim(
        F.concat_ws(",", "leading", _grouping_set_label(COMPANY_FACETS)), F.lit(",")
    )
    return (
        per_company.groupBy(*base_keys, *COMPANY_FACETS)
        .agg(
            F.sum("establishments").alias("establishments"),
            F.count("*").alias("companies"),
        )
        .groupingSets(
            _build_grouping_sets(*COMPANY_FACETS, always=base_keys),
            *base_keys,
            *COMPANY_FACETS
        )
        .agg(
            facets.alias("facets"),
            F.sum("establishments").alias("establishments"),
            F.sum("companies").alias("companies"),
        )
        .select(
            "facets",
            *ESTABLISHMENT_FACETS,
            *COMPANY_FACETS,
            "establishments",
            "companies"
        )
    )


def _build_grouping_sets(first: str, second: str, always: list[str]) -> list[list[str]]:
    return [always + subset for subset in ([], [first], [second], [first, second])]


def _grouping_set_label(facets: tuple[str, ...]) -> Column:
    """Return the comma-separated names of the facets in the current grouping set."""
    return F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in facets))
