"""Companies connected by ownership in either direction or by a shared individual partner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.components import connected_components
from firmbook.operators.frames import union_all
from firmbook.operators.joins import salted_join
from firmbook.operators.paths import find_nearest_source
from firmbook.plans.network.links import (
    is_person_id,
    build_ownership_edges,
    get_partnerships,
)
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import HEAD_OFFICE, ROOT, UNFIT


def _get_multi_company_partnerships(registry: Registry) -> DataFrame:
    """Return the partnerships of persons with multiple companies, with their ``first_root``."""
    partnerships = materialize(get_partnerships(registry))
    persons = partnerships.groupBy("person").agg(
        F.min(ROOT).alias("first_root"), F.count("*").alias("n")
    )
    return salted_join(partnerships, persons.filter("n > 1").drop("n"), on=["person"])


def economic_groups(registry: Registry) -> DataFrame:
    """Label each CNPJ root with the minimum root and size of its connected component.

    A person's companies are linked to the one with the minimum root to avoid pairwise edges.
    """
    shared_partner_edges = _get_multi_company_partnerships(registry).select(
        ROOT, "first_root"
    )
    components = connected_components(
        build_ownership_edges(registry).union(shared_partner_edges)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_root"), F.count("*").alias("group_size")
    )
    group_members = salted_join(components, groups, on=["component"]).withColumnRenamed(
        "node", ROOT
    )
    roots = registry.companies(ROOT).union(registry.partners(ROOT)).distinct()
    return roots.join(group_members, ROOT, "full").selectExpr(
        ROOT,
        f"coalesce(group_root, {ROOT}) AS group_root",
        "coalesce(group_size, 1) AS group_size",
    )


def distance_to_unfit_companies(registry: Registry) -> DataFrame:
    """Find each reachable root's nearest company with an unfit head office, and the hop count.

    Persons are graph nodes, so their companies are one hop apart without pairwise edges.
    """
    unfit_seeds = (
        registry.establishments(ROOT, "matriz_filial", "situacao_cadastral")
        .filter(
            (F.col("matriz_filial") == HEAD_OFFICE)
            & (F.col("situacao_cadastral") == UNFIT)
        )
        .selectExpr(f"{ROOT} AS node", f"{ROOT} AS source")
        .distinct()
    )
    edges = union_all(
        [
            build_ownership_edges(registry).selectExpr(
                "stack(2, node, target, 1, target, node, 1) AS (node, target, length)"
            ),
            _get_multi_company_partnerships(registry).selectExpr(
                f"stack(2, {ROOT}, person, 1, person, {ROOT}, 0) AS (node, target, length)"
            ),
        ]
    )
    return (
        find_nearest_source(unfit_seeds, edges)
        .filter(~is_person_id("node"))
        .selectExpr(f"node AS {ROOT}", "distance", "source AS nearest_unfit")
    )
