"""Entity resolution for spelling variants of partner names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.components import connected_components
from firmbook.operators.edits import find_pairs_within_edit_distance
from firmbook.operators.joins import find_hot_keys, salted_join
from firmbook.plans.network.links import PERSON_KEYS, get_individual_partners, person_id
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ROOT


def normalise_name(name_col: str) -> Column:
    """Uppercase a name, strip accents and remove all characters outside A-Z."""
    unaccented = F.translate(F.upper(name_col), "ÁÉÍÓÚÂÊÔÃÕÇ", "AEIOUAEOAOC")
    return F.regexp_replace(unaccented, "[^A-Z]+", "")


def partner_name_resolution(registry: Registry) -> DataFrame:
    """Return each person with their identity's canonical name, variant count and company count.

    An identity is a connected component of normalised names that share a document number, linked
    by an edit distance of at most two. The name with the most companies is canonical.
    """
    partnerships = materialize(
        get_individual_partners(registry)
        .select(*PERSON_KEYS, ROOT)
        .distinct()
        .withColumn("folded", normalise_name("nome_socio"))
    )
    distinct_names = materialize(
        partnerships.selectExpr("cnpj_cpf_socio AS block", "folded AS text").distinct()
    )
    variant_edges = find_pairs_within_edit_distance(distinct_names).select(
        person_id("block", "text").alias("node"),
        person_id("block", "other").alias("target"),
    )
    with_identity = materialize(
        salted_join(
            partnerships.withColumn("node", person_id(name="folded")),
            connected_components(variant_edges),
            on=["node"],
            how="left",
        ).select(*PERSON_KEYS, ROOT, F.coalesce("component", "node").alias("identity"))
    )

    persons = with_identity.groupBy("identity", *PERSON_KEYS).agg(
        F.count("*").alias("roots")
    )
    canonical_names = persons.groupBy("identity").agg(
        F.min(F.struct(-F.col("roots"), "nome_socio"))["nome_socio"].alias(
            "canonical_name"
        ),
        F.count("*").alias("variants"),
    )
    company_counts = with_identity.groupBy("identity").agg(
        F.count_distinct(ROOT).alias("companies")
    )
    hot_keys = find_hot_keys(with_identity, ["identity"])
    resolved = salted_join(
        persons, canonical_names, company_counts, on=["identity"], hot_keys=hot_keys
    )
    return resolved.drop("identity", "roots")
