"""Prospect list export of active companies with direct contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join
from firmbook.plans.network.addresses import CONTACT_COLUMNS, contact_points
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.tables import ACTIVE, HEAD_OFFICE, INDIVIDUAL_PARTNER, ROOT

PROSPECT_EXPORT = "prospects"

_CONTACT_KINDS = ("phone", "email")
_ESTABLISHMENT_COLUMNS = ("cnpj", "uf", "municipio", "cnae_fiscal")
_EXPORT_COLUMNS = """
    cnpj_basico razao_social porte cnpj uf municipio municipio_desc cnae_fiscal cnae_desc
    phone email contact_name
""".split()


def export_prospects(
    registry: Registry, store: TableStore, shared_threshold: int = 3
) -> DataFrame:
    """Overwrite the export with one row per company that has its own phone number or email.

    Contacts ever listed by ``shared_threshold`` or more companies, such as an accountant's, are
    excluded. Head office contacts take priority, then those of other active establishments by id.
    The contact name is the individual partner who joined first.
    """
    columns = (*_ESTABLISHMENT_COLUMNS, ROOT, "matriz_filial", "situacao_cadastral")
    is_branch = ~F.col("matriz_filial").eqNullSafe(HEAD_OFFICE)
    rank = F.when(
        F.col("situacao_cadastral") == ACTIVE,
        F.struct(is_branch.alias("late"), *_ESTABLISHMENT_COLUMNS),
    )
    establishments = materialize(
        registry.establishments(*columns, *CONTACT_COLUMNS).select(
            ROOT, rank.alias("rank"), contact_points().alias("points")
        )
    )
    all_contacts = (
        establishments.select(
            ROOT, "rank", F.posexplode("points").alias("place", "point")
        )
        .select(ROOT, "rank", "place", "point.*")
        .filter(F.col("kind").isin(*_CONTACT_KINDS) & F.isnotnull("contact"))
    )
    company_counts = all_contacts.groupBy("kind", "contact").agg(
        F.count_distinct(ROOT).alias("companies")
    )
    shared_contacts = materialize(
        company_counts.filter(F.col("companies") >= shared_threshold)
    )
    sort_key = F.struct("rank.late", "rank.cnpj", "place", "contact")
    first_contact_aggs = (
        F.min(F.when(F.col("kind") == kind, sort_key)).contact.alias(kind)
        for kind in _CONTACT_KINDS
    )
    contacts = (
        lookup_join(
            all_contacts.dropna(subset="rank"),
            shared_contacts,
            ["kind", "contact"],
            "left_anti",
        )
        .groupBy(ROOT)
        .agg(*first_contact_aggs)
    )

    primary_establishments = (
        establishments.groupBy(ROOT)
        .agg(F.min("rank").alias("seat"))
        .select(ROOT, "seat.*")
    )
    prospects = (
        contacts.join(primary_establishments, ROOT)
        .join(registry.companies(ROOT, "razao_social", "porte"), ROOT)
        .join(_get_earliest_partners(registry), ROOT, "left")
    )
    enriched = registry.code_lists.describe(
        prospects, municipio_desc="municipio", cnae_desc="cnae_fiscal"
    )
    return store.export(PROSPECT_EXPORT, enriched.select(*_EXPORT_COLUMNS))


def _get_earliest_partners(registry: Registry) -> DataFrame:
    entry_date_col = "data_entrada_sociedade"
    earliest = F.min(F.struct(F.isnull(entry_date_col), entry_date_col, "nome_socio"))
    return (
        registry.partners()
        .filter(
            (F.col("identificador_socio") == INDIVIDUAL_PARTNER)
            & F.isnotnull("nome_socio")
        )
        .groupBy(ROOT)
        .agg(earliest["nome_socio"].alias("contact_name"))
    )
