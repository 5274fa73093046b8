"""Build dossiers: all registry data for an establishment, denormalized into nested columns."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_cnpj_root
from firmbook.functions.dates import print_date
from firmbook.functions.labels import size_band_label
from firmbook.functions.structs import alias_columns, described, build_struct
from firmbook.plans.dossiers import parts
from firmbook.plans.dossiers.partners import (
    DOSSIER_PARTS,
    partner_list_columns,
    nest_for_dossiers,
)
from firmbook.registry import Registry
from firmbook.tables import ROOT


def dossier_columns() -> list[str]:
    """Return the dossier column names. Each prefix identifies a section of the JSON document."""
    return [
        *_establishment_columns(),
        *_company_columns(),
        *(f"socios_{part}" for part in DOSSIER_PARTS),
    ]


@functools.cache
def _establishment_columns() -> dict[str, Column]:
    return {
        "estabelecimento_identificacao": build_struct(
            "cnpj", "matriz_filial", "nome_fantasia"
        ),
        "estabelecimento_situacao": build_struct(
            "situacao_cadastral",
            situacao_motivo_desc="motivo_desc",
            data_situacao=print_date("data_situacao"),
            data_abertura=print_date("data_inicio"),
            situacao_especial="situacao_especial",
            data_situacao_especial=print_date("data_situacao_especial"),
        ),
        "cnae_principal": described("cnae_fiscal", "cnae_desc"),
        "cnae_secundarios": F.col("secundarios"),
        "endereco_rua": build_struct(*parts.STREET_FIELDS),
        "endereco_local": build_struct(*parts.PLACE_FIELDS),
        "estabelecimento_contato": build_struct(*parts.CONTACT_FIELDS),
    }


@functools.cache
def _company_columns() -> dict[str, Column]:
    return {
        "empresa_identificacao": build_struct("razao_social"),
        "empresa_natureza_juridica": described("natureza_juridica", "natureza_desc"),
        "empresa_qualificacao": described(
            "qualificacao_do_responsavel", "qualificacao_desc"
        ),
        "empresa_capital": build_struct("capital_social"),
        "empresa_porte": described("porte", size_band_label("porte")),
        "empresa_ente_federativo": F.col("ente_federativo"),
        "empresa_simples": parts.build_tax_struct(),
    }


def build_dossiers(
    registry: Registry,
    establishments: DataFrame,
    keep: Sequence[str] = (),
    roots: DataFrame | None = None,
) -> DataFrame:
    """Return one row per establishment with ``cnpj``, the ``keep`` columns and the dossier.

    Establishments are retained even if related rows are missing. If given, ``roots`` must be a
    materialized DataFrame covering the establishments' CNPJ roots; only those companies' rows
    are then cleaned, nested and shuffled.
    """
    code_lists = registry.code_lists
    with_activities = parts.with_secondary_activities(
        parts.with_establishment_descriptions(establishments, code_lists), code_lists
    )
    company_columns = _company_columns() | partner_list_columns(
        DOSSIER_PARTS, code_lists
    )
    return registry.join_by_root(
        with_activities.select(
            ROOT, "cnpj", *keep, *alias_columns(_establishment_columns())
        ),
        parts.with_company_descriptions(registry.companies(among=roots), code_lists),
        registry.tax_options(among=roots),
        nest_for_dossiers(registry.partners(among=roots), code_lists),
    ).select("cnpj", *keep, *_establishment_columns(), *alias_columns(company_columns))


def build_all_dossiers(registry: Registry) -> DataFrame:
    return build_dossiers(registry, registry.establishments())


def build_dossiers_for_ids(registry: Registry, requested_ids: DataFrame) -> DataFrame:
    """Build dossiers for the ``cnpj`` values of a materialized DataFrame, skipping unknown ids."""
    establishments = registry.establishments(among=requested_ids.select("cnpj"))
    roots = requested_ids.select(extract_cnpj_root("cnpj").alias(ROOT))
    return build_dossiers(registry, establishments, roots=roots)
