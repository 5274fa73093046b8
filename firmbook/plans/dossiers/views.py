"""Additional establishment views: a flat table and a nested view with typed dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.labels import size_band_label
from firmbook.functions.structs import alias_columns, described, build_struct
from firmbook.plans.dossiers import parts
from firmbook.plans.dossiers.partners import (
    IDENTITY_FIELDS,
    REPRESENTATIVE_FIELDS,
    Parts,
    partner_list_columns,
    nest_partners,
)
from firmbook.registry import Registry
from firmbook.tables import ESTABLISHMENTS, ROOT, TAX_REGIMES

ENRICHED_COLUMNS = """
    cnpj cnpj_basico matriz_filial nome_fantasia situacao_cadastral data_situacao motivo_situacao
    motivo_desc data_inicio cnae_fiscal cnae_desc cep uf municipio municipio_desc pais pais_desc
    razao_social natureza_juridica natureza_desc qualificacao_do_responsavel qualificacao_desc
    capital_social porte porte_desc ente_federativo opcao_simples opcao_mei qtd_socios
""".split()

_PARTNER_ORDER = (
    *(*IDENTITY_FIELDS, "qualificacao_socio", *REPRESENTATIVE_FIELDS),
    *("qualificacao_representante", "pais", "data_entrada_sociedade", "faixa_etaria"),
)
_PARTNER_PARTS: Parts = {
    "identificacao": lambda partner: partner.fields(*IDENTITY_FIELDS),
    "qualificacao": lambda partner: partner.described("qualificacao_socio"),
    "representante": lambda partner: partner.fields(*REPRESENTATIVE_FIELDS),
    "qualificacao_representante": lambda partner: partner.described(
        "qualificacao_representante"
    ),
    "localizacao": lambda partner: build_struct(
        pais=partner["pais"], pais_desc=partner.description("pais")
    ),
    "data_entrada_sociedade": lambda partner: partner["data_entrada_sociedade"],
    "faixa_etaria": lambda partner: partner["faixa_etaria"],
}


def enrich_establishments(registry: Registry) -> DataFrame:
    """Return one flat row per establishment with company, tax options, partner count and labels."""
    establishment_columns = [
        name for name in ENRICHED_COLUMNS if name in ESTABLISHMENTS.columns
    ]
    joined = registry.join_by_root(
        parts.with_establishment_descriptions(
            registry.establishments(*establishment_columns), registry.code_lists
        ),
        parts.with_company_descriptions(registry.companies(), registry.code_lists),
        registry.tax_options(ROOT, "opcao_simples", "opcao_mei"),
        registry.partner_counts(),
    )
    derived_columns = {
        "porte_desc": size_band_label("porte"),
        "qtd_socios": F.zeroifnull("qtd_socios"),
    }
    return joined.withColumns(derived_columns).selectExpr(*ENRICHED_COLUMNS)


def build_detail_view(registry: Registry) -> DataFrame:
    """Return one nested row per establishment.

    All company and partner columns are null if there is no matching company row.
    """
    code_lists = registry.code_lists
    establishment_columns = _establishment_columns()
    partner_columns = partner_list_columns(_PARTNER_PARTS, code_lists)
    company_columns = {
        name: F.when(F.col("has_company"), column)
        for name, column in (_company_columns() | partner_columns).items()
    }
    establishments = parts.with_establishment_descriptions(
        registry.establishments(), code_lists
    )
    companies = parts.with_company_descriptions(registry.companies(), code_lists)
    return registry.join_by_root(
        establishments.select(ROOT, "cnpj", *alias_columns(establishment_columns)),
        companies.withColumn("has_company", F.lit(True)),
        registry.tax_options().withColumn("has_tax_row", F.lit(True)),
        nest_partners(registry.partners(), code_lists, _PARTNER_ORDER),
    ).select("cnpj", *alias_columns(company_columns), *establishment_columns)


def _company_columns() -> dict[str, Column]:
    regimes = {
        regime: parts.build_regime_struct(regime, F.col) for regime in TAX_REGIMES
    }
    return {
        "empresa_identificacao": build_struct(ROOT, "razao_social"),
        "empresa_natureza_juridica": described("natureza_juridica", "natureza_desc"),
        "empresa_qualificacao": described(
            "qualificacao_do_responsavel", "qualificacao_desc"
        ),
        "empresa_capital": build_struct("capital_social"),
        "empresa_porte": F.col("porte"),
        "empresa_ente_federativo": F.col("ente_federativo"),
        "empresa_simples": F.when(F.col("has_tax_row"), build_struct(**regimes)),
    }


def _establishment_columns() -> dict[str, Column]:
    return {
        "estabelecimento_identificacao": build_struct(
            "cnpj", *ESTABLISHMENTS.key_parts, "matriz_filial", "nome_fantasia"
        ),
        "estabelecimento_situacao": build_struct(
            "situacao_cadastral",
            "data_situacao",
            "motivo_situacao",
            motivo_situacao_desc="motivo_desc",
            situacao_especial="situacao_especial",
            data_situacao_especial="data_situacao_especial",
        ),
        "estabelecimento_cnae": build_struct(
            "cnae_fiscal",
            cnae_fiscal_desc="cnae_desc",
            cnae_fiscal_secundaria="cnae_fiscal_secundaria",
        ),
        "endereco_rua": build_struct(*parts.STREET_FIELDS),
        "endereco_local": build_struct(*parts.PLACE_FIELDS),
        "estabelecimento_contato": build_struct(*parts.CONTACT_FIELDS),
        "estabelecimento_data_inicio": F.col("data_inicio"),
    }
