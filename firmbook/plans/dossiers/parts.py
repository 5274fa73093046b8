"""Field lists and transformations shared by the dossier and the other establishment views."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import secondary_codes
from firmbook.functions.dates import print_date
from firmbook.functions.structs import build_struct
from firmbook.operators.lookups import CodeLists
from firmbook.tables import ACTIVITIES, TAX_REGIMES

STREET_FIELDS = (
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
)
PLACE_FIELDS = (
    "uf",
    "municipio",
    "municipio_desc",
    "cidade_exterior",
    "pais",
    "pais_desc",
)
CONTACT_FIELDS = (
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
)


def with_establishment_descriptions(
    establishments: DataFrame, code_lists: CodeLists
) -> DataFrame:
    return code_lists.describe(
        establishments,
        cnae_desc="cnae_fiscal",
        municipio_desc="municipio",
        motivo_desc="motivo_situacao",
        pais_desc="pais",
    )


def with_company_descriptions(companies: DataFrame, code_lists: CodeLists) -> DataFrame:
    return code_lists.describe(
        companies,
        natureza_desc="natureza_juridica",
        qualificacao_desc="qualificacao_do_responsavel",
    )


def with_secondary_activities(
    establishments: DataFrame, code_lists: CodeLists
) -> DataFrame:
    """Add ``secundarios``: the secondary activities in source order, with their descriptions."""
    return code_lists.describe_each(
        establishments, "secundarios", secondary_codes(), ACTIVITIES, key="cnpj"
    )


def build_regime_struct(
    regime: str, format_date: Callable[[str], Column] = print_date
) -> Column:
    """Build a struct with a tax regime's option flag and its opt-in and exclusion dates."""
    dates = {
        name: format_date(name)
        for name in (f"data_opcao_{regime}", f"data_exclusao_{regime}")
    }
    return build_struct(f"opcao_{regime}", **dates)


def build_tax_struct() -> Column:
    """Build a struct of tax regimes.

    A regime is null if its option flag is null, and the whole struct is null if both are.
    """
    regimes = {
        regime: F.when(F.isnotnull(f"opcao_{regime}"), build_regime_struct(regime))
        for regime in TAX_REGIMES
    }
    return F.when(
        F.isnotnull("opcao_simples") | F.isnotnull("opcao_mei"), build_struct(**regimes)
    )
