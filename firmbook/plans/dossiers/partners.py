"""Aggregate each company's partners into sorted arrays."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.dates import print_date
from firmbook.functions.labels import age_band_label
from firmbook.functions.structs import described, build_struct
from firmbook.operators.lookups import CodeLists
from firmbook.tables import CODE_LIST_BY_COLUMN, ROOT

IDENTITY_FIELDS = ("identificador_socio", "nome_socio", "cnpj_cpf_socio")
REPRESENTATIVE_FIELDS = ("representante_legal", "nome_representante")

_STORED_PARTNERS_TYPE = (
    f"array<struct<{', '.join(f'{name} string' for name in IDENTITY_FIELDS)}>>"
)

# Sort order of partners in a dossier. Entry dates are compared as formatted strings.
DOSSIER_ORDER = (
    *IDENTITY_FIELDS,
    *("faixa_etaria", "data_entrada_sociedade", "qualificacao_socio", "pais"),
    *(*REPRESENTATIVE_FIELDS, "qualificacao_representante"),
)

_CODED_FIELDS = ("qualificacao_socio", "pais", "qualificacao_representante")


@dataclass(frozen=True)
class Partner:
    """Accessor for one element of the array built by ``nest_partners``."""

    entry: Column
    code_lists: CodeLists

    def __getitem__(self, name: str) -> Column:
        return self.entry[name]

    def fields(self, *names: str) -> Column:
        return build_struct(**{name: self[name] for name in names})

    def description(self, name: str) -> Column:
        if self.code_lists.are_short:
            return self.code_lists.description(self[name], CODE_LIST_BY_COLUMN[name])
        return self[f"{name}_desc"]

    def described(self, name: str) -> Column:
        return described(self[name], self.description(name))


# Maps each part of a partner document to the function that builds its column.
Parts = Mapping[str, Callable[[Partner], Column]]

DOSSIER_PARTS: Parts = {
    "identificacao": lambda partner: partner.fields(*IDENTITY_FIELDS),
    "faixa_etaria": lambda partner: described(
        partner["faixa_etaria"], age_band_label(partner["faixa_etaria"])
    ),
    "data_entrada_sociedade": lambda partner: partner["data_entrada_sociedade"],
    "qualificacao_socio": lambda partner: partner.described("qualificacao_socio"),
    "pais": lambda partner: partner.described("pais"),
    "representante_legal": lambda partner: partner.fields(*REPRESENTATIVE_FIELDS),
    "qualificacao_representante": lambda partner: partner.described(
        "qualificacao_representante"
    ),
}


def nest_partners(
    partners: DataFrame, code_lists: CodeLists, sort_cols: Sequence[str]
) -> DataFrame:
    """Return one row per CNPJ root with ``socios``, a sorted array of ``sort_cols`` structs.

    Aggregating partners before the join with establishments avoids fan-out. The arrays hold codes
    without descriptions, unless the code lists are too large to look up after the last shuffle.
    """
    description_cols = (
        {} if code_lists.are_short else {f"{name}_desc": name for name in _CODED_FIELDS}
    )
    sorted_partners = F.sort_array(
        F.collect_list(F.struct(*sort_cols, *description_cols))
    )
    return (
        code_lists.describe(partners, **description_cols)
        .groupBy(ROOT)
        .agg(sorted_partners.alias("socios"))
    )


def nest_for_dossiers(partners: DataFrame, code_lists: CodeLists) -> DataFrame:
    formatted = partners.withColumn(
        "data_entrada_sociedade", print_date("data_entrada_sociedade")
    )
    return nest_partners(formatted, code_lists, DOSSIER_ORDER)


def partner_list_columns(parts: Parts, code_lists: CodeLists) -> dict[str, Column]:
    """Split ``socios`` into one ``socios_<part>`` array per part, empty if it has no partners."""
    entries = F.coalesce("socios", F.array())

    def transform_partners(build_part: Callable[[Partner], Column]) -> Column:
        return F.transform(
            entries, lambda entry: build_part(Partner(entry, code_lists))
        )

    return {
        f"socios_{name}": transform_partners(build_part)
        for name, build_part in parts.items()
    }


def build_partner_lists(partners: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return the dossier partner arrays and partner count for each CNPJ root with partners."""
    partner_columns = partner_list_columns(DOSSIER_PARTS, code_lists)
    return (
        nest_for_dossiers(partners, code_lists)
        .withColumns({"qtd_socios": F.size("socios").cast("bigint"), **partner_columns})
        .drop("socios")
    )


def parse_partner_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a column of JSON partner arrays, replacing it with ``readable`` and ``socios``.

    Malformed JSON yields an empty array rather than a partial result.
    """
    is_valid_array = F.isnotnull(F.json_array_length(json_col))
    parsed = F.when(F.col("readable"), F.from_json(json_col, _STORED_PARTNERS_TYPE))
    return (
        df.withColumn("readable", is_valid_array)
        .withColumn("socios", F.coalesce(parsed, F.array()))
        .drop(json_col)
    )
