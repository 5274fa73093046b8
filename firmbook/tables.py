"""Definitions of the ten registry tables: fields in dump order, keys and file name tokens."""

from dataclasses import dataclass
from enum import StrEnum

ROOT = "cnpj_basico"

# Code values that the jobs' business logic depends on.
HEAD_OFFICE, BRANCH = "1", "2"
ACTIVE = "02"
SUSPENDED = "03"
UNFIT = "04"
CLOSED = "08"
CORPORATE_PARTNER, INDIVIDUAL_PARTNER = "1", "2"

# Suffixes of the tax option column names.
TAX_REGIMES = ("simples", "mei")

MONEY_TYPE = "decimal(20,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


class FieldKind(StrEnum):
    """The logical type that determines how a raw field is parsed."""

    TEXT = "text"
    CODE = "code"
    DATE = "date"
    MONEY = "money"


@dataclass(frozen=True)
class Field:
    """A positional field in a dump record. ``width`` applies only to code fields."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    width: int | None = None

    @property
    def data_type(self) -> str:
        return {FieldKind.DATE: "date", FieldKind.MONEY: MONEY_TYPE}.get(
            self.kind, "string"
        )


@dataclass(frozen=True)
class Table:
    """A registry table definition.

    Rows with a null ``key`` are never loaded, and a ``unique`` table is deduplicated by key. If
    ``key_parts`` is set, the key is not in the dumps and is built by concatenating those fields. A
    dump file is routed to the table when its name contains all ``file_tokens``.
    """

    name: str
    key: str
    file_tokens: tuple[str, ...]
    fields: tuple[Field, ...]
    key_parts: tuple[str, ...] = ()
    unique: bool = True

    def field(self, name: str) -> Field:
        return self.fields[self.field_names.index(name)]

    @property
    def is_keyed_by_root(self) -> bool:
        """Whether the table has a unique key that equals or starts with the CNPJ root."""
        return self.unique and self.fields[0].name == ROOT

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        """Data types by column name: the composite key first, if any, then the fields."""
        composite_key = {self.key: "string"} if self.key_parts else {}
        return composite_key | {field.name: field.data_type for field in self.fields}

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.column_types.items()
        )

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.field_names)


COMPANIES = Table(
    name="empresas",
    key=ROOT,
    file_tokens=("EMPRE", "CSV"),
    fields=(
        Field("cnpj_basico", FieldKind.CODE, 8),
        Field("razao_social"),
        Field("natureza_juridica", FieldKind.CODE, 4),
        Field("qualificacao_do_responsavel", FieldKind.CODE, 2),
        Field("capital_social", FieldKind.MONEY),
        Field("porte", FieldKind.CODE, 2),
        Field("ente_federativo"),
    ),
)

ESTABLISHMENTS = Table(
    name="estabelecimentos",
    key="cnpj",
    key_parts=("cnpj_basico", "cnpj_ordem", "cnpj_dv"),
    file_tokens=("ESTABELE",),
    fields=(
        Field("cnpj_basico", FieldKind.CODE, 8),
        Field("cnpj_ordem", FieldKind.CODE, 4),
        Field("cnpj_dv", FieldKind.CODE, 2),
        Field("matriz_filial", FieldKind.CODE, 1),
        Field("nome_fantasia"),
        Field("situacao_cadastral", FieldKind.CODE, 2),
        Field("data_situacao", FieldKind.DATE),
        Field("motivo_situacao", FieldKind.CODE, 2),
        Field("cidade_exterior"),
        Field("pais", FieldKind.CODE, 3),
        Field("data_inicio", FieldKind.DATE),
        Field("cnae_fiscal", FieldKind.CODE, 7),
        Field("cnae_fiscal_secundaria"),
        Field("tipo_logradouro"),
        Field("logradouro"),
        Field("numero"),
        Field("complemento"),
        Field("bairro"),
        Field("cep", FieldKind.CODE, 8),
        Field("uf", FieldKind.CODE, 2),
        Field("municipio", FieldKind.CODE, 4),
        Field("ddd_1", FieldKind.CODE, 2),
        Field("telefone_1"),
        Field("ddd_2", FieldKind.CODE, 2),
        Field("telefone_2"),
        Field("ddd_fax", FieldKind.CODE, 2),
        Field("fax"),
        Field("email"),
        Field("situacao_especial"),
        Field("data_situacao_especial", FieldKind.DATE),
    ),
)

PARTNERS = Table(
    name="socios",
    key=ROOT,
    unique=False,
    file_tokens=("SOCIO", "CSV"),
    fields=(
        Field("cnpj_basico", FieldKind.CODE, 8),
        Field("identificador_socio", FieldKind.CODE, 1),
        Field("nome_socio"),
        Field("cnpj_cpf_socio"),
        Field("qualificacao_socio", FieldKind.CODE, 2),
        Field("data_entrada_sociedade", FieldKind.DATE),
        Field("pais", FieldKind.CODE, 3),
        Field("representante_legal", FieldKind.CODE, 1),
        Field("nome_representante"),
        Field("qualificacao_representante", FieldKind.CODE, 2),
        Field("faixa_etaria", FieldKind.CODE, 1),
    ),
)

TAX_OPTIONS = Table(
    name="simples",
    key=ROOT,
    file_tokens=("SIMPLES", "CSV"),
    fields=(
        Field("cnpj_basico", FieldKind.CODE, 8),
        Field("opcao_simples", FieldKind.CODE, 1),
        Field("data_opcao_simples", FieldKind.DATE),
        Field("data_exclusao_simples", FieldKind.DATE),
        Field("opcao_mei", FieldKind.CODE, 1),
        Field("data_opcao_mei", FieldKind.DATE),
        Field("data_exclusao_mei", FieldKind.DATE),
    ),
)


def _code_list(name: str, file_token: str, width: int) -> Table:
    fields = (Field("codigo", FieldKind.CODE, width), Field("descricao"))
    return Table(
        name=name, key="codigo", file_tokens=(file_token, "CSV"), fields=fields
    )


ACTIVITIES = _code_list("cnaes", "CNAE", 7)
STATUS_REASONS = _code_list("motivos", "MOTI", 2)
CITIES = _code_list("municipios", "MUNIC", 4)
LEGAL_NATURES = _code_list("naturezas", "NATJU", 4)
COUNTRIES = _code_list("paises", "PAIS", 3)
ROLES = _code_list("qualificacoes", "QUALS", 2)

MAIN_TABLES = (COMPANIES, ESTABLISHMENTS, PARTNERS, TAX_OPTIONS)
CODE_LISTS = (ACTIVITIES, STATUS_REASONS, CITIES, LEGAL_NATURES, COUNTRIES, ROLES)

# A file whose name matches several tables is routed to the first match.
TABLES = MAIN_TABLES + CODE_LISTS
TABLES_BY_NAME = {table.name: table for table in TABLES}

# The code list for each coded column, regardless of which table contains the column.
CODE_LIST_BY_COLUMN = {
    "cnae_fiscal": ACTIVITIES,
    "cnae_fiscal_secundaria": ACTIVITIES,
    "motivo_situacao": STATUS_REASONS,
    "municipio": CITIES,
    "natureza_juridica": LEGAL_NATURES,
    "pais": COUNTRIES,
    "qualificacao_do_responsavel": ROLES,
    "qualificacao_socio": ROLES,
    "qualificacao_representante": ROLES,
}
