"""Convert and export dossiers as client-facing JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.structs import build_struct
from firmbook.plans.dossiers import parts
from firmbook.plans.dossiers.assembly import build_all_dossiers, dossier_columns
from firmbook.registry import Registry
from firmbook.sources.store import TableStore

DOSSIER_EXPORT = "dossies_json"

_REPRESENTATIVE_ROLE_FIELD = "qualificacao_representante"


def to_documents(dossiers: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, then the dossier columns nested into two top-level structs."""
    establishment = build_struct(
        identificacao="estabelecimento_identificacao",
        situacao="estabelecimento_situacao",
        cnae=F.struct(*_section_columns("cnae_")),
        endereco=F.struct("endereco_rua.*", "endereco_local.*"),
        contato="estabelecimento_contato",
    )
    partners = F.transform(
        F.arrays_zip(*_section_columns("socios_")), _nest_representative_role
    )
    company = F.struct(*_section_columns("empresa_"), partners.alias("socios"))
    return dossiers.select(
        *extra_cols, establishment.alias("estabelecimento"), company.alias("empresa")
    )


def _section_columns(prefix: str) -> list[Column]:
    names = (name for name in dossier_columns() if name.startswith(prefix))
    return [F.col(name).alias(name.removeprefix(prefix)) for name in names]


def _nest_representative_role(partner: Column) -> Column:
    return partner.withField(
        f"representante_legal.{_REPRESENTATIVE_ROLE_FIELD}",
        partner[_REPRESENTATIVE_ROLE_FIELD],
    ).dropFields(_REPRESENTATIVE_ROLE_FIELD)


def to_dossiers(documents: DataFrame) -> DataFrame:
    """Flatten documents back into ``cnpj`` and the dossier columns."""
    representatives = F.col("empresa.socios.representante_legal")
    overrides = {
        "cnpj": F.col("estabelecimento.identificacao.cnpj"),
        "endereco_rua": F.col("estabelecimento.endereco").dropFields(
            *parts.PLACE_FIELDS
        ),
        "endereco_local": F.col("estabelecimento.endereco").dropFields(
            *parts.STREET_FIELDS
        ),
        "socios_representante_legal": F.transform(
            representatives, lambda rep: rep.dropFields(_REPRESENTATIVE_ROLE_FIELD)
        ),
        f"socios_{_REPRESENTATIVE_ROLE_FIELD}": representatives[
            _REPRESENTATIVE_ROLE_FIELD
        ],
    }
    section_paths = {"cnae": "estabelecimento.cnae", "socios": "empresa.socios"}

    def get_nested_column(name: str) -> Column:
        section, _, field = name.partition("_")
        return F.col(f"{section_paths.get(section, section)}.{field}")

    names = ["cnpj", *dossier_columns()]
    return documents.select(
        *(
            (overrides[name] if name in overrides else get_nested_column(name)).alias(
                name
            )
            for name in names
        )
    )


def write_json(
    documents: DataFrame, store: TableStore, name: str, compression: str = "none"
) -> DataFrame:
    """Overwrite an export with UTF-8 JSON Lines, keeping null fields, and read it back."""
    options = {
        "ignoreNullFields": "false",
        "encoding": "UTF-8",
        "compression": compression,
    }
    return store.export(name, documents, "json", **options)


def export_documents(
    dossiers: DataFrame,
    store: TableStore,
    name: str = DOSSIER_EXPORT,
    compression: str = "none",
) -> DataFrame:
    """Overwrite an export with the dossiers as JSON documents and return the dossiers read back."""
    return to_dossiers(write_json(to_documents(dossiers), store, name, compression))


def export_all_dossiers(registry: Registry, store: TableStore) -> DataFrame:
    """Overwrite the full registry export and return the dossiers read back.

    The files are gzipped, since repeated field names make plain JSON ten times the tables' size.
    """
    return export_documents(build_all_dossiers(registry), store, compression="gzip")
