"""Schema migration for legacy tables that store every column as an unbounded string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField

from firmbook.functions.dates import parse_printed_date
from firmbook.functions.money import parse_money
from firmbook.functions.text import trim_and_cap
from firmbook.sources.store import TableStore
from firmbook.tables import Field, FieldKind, Table

# Maximum length of each length-limited text column.
TEXT_LIMITS = {
    "nome_fantasia": 200,
    "logradouro": 200,
    "complemento": 100,
    "bairro": 100,
    "telefone_1": 15,
    "email": 150,
}

# Column metadata key for the length limit. The metadata is preserved in Parquet files.
_LIMIT_KEY = "max_length"


def migrate_column_types(store: TableStore, table: Table) -> DataFrame:
    """Rewrite an all-string table with date, decimal and length-limited text columns.

    Idempotent: columns that already have their target type are skipped, so a rerun writes nothing.
    """
    stored = store.read(table.name)
    conversions = {
        field.name: converted
        for field in table.fields
        if (converted := _build_conversion(field, stored.schema[field.name]))
        is not None
    }
    if not conversions:
        return stored
    migrated = stored.select(*(conversions.get(name, name) for name in stored.columns))
    return store.replace(table.name, migrated)


def _build_conversion(field: Field, stored_field: StructField) -> Column | None:
    if not isinstance(stored_field.dataType, StringType):
        return None
    if field.kind is FieldKind.DATE:
        return parse_printed_date(field.name).alias(field.name)
    if field.kind is FieldKind.MONEY:
        return parse_money(field.name).alias(field.name)
    limit = TEXT_LIMITS.get(field.name)
    if limit is None or stored_field.metadata.get(_LIMIT_KEY) == limit:
        return None
    return trim_and_cap(field.name, limit).alias(
        field.name, metadata={_LIMIT_KEY: limit}
    )
