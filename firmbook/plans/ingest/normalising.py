"""Normalise dump records into a format that bulk loaders accept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.dates import parse_compact_date, print_date
from firmbook.functions.delimited import join_fields
from firmbook.functions.labels import lookup_value
from firmbook.functions.text import is_blank
from firmbook.sources.store import TableStore
from firmbook.tables import TABLES, FieldKind

NORMALISED_EXPORT = "normalised_csv"

_DATE_POSITIONS = {
    table.name: [
        index
        for index, field in enumerate(table.fields)
        if field.kind is FieldKind.DATE
    ]
    for table in TABLES
}


def normalise_records(records: DataFrame) -> DataFrame:
    """Reformat yyyyMMdd dates as dd/MM/yyyy; invalid dates and blanks become empty strings."""

    def normalise_field(field: Column, position: Column) -> Column:
        formatted_date = F.coalesce(print_date(parse_compact_date(field)), F.lit(""))
        return (
            F.when(F.array_contains("date_positions", position), formatted_date)
            .when(is_blank(field), "")
            .otherwise(field)
        )

    return (
        records.withColumn("date_positions", lookup_value("tabela", _DATE_POSITIONS))
        .withColumn("fields", F.transform("fields", normalise_field))
        .drop("date_positions")
    )


def with_normalised_text(records: DataFrame) -> DataFrame:
    """Normalise each record and serialise it as delimited ``record_text`` for export."""
    return normalise_records(records).select(
        "caminho", "linha", "tabela", join_fields("fields").alias("record_text")
    )


def export_delimited(
    records: DataFrame, store: TableStore, name: str = NORMALISED_EXPORT
) -> str:
    """Overwrite the export with headerless UTF-8 files partitioned by table; return its path."""
    store.export(
        name, records.select("record_text", "tabela"), "text", ["tabela"], lineSep="\n"
    )
    return store.location(name)
