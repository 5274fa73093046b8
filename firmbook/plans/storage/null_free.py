"""Conversions for columnar stores that disallow nulls and represent money as integers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.dates import parse_date_or_sentinel
from firmbook.functions.money import from_cents, parse_money, to_cents
from firmbook.functions.text import tidy
from firmbook.operators.cleansing import cleaned
from firmbook.sources.store import TableStore
from firmbook.tables import COMPANIES, ROOT, Field, FieldKind, Table

NULL_FREE_SUFFIX = "_sem_nulos"


def write_null_free(raw: DataFrame, table: Table, store: TableStore) -> DataFrame:
    """Write all raw rows, filling missing values with zeros, empty strings or the sentinel date."""
    df = raw.fillna("").select(
        *(_fill_nulls(field).alias(field.name) for field in table.fields)
    )
    if table.key_parts:
        df = df.select(F.concat(*table.key_parts).alias(table.key), "*")
    return store.replace(table.name + NULL_FREE_SUFFIX, df)


def _fill_nulls(field: Field) -> Column:
    match field.kind:
        case FieldKind.DATE:
            return parse_date_or_sentinel(F.col(field.name))
        case FieldKind.MONEY:
            return F.zeroifnull(to_cents(parse_money(field.name)))
        case FieldKind.CODE:
            return F.lpad(tidy(field.name), field.width, "0")
        case FieldKind.TEXT:
            return tidy(field.name)


def capital_in_cents(raw_companies: DataFrame) -> DataFrame:
    """Return each raw company row's share capital as integer cents and as a display amount."""
    converted = raw_companies.select(
        cleaned(COMPANIES.field(ROOT)),
        F.col("capital_social").alias("capital_raw"),
        to_cents(parse_money("capital_social")).alias("exact_cents"),
    )
    return converted.select(
        ROOT,
        "capital_raw",
        F.zeroifnull("exact_cents").alias("cents"),
        F.isnotnull("exact_cents").alias("readable"),
        from_cents("exact_cents").alias("shown"),
    )
