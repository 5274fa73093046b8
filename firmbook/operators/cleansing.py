"""Convert raw text rows to typed rows and deduplicate them by key."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import clean_code
from firmbook.functions.dates import parse_date
from firmbook.functions.labels import lookup_value
from firmbook.functions.money import parse_money
from firmbook.functions.text import clean_text
from firmbook.operators.joins import HotKeys, KeySample, find_hot_keys
from firmbook.tables import CODE_LISTS, ROOT, Field, FieldKind, Table


@functools.cache
def cleaned(field: Field) -> Column:
    """Return an expression that cleans and parses a raw column, preserving its name."""
    match field.kind:
        case FieldKind.CODE:
            value = clean_code(field.name, field.width)
        case FieldKind.DATE:
            value = parse_date(field.name)
        case FieldKind.MONEY:
            value = parse_money(field.name)
        case FieldKind.TEXT:
            value = clean_text(field.name)
    return value.alias(field.name)


def clean_column(table: Table, name: str) -> Column:
    """Return the expression that derives one column of the typed table from raw rows."""
    if name == table.key and table.key_parts:
        return F.concat(*(cleaned(table.field(part)) for part in table.key_parts))
    return cleaned(table.field(name))


def find_hot_raw_roots(
    raw_df: DataFrame, table: Table, sample: KeySample | None = None
) -> HotKeys:
    return find_hot_keys(raw_df.select(clean_column(table, ROOT)), [ROOT], sample)


def clean_rows(
    raw_df: DataFrame,
    table: Table,
    keep: Sequence[str] = (),
    by_root: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse all raw rows, including null and duplicate keys, passing ``keep`` columns through.

    ``by_root`` repartitions rows by root before the other columns are cleaned, and suits tables
    without hot roots. Deduplication and subsequent joins or writes can then reuse that shuffle.
    """
    if by_root:
        partitioned_df = by_root(raw_df.withColumn(ROOT, clean_column(table, ROOT)))
        typed_df = partitioned_df.select(*keep, ROOT, *map(cleaned, table.fields[1:]))
    else:
        typed_df = raw_df.select(*keep, *map(cleaned, table.fields))
    if not table.key_parts:
        return typed_df
    composite_key = f"concat({', '.join(table.key_parts)}) AS {table.key}"
    return typed_df.selectExpr(*keep, composite_key, *table.field_names)


def deduplicate_by_key(
    df: DataFrame,
    table: Table,
    columns: Sequence[str],
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of the greatest row per key, with the key's row count in ``copies``.

    Rows are compared column by column, so columns after the last requested one cannot affect the
    result and are neither read nor shuffled. If the input is already partitioned by columns derived
    from the key, pass them as ``partitioned_by`` to avoid another shuffle.
    """
    group_cols = [*table.key_parts[:1], table.key]
    last_col_idx = max(table.columns.index(name) for name in columns)
    compare_cols = [
        name for name in table.columns[: last_col_idx + 1] if name not in group_cols
    ]
    aggregates = [F.count("*").alias("copies")]
    if compare_cols:
        aggregates.append(F.expr(f"max(struct({', '.join(compare_cols)})) AS winner"))
    exprs = [name if name in group_cols else f"winner.{name}" for name in columns]
    return (
        df.groupBy(*group_cols, *partitioned_by)
        .agg(*aggregates)
        .selectExpr(*exprs, "copies")
    )


def load_rows(
    raw_df: DataFrame, table: Table, columns: Sequence[str] = (), by_root: bool = False
) -> DataFrame:
    """Return the cleaned, typed table, optionally projected to ``columns``.

    Rows with a null key are dropped, and tables with a unique key are deduplicated.
    """
    columns = columns or table.columns
    repartition = (lambda df: df.repartition(ROOT)) if by_root else None
    cleaned_df = clean_rows(raw_df, table, by_root=repartition).filter(
        F.col(table.key).isNotNull()
    )
    if table.unique:
        return deduplicate_by_key(cleaned_df, table, columns).drop("copies")
    return cleaned_df.selectExpr(*columns)


def load_code_list_rows(raw_df: DataFrame) -> DataFrame:
    """Load all code lists in one pass from raw (tabela, codigo, descricao) rows."""
    width = lookup_value(
        "tabela", {table.name: table.field("codigo").width for table in CODE_LISTS}
    )
    return (
        raw_df.groupBy("tabela", clean_code("codigo", width).alias("codigo"))
        .agg(F.max(clean_text("descricao")).alias("descricao"))
        .filter(F.col("codigo").isNotNull())
    )
