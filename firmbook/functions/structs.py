"""Struct helpers for building nested documents."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns_by_alias: Mapping[str, Column | str]) -> list[Column]:
    return [
        (F.col(column) if isinstance(column, str) else column).alias(alias)
        for alias, column in columns_by_alias.items()
    ]


def build_struct(*columns: str, **columns_by_alias: Column | str) -> Column:
    """Build a struct from ``columns``, followed by keyword columns aliased to their keys."""
    return F.struct(*columns, *alias_columns(columns_by_alias))


def described(code: Column | str, description: Column | str) -> Column:
    """Build the (codigo, descricao) struct that represents a code in output documents."""
    return build_struct(codigo=code, descricao=description)
