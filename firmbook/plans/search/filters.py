"""The kinds of filter that searches are made of."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbook.functions.codes import declared_activities, secondary_codes
from firmbook.functions.text import empty_to_null, split_search_terms
from firmbook.operators.frames import any_of


@dataclass(frozen=True, eq=False)
class Filter:
    """An optional condition on some ``columns`` of the rows that are searched.

    ``value`` reads the wanted value from a search's parameters and is null if the filter is to be
    ignored. ``holds`` compares a row with a wanted value. For that, ``prepared`` is computed once
    per row, as a column with the filter's name.

    A filter with ``keys`` can be joined on. That applies a function to each distinct value with
    which the filter holds in a row, and gives the array of results.
    ``may_hold`` turns some wanted values into a condition that a scan can use, and that every row
    meets for which the filter holds with one of them.
    """

    name: str
    columns: tuple[str, ...]
    value: Column
    holds: Callable[[Column], Column]
    may_hold: Callable[[Sequence], Column] = lambda values: F.lit(True)
    keys: Callable[[Callable[[Column], Column]], Column] | None = None
    prepared: Column | None = None


def equals(column: str, value: Column) -> Filter:
    own = F.col(column)
    return Filter(
        column, (column,), value, own.__eq__, own.isin, lambda key: F.array(key(own))
    )


def in_array(name: str, value: Column, array_column: str) -> Filter:
    return Filter(
        name, (array_column,), value, lambda code: F.array_contains(array_column, code)
    )


def has_activity(name: str, value: Column, or_main: bool = False) -> Filter:
    """The code is among the secondary activities or, with ``or_main``, is the main one."""
    listed = F.col("cnae_fiscal_secundaria")
    main = F.col("cnae_fiscal")

    def may_hold(wanted: Sequence) -> Column:
        is_listed = any_of(map(listed.contains, wanted))
        return is_listed | main.isin(wanted) if or_main else is_listed

    return Filter(
        name,
        (
            ("cnae_fiscal_secundaria", "cnae_fiscal")
            if or_main
            else ("cnae_fiscal_secundaria",)
        ),
        value,
        holds=partial(F.array_contains, name),
        may_hold=may_hold,
        keys=partial(F.transform, name),
        prepared=(
            declared_activities() if or_main else F.array_distinct(secondary_codes())
        ),
    )


def between(column: str, read_bound: Callable[[str], Column]) -> tuple[Filter, Filter]:
    """Inclusive bounds from the parameters ``<column>_min`` and ``<column>_max``."""

    def bound(loosest: Callable, holds: Callable[[Column], Column]) -> Filter:
        name = f"{column}_{loosest.__name__}"
        return Filter(
            name, (column,), read_bound(name), holds, lambda each: holds(loosest(each))
        )

    own = F.col(column)
    return bound(min, lambda least: own >= least), bound(max, lambda most: own <= most)


def contains_text(*columns: str, wildcards: bool = True) -> Filter:
    """The parameter ``q`` occurs in one of the columns, case and accents counting.

    With ``wildcards``, '%' stands for any characters and '_' for one; nothing else is special.
    """
    text = F.col("q")
    is_pattern = text.rlike("[%_]") & F.lit(wildcards)
    pattern = F.concat(
        F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    # A pattern is compiled for every row that it is tried on, so its first plain part goes first.
    plain = F.when(is_pattern, F.regexp_extract(text, "[^%_]+", 0)).otherwise(text)
    parts = F.struct(plain.alias("plain"), F.when(is_pattern, pattern).alias("pattern"))

    def holds(wanted: Column) -> Column:
        return any_of(
            F.contains(name, wanted.plain)
            & F.coalesce(F.like(name, wanted.pattern), F.lit(True))
            for name in columns
        )

    return Filter("q", columns, F.when(F.isnotnull(empty_to_null(text)), parts), holds)


def searchable_text(*columns: str) -> Column:
    """The columns as one upper-case text. No term can span two of them, as none holds a space."""
    return F.upper(F.concat_ws(" ", *columns))


def contains_terms(column: str) -> Filter:
    """Every term of the parameter ``q`` occurs in a column made by ``searchable_text``."""

    def holds(terms: Column) -> Column:
        return F.forall(terms, lambda term: F.contains(column, term))

    return Filter("q", (column,), split_search_terms("q"), holds)
