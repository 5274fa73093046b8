"""Parsing and conversion of share capital as exact decimals and integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbook.functions.text import match_or_null, tidy
from firmbook.tables import MONEY_TYPE

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_decimal(number_str: Column, data_type: str) -> Column:
    """Cast a string matching ``NUMBER_PATTERN`` to a rounded decimal, or null on overflow.

    The magnitude is checked first because rounding a value like 1e-999999999 would stall the task.
    """
    magnitude = F.abs(number_str.cast("double"))
    return (
        F.when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, number_str)
        .try_cast(data_type)
    )


def parse_money(text: Column | str) -> Column:
    """Parse an amount with a decimal comma or point. Negative or invalid values become null."""
    number_str = F.replace(tidy(text), F.lit(","), F.lit("."))
    # Wrap the value in an array so it is evaluated once rather than in every branch that uses it.
    number_array = F.array(match_or_null(number_str, NUMBER_PATTERN))
    amounts = F.transform(number_array, lambda value: to_decimal(value, MONEY_TYPE))
    return F.get(F.filter(amounts, lambda amount: amount >= 0), 0)


def to_cents(amount: Column) -> Column:
    """Convert an amount to exact integer cents, or null on 64-bit overflow."""
    return (amount * 100).try_cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert stored cents to a decimal amount. Zero means unknown and becomes null."""
    return (F.nullif(cents, F.lit(0)).cast("decimal(20,0)") / 100).cast(MONEY_TYPE)
