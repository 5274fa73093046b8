"""Date parsing and formatting. Invalid dates parse to null instead of raising an error."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbook.functions.text import match_or_null, strip, tidy

DISPLAY_DATE_FORMAT = "dd/MM/yyyy"

# Represents a missing date in stores that don't support nulls.
SENTINEL_DATE = datetime.date(1970, 1, 1)

_PLAUSIBLE_YEAR = "(?:19[0-9]{2}|20[0-9]{2}|2100)"
_ANY_YEAR = "(?!0000)[0-9]{4}"
_MONTH_AND_DAY = "(?:[0-9]{4}|-[0-9]{2}-[0-9]{2})"


def _parse_year_first_date(text: Column, pattern: str) -> Column:
    # A cast is several times faster than a date formatter and ignores the session time zone.
    dash = F.lit("-")
    digits = F.replace(match_or_null(text, pattern), dash)
    return F.overlay(F.overlay(digits, dash, 7, 0), dash, 5, 0).try_cast("date")


def parse_date(text: Column | str) -> Column:
    """Parse yyyyMMdd or yyyy-MM-dd (years 1900-2100), ignoring NULs and surrounding whitespace."""
    return _parse_year_first_date(tidy(text), _PLAUSIBLE_YEAR + _MONTH_AND_DAY)


def parse_compact_date(text: Column | str) -> Column:
    """Parse yyyyMMdd only (years 1900-2100), ignoring surrounding whitespace."""
    return _parse_year_first_date(strip(text), _PLAUSIBLE_YEAR + "[0-9]{4}")


def parse_printed_date(text: Column | str) -> Column:
    """Strictly parse dd/MM/yyyy (years 1900-2100)."""
    date_str = match_or_null(text, "[0-9]{2}/[0-9]{2}/" + _PLAUSIBLE_YEAR)
    return F.array_join(F.reverse(F.split(date_str, "/")), "-").try_cast("date")


def parse_date_or_sentinel(value: Column) -> Column:
    """Parse a date, yyyyMMdd or yyyy-MM-dd value of any year, falling back to the sentinel date."""
    day = _parse_year_first_date(
        strip(value.cast("string")), _ANY_YEAR + _MONTH_AND_DAY
    )
    return F.coalesce(day, F.lit(SENTINEL_DATE))


def print_date(day: Column | str) -> Column:
    return F.date_format(day, DISPLAY_DATE_FORMAT)


def print_date_unless_sentinel(day: Column | str) -> Column:
    return print_date(F.nullif(day, F.lit(SENTINEL_DATE)))


def to_epoch_minutes(timestamp_col: str) -> Column:
    """Convert a timestamp without time zone to whole minutes since the Unix epoch."""
    epoch_days = F.unix_date(F.to_date(timestamp_col)).cast("bigint")
    return (epoch_days * 24 + F.hour(timestamp_col)) * 60 + F.minute(timestamp_col)
