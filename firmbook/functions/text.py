"""Cleaning and matching of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\x00"

# Characters with the Unicode White_Space property. Spark's trim() only removes spaces.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = _ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_nul(text: Column | str) -> Column:
    return F.replace(text, F.lit(NUL))


def tidy(text: Column | str) -> Column:
    """Remove NULs and then trim Unicode whitespace."""
    # Trimming dominates load time and scales with the trim set, so use a smaller set for ASCII.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(
        remove_nul(text), F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE)
    )


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    return strip(text) == ""


def clean_text(text: Column | str, max_length: int | None = None) -> Column:
    """Remove NULs, trim whitespace and optionally truncate. Blank values become null."""
    cleaned = empty_to_null(tidy(text))
    return cleaned if max_length is None else F.substring(cleaned, 1, max_length)


def trim_and_cap(text: Column | str, max_length: int) -> Column:
    """Trim ASCII spaces and truncate to ``max_length`` to fit a length-limited column."""
    return F.substring(F.trim(text), 1, max_length)


def match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z"))


def split_search_terms(query: Column | str) -> Column:
    """Split a query on whitespace and commas into uppercase search terms."""
    return F.regexp_extract_all(F.upper(query), F.lit(r"[^\p{IsWhite_Space},]+"), 0)
