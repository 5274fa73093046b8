"""Parsing and serialization of the ';'-delimited, '"'-quoted records in dump files.

Spark's CSV reader pads or truncates records to fit its schema and can't split a file with quoted
newlines across tasks. The import needs exact field counts and parallel reads, so it uses these
expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbook.functions.text import NUL

SEPARATOR = ";"
QUOTE = '"'

_ALL_FIELDS_PLAINLY_QUOTED = r'\A"[^"]*+"(?:;"[^"]*+")*+\z'
_FIELD_AND_SEPARATOR = r'\G((?:[^;"]++|"[^"]*+")*+);'
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)"?'


def count_quotes(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(QUOTE)))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them.

    The record must not contain NULs. An unterminated quote is closed at the end of the record.
    """
    delimited = F.regexp_replace(record, _FIELD_AND_SEPARATOR, f"$1{NUL}")
    unquoted = F.regexp_replace(delimited, _QUOTED_SECTION, "$1")
    fallback = F.replace(unquoted, F.lit(QUOTE * 2), F.lit(QUOTE))
    fast_path = F.replace(
        F.substring(record, 2, F.length(record) - 2),
        F.lit(QUOTE + SEPARATOR + QUOTE),
        F.lit(NUL),
    )
    normalised = F.when(record.rlike(_ALL_FIELDS_PLAINLY_QUOTED), fast_path).otherwise(
        fallback
    )
    return F.split(normalised, NUL)


def join_fields(fields: Column | str) -> Column:
    """Join fields into a delimited record, quoting only where required."""

    def quote_if_needed(field: Column) -> Column:
        escaped = F.replace(field, F.lit(QUOTE), F.lit(QUOTE * 2))
        quoted = F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
        return F.when(field.rlike(r'[;"\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), SEPARATOR)


def record_preview(
    fields: Column | str, field_count: int = 3, max_length: int = 100
) -> Column:
    """Join the first ``field_count`` fields, appending '...' if truncated to ``max_length``."""
    preview = F.array_join(F.slice(fields, 1, field_count), SEPARATOR)
    truncated = F.concat(F.substring(preview, 1, max_length), F.lit("..."))
    return F.when(F.length(preview) > max_length, truncated).otherwise(preview)
