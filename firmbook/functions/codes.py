"""Fixed-width codes, establishment ids and activity lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbook.functions.text import clean_text, match_or_null, strip

CNPJ_WIDTH = 14
ROOT_WIDTH = 8
ACTIVITY_WIDTH = 7
DIVISION_WIDTH = 2


def clean_code(code: Column | str, width: Column | int) -> Column:
    """Clean a code and zero-pad or truncate it to ``width``. Blank values become null."""
    return F.lpad(clean_text(code), width, "0")


def digits_only(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def digits_or_null(text: Column | str, width: int) -> Column:
    """Return the text if it is exactly ``width`` digits, otherwise null."""
    return match_or_null(text, f"[0-9]{{{width}}}")


def typed_cnpj(text: Column | str, strict: bool = False) -> Column:
    """Parse an establishment id (CNPJ) from user input, returning null unless 14 digits remain.

    All non-digits are removed, or only the standard CNPJ punctuation if ``strict`` is set.
    """
    return digits_or_null(
        F.translate(text, "./-", "") if strict else digits_only(text), CNPJ_WIDTH
    )


def extract_cnpj_root(cnpj: Column | str) -> Column:
    return F.substring(cnpj, 1, ROOT_WIDTH)


def extract_activity_division(activity_code: Column | str) -> Column:
    return F.substring(activity_code, 1, DIVISION_WIDTH)


def secondary_codes(comma_list: Column | str = "cnae_fiscal_secundaria") -> Column:
    """Extract the trimmed seven-character codes from a comma-separated list.

    Order and duplicates are preserved. The result is never null.
    """
    codes = F.transform(F.split(F.coalesce(comma_list, F.lit("")), ","), strip)
    return F.filter(codes, lambda code: F.length(code) == ACTIVITY_WIDTH)


def declared_activities() -> Column:
    """Return an establishment's distinct activity codes in source order, primary code first."""
    codes = F.concat(F.array_compact(F.array("cnae_fiscal")), secondary_codes())
    return F.array_distinct(codes)
