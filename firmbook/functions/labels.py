"""Human-readable labels for codes and byte counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The registry's labels for company size bands and partner age bands.
SIZE_BANDS = {
    "00": "Não informado",
    "01": "Micro empresa",
    "03": "Empresa de pequeno porte",
    "05": "Demais",
}
AGE_BANDS = {
    "0": "Não informada",
    "1": "Entre 0 a 12 anos",
    "2": "Entre 13 a 20 anos",
    "3": "Entre 21 a 30 anos",
    "4": "Entre 31 a 40 anos",
    "5": "Entre 41 a 50 anos",
    "6": "Entre 51 a 60 anos",
    "7": "Entre 61 a 70 anos",
    "8": "Entre 71 a 80 anos",
    "9": "Maior de 80 anos",
}

_SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up a column value in a small constant mapping. Unknown keys return null."""
    literal_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(literal_map, key)


def size_band_label(code: Column | str) -> Column:
    return lookup_value(code, SIZE_BANDS)


def age_band_label(code: Column | str) -> Column:
    return lookup_value(code, AGE_BANDS)


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count in the largest unit that keeps the value at least 1, e.g. '1.50 KiB'."""
    exponent = sum(
        (size_bytes >= 1024**i).cast("int") for i in range(1, len(_SIZE_UNITS))
    )
    unit = F.get(F.lit(list(_SIZE_UNITS)), exponent)
    return F.format_string("%.2f %s", size_bytes / F.pow(F.lit(1024), exponent), unit)
