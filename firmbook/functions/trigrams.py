"""Character trigrams for fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the lowercased words.

    Each word is padded with two leading spaces and one trailing space.
    """
    padded = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{Nd}]+", "  "
    )
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit("(?=(.[^ ].|  [^ ]))."), 1)
    )


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute Jaccard similarity (intersection over union) from set sizes; 0 if both are empty."""
    return intersection_size / F.greatest(size_a + size_b - intersection_size, F.lit(1))


def set_similarity(a: Column | str, b: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays, which must not contain duplicates."""
    return jaccard(F.size(F.array_intersect(a, b)), F.size(a), F.size(b))
