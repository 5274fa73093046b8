"""Byte decoding and checks for corrupted accented characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters checked by the encoding audits.
ACCENTED_LETTERS = "áéíóúâêôãõçÁÉÍÓÚÂÊÔÃÕÇ"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

_ALPHABET = "".join(sorted(ACCENTED_LETTERS))

# The five byte values that are undefined in cp1252.
_UNDEFINED_IN_CP1252 = r"[\x81\x8d\x8f\x90\x9d]"


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def is_cp1252(content: Column) -> Column:
    return ~decode_latin1(content).rlike(_UNDEFINED_IN_CP1252)


def decode_latin1(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def decode_lossy_utf8(content: Column) -> Column:
    """Decode as UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(content.cast("string"))


def has_accents(text: Column) -> Column:
    return text.isNotNull() & text.rlike(f"[{ACCENTED_LETTERS}]")


def is_broken(text: Column) -> Column:
    return text.isNotNull() & text.contains(REPLACEMENT_CHARACTER)


def accent_mask(text: Column) -> Column:
    """Return a bitmask of the accented letters in the text, for aggregation with ``bit_or``."""
    alphabet = F.lit(_ALPHABET)
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(f"[{ACCENTED_LETTERS}]"), 0),
        F.lit(0),
        lambda mask, letter: mask.bitwiseOR(
            F.pow(2, F.position(letter, alphabet) - 1).cast("int")
        ),
    )


def decode_accent_mask(mask: Column) -> Column:
    """Decode an accent bitmask to its letters in code point order, or '' if no bits are set."""
    bits = F.split(F.reverse(F.bin(F.zeroifnull(mask))), "")
    letters = F.split(F.lit(_ALPHABET), "")
    matched_letters = F.zip_with(
        bits, letters, lambda bit, letter: F.when(bit == "1", letter)
    )
    return F.array_join(matched_letters, "")
