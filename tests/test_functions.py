"""Tests for column functions on hand-picked values. The garbled strings are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from firmbook.functions import (
    codes,
    dates,
    delimited,
    encodings,
    labels,
    money,
    text,
    trigrams,
)
from firmbook.operators.frames import create_small_dataframe

DAY = date(2020, 1, 15)
GARBLED_TEXT = "A\N{REPLACEMENT CHARACTER}O"
INVALID_DATES = [
    "00000000",
    "",
    "  ",
    "20230231",
    "2020-13-01",
    "2020011",
    "44 BC",
    "2020-0115",
    None,
]


@pytest.fixture
def check(spark):
    def assert_column_results(
        column_fn, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = create_small_dataframe(
            spark, ([value] for value in cases), f"value {data_type}"
        )
        results = [
            result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_column_results


def test_clean_text_removes_nul_characters_and_trims_whitespace(check):
    padded = f"{text.WHITE_SPACE}\0 é x\0{text.WHITE_SPACE}"
    check(
        text.clean_text,
        {"a\0b": "ab", "\t x\n": "x", padded: "é x", "\0 ": None, None: None},
    )
    check(partial(text.clean_text, max_length=3), {" ação ": "açã"})


def test_trim_and_cap_trims_only_spaces(check):
    check(
        partial(text.trim_and_cap, max_length=3),
        {"  abcd": "abc", "\tab": "\tab", " ": ""},
    )


def test_codes_are_zero_padded_and_truncated(check):
    cases = {
        "191": "00000191",
        " 191 ": "00000191",
        "123456789": "12345678",
        "": None,
        None: None,
    }
    check(partial(codes.clean_code, width=8), cases)


def test_cnpj_input_requires_fourteen_digits(check):
    digits = "12345678000190"
    check(
        codes.typed_cnpj,
        {"12.345.678/0001-90": digits, f"no {digits}\n": digits, "123": None},
    )
    check(
        partial(codes.typed_cnpj, strict=True),
        {"12.345.678/0001-90": digits, f"{digits}\n": None},
    )


def test_secondary_codes_preserve_order_and_duplicates(check):
    cases = {
        "6203100, 6202300,6203100": ["6203100", "6202300", "6203100"],
        "12,16202300": [],
    }
    check(codes.secondary_codes, cases | {",": [], None: []})


def test_dates_must_be_valid_and_in_range(check):
    valid_cases = {
        "20200115": DAY,
        " 2020-01-15\0": DAY,
        "21001231": date(2100, 12, 31),
    }
    check(
        dates.parse_date,
        valid_cases | dict.fromkeys([*INVALID_DATES, "18991231", "21010101"]),
    )
    check(dates.parse_compact_date, {" 20200115 ": DAY, "2020-01-15": None})
    check(
        dates.parse_printed_date,
        {"15/01/2020": DAY, "1/1/2020": None, "15/01/2020\n": None},
    )


def test_sentinel_replaces_missing_dates_and_formats_as_null(check):
    year_boundary_cases = {"00010101": date(1, 1, 1), "00000101": dates.SENTINEL_DATE}
    check(
        dates.parse_date_or_sentinel,
        year_boundary_cases | dict.fromkeys(INVALID_DATES, dates.SENTINEL_DATE),
    )
    check(dates.parse_date_or_sentinel, {DAY: DAY}, "date")
    check(
        dates.print_date_unless_sentinel,
        {DAY: "15/01/2020", dates.SENTINEL_DATE: None},
        "date",
    )
    check(dates.print_date, {dates.SENTINEL_DATE: "01/01/1970", None: None}, "date")


def test_money_is_exact_and_rounds_half_up(check):
    amounts = {
        "1000,50": "1000.50",
        "1.235": "1.24",
        "2,5E+06": "2500000",
        "0": "0",
        "+,5": "0.5",
    }
    amounts |= {
        "0e10000": "0",
        "1e-999999999": "0",
        "1" + "0" * 10_000 + "e-10000": "1",
    }
    invalid_amounts = [
        "",
        "abc",
        "-1",
        "1.000,50",
        "1e18",
        "NaN",
        "1e999999999999",
        None,
    ]
    expected = {raw: Decimal(amount) for raw, amount in amounts.items()}
    check(money.parse_money, expected | dict.fromkeys(invalid_amounts))
    check(
        lambda raw: money.to_cents(money.parse_money(raw)),
        {"19,99": 1999, "1e17": None},
    )
    max_bigint_case = {2**63 - 1: Decimal("92233720368547758.07")}
    check(
        money.from_cents, {1999: Decimal("19.99"), 0: None} | max_bigint_case, "bigint"
    )


def test_labels(check):
    check(labels.size_band_label, {"01": "Micro empresa", "09": None, None: None})
    check(
        labels.age_band_label,
        {"2": "Entre 13 a 20 anos", "9": "Maior de 80 anos", "X": None},
    )
    sizes = {0: "0.00 B", 1023: "1023.00 B", 1536: "1.50 KiB", 2**50: "1024.00 TiB"}
    check(labels.readable_size, sizes, "bigint")


def test_accents_and_encoding_errors(check):
    decomposed = "A\N{COMBINING TILDE}"
    check(
        encodings.has_accents,
        {"AÇÃO": True, "ACAO": False, decomposed: False, None: False},
    )
    check(encodings.is_broken, {GARBLED_TEXT: True, "AÇÃO": False, None: False})
    accent_cases = {"õçÇÃÁÇú": "ÁÃÇçõú", "plain": "", None: ""}
    check(
        lambda value: encodings.decode_accent_mask(encodings.accent_mask(value)),
        accent_cases,
    )
    check(
        encodings.decode_lossy_utf8,
        {b"A\xc3O": GARBLED_TEXT, "ç".encode(): "ç"},
        "binary",
    )


def test_fields_are_split_outside_quotes(check):
    cases = {
        '1;"a;b";;': ["1", "a;b", "", ""],
        '"";";";""': ["", ";", ""],
        '"say ""hi""";a"b;c"d': ['say "hi"', "ab;cd"],
        '"a\\";"open;""': ["a\\", 'open;"'],
        '"': [""],
        '"' + 'x""' * 50_000: ['x"' * 50_000],
    }
    check(delimited.split_fields, cases)


def test_trigrams_ignore_case_and_punctuation(check):
    cases = {"Aç, a": ["  a", " aç", "aç ", " a "], "--": [], None: None}
    check(trigrams.word_trigrams, cases)
