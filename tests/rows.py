"""Synthetic registry row builders for tests with hand-computed expected results."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def root(number: int) -> str:
    return f"{number:08d}"


def cnpj(number: int, order: int = 1) -> str:
    return f"{number:08d}{order:04d}00"


def company(number: int, **fields: str | None) -> dict:
    """Build a row for any table keyed by CNPJ root."""
    return {"cnpj_basico": root(number), **fields}


def establishment(number: int, order: int = 1, **fields: str | None) -> dict:
    """Build an establishment row. Defaults to active, and to head office when `order` is 1."""
    establishment_type = "1" if order == 1 else "2"
    key = {"cnpj_basico": root(number), "cnpj_ordem": f"{order:04d}", "cnpj_dv": "00"}
    return (
        key | {"matriz_filial": establishment_type, "situacao_cadastral": "02"} | fields
    )


def closed(closure_date: str | None) -> dict:
    return {"situacao_cadastral": "08", "data_situacao": closure_date}


def person(name: str | None, number: int, **fields: str | None) -> dict:
    """Build a row for an individual partner. All rows default to the same masked CPF."""
    identity = {
        "identificador_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": "***1**",
    }
    return company(number, **identity) | fields


def make_ownership_row(owner_root: int, owned_root: int) -> dict:
    return company(owned_root, identificador_socio="1", cnpj_cpf_socio=cnpj(owner_root))


def code(lookup_table: str, value: str, description: str | None) -> dict:
    return {"tabela": lookup_table, "codigo": value, "descricao": description}


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and float rounding."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        use_tolerance = isinstance(actual_value, float) and expected_value is not None
        return (
            math.isclose(actual_value, expected_value)
            if use_tolerance
            else actual_value == expected_value
        )

    unmatched = [tuple(row) for row in df.collect()]
    for expected_row in expected:
        matches = [
            row
            for row in unmatched
            if len(row) == len(expected_row)
            and all(map(values_match, row, expected_row))
        ]
        assert matches, f"{expected_row} is not among {unmatched}"
        unmatched.remove(matches[0])
    assert not unmatched, f"{unmatched} are not expected"
