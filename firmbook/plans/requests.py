"""Shared helpers for reading clients' point lookups from the request log."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import typed_cnpj

ID_ROUTE = "cnpj"
NAME_ROUTE = "nome"


def id_lookups(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the establishment lookup requests with their parsed ``cnpj``, null if malformed.

    Requests logged more than once are not deduplicated.
    """
    return requests.filter(F.col("rota") == ID_ROUTE).select(
        "requisicao_id", typed_cnpj("chave").alias("cnpj"), *columns
    )


def found_status(found: Column) -> Column:
    return F.when(found, HTTPStatus.OK.value).otherwise(HTTPStatus.NOT_FOUND.value)


def id_lookup_status(found: Column) -> Column:
    """Return HTTP 400 for a malformed ID, otherwise 200 if found or 404 if not."""
    return F.when(F.isnull("cnpj"), HTTPStatus.BAD_REQUEST.value).otherwise(
        found_status(found)
    )
