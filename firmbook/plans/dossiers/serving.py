"""Serve dossiers by id lookup or as a paginated listing of the whole registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_cnpj_root
from firmbook.operators.joins import broadcast_if_small, salted_join
from firmbook.operators.ordering import add_row_numbers
from firmbook.plans.dossiers.assembly import (
    build_dossiers,
    dossier_columns,
    build_dossiers_for_ids,
)
from firmbook.plans.requests import id_lookup_status, id_lookups
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.tables import ESTABLISHMENTS, ROOT


def resolve_id_lookups(registry: Registry, requests: DataFrame) -> DataFrame:
    """Return each id request with its status and, for status 200, the establishment's dossier.

    Dossiers are built only for requested ids, once per distinct id.
    """
    lookups = materialize(id_lookups(requests).distinct())
    joined = salted_join(
        lookups, build_dossiers_for_ids(registry, lookups), on=["cnpj"], how="left"
    )
    status = id_lookup_status(found=F.isnotnull("estabelecimento_identificacao"))
    return joined.select(
        "requisicao_id", status.alias("status"), "cnpj", *dossier_columns()
    )


def paginate_dossiers(registry: Registry, page_size: int = 1000) -> DataFrame:
    """Return every dossier with its page and position in id order, plus row and page totals."""
    row_numbers, total = add_row_numbers(
        registry.establishments("cnpj"), ["cnpj"], "number"
    )
    establishments = _number_establishments(registry, row_numbers)
    pagination = {
        "page": F.expr(f"(number - 1) DIV {page_size} + 1"),
        "place": ((F.col("number") - 1) % page_size + 1).cast("int"),
        "total_count": F.lit(total).cast("bigint"),
        "total_pages": F.lit((total + page_size - 1) // page_size).cast("bigint"),
    }
    return build_dossiers(
        registry, establishments.withColumns(pagination), keep=list(pagination)
    )


def _number_establishments(registry: Registry, row_numbers: DataFrame) -> DataFrame:
    """Add each establishment's row ``number`` while keeping rows partitioned by CNPJ root.

    An id starts with its root, so a company's row numbers are consecutive. A join on the full id
    is needed only when there are hot roots, to avoid skew.
    """
    establishments = registry.establishments()
    if registry.hot_roots(ESTABLISHMENTS):
        return establishments.join(broadcast_if_small(row_numbers), "cnpj")
    start_numbers = row_numbers.groupBy(extract_cnpj_root("cnpj").alias(ROOT)).agg(
        F.min("number").alias("first")
    )
    offset = F.row_number().over(Window.partitionBy(ROOT).orderBy("cnpj")) - 1
    with_offsets = registry.join_by_root(
        establishments.withColumn("earlier", offset), start_numbers
    )
    return with_offsets.withColumn("number", F.col("first") + F.col("earlier"))
