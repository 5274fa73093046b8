"""Select search candidates and join search hits to establishment rows or dossiers."""

from pyspark.sql import DataFrame

from firmbook.functions.dates import print_date
from firmbook.plans.dossiers.assembly import build_dossiers_for_ids
from firmbook.plans.search.batch import SearchBatch
from firmbook.registry import Registry
from firmbook.tables import ESTABLISHMENTS, ROOT, FieldKind


def select_search_candidates(
    registry: Registry, batch: SearchBatch, *columns: str
) -> DataFrame:
    """Read the id, ``columns`` and filter columns from the layout with the best data skipping."""
    required_columns = sorted(
        {"cnpj", *columns, *batch.filtered_columns} & {*ESTABLISHMENTS.columns}
    )
    if batch.always_filters_on("cnpj", ROOT):
        return registry.establishments(*required_columns)
    return registry.establishments_by_place(*required_columns)


def join_hits_to_establishments(registry: Registry, hits: DataFrame) -> DataFrame:
    """Join each hit to its full establishment row, with dates formatted as strings."""
    date_columns = (
        field.name for field in ESTABLISHMENTS.fields if field.kind is FieldKind.DATE
    )
    df = registry.establishments(among=hits.select("cnpj"))
    return _join_hits(
        hits, df.withColumns({name: print_date(name) for name in date_columns})
    )


def join_hits_to_dossiers(registry: Registry, hits: DataFrame) -> DataFrame:
    """Join each hit to its dossier."""
    return _join_hits(hits, build_dossiers_for_ids(registry, hits))


def _join_hits(hits: DataFrame, details: DataFrame) -> DataFrame:
    ids = hits.select("busca_id", "place", "cnpj")
    return ids.join(details, "cnpj").selectExpr("busca_id", "place", *details.columns)


def with_summary(results: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each search's summary to its results. An empty page yields one row with ``place`` 0."""
    key_columns = ["busca_id", "place"]
    other_columns = [
        name for name in summary.columns + results.columns if name not in key_columns
    ]
    return (
        summary.join(results, "busca_id", "left")
        .fillna({"place": 0})
        .selectExpr(*key_columns, *other_columns)
    )
