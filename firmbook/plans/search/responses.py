"""Build and export the full response documents for general searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.structs import build_struct
from firmbook.functions.text import empty_to_null
from firmbook.plans.dossiers.documents import to_documents, write_json
from firmbook.plans.search.batch import page_count
from firmbook.plans.search.general import general_filters, paginate_general_searches
from firmbook.plans.search.results import join_hits_to_dossiers
from firmbook.registry import Registry
from firmbook.sources.store import TableStore

RESPONSE_EXPORT = "respostas_json"

# Maps column names to client-facing parameter names where the two differ.
PUBLIC_NAMES = {
    "cnae_fiscal": "cnae_principal",
    "opcao_simples": "simples",
    "opcao_mei": "mei",
}


def search_responses(registry: Registry, searches: DataFrame) -> DataFrame:
    """Build a document per valid general search with its totals, raw filters and result page.

    A filter is echoed even if it was ignored, so that a client can see what it sent.
    """
    totals, hits = paginate_general_searches(registry, searches)
    documents = to_documents(join_hits_to_dossiers(registry, hits), "busca_id", "place")
    dossier = F.struct("place", F.struct("estabelecimento", "empresa").alias("dossier"))
    sorted_hits = F.array_sort(
        F.collect_list(dossier), lambda a, b: (a.place - b.place).cast("int")
    )
    pages = documents.groupBy("busca_id").agg(sorted_hits["dossier"].alias("results"))
    request_params = searches.select(
        "busca_id",
        _build_filter_map().alias("filters"),
        empty_to_null("municipio").alias("municipio"),
    )
    pagination_columns = ("total_count", "page", "page_size", "total_pages")
    return (
        totals.select("busca_id", page_count().alias("count"), *pagination_columns)
        .join(request_params, "busca_id")
        .join(pages, "busca_id", "left")
        .withColumn("results", F.coalesce("results", F.array()))
    )


def export_responses(
    registry: Registry, searches: DataFrame, store: TableStore
) -> DataFrame:
    """Overwrite the export with one JSON line per search and read it back, with result ids only."""
    exported = write_json(search_responses(registry, searches), store, RESPONSE_EXPORT)
    entries = F.map_entries("filters").cast(
        "array<struct<name: string, value: string>>"
    )
    ids = F.col("results.estabelecimento.identificacao.cnpj")
    return exported.withColumns(
        {"filters": entries, "results": ids}
    ).withColumnsRenamed({"count": "page_count", "results": "result_ids"})


def _build_filter_map() -> Column:
    columns = {PUBLIC_NAMES.get(f.name, f.name): f.name for f in general_filters()}
    entries = (
        build_struct(name=F.lit(name), value=columns[name]) for name in sorted(columns)
    )
    return F.map_from_entries(
        F.filter(F.array(*entries), lambda entry: entry["value"] != "")
    )
