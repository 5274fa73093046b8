"""The general search: fourteen filters over establishment, company, tax options and partners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.codes import ACTIVITY_WIDTH, digits_or_null
from firmbook.functions.labels import SIZE_BANDS
from firmbook.functions.money import NUMBER_PATTERN, to_decimal
from firmbook.functions.text import empty_to_null, match_or_null, strip
from firmbook.operators.ordering import add_row_numbers
from firmbook.plans.dossiers.assembly import build_dossiers_for_ids
from firmbook.plans.dossiers.documents import export_documents
from firmbook.plans.search.batch import (
    PagedResults,
    SearchBatch,
    page_count,
    create_single_search,
    filter_valid_searches,
)
from firmbook.plans.search.filters import Filter, between, equals, has_activity
from firmbook.plans.search.results import (
    join_hits_to_dossiers,
    select_search_candidates,
)
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.tables import BRANCH, COMPANIES, HEAD_OFFICE, ROOT, TAX_OPTIONS

ROUTE = "geral"
SEARCH_EXPORT = "busca_json"

# Bounds use a larger scale than share capital. A bound that overflows is beyond any capital value.
_BOUND_TYPE = "decimal(38,18)"
_CAPITAL_OVERFLOW_BOUND = 1e19


def general_filters() -> list[Filter]:
    """Build the general search filters. Blank or malformed parameters are ignored."""
    state = F.upper(strip("uf"))
    status = _parse_text_param("situacao_cadastral")
    return [
        equals("cnae_fiscal", _parse_activity_param("cnae_fiscal")),
        equals("municipio", _parse_text_param("municipio")),
        equals("uf", F.when(F.length(state) == 2, state)),
        equals("natureza_juridica", _parse_text_param("natureza_juridica")),
        equals("porte", _parse_enum_param("porte", *SIZE_BANDS)),
        equals(
            "situacao_cadastral",
            F.lpad(status, F.greatest(F.length(status), F.lit(2)), "0"),
        ),
        equals("opcao_mei", _parse_enum_param("opcao_mei", "S", "N")),
        equals("opcao_simples", _parse_enum_param("opcao_simples", "S", "N")),
        equals(
            "matriz_filial", _parse_enum_param("matriz_filial", HEAD_OFFICE, BRANCH)
        ),
        has_activity("cnae_secundario", _parse_activity_param("cnae_secundario")),
        *between("qtd_socios", _parse_integer_param),
        *between("capital_social", _parse_amount_param),
    ]


def _parse_text_param(parameter: str) -> Column:
    return empty_to_null(strip(parameter))


def _parse_activity_param(parameter: str) -> Column:
    return digits_or_null(strip(parameter), ACTIVITY_WIDTH)


def _parse_enum_param(parameter: str, *allowed: str) -> Column:
    return match_or_null(F.upper(strip(parameter)), "|".join(allowed))


def _parse_integer_param(parameter: str) -> Column:
    return match_or_null(strip(parameter), "[+-]?[0-9]+").cast("double")


def _parse_amount_param(parameter: str) -> Column:
    number = match_or_null(strip(parameter), NUMBER_PATTERN)
    overflow_bound = F.signum(number.cast("double")) * _CAPITAL_OVERFLOW_BOUND
    return F.coalesce(to_decimal(number, _BOUND_TYPE), overflow_bound.cast(_BOUND_TYPE))


def _get_candidates(registry: Registry, batch: SearchBatch) -> DataFrame:
    """Return establishments with the batch's filter columns, joining only the tables needed."""
    filter_columns = batch.filtered_columns
    derived_columns = {}
    root_dfs = [
        registry.table(table, ROOT, *columns)
        for table in (COMPANIES, TAX_OPTIONS)
        if (columns := sorted(filter_columns.intersection(table.columns)))
    ]
    if "qtd_socios" in filter_columns:
        root_dfs.append(registry.partner_counts())
        derived_columns["qtd_socios"] = F.zeroifnull("qtd_socios")
    establishments = select_search_candidates(registry, batch, ROOT)
    return (
        registry.join_by_root(establishments, *root_dfs)
        .withColumns(derived_columns)
        .drop(ROOT)
    )


def paginate_general_searches(registry: Registry, searches: DataFrame) -> PagedResults:
    """Return the totals and the requested page of ids for each valid general search."""
    batch = SearchBatch(filter_valid_searches(searches, ROUTE), general_filters())
    return batch.pages(_get_candidates(registry, batch), "cnpj")


def general_search(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return a page of dossiers per general search. ``place`` is the rank among all its matches."""
    return join_hits_to_dossiers(
        registry, paginate_general_searches(registry, searches).hits
    )


def general_search_totals(registry: Registry, searches: DataFrame) -> DataFrame:
    """Return the exact match count, page summary and applied filters for each general search."""
    filters = general_filters()
    batch = SearchBatch(filter_valid_searches(searches, ROUTE), filters)
    filter_names = sorted(f.name for f in filters)
    applied_filters = F.array(
        *(F.when(F.isnotnull(name), name) for name in filter_names)
    )
    return batch.totals(_get_candidates(registry, batch)).select(
        "busca_id",
        "total_count",
        page_count().alias("page_count"),
        "page",
        "page_size",
        "total_pages",
        F.array_compact(applied_filters).alias("filters"),
    )


def export_search(
    registry: Registry, store: TableStore, name: str = SEARCH_EXPORT, **filters: object
) -> DataFrame:
    """Export all matches of one general search as JSON documents, overwriting any previous export.

    ``filters`` are the search's parameters, such as ``uf="SP", capital_social_min=50000``.
    Returns the dossiers with ``place``, their row number when ordered by id.
    """
    batch = SearchBatch(
        create_single_search(registry.spark, ROUTE, **filters), general_filters()
    )
    matches = materialize(
        batch.matches(_get_candidates(registry, batch)).select("cnpj")
    )
    ranked = add_row_numbers(matches, ["cnpj"], "place").rows
    return ranked.join(
        export_documents(build_dossiers_for_ids(registry, matches), store, name), "cnpj"
    )
