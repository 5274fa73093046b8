import json

import pytest
from pyspark.sql import functions as F

from firmbook import RawRegistry, StoredRegistry
from firmbook.plans.search import batch, establishments, general
from firmbook.plans.search.batch import (
    SearchBatch,
    create_single_search,
    filter_valid_searches,
)
from firmbook.plans.search.filters import equals
from firmbook.plans.search.responses import RESPONSE_EXPORT, export_responses
from firmbook.sources.extracts import SAVED_SEARCHES, read_extract
from firmbook.sources.scratch import materialize_observing
from tests.rows import cnpj, establishment
from tests.support import collect_sorted_tuples, write_extracts


def test_pagination_handles_keys_with_long_common_prefix(spark, monkeypatch):
    monkeypatch.setattr(batch, "MAX_BLOCK_MATCHES", 10)
    df = spark.range(3000).selectExpr("lpad(id, 8, '0') AS key", "id % 3 AS kind")
    searches = spark.range(10).selectExpr(
        "id AS busca_id", "int(id * 17 + 1) AS page", "7 AS page_size", "id % 4 AS kind"
    )

    totals, hits = SearchBatch(searches, [equals("kind", F.col("kind"))]).pages(
        df, "key"
    )

    expected = [
        (search_id, rank, f"{number:08d}")
        for search_id in range(10)
        for rank, number in enumerate(
            (n for n in range(3000) if n % 3 == search_id % 4), 1
        )
        if (rank - 1) // 7 == search_id * 17
    ]
    assert (
        sorted(collect_sorted_tuples(hits.select("busca_id", "place", "key")))
        == expected
    )
    assert {
        (row.kind < 3, row.total_count, row.total_pages) for row in totals.collect()
    } == {
        (True, 1000, 143),
        (False, 0, 0),
    }


def test_single_search_pushes_down_filters_and_skips_unused_tables(
    spark, awkward_store, capsys
):
    searches = create_single_search(spark, general.ROUTE, uf=" sp ", porte="03")
    general.general_search_totals(StoredRegistry(awkward_store), searches).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(uf,SP)" in plan and "EqualTo(porte,03)" in plan
    assert "/socios/" not in plan and "/simples/" not in plan


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_large_search_batch_returns_hits_for_every_search(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "firmbook.operators.joins.MAX_BROADCAST_FILE_BYTES", broadcast_bytes
    )
    df = spark.range(30_000).selectExpr("lpad(id, 5, '0') AS key", "id % 10000 AS kind")
    searches = spark.range(10_001).selectExpr(
        "id AS busca_id", "2 AS page", "1 AS page_size", "nullif(id, 10000) AS kind"
    )

    _, hits = SearchBatch(searches, [equals("kind", F.col("kind"))]).pages(df, "key")

    expected = [
        (search_id, 2, 3, str(10_000 + search_id)) for search_id in range(10_000)
    ]
    assert sorted(hits.collect()) == [*expected, (10_000, 2, 30_000, "00001")]


def test_saved_activity_searches_push_down_filters_and_materialize_only_matches(
    spark, awkward_data, awkward_store, monkeypatch, capsys
):
    captured_dfs = []

    def capture_and_materialize(df, metric):
        captured_dfs.append(df)
        return materialize_observing(df, metric)

    monkeypatch.setattr(batch, "materialize_observing", capture_and_materialize)
    searches = read_extract(spark, awkward_data, SAVED_SEARCHES)
    results = establishments.activity_search(StoredRegistry(awkward_store), searches)

    totals = dict(results.select("busca_id", "total_count").collect())
    assert captured_dfs[0].count() == sum(totals.values())
    captured_dfs[0].explain("formatted")
    assert "StringContains(cnae_fiscal_secundaria" in capsys.readouterr().out


def test_response_echoes_raw_filter_values(spark, tmp_path, store):
    rows = [establishment(number, uf="SP") for number in (3, 1, 2)]
    registry = RawRegistry(spark, write_extracts(tmp_path, estabelecimentos=rows))
    raw_params = {"uf": " sp", "opcao_mei": "talvez", "porte": "", "q": "ignored"}
    for _ in range(2):
        export_responses(
            registry,
            create_single_search(spark, general.ROUTE, 1, 2, **raw_params),
            store,
        )

    (line,) = store.read(RESPONSE_EXPORT, file_format="text").collect()
    document = json.loads(line.value)
    ids = [
        hit["estabelecimento"]["identificacao"]["cnpj"]
        for hit in document.pop("results")
    ]
    assert ids == [cnpj(1), cnpj(2)]
    assert document == {
        **{"busca_id": 1, "count": 2, "total_count": 3, "page": 1, "page_size": 2},
        **{
            "total_pages": 2,
            "filters": {"mei": "talvez", "uf": " sp"},
            "municipio": None,
        },
    }


def test_wildcards_match_literally_when_disabled(spark, awkward_store):
    searches = create_single_search(spark, establishments.ESTABLISHMENT_ROUTE, q="A_")
    registry = StoredRegistry(awkward_store)
    results = establishments.establishment_search(registry, searches, wildcards=False)
    assert {row.nome_fantasia for row in results.collect()} == {"A_B"}


@pytest.mark.parametrize(
    ("page", "page_size", "in_effect"),
    [(None, None, [(1, 100)]), (3, 5000, [(3, 1000)]), (0, 10, []), (1, 0, [])],
)
def test_pagination_defaults_and_limits(spark, page, page_size, in_effect):
    searches = filter_valid_searches(
        create_single_search(spark, "geral", page, page_size), "geral"
    )
    assert collect_sorted_tuples(searches.select("page", "page_size")) == in_effect


def test_unknown_search_parameter_is_rejected(spark):
    with pytest.raises(ValueError, match="estado"):
        create_single_search(spark, general.ROUTE, estado="SP")
