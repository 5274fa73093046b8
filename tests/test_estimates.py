"""Tests that approximate queries match exact results within their error bounds."""

import pytest

from firmbook.plans.market.queries import (
    approx_capital_quantiles,
    approx_company_counts,
)
from firmbook.plans.market.size import QUANTILES
from firmbook.plans.matching.queries import (
    name_to_company_matching,
    near_duplicate_company_names,
)
from firmbook.plans.search.queries import approx_most_requested_ids
from tests.support import collect_by_key, run_duckdb_query


@pytest.fixture(params=["sample", "awkward_data"])
def folder(request) -> str:
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, query: str) -> dict:
    """Run a DuckDB query and return the last column keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_duckdb_query(data_dir, query))
    return {row[:-1]: row[-1] for row in rows}


def test_company_counts(spark, folder):
    exact_counts = query_exact_values(
        folder,
        """
        SELECT uf, codigo[:2], count(DISTINCT cnpj_basico)
        FROM load_establishments JOIN declared_activities USING (cnpj)
        WHERE uf IS NOT NULL
        GROUP BY CUBE (uf, codigo[:2])
        """,
    )
    estimates = approx_company_counts(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for scope, state, division, estimate in estimates:
        assert scope == (
            "_".join(["state"] * bool(state) + ["division"] * bool(division)) or "all"
        )
        assert estimate == pytest.approx(exact_counts[state, division], rel=0.05, abs=2)


def test_capital_quantiles(spark, folder):
    capital_by_group = query_exact_values(
        folder,
        "SELECT natureza_juridica, porte, list(capital_social) FROM load_companies "
        "WHERE capital_social IS NOT NULL GROUP BY ALL",
    )
    estimates = approx_capital_quantiles(spark, folder).collect()
    assert len(estimates) == len(capital_by_group)
    for row in estimates:
        amounts = capital_by_group[row.natureza_juridica, row.porte]
        count = len(amounts)
        assert row.companies == count
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.005) * count - 1
            )


def test_most_requested_ids(spark, folder):
    exact_counts = query_exact_values(
        folder,
        "SELECT cnpj, count(*) FROM id_lookups WHERE cnpj IS NOT NULL GROUP BY cnpj",
    )
    total = sum(exact_counts.values())
    estimates = dict(approx_most_requested_ids(spark, folder).collect())
    assert {
        cnpj for (cnpj,), count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for cnpj, estimate in estimates.items():
        assert exact_counts[cnpj,] >= 0.001 * total
        assert abs(estimate - exact_counts[cnpj,]) <= 0.001 * total


def test_near_duplicate_names(spark, folder):
    exact_pairs = query_exact_values(
        folder,
        """
        WITH pieces AS (
            SELECT cnpj_basico, municipio, trigram, trigrams
            FROM load_companies JOIN head_offices USING (cnpj_basico)
            JOIN name_trigrams ON content = razao_social
        )
        SELECT a.cnpj_basico AS root_a, b.cnpj_basico AS root_b, municipio,
            count(*) / (max(a.trigrams + b.trigrams) - count(*)) AS similarity
        FROM pieces a JOIN pieces b USING (municipio, trigram)
        WHERE root_a < root_b
        GROUP BY ALL HAVING similarity >= 0.7
        """,
    )
    rows = near_duplicate_company_names(spark, folder).collect()
    actual_pairs = {row[:3]: row.similarity for row in rows}
    assert rows and len(actual_pairs) == len(rows)
    assert actual_pairs.items() <= exact_pairs.items()
    missed_scores = [
        similarity
        for pair, similarity in exact_pairs.items()
        if pair not in actual_pairs
    ]
    assert 1 not in missed_scores
    assert len(missed_scores) <= 0.05 * sum(
        similarity < 1 for similarity in exact_pairs.values()
    )


def test_name_matching(spark, folder):
    candidates = query_exact_values(
        folder,
        """
        SELECT requisicao_id, cnpj_basico,
            count(*) / (max(a.trigrams + b.trigrams) - count(*)) AS similarity
        FROM (SELECT DISTINCT * FROM requisicoes WHERE rota = 'nome')
        JOIN name_trigrams a ON a.content = chave
        JOIN name_trigrams b USING (trigram)
        JOIN load_companies ON razao_social = b.content
        GROUP BY ALL HAVING similarity >= 0.6
        ORDER BY similarity
        """,
    )
    best_scores = {
        request_id: similarity for (request_id, _), similarity in candidates.items()
    }
    matches = collect_by_key(name_to_company_matching(spark, folder))

    requests = run_duckdb_query(
        folder, "SELECT DISTINCT requisicao_id FROM requisicoes WHERE rota = 'nome'"
    )
    assert len(matches) == len(requests)
    for request_id, root, similarity in matches.values():
        assert candidates.get((request_id, root)) == similarity
    missed_scores = [
        score
        for request_id, score in best_scores.items()
        if matches[request_id].similarity != score
    ]
    assert best_scores and 1 not in missed_scores
    assert len(missed_scores) <= 0.05 * sum(
        similarity < 1 for similarity in best_scores.values()
    )
