"""Test similarity joins on sets that share high-frequency tokens, such as common words in names."""

import pytest

from firmbook.operators import similarity
from firmbook.operators.similarity import (
    LshBanding,
    find_best_matches,
    find_similar_pairs,
)
from firmbook.plans.matching.queries import name_to_company_matching
from firmbook.sources.scratch import materialize
from tests.support import collect_by_key, track_rows_written, collect_sorted_tuples


def make_overlapping_token_sets(spark, count):
    """Build sets of 12 common tokens plus a sliding window of 8; adjacent windows overlap by 7."""
    members = "concat(sequence(-12L, -1), sequence(id, id + 7))"
    tokens = f"transform({members}, member -> xxhash64(member)) AS tokens"
    return spark.range(count).selectExpr("id", tokens)


def test_name_matching_does_not_shuffle_or_materialize_candidate_pairs(spark, run):
    # The names are synthetic. Their shared words alone make every pair a near miss.
    names = [f"{number * 7919 % 100_003:06d} COMERCIO LTDA" for number in range(1500)]
    companies = [
        {"cnpj_basico": str(i), "razao_social": name} for i, name in enumerate(names)
    ]
    requests = [
        {"requisicao_id": i, "rota": "nome", "chave": f"{name} X"}
        for i, name in enumerate(names)
    ]
    with track_rows_written(spark) as write_counts:
        matches = collect_by_key(
            run(name_to_company_matching, empresas=companies, requisicoes=requests)
        )
    assert [matches[i].cnpj_basico for i in range(1500)] == [
        f"{i:08d}" for i in range(1500)
    ]
    assert 0 < sum(write_counts) < 30 * len(names)


@pytest.mark.parametrize("block_values", [10**6, 1500, 150])
def test_best_matches_are_independent_of_block_size(spark, monkeypatch, block_values):
    monkeypatch.setattr(similarity, "BLOCK_VALUES", block_values)
    token_sets = make_overlapping_token_sets(spark, 300)
    left = token_sets.filter("id % 2 = 1 OR id = 4")
    right = token_sets.filter("id % 2 = 0")
    matches = find_best_matches(
        materialize(left), materialize(right), LshBanding(0.6, 2)
    )
    expected = [
        (4, 4, 1.0),
        *((left_id, left_id - 1, 19 / 21) for left_id in range(1, 300, 2)),
    ]
    assert collect_sorted_tuples(matches) == sorted(expected, key=repr)


def test_token_sets_are_shuffled_once_not_per_band(spark):
    token_sets = materialize(make_overlapping_token_sets(spark, 2000))
    with track_rows_written(spark) as write_counts:
        pairs = {
            row[:2] for row in find_similar_pairs(token_sets, LshBanding(0.7)).collect()
        }
    assert pairs >= {(i, i + 1) for i in range(1999)}
    assert 0 < sum(write_counts) < 2 * 2000


@pytest.mark.parametrize("block_values", [1500, 150])
def test_similar_pairs_are_independent_of_block_size(spark, monkeypatch, block_values):
    city_expr = "CASE WHEN id < 250 THEN 'large' WHEN id < 290 THEN 'small' END AS city"
    token_sets = materialize(
        make_overlapping_token_sets(spark, 300).selectExpr("*", city_expr)
    )
    baseline = collect_sorted_tuples(
        find_similar_pairs(token_sets, LshBanding(0.7, 2), ["city"])
    )
    assert baseline and all(
        score == (20 - b + a) / (20 + b - a) for a, b, score in baseline
    )
    assert all(a < b < 290 and (a < 250) == (b < 250) for a, b, _ in baseline)
    monkeypatch.setattr(similarity, "BLOCK_VALUES", block_values)
    assert (
        collect_sorted_tuples(
            find_similar_pairs(token_sets, LshBanding(0.7, 2), ["city"])
        )
        == baseline
    )
