"""Test that the models outperform simple baselines on held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from firmbook.plans.models import queries
from firmbook.plans.models.bayes import with_predicted_label
from firmbook.sources.scratch import materialize
from tests.support import collect_by_key, run_duckdb_query, write_extracts


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def accuracy_gain_over_baseline(predictions: pd.DataFrame, label_col: str) -> float:
    labelled_df = predictions.dropna(subset=label_col)
    train_df = labelled_df[~labelled_df.is_test]
    test_df = labelled_df[labelled_df.is_test]
    assert set(predictions.predicted) <= set(train_df[label_col])
    majority_class = train_df[label_col].mode()[0]
    return (test_df[label_col] == test_df.predicted).mean() - (
        test_df[label_col] == majority_class
    ).mean()


def test_closure_risk_auc_beats_age_baseline(spark, sample):
    eligible = run_duckdb_query(
        sample,
        "SELECT cnpj, -epoch(data_inicio) AS age FROM load_establishments "
        "WHERE situacao_cadastral IN ('02', '08') AND data_inicio IS NOT NULL",
    )
    scored_df = (
        queries.closure_risk_model(spark, sample)
        .toPandas()
        .merge(pd.DataFrame(eligible))
    )
    assert len(scored_df) == len(eligible) and scored_df.risk.between(0, 1).all()
    test_df = scored_df[scored_df.is_test]
    baseline_auc = area_under_curve(test_df.age, test_df.closed)
    assert area_under_curve(test_df.risk, test_df.closed) >= baseline_auc + 0.03
    assert test_df.risk.mean() == pytest.approx(test_df.closed.mean(), abs=0.05)


def test_activity_from_name_model_beats_majority_baseline(spark, sample):
    predictions = queries.activity_from_name_model(spark, sample).toPandas()
    assert accuracy_gain_over_baseline(predictions, "division") >= 0.25


def test_classifier_uses_rare_words_in_large_vocabulary(spark):
    df = spark.range(60_000).selectExpr(
        "id",
        "array('common', string(id)) AS words",
        "if(id % 2 = 0, 'a', 'b') AS label",
    )
    scored_df = with_predicted_label(materialize(df), df, "id")
    assert scored_df.where("predicted = label").count() == 60_000


def test_size_band_imputation_beats_majority_baseline(spark, sample):
    predictions = queries.size_band_imputation(spark, sample).toPandas()
    assert accuracy_gain_over_baseline(predictions, "stated") >= 0.06


def test_cities_are_assigned_to_nearest_centroid(spark, sample):
    df = pd.DataFrame(
        run_duckdb_query(
            sample, "SELECT municipio, cnae_fiscal FROM load_establishments"
        )
    )
    counts = pd.crosstab(df.municipio, df.cnae_fiscal.str[:2])
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    cities = (
        queries.city_segments(spark, sample)
        .toPandas()
        .set_index("municipio")
        .sort_index()
    )

    assert cities.establishments.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(cities.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert cities.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (cities.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize(("data", "least_gain"), [("sample", 2), ("awkward_data", 1)])
def test_suggestions_recover_held_out_activities(spark, request, data, least_gain):
    folder = request.getfixturevalue(data)
    observed, held_out = {}, {}
    activities_sql = (
        "FROM load_establishments JOIN secondary_activity_lists USING (cnpj)"
    )
    for row in run_duckdb_query(
        folder, f"{activities_sql} WHERE cnae_fiscal IS NOT NULL"
    ):
        codes = [row["cnae_fiscal"], *(entry["codigo"] for entry in row["secundarios"])]
        observed[row["cnpj"]] = codes = list(dict.fromkeys(codes))
        if row["cnpj_basico"][-1] in "01" and codes[1:]:
            held_out[row["cnpj"]] = codes.pop()
    code_counts = Counter(code for codes in observed.values() for code in codes)
    codes_by_popularity = sorted(
        code_counts, key=lambda code: (-code_counts[code], code)
    )

    suggestions = collect_by_key(queries.secondary_activity_suggestions(spark, folder))

    assert suggestions.keys() == observed.keys()
    hits = baseline_hits = 0
    for cnpj, row in suggestions.items():
        candidates = [
            code for code in codes_by_popularity if code not in observed[cnpj]
        ]
        assert row.held_out == held_out.get(cnpj)
        assert (
            len(row.suggestions)
            == len({*row.suggestions} & {*candidates})
            == len(candidates[:5])
        )
        hits += row.held_out in row.suggestions
        baseline_hits += row.held_out in candidates[:5]
    assert hits >= least_gain * baseline_hits > 0


@pytest.mark.parametrize("profiles", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, tmp_path, profiles):
    rows = [
        {
            "cnpj_basico": str(city),
            "cnpj_ordem": str(branch),
            "cnpj_dv": "0",
            "municipio": str(city),
        }
        | {"cnae_fiscal": "1100000" if branch < (city % profiles) ** 2 else "2200000"}
        for city in range(12)
        for branch in range(30)
    ]
    cities = queries.city_segments(
        spark, write_extracts(tmp_path, estabelecimentos=rows)
    ).collect()
    assert len(cities) == 12
    assert len({city.segment for city in cities}) == min(profiles, 5)


def test_classifiers_handle_single_training_row(spark, tmp_path):
    rows = [
        {"cnpj_basico": root, "cnpj_ordem": "1", "cnpj_dv": "0", "matriz_filial": "1"}
        | {"nome_fantasia": "?", "situacao_cadastral": "02", "data_inicio": "20200101"}
        | {"cnae_fiscal": "6201501", "porte": "03"}
        for root in ("1", "2")
    ]
    folder = write_extracts(tmp_path, empresas=rows, estabelecimentos=rows)
    assert [
        row.risk for row in queries.closure_risk_model(spark, folder).collect()
    ] == [0, 0]
    assert {
        row[-1] for row in queries.size_band_imputation(spark, folder).collect()
    } == {"03"}
    assert {
        row[-1] for row in queries.activity_from_name_model(spark, folder).collect()
    } == {"62"}


def test_synthetic_shell_company_has_highest_anomaly_score(spark, tmp_path):
    # Generate 200 companies that closed after ten years and a high-capital outlier after three days.
    def make_company(number: int, capital: str, closure_date: str) -> dict:
        return {
            **{
                "cnpj_basico": str(number),
                "cnpj_ordem": "1",
                "cnpj_dv": "0",
                "porte": "01",
            },
            **{"capital_social": capital, "cep": "1", "numero": str(number)},
            **{
                "situacao_cadastral": "08",
                "data_inicio": "20100101",
                "data_situacao": closure_date,
            },
        }

    rows = [
        make_company(number, str(1000 + number % 5 * 500), "20200101")
        for number in range(200)
    ]
    rows.append(make_company(999, "900000000", "20100104"))
    key_only_row = {"cnpj_basico": "500"}
    folder = write_extracts(
        tmp_path, empresas=[*rows, key_only_row], estabelecimentos=rows
    )

    scores = collect_by_key(queries.unusual_company_scores(spark, folder))

    shell_company = scores.pop("00000999")
    assert shell_company.reasons == ["high_capital", "short_life"]
    assert shell_company.score == pytest.approx(2 * np.log10(201))
    assert scores["00000500"].score == 0
    assert all(row.score < 1 and not row.reasons for row in scores.values())
