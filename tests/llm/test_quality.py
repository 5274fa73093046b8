"""Tests for the quality classifier. All spam text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from firmbook.llm.attention import GatedAttention
from firmbook.llm.features import extract_passage_features
from firmbook.llm.quality import (
    drop_low_quality_documents,
    quality_score,
    train_quality_model,
)
from tests.llm.support import documents, generate_text, table

SPAM_TEXT = " BUY!! NOW$$$ " * 40


def mostly_prose(seed: int) -> str:
    """Generate text, inserting one spam passage when the seed is a multiple of 3."""
    spam = SPAM_TEXT if seed % 3 == 0 else " "
    return (
        generate_text(seed * 7 % 400, seed)
        + spam
        + generate_text(100 + seed * 11 % 400, -seed)
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark) -> GatedAttention:
    docs_df = documents(spark, map(mostly_prose, range(150)))
    return train_quality_model(
        docs_df, labels(spark, [(i, int(i % 3 > 0)) for i in range(150)])
    )


def test_classifies_unseen_documents(spark, model):
    input_df = documents(spark, map(mostly_prose, range(300, 390)))
    filtered_df = drop_low_quality_documents(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(90) if i % 3
    ]


def test_attention_detects_spam_at_end_of_long_text(model):
    clean_text = generate_text(5000, 1)
    output = model.forward(
        *extract_passage_features(pa.array([clean_text, clean_text + SPAM_TEXT]))
    )
    assert output.scores[0] > 0.7 > output.scores[1]
    assert output.weights[-2:].sum() > 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = GatedAttention.random(5, rng)._replace(classifier=rng.normal(size=32))
    features = rng.normal(size=(9, 5))
    sizes = np.array([4, 1, 4])
    targets = np.array([1, 0, 0])

    def compute_loss(candidate: GatedAttention) -> float:
        return -np.log(
            np.abs(1 - targets - candidate.forward(features, sizes).scores)
        ).mean()

    for name, gradient in model.gradients(features, sizes, targets)._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-7
        perturbed = model._replace(**{name: getattr(model, name) + step})
        assert compute_loss(perturbed) - compute_loss(model) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_batch_scores_match_individual_scores_for_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " ",
        "a",
        "a",
        "日本語" * 500,
        "x" * 300_000,
        generate_text(40_000, 0),
        "a b a b a b",
    ]
    scored_df = (
        documents(spark, texts)
        .coalesce(1)
        .select("doc_id", quality_score(model, "text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    individual_scores = [
        model.forward(*extract_passage_features(pa.array([text or ""]))).scores[0]
        for text in texts
    ]
    assert scores == pytest.approx(individual_scores)
    assert all(0 <= score <= 1 for score in scores)


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    docs_df = documents(spark, [*map(mostly_prose, range(30)), None, ""])
    valid_labels = [(i, int(i % 3 > 0)) for i in range(32)]
    invalid_labels = [(None, 0), (1, None), (2, 7), (3, 1), (99, 0)]
    limits = {"max_documents": 25, "max_passages": 150, "steps": 5}
    baseline_model = train_quality_model(docs_df, labels(spark, valid_labels), **limits)
    noisy_model = train_quality_model(
        docs_df.union(docs_df),
        labels(spark, invalid_labels + valid_labels[::-1] * 2),
        **limits,
    )
    assert all(np.array_equal(*pair) for pair in zip(baseline_model, noisy_model))


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_keeps_all_documents_when_trained_without_labels(spark, texts):
    input_df = documents(spark, texts)
    untrained_model = train_quality_model(input_df, labels(spark, []))
    assert drop_low_quality_documents(input_df, untrained_model).count() == len(texts)
