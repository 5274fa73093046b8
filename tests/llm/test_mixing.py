"""Tests for source mixing, checked against manually calculated targets."""

from collections import Counter

import pytest

from firmbook.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixtureConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

# In code point order, the sources have weights 3, 1, 2 and 3, and 70, 2100, 700 and 280 words.
SOURCES = ["Z"] * 10 + ["a"] * 300 + ["é"] * 100 + [None] * 40
ROWS = [(i, generate_text(7, i), source) for i, source in enumerate(SOURCES)]


def count_words_by(key: str, df) -> Counter:
    counts = Counter()
    for row in df.collect():
        counts[row[key]] += (
            row.taken if "taken" in row else len(row.text.encode().split())
        )
    return +counts


def test_redistributes_excess_quota_from_capped_sources(spark, as_if_large):
    plan_df = plan_mixture(table(spark, ROWS, SCHEMA), RECIPE)
    # With a 4725-word budget, "Z" and null hit the epoch cap, as does "é" after redistribution.
    targets = {"Z": 140, "a": 2625, "é": 1400, None: 560}
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        targets
    )
    assert count_words_by("source", plan_df) == targets
    assert Counter(row.taken for row in plan_df.filter("source = 'a'").collect()) == {
        7: 225,
        14: 75,
    }


def test_mixture_matches_planned_word_counts_and_truncates_at_most_one_text_per_source(
    spark,
):
    input_df = table(spark, ROWS, SCHEMA)
    config = MixtureConfig({"a": 1, None: 2, "absent": 5}, volume=0.25, max_epochs=3)
    mixed_df = mix_documents(input_df, config)

    assert mixed_df.columns == input_df.columns
    assert count_words_by("source", mixed_df) == {"a": 263, None: 525}
    assert count_words_by("doc_id", mixed_df) == count_words_by(
        "doc_id", plan_mixture(input_df, config)
    )
    (truncated,) = [
        row for row in mixed_df.collect() if row.text != ROWS[row.doc_id][1]
    ]
    assert truncated.text == " ".join(ROWS[truncated.doc_id][1].split()[:4])
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Exchange hash" not in get_executed_plan(mixed_df)


def test_sampling_order_is_random_but_reproducible(spark):
    plan_df = plan_mixture(table(spark, ROWS, SCHEMA), RECIPE)
    assert collect_sorted_tuples(
        plan_mixture(table(spark, ROWS[::-1], SCHEMA), RECIPE)
    ) == collect_sorted_tuples(plan_df)
    upsampled_ids = [
        row.doc_id for row in plan_df.filter("source = 'a' AND taken = 14").collect()
    ]
    assert 25 < sum(doc_id < 160 for doc_id in upsampled_ids) < 50


def test_edge_case_rows(spark):
    rows = [
        (0, None, "none"),
        (1, " \t\x0b", "none"),
        (2, "a\xa0b\x1fc", None),
        (None, "", None),
    ]
    rows += [(3, "w " * 100_000, "long")] + [(4, "x y z", "twice")] * 2
    input_df = table(spark, rows, SCHEMA)
    plan_df = plan_mixture(input_df, RECIPE)
    assert sorted(row.size for row in plan_df.collect()) == [0, 0, 0, 1, 3, 3, 100_000]
    assert count_words_by("doc_id", plan_df) == {2: 2, 3: 149_997, 4: 12}
    assert count_words_by("doc_id", mix_documents(input_df, RECIPE)) == count_words_by(
        "doc_id", plan_df
    )


def test_map_columns_pass_through_when_hot_sources_are_split(spark, as_if_large):
    input_df = table(spark, ROWS, SCHEMA).selectExpr("*", "map('id', doc_id) AS tags")
    mixed_rows = mix_documents(input_df, RECIPE).collect()
    assert len(mixed_rows) == 675 and all(
        row.tags == {"id": row.doc_id} for row in mixed_rows
    )


def test_duplicate_rows_are_truncated_equally(spark):
    input_df = table(spark, [(1, "a b c d", "s")] * 2, SCHEMA)
    assert [
        row.text for row in mix_documents(input_df, MixtureConfig([1], 0.5)).collect()
    ] == ["a b"] * 2


def test_empty_input(spark):
    assert plan_mixture(table(spark, [], SCHEMA), RECIPE).collect() == []
    assert mix_documents(table(spark, [], SCHEMA), RECIPE).collect() == []
