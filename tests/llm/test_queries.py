"""Tests for the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmbook.definitions import build_definition_sql
from firmbook.llm import queries
from firmbook.llm.corpus import SCHEMAS, read_table
from firmbook.llm.extraction import extract_main_text
from firmbook.sources.scratch import materialize
from tests.llm.support import generate_text, table
from tests.support import assert_same_rows, collect_by_key, collect_dicts


@pytest.fixture(scope="module")
def texts(spark, sample) -> dict[int, str]:
    return dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def leaking(spark, sample, texts) -> set[int]:
    items = [row.text for row in read_table(spark, sample, "benchmark").collect()]
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        result = connection.execute(build_definition_sql(query.__name__))
        column_names = [column[0] for column in result.description]
        expected = [
            dict(zip(column_names, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(collect_dicts(query(spark, sample)), expected)


def test_contamination_matches_substring_search(spark, sample, leaking):
    contaminated_df = queries.benchmark_contamination(spark, sample).filter(
        "contaminated"
    )
    assert leaking and set(collect_by_key(contaminated_df)) == leaking


def test_flags_contaminated_document_with_null_id(spark, tmp_path):
    item = generate_text(30, 1)
    rows = [(None, item), (1, item), (2, generate_text(30, 2)), (2, None)]
    table(spark, rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [(9, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    actual = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    expected = {(None, True, 9): 1, (1, True, 9): 1, (2, False, None): 2}
    assert Counter(row[:2] + (row.item_id,) for row in actual) == expected


def test_quality_on_held_out_labels(spark, sample):
    scores_df = queries.quality_scores(spark, sample).filter("held_out")
    rows = scores_df.join(read_table(spark, sample, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    for label in (0, 1):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_page_texts_match_article_content(spark, sample):
    actual = collect_by_key(queries.page_texts(spark, sample))
    for page in read_table(spark, sample, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))


def test_wrappers_extract_articles_without_semantic_markup(spark, sample):
    generic_html = F.replace("html", F.lit('class="ad"'), F.lit('class="w"'))
    for tag, css_class in {"nav": "x", "article": "y", "footer": "z"}.items():
        generic_html = F.replace(
            generic_html, F.lit(f"<{tag}>"), F.lit(f'<div class="{css_class}">')
        )
        generic_html = F.replace(generic_html, F.lit(f"</{tag}>"), F.lit("</div>"))
    result_df = extract_main_text(
        read_table(spark, sample, "pages").withColumn("html", generic_html)
    )
    expected_df = queries.page_texts(spark, sample).drop("n_chars")
    assert result_df.intersect(expected_df).count() >= 0.98 * expected_df.count()


def test_sharding_preserves_all_texts(spark, sample, texts):
    actual = {
        row.doc_id: row[1:3]
        for row in queries.shard_assignment(spark, sample).collect()
    }
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert actual == {
        doc_id: (len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    }


def test_later_duplicate_is_removed_entirely(spark, sample, texts):
    actual = collect_by_key(queries.repeated_text_removal(spark, sample))
    seen = set()
    for doc_id, text in sorted(texts.items()):
        if text in seen and len(text) >= 100:
            assert actual[doc_id][1:4] == (len(text.encode()), len(text.encode()), 1)
        seen.add(text)
    assert len(seen) < len(texts) == len(actual)


def test_each_pipeline_stage_produces_expected_output(spark, sample, texts, leaking):
    docs_df = read_table(spark, sample, "documents")
    results = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample))
        results.append(docs_df.collect())
    filtered_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = (
        {row.doc_id for row in rows} for rows in results
    )

    labels = read_table(spark, sample, "labels").collect()
    assert sum(
        (row.doc_id in filtered_ids) == row.quality for row in labels
    ) >= 0.97 * len(labels)
    assert (
        len({texts[doc_id] for doc_id in deduped_ids})
        == len(deduped_ids)
        < len(filtered_ids)
    )
    assert clean_ids == deduped_ids - leaking != deduped_ids
    words_before, words_after = (
        sum(len(row.text.encode().split()) for row in rows) for rows in results[2:4]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=10)
        and mixed_ids <= clean_ids
    )
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert Counter(row[:-2] for row in results[4]) == Counter(map(tuple, results[3]))
    assert sharded_ids == mixed_ids and len({row.shard for row in results[4]}) == 16


EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    (1, "", "en", "a", 0),
    *[(2, generate_text(30_000, 2), None, None, None)] * 2,
    (3, generate_text(30_000, 2), "en", "a", 1),
    (4, generate_text(40, 4), "en", "a", 1),
]


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.deduplicate, {1: 1, 2: 1, 4: 1}),
        (corpus_pipeline.decontaminate, {None: 1, 1: 1, 2: 2, 3: 1, 4: 1}),
        (corpus_pipeline.mix_sources, {2: 4, 3: 2, 4: 2}),
        (corpus_pipeline.shard, {None: 1, 1: 1, 2: 2, 3: 1, 4: 1}),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, sample, stage, expected
):
    input_df = table(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
    result_df = stage(spark, input_df, sample)
    assert result_df.drop("shard", "slot").dtypes == input_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == expected


@pytest.mark.parametrize(
    "rows, expected", [([], {}), (EDGE_CASE_DOCUMENTS, {2: 2, 4: 2})]
)
def test_pipeline_handles_edge_case_rows_without_labels_or_benchmark(
    spark, tmp_path, rows, expected
):
    for name, schema in SCHEMAS.items():
        input_df = table(spark, rows if name == "documents" else [], schema)
        input_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(row.doc_id for row in result_df.collect()) == expected
