"""Tests for benchmark contamination detection. All items and answers are synthetic."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from firmbook.llm import decontamination
from firmbook.llm.decontamination import (
    LeakCriteria,
    common_subsequence_lengths,
    drop_contaminated,
    find_leaks,
    contains_answer,
)
from firmbook.llm.latent import (
    NUM_TERMS,
    fit_latent_space,
    sketch_corpus,
    split_passages,
)
from firmbook.llm.words import split_words
from tests.llm.support import documents, generate_text, table

ITEMS = [generate_text(12 + seed % 70, 5000 + seed) for seed in range(300)]


def benchmark(spark, texts):
    return table(spark, enumerate(texts), "item_id bigint, text string")


def embed_in_random_text(text: str, seed: int) -> str:
    return f"{generate_text(seed % 90, seed)} {text} {generate_text(seed % 50, -seed)}"


def perturb_words(text: str, interval: int) -> str:
    """Replace every `interval`-th word with two filler words."""
    words = text.split()
    return " ".join(
        word if i % interval else "quite so" for i, word in enumerate(words, 1)
    )


def collect_pairs(df) -> set[tuple]:
    return {(row.doc_id, row.item_id) for row in df.collect()}


def test_finds_all_exact_copies_without_false_positives(spark):
    texts = [embed_in_random_text(item, seed) for seed, item in enumerate(ITEMS)]
    texts += [generate_text(300, 900 + seed) for seed in range(200)]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, ITEMS), block_bytes=80_000
    )
    assert collect_pairs(leaks_df) == {(i, i) for i in range(len(ITEMS))}


def test_corpus_sketch_is_reused_across_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "sketch_corpus", sketch_spy := Mock(wraps=sketch_corpus)
    )
    corpus_df = documents(
        spark,
        [embed_in_random_text(item, seed) for seed, item in enumerate(ITEMS[:30])],
    )
    leaks_df = find_leaks(corpus_df, benchmark(spark, ITEMS[:30]), block_bytes=2000)
    assert collect_pairs(leaks_df) == {(i, i) for i in range(30)}
    assert sketch_spy.call_count == 1


def test_paraphrase_recall_against_exhaustive_search(spark):
    items = ITEMS[:120]
    corpus_df = documents(
        spark,
        [
            embed_in_random_text(perturb_words(item, 6), seed)
            for seed, item in enumerate(items)
        ],
    )
    exhaustive_pairs = collect_pairs(
        find_leaks(corpus_df, benchmark(spark, items), LeakCriteria(cosine_share=-100))
    )
    actual_pairs = collect_pairs(find_leaks(corpus_df, benchmark(spark, items)))
    assert len(exhaustive_pairs) == len(items)
    assert actual_pairs <= exhaustive_pairs and len(actual_pairs) >= 0.97 * len(
        exhaustive_pairs
    )


def test_finds_item_present_in_a_third_of_documents(spark):
    texts = [
        embed_in_random_text(ITEMS[2] if seed % 3 == 0 else "", seed)
        for seed in range(900)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, ITEMS))
    assert collect_pairs(leaks_df) == {(doc_id, 2) for doc_id in range(0, 900, 3)}


def test_loose_paraphrase_requires_answer_match(spark):
    question = generate_text(30, 1)
    items_df = table(
        spark,
        [(7, question, "Forty-two")],
        "item_id bigint, text string, answer string",
    )
    paraphrase = perturb_words(question, 3)
    texts = [
        embed_in_random_text(f"{paraphrase} so it is forty two", 20),
        embed_in_random_text(paraphrase, 20),
        "forty two " * 20,
    ]
    (leak,) = find_leaks(documents(spark, texts), items_df).collect()
    assert (leak.doc_id, leak.item_id, leak.answer_found) == (0, 7, True)
    assert leak.lcs_share == pytest.approx(2 / 3)


@pytest.mark.parametrize(
    "text, answer, expected",
    [
        ("so forty two it is", "forty two", True),
        ("so forty it is", "forty two", False),
        ("by the old stone bridge", "the old iron bridge", True),
        ("bridge iron old the", "the old iron bridge", False),
        ("the a b c d old e f g h iron i j k l bridge", "the old iron bridge", False),
        ("nothing alike", "the old iron bridge", False),
        (
            embed_in_random_text(perturb_words(generate_text(400, 1), 6), 20),
            generate_text(400, 1),
            True,
        ),
        (
            embed_in_random_text(perturb_words(generate_text(400, 1), 3), 20),
            generate_text(400, 1),
            False,
        ),
    ],
    ids=range(8),
)
def test_answer_matching_tolerates_minor_edits(text, answer, expected):
    word_hashes = (split_words(pa.array([value])).hashes for value in (text, answer))
    assert contains_answer(*word_hashes, share=0.75) == expected


def test_short_question_is_matched_together_with_answer(spark, caplog):
    rows = [
        (0, generate_text(6, 1), generate_text(60, 2)),
        (1, generate_text(6, 3), generate_text(3, 4)),
    ]
    texts = [
        embed_in_random_text(f"{question} {answer}", 20) for _, question, answer in rows
    ]
    texts += [
        embed_in_random_text(rows[0][1], 21),
        *(generate_text(300, 900 + seed) for seed in range(50)),
    ]
    rows += [(2, "Too short?", "Yes"), (3, None, None)]
    items_df = table(spark, rows, "item_id bigint, text string, answer string")
    assert collect_pairs(find_leaks(documents(spark, texts), items_df)) == {
        (0, 0),
        (1, 1),
    }
    assert "2 benchmark items" in caplog.text


def test_stop_word_overlap_is_not_flagged(spark):
    template = "{} of the {} and to the {} in the {} and of to the"
    item, unrelated = (
        template.format(*words.split()) for words in ("ab cd ef gh", "ij kl mn op")
    )
    texts = [
        embed_in_random_text(item, 20),
        embed_in_random_text(unrelated, 20),
        *(generate_text(300, seed) for seed in range(50)),
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [item]), LeakCriteria(cosine_share=-9)
    )
    assert collect_pairs(leaks_df) == {(0, 0)}


def test_edge_case_rows(spark):
    item = ITEMS[3]
    uppercase_item = "!!\n".join(item.upper().split())
    texts = [
        None,
        "",
        "the of",
        generate_text(50, 1),
        uppercase_item,
        "spam " * 99 + item + " spam" * 99,
    ]
    texts += [f"{generate_text(60_000, 2)} «{item.replace(' ', chr(0xA0))}»"]
    rows = [*enumerate(texts), (3, texts[3]), (4, uppercase_item), (None, item)]
    input_df = table(spark, rows, "doc_id bigint, text string")

    clean_df = drop_contaminated(
        input_df, benchmark(spark, [None, "", "the of", item, item])
    )

    assert clean_df.columns == input_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 3, 3]


@pytest.mark.parametrize(
    "texts, items", [([], ITEMS[:2]), (ITEMS[:2], []), ([None], ITEMS[:1])]
)
def test_empty_or_null_input_has_no_leaks(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).collect() == []


def test_latent_space_matches_exact_svd(spark):
    rng = random.Random(0)
    topics = [generate_text(12, seed).split() for seed in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=50)) for i in range(100)]
    passages = split_passages(split_words(pa.array(texts)))

    space = fit_latent_space(
        sketch_corpus(documents(spark, texts).select("text"), rank=5), passages
    )

    matrix = np.zeros((len(passages.half), NUM_TERMS))
    for row, half_index in zip(matrix, passages.half):
        np.add.at(row, passages.terms[half_index : half_index + 2].ravel(), 1)
    matrix *= space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svd(matrix[:, matrix.any(axis=0)], compute_uv=False)[:5]
    assert np.linalg.svd(space.embed(passages), compute_uv=False) == pytest.approx(
        expected, rel=0.01
    )


def test_lcs_lengths_match_dynamic_programming():
    rng = np.random.default_rng(0)
    patterns, texts = (rng.integers(9, size=(40, width)) for width in (32, 64))
    for pattern, text, actual in zip(
        patterns, texts, common_subsequence_lengths(patterns, texts)
    ):
        row = [0] * (len(text) + 1)
        for word in pattern[pattern > 0]:
            prev_row, row = row, [0]
            for i, text_word in enumerate(text):
                row.append(
                    max(row[i], prev_row[i + 1], prev_row[i] + (word == text_word))
                )
        assert actual == row[-1]


def test_word_hashes_ignore_case_and_punctuation_but_use_every_letter():
    long_word = "x" * 30
    texts = [
        "Été—OK, go!",
        "été ok\ngo",
        f"{long_word}a{long_word} {long_word}b{long_word}",
        "日本",
    ]
    words = split_words(pa.array([*texts, None]))
    assert np.diff(words.bounds).tolist() == [3, 3, 2, 2, 0]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert len(set(words.hashes)) == 7
