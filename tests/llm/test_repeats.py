"""Tests for substring deduplication, checked against a brute-force set of seen substrings."""

import itertools
import random
from os.path import commonprefix

import numpy as np
import pytest

from firmbook.llm.repeats import remove_repeated_substrings
from firmbook.llm.suffixes import longest_previous_factors, previous_smaller
from firmbook.session import clone_session
from tests.llm.support import documents, generate_text, table


def expected_rows(texts: list[str | None], length: int) -> dict:
    seen, rows = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removed[offset : offset + length] = [True] * length
            seen.add(data[offset : offset + length])
        boundaries = np.flatnonzero(np.diff([False, *removed, False])).tolist()
        retained_bytes = bytes(itertools.compress(data, (not flag for flag in removed)))
        rows[doc_id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return rows


def results(df) -> dict:
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


@pytest.mark.parametrize("stretches_per_key", [3, 1024])
def test_removes_duplicates_shared_passages_and_periodic_text(spark, stretches_per_key):
    passage = generate_text(60, 1000)
    min_length_text = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [
        generate_text(seed % 30, seed) + passage[: 20 * seed] + generate_text(9, -seed)
        for seed in range(40)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        min_length_text,
        f"<{min_length_text}>",
        min_length_text[:99],
        min_length_text[:50],
        min_length_text[50:],
    ]
    texts += ["a" * 100, "a" * 101, "b" * 101, "é" * 3000, "xyz" * 90, passage * 3]
    texts += [generate_text(20_000, 77)] * 2 + [
        min_length_text + "|" + min_length_text + min_length_text
    ]
    small_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    )

    result_df = remove_repeated_substrings(
        documents(small_batch_session, texts), 100, stretches_per_key
    )

    assert results(result_df) == expected_rows(texts, 100)


@pytest.mark.parametrize("length", [1, 5, 12, 40])
def test_varying_min_lengths_on_small_alphabet(spark, length):
    rng = random.Random(length)
    sizes = rng.choices(range(400), k=60)
    texts = ["".join(rng.choices("ab", (1, 6), k=size)) for size in sizes]
    result_df = remove_repeated_substrings(
        documents(spark, texts), length, stretches_per_key=8
    )
    assert results(result_df) == expected_rows(texts, length)


def test_longest_previous_factors_match_brute_force():
    rng = np.random.default_rng(0)
    suffixes = rng.integers(2, size=(300, 7), dtype=np.uint8)
    positions = rng.permutation(300)
    expected = [
        max(
            (
                len(commonprefix([bytes(suffix), bytes(earlier)]))
                for earlier in suffixes[positions < position]
            ),
            default=0,
        )
        for suffix, position in zip(suffixes, positions)
    ]
    assert longest_previous_factors(suffixes, positions).tolist() == expected


@pytest.mark.parametrize(
    "values", [[5], [1, 2, 3, 4, 0], [3, 2, 1], [1, 9, 8, 8, 7, 9, 9, 9, 2]]
)
def test_previous_smaller(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


def test_duplicate_row_does_not_match_itself(spark):
    text = generate_text(40, 0)
    rows = [(2, text), (2, text), (2, "a"), (None, text), (-1, None)]
    actual = results(
        remove_repeated_substrings(table(spark, rows, "doc_id bigint, text string"))
    )
    assert actual == {-1: (0, [], b""), 2: (len(text.encode()), [], text.encode())}


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
