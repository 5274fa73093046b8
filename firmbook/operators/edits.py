"""Exact edit-distance self-join: find strings within two edits without comparing all pairs."""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import find_hot_buckets, salted_join
from firmbook.sources.scratch import materialize

MAX_EDITS = 2

# More segments give more selective signatures but more of them, which only helps in large blocks.
FEW_SEGMENTS, MANY_SEGMENTS = 3, 6
LARGE_BLOCK_THRESHOLD = 200

# Possible length changes of two segments after up to two edits that don't shorten the text overall.
_LENGTH_DELTAS = [
    (first, second)
    for first, second in itertools.product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS and first + second >= 0
]


def find_pairs_within_edit_distance(
    texts: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return (block, text, other) for each pair of texts in a block at most two edits apart.

    ``texts`` must be materialized and contain distinct (block, text) rows.

    Each text is split into even segments, of which two edits affect at most two. Matching texts
    are therefore equal once those two segments are removed, so the remainder is the join key.
    """
    num_segments = F.when(
        F.col("count") > large_block_threshold, MANY_SEGMENTS
    ).otherwise(FEW_SEGMENTS)
    block_counts = texts.groupBy("block").count().filter("count > 1")
    texts = materialize(
        salted_join(
            texts,
            block_counts.select("block", num_segments.alias("segments")),
            on=["block"],
        )
    )
    join_keys = ["block", "remainder"]
    hot_buckets = find_hot_buckets(texts, _deletion_signatures, join_keys)
    # Force a sort-merge join: the optimizer underestimates exploded rows and might broadcast them.
    originals = _deletion_signatures(texts).hint("merge")
    variants = _deletion_signatures(texts, _LENGTH_DELTAS).withColumnRenamed(
        "text", "other"
    )
    return (
        salted_join(variants, originals, on=join_keys, hot_keys=hot_buckets)
        .filter("length(text) < length(other) OR text < other")
        .filter(F.levenshtein("text", "other", MAX_EDITS) >= 0)
        .select("block", "text", "other")
        .distinct()
    )


def _deletion_signatures(
    texts: DataFrame, growths: Sequence[tuple[int, int]] = ((0, 0),)
) -> DataFrame:
    """Hash each text with every pair of segments removed, for each length delta in ``growths``."""
    segment_pairs = F.when(
        F.col("segments") == MANY_SEGMENTS,
        _segment_combinations(MANY_SEGMENTS, growths),
    ).otherwise(_segment_combinations(FEW_SEGMENTS, growths))
    bounds = (
        texts.select("*", F.inline(segment_pairs))
        .withColumn("size", F.expr("length(text) - i_growth - j_growth"))
        .filter("size >= 0")
        .selectExpr(
            "*",
            "int(size * i DIV segments) AS i_start",
            "int(size * (i + 1) DIV segments) AS i_end",
            "int(size * j DIV segments) AS j_start",
            "int(size * (j + 1) DIV segments) AS j_end",
        )
    )
    prefix = "left(text, i_start)"
    middle = "substr(text, i_end + i_growth + 1, j_start - i_end)"
    suffix = "right(text, size - j_end)"
    return bounds.selectExpr(
        "block",
        "text",
        f"xxhash64(size, i, j, {prefix}, {middle}, {suffix}) AS remainder",
    )


def _segment_combinations(
    num_segments: int, growths: Sequence[tuple[int, int]]
) -> Column:
    """Build an array of all segment pairs and length deltas. Adjacent segments share one delta."""
    combinations = {
        (i, j, i_delta + j_delta, 0) if j == i + 1 else (i, j, i_delta, j_delta)
        for i, j in itertools.combinations(range(num_segments), 2)
        for i_delta, j_delta in growths
    }
    fields = ("i", "j", "i_growth", "j_growth")
    as_json = json.dumps(
        [dict(zip(fields, values, strict=True)) for values in sorted(combinations)]
    )
    return F.from_json(
        F.lit(as_json), f"array<struct<{', '.join(f'{n} int' for n in fields)}>>"
    )
