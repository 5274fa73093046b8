"""Mix data sources according to target weights, using only Spark SQL.

Each source gets a word budget. Its documents are ordered by hash and selected in that order, for as
many epochs as fit, until the budget runs out partway through a document. This cutoff is computed
from prefix sums of the word counts. Selection depends only on the cutoffs, so the document text is
never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join
from firmbook.operators.ordering import add_row_numbers
from firmbook.operators.running import sum_before, with_running_aggregates
from firmbook.sources.scratch import materialize

_WHITESPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_WHITESPACE}]+"
_WORD_END = f"(?<=[^{_WHITESPACE}])(?=[{_WHITESPACE}])"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that control how much is sampled from each source.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The total budget
    is ``volume`` times the corpus word count, split by weight. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def plan_mixture(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source) per (doc_id, text, source) row.

    ``size`` is the number of words, split on ASCII whitespace, and ``taken`` is the number selected
    across all epochs. For each source, ``taken`` sums to ``target`` rounded to a whole word.

    Null text has zero words, and null is a valid source or id. Rows with the same source and id are
    selected together; if the cutoff falls on them, they split the remaining words, rounded down.
    Other columns are ignored, and empty input returns no rows. The result does not depend on row
    order or partitioning.
    """
    doc_sizes = _sizes(documents)
    last_epoch_words = F.when(
        _document_sort_key(config) < F.col("cut"), F.col("size")
    ).when(_document_sort_key(config) == F.col("cut"), F.least("size", "cut_words"))
    selected_words = F.col("epochs") * F.col("size") + F.zeroifnull(last_epoch_words)
    return lookup_join(
        doc_sizes, _compute_cutoffs(doc_sizes, config), on=["origin"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        selected_words.alias("taken"),
        "origin.source",
    )


def mix_documents(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture from ``plan_mixture``, emitting a document once per epoch that selects it.

    All columns are preserved, and repeated documents keep their id. The document at a source's
    cutoff is truncated after the last selected word. Documents without words are dropped.
    """
    cutoffs = _compute_cutoffs(_sizes(documents), config)
    non_empty_docs = documents.filter(F.col("text").rlike(_WORD)).select(
        "doc_id", _origin(), F.struct("*").alias("row")
    )
    at_cutoff = _document_sort_key(config) == F.col("cut")
    in_last_epoch = (_document_sort_key(config) < F.col("cut")) | (
        at_cutoff & (F.col("cut_words") > 0)
    )
    num_copies = F.col("epochs") + F.when(in_last_epoch, 1).otherwise(0)
    words = F.slice(F.split("row.text", _WORD_END), 1, F.col("cut_words").cast("int"))
    is_truncated = at_cutoff & (F.col("epoch") > F.col("epochs"))
    text = F.when(is_truncated, F.array_join(words, "")).otherwise(F.col("row.text"))
    return (
        lookup_join(non_empty_docs, cutoffs, on=["origin"])
        .filter(num_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), num_copies)))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _origin() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _document_sort_key(config: MixtureConfig) -> Column:
    """Return the key that orders documents within a source: a seeded hash, then the id."""
    return F.struct(F.xxhash64("doc_id", F.lit(config.seed)).alias("key"), "doc_id")


def _sizes(documents: DataFrame) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD))).cast("bigint")
    return materialize(documents.select("doc_id", _origin(), word_count.alias("size")))


def _compute_cutoffs(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the cutoff of its final, partial epoch.

    ``cut`` is the sort key of the cutoff document and ``cut_words`` the number of words to keep.
    """
    budgets = materialize(
        _compute_source_targets(doc_sizes, config).selectExpr(
            "*",
            "bigint(round(target)) AS budget",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget - epochs * source_size AS rest",
        )
    )
    sizes_by_key = doc_sizes.groupBy(
        "origin", _document_sort_key(config).alias("cut")
    ).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    # Hash keys are uniform, so their leading bits split a source into even ranges without sampling.
    # Using about sqrt(n) ranges keeps both levels of the prefix sum small.
    range_bits = 1 + doc_sizes.count().bit_length() // 2
    prefix_sums = with_running_aggregates(
        sizes_by_key,
        keys=["origin"],
        bucket=F.shiftright("cut.key", 64 - range_bits),
        order=["cut"],
        before=sum_before(F.col("size")),
    )
    cutoffs = (
        lookup_join(prefix_sums, budgets.select("origin", "rest"), on=["origin"])
        .filter("before <= rest AND rest < before + size")
        .selectExpr("origin", "cut", "(rest - before) DIV rows AS cut_words")
    )
    return materialize(budgets.join(cutoffs, "origin", "left"))


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return (origin, source_size, target), allocating the word budget by water-filling.

    Words per unit of weight are increased until all excess from capped sources is redistributed.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _with_weights(source_sizes, config.weights)
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            is_capped.cast("int") * cap
        )
        words_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        next_words_per_weight = sources.agg(words_per_weight_expr).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    """Add each source's ``weight``, returning a DataFrame backed by materialized data."""
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    numbered_df, _ = add_row_numbers(
        sources, [F.col("origin.source").asc_nulls_last()], "number"
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )
