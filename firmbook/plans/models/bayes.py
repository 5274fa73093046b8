"""Multinomial naive Bayes, implemented with joins to scale to any vocabulary size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize

# Pseudocount added to each word, split across labels in proportion to their total word counts.
# This gives rare words less influence than frequent ones.
_SMOOTHING = 20


def with_predicted_label(
    examples: DataFrame, train_df: DataFrame, key: str
) -> DataFrame:
    """Add ``predicted`` to materialized rows with a unique ``key`` and distinct ``words`` (array).

    ``train_df`` has ``words`` and a low-cardinality ``label``. The full training vocabulary is
    used. Rows with no known words get the majority label; an empty training set yields nulls.
    """
    label_stats = (
        train_df.groupBy("label").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    if not label_stats:
        return examples.withColumn(
            "predicted", F.lit(None).cast(train_df.schema["label"].dataType)
        )
    labels, row_counts, word_counts = map(list, zip(*sorted(label_stats)))
    pseudocounts = F.lit(
        [_SMOOTHING * count / max(sum(word_counts), 1) for count in word_counts]
    )

    def compute_weight(label: Column, pseudocount: Column) -> Column:
        return F.log1p(F.zeroifnull(F.try_divide(F.col("seen")[label], pseudocount)))

    model = materialize(
        train_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("seen")
        )
        .select(
            "word",
            F.zip_with(F.lit(labels), pseudocounts, compute_weight).alias("evidence"),
        )
    )
    word_weights = (
        lookup_join(
            examples.select(key, F.explode("words").alias("word")), model, on=["word"]
        )
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("evidence")).alias("known"))
    )

    def score_label(count: Column, label_index: Column) -> Column:
        row_weights = F.coalesce("known", F.array())
        return F.aggregate(
            row_weights,
            F.log(count),
            lambda acc, weights: acc + F.get(weights, label_index),
        )

    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    scored = examples.join(word_weights, key, "left").withColumn(
        "scores", F.transform(F.lit(row_counts), score_label)
    )
    return scored.select(
        *examples.columns, F.element_at(F.lit(labels), best_position).alias("predicted")
    )
