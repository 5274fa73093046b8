"""Item co-occurrence counts over a small array (basket) in each row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.sources.scratch import materialize_observing


class Cooccurrence(NamedTuple):
    """Pair counts and the number of non-empty baskets.

    ``pairs`` has columns (item_a, item_b, together, count_a, count_b), with item_a < item_b.
    """

    pairs: DataFrame
    baskets: int


def count_pairs(df: DataFrame, basket: Column, min_pair_count: int = 1) -> Cooccurrence:
    """Count items and item pairs in a single pass. Baskets must not contain duplicate items.

    Pairs are generated within each row and partially aggregated before the shuffle, so shuffle
    size depends on the number of distinct items rather than the number of rows.
    """
    # Include self-pairs to get the count of each individual item.
    basket_suffix = F.slice("basket", F.col("position") + 1, F.size("basket"))
    is_self_pair = F.col("item_a") == F.col("item_b")
    counts, num_baskets = materialize_observing(
        df.select(F.sort_array(basket).alias("basket"))
        .select("basket", F.posexplode_outer("basket").alias("position", "item_a"))
        .select("position", "item_a", F.explode(basket_suffix).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("together"),
            F.count_if(is_self_pair & (F.col("position") == 0)).alias("baskets"),
        )
        .filter(is_self_pair | (F.col("together") >= min_pair_count)),
        F.zeroifnull(F.sum("baskets")),
    )
    item_counts = counts.filter(is_self_pair).selectExpr(
        "item_a AS item", "together AS count"
    )
    pairs = (
        counts.filter(~is_self_pair)
        .join(item_counts.toDF("item_a", "count_a"), "item_a")
        .join(item_counts.toDF("item_b", "count_b"), "item_b")
        .select("item_a", "item_b", "together", "count_a", "count_b")
    )
    return Cooccurrence(pairs, num_baskets)
