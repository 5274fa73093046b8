"""The most frequently requested establishment ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbook.plans.requests import id_lookups


def most_requested_ids(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the ids whose estimated share of all valid id lookups is at least ``min_share``.

    Counts come from a fixed-size frequent-items sketch whose error is less than a fifth of
    ``min_share``.
    """
    top_k = int(2 / min_share)
    sketch = F.expr(f"approx_top_k(cnpj, {top_k}, {10 * top_k})")
    return (
        id_lookups(requests)
        .dropna()
        .distinct()
        .agg(sketch.alias("frequent"), F.count("*").alias("lookups"))
        .select(F.inline("frequent").alias("cnpj", "requests_estimate"), "lookups")
        .filter(F.col("requests_estimate") >= min_share * F.col("lookups"))
        .drop("lookups")
    )
