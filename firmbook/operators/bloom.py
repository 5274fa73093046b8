"""Use Spark's Bloom filter to drop non-matching rows before a join shuffles them.

Spark injects this filter automatically only when the key table is small and selectively filtered.
Its two expressions are not exposed as SQL functions, so they are built from their Catalyst classes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The filter is sent to every task, so its size is capped regardless of the number of keys.
MAX_FILTER_BITS = 8 * 8 * 1024 * 1024

# Gives a false positive rate of about 1%.
_BITS_PER_KEY = 10
# Below this, the false positive rate is too high for the filter to be worth building.
_MIN_BITS_PER_KEY = 4


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose join key is in ``keys``, plus some false positives.

    ``keys`` is a materialized DataFrame whose only column is the join key. Returns ``df`` unchanged
    if there are too many keys, or if the key types differ and would therefore hash differently.
    """
    (join_key,) = keys.columns
    if df.schema[join_key].dataType != keys.schema[join_key].dataType:
        return df
    num_keys = max(1, keys.agg(F.approx_count_distinct(join_key)).first()[0])
    if num_keys * _MIN_BITS_PER_KEY > MAX_FILTER_BITS:
        return df
    spark = keys.sparkSession
    key_hash = F.xxhash64(join_key)
    num_bits = min(num_keys * _BITS_PER_KEY, MAX_FILTER_BITS)
    size_args = F.lit(num_keys).cast("bigint"), F.lit(num_bits).cast("bigint")
    bloom_agg = _catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", key_hash, *size_args
    )
    bloom_filter = keys.agg(bloom_agg.alias("bloom_filter")).scalar()
    return df.filter(
        _catalyst_expression(spark, "BloomFilterMightContain", bloom_filter, key_hash)
    )


def _catalyst_expression(
    spark: SparkSession, class_name: str, *arguments: Column
) -> Column:
    utils = getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils")
    expr_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{class_name}"
    )
    return Column(
        utils.column(expr_class(*(utils.expression(arg._jc) for arg in arguments)))
    )
