"""K-means clustering of cities by activity mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.codes import extract_activity_division
from firmbook.operators.frames import run_concurrently
from firmbook.registry import Registry
from firmbook.sources.scratch import materialize_observing

# k-means can converge to a poor local optimum, so run it with several seeds.
NUM_RESTARTS = 4
_MAX_ITERATIONS = 100


def city_segments(
    registry: Registry, num_segments: int = 5, min_establishments: int = 20
) -> DataFrame:
    """Return the segment and centroid distance of each city with at least ``min_establishments``.

    Cities are clustered by profile: their share of establishments in each activity division.
    """
    counts, divisions = materialize_observing(
        registry.establishments("cnae_fiscal", "municipio")
        .dropna()
        .groupBy(
            "municipio", extract_activity_division("cnae_fiscal").alias("division")
        )
        .count(),
        F.sort_array(F.collect_set("division")),
    )
    profile = F.transform(
        F.lit(divisions).cast("array<string>"),
        lambda division: F.zeroifnull(F.try_element_at("counts", division))
        / F.col("establishments"),
    )
    profiles, num_cities = materialize_observing(
        counts.groupBy("municipio")
        .agg(
            F.sum("count").alias("establishments"),
            F.map_from_entries(F.collect_list(F.struct("division", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("establishments") >= min_establishments)
        .select("municipio", "establishments", profile.alias("profile")),
        F.count("*"),
    )
    if num_cities:
        clustered = _cluster_profiles(profiles, num_segments)
    else:
        clustered = profiles.withColumn("segment", F.lit(0))

    city_cols = ["municipio", "establishments", "segment"]
    mean_share = F.avg("share").over(Window.partitionBy("segment", "division"))
    return (
        clustered.select(*city_cols, F.posexplode("profile").alias("division", "share"))
        .withColumn("deviation", F.col("share") - mean_share)
        .groupBy(*city_cols)
        .agg(F.sqrt(F.sum(F.col("deviation") ** 2)).alias("distance"))
    )


def _cluster_profiles(profiles: DataFrame, num_segments: int) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles having fewer distinct profiles than segments.
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, solver="row"
        )
        return k_means.setPredictionCol("segment").fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    models = run_concurrently(profiles.sparkSession, fit, range(NUM_RESTARTS))
    return max(models, key=score_model).transform(features_df)
