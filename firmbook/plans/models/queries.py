"""Entry points for training and applying models on the registry in a data folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.models import classifiers, outliers, segments, suggestions
from firmbook.registry import open_registry
from firmbook.sources.extracts import SNAPSHOT_DAY


def closure_risk_model(
    spark: SparkSession, folder: str, as_of: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Predict the probability of being closed for each active or closed establishment."""
    return classifiers.closure_risk(open_registry(spark, folder), as_of)


def activity_from_name_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each head office's activity division from its trade and legal names."""
    return classifiers.activity_from_names(open_registry(spark, folder))


def size_band_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a size band for every company, including those with no stated band."""
    return classifiers.size_band_imputation(open_registry(spark, folder))


def city_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into five economic segments by activity mix."""
    return segments.city_segments(open_registry(spark, folder))


def secondary_activity_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five additional activities for each establishment."""
    return suggestions.secondary_activity_suggestions(open_registry(spark, folder))


def unusual_company_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peer-relative company outlier scores from capital, partners, address and lifespan."""
    return outliers.unusual_company_scores(open_registry(spark, folder))
