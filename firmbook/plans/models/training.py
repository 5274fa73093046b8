"""Shared training utilities for the supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.sources.scratch import materialize, materialize_observing, scratch_path
from firmbook.tables import ROOT

_NUM_HASHED_FEATURES = 4096
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
_REGULARISATION = 0.003


def is_test_company() -> Column:
    """Flag a deterministic 20% of companies, with all their establishments, as the test set."""
    return F.substring(ROOT, -1, 1).isin("0", "1")


def training_label() -> Column:
    """Return ``label`` for training rows and null otherwise."""
    return F.when(~F.col("is_test"), F.col("label"))


def log_scale_bucket(amount: Column | str, steps_per_decade: int = 2) -> Column:
    """Return the log-scale bucket index of a non-negative amount."""
    return F.floor(F.log1p(amount) / F.log(F.lit(10)) * steps_per_decade).cast("int")


def with_class_probabilities(
    examples: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Fit a logistic regression and add ``probabilities``, an array indexed by ``label``.

    ``examples`` needs a nullable, zero-based ``label`` and an ``is_test`` flag. Features may be
    null. The array is empty if there are no labelled training rows.
    """
    examples, num_train_rows = materialize_observing(
        examples, F.count(training_label())
    )
    if not num_train_rows:
        return examples.withColumn("probabilities", F.array().cast("array<double>"))
    hasher = FeatureHasher(
        inputCols=[*categorical, *numeric],
        categoricalCols=list(categorical),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        regParam=_REGULARISATION,
    )
    # Group identical examples into weighted rows so iteration cost stops growing with the registry.
    train_df = examples.filter(training_label().isNotNull())
    weighted_df = materialize(train_df.groupBy("label", *categorical, *numeric).count())
    # Save and reload the model to drop its training summary, which can't be serialized for tasks.
    path = scratch_path(examples.sparkSession, "model")
    regression.fit(hasher.transform(weighted_df)).save(path)
    model = LogisticRegressionModel.load(path)
    probabilities = vector_to_array(F.col("probability")).alias("probabilities")
    return model.transform(hasher.transform(examples)).select(
        *examples.columns, probabilities
    )
