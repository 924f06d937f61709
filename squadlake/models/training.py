"""Helpers for train/test splitting by player, regression fitting and holdout evaluation."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.numbers import clamp

logger = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


class FitResult(NamedTuple):
    """Predictions for all rows and evaluation metrics for the test split."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def split(has_label: Column, unlabelled_split: str) -> Column:
    """Assign each row to ``train``, ``test`` or, if it has no label, ``unlabelled_split``.

    Rows are split by player ID, so no player appears in both train and test.
    """
    is_held_out = F.col("player_id") % _HOLDOUT_MODULUS == 0
    labelled_split = F.when(is_held_out, "test").otherwise("train")
    return F.when(has_label, labelled_split).otherwise(unlabelled_split)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.where(F.col("split") == split_name)


def with_features(df: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(F.array(*(column.cast("double") for column in feature_cols))),
    )


def fit_regression(
    df: DataFrame,
    feature_cols: Sequence[Column],
    label: Column,
    model_name: str,
    weight: Column | float = 1.0,
) -> FitResult:
    """Fit a ridge regression and add ``prediction``, clamped to the training label range.

    The normal equation solver needs a single pass over the data. The metrics are the unweighted
    RMSE, on the scale of ``label``, of the model and of a baseline that predicts the training mean.
    """
    labelled = df.withColumns({"label": label, "weight": F.lit(weight)})
    train = filter_split(labelled, "train")
    min_label, max_label, mean_label = train.agg(
        F.min("label"), F.max("label"), F.avg("label")
    ).first()
    mean_label = mean_label or 0.0
    if min_label == max_label:
        predictions = labelled.withColumn("prediction", F.lit(mean_label))
    else:
        estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
        model = estimator.fit(with_features(train, feature_cols))
        predictions = model.transform(with_features(labelled, feature_cols)).withColumn(
            "prediction", clamp(F.col("prediction"), min_label, max_label)
        )

    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.col("label"), 2)))

    test_metrics = filter_split(predictions, "test").agg(
        F.count("*").alias("n_test"),
        compute_rmse(F.col("prediction")).alias("test_error"),
        compute_rmse(F.lit(mean_label)).alias("constant_error"),
    )
    return log_fit_result(model_name, predictions, test_metrics)


def log_fit_result(
    model_name: str, predictions: DataFrame, test_metrics: DataFrame
) -> FitResult:
    """Log the single row of test metrics and return it with the predictions."""
    metrics = test_metrics.first().asDict()
    logger.info("%s: %s", model_name, metrics)
    return FitResult(predictions, metrics)
