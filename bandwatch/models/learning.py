"""Spark ML model fitting on named feature columns, with fallbacks for insufficient training data.

Both models have a unique optimum and use no sampling, so the fit is independent of row order and
partitioning. A fitted model is returned as a plain column expression.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull

# By default, the built-in queries train on readings before this timestamp.
TRAINING_CUTOFF = datetime(2025, 10, 26, tzinfo=UTC)


def fit_ridge_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction, or 0 if there are no labeled rows."""
    train_df = _build_training_data(df, feature_cols, label)
    if train_df.isEmpty():
        return lit(0.0)
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=0.01).fit(train_df), feature_cols
    )


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    If either class is missing, return a constant probability using Laplace's rule of succession.
    """
    positives, total = df.select(count_if(label), count(label)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=0.01).fit(
        _build_training_data(df, feature_cols, label)
    )
    return 1 / (1 + exp(-_linear_predictor(model, feature_cols)))


def _impute_features(feature_cols: Sequence[str]) -> list[Column]:
    """Cast the features to double and replace nulls with 0."""
    return [zeroifnull(col(name).cast("double")) for name in feature_cols]


def _build_training_data(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(array(_impute_features(feature_cols)))
    return df.filter(label.isNotNull()).select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    terms = zip(
        _impute_features(feature_cols),
        model.coefficients.toArray().tolist(),
        strict=True,
    )
    return sum((value * weight for value, weight in terms), lit(model.intercept))
