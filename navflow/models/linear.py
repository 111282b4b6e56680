"""Fit Spark ML linear models on column expressions and score them without a UDF."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit ``estimator`` on ``features`` and return its linear predictor as a column expression."""
    feature_cols = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*feature_cols))
    model = estimator.fit(
        examples.select(vector, label.cast("double")).toDF("features", "label")
    )
    terms = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    return model.intercept + sum(weight * value for weight, value in terms)
