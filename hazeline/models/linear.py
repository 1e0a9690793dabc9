"""Linear regression as a column expression, so that inference needs no feature vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal regularization to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-3


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> Column:
    """Regress ``target`` on non-null ``feature_cols`` and return the prediction column, or zero for empty input."""
    if train_df.isEmpty():
        return F.lit(0.0)
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df.select(*feature_cols, target.cast("double").alias("label")))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
