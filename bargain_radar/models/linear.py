"""Linear models fitted with Spark ML and stored as a plain table of named weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.sources.tables import SnapshotTable

# Keeps exp() from underflowing to zero or overflowing to infinity.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and per-feature weights. Scoring is a column expression, so it works on streams."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ) -> LinearModel | None:
        """Fit `estimator` on `df` and return the model, or None if `df` is empty."""
        if df.isEmpty():
            return None
        vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features.values()))
        )
        fitted = estimator.fit(
            df.select(vector, label.cast("double")).toDF("features", "label")
        )
        return cls(
            fitted.intercept,
            dict(zip(features, map(float, fitted.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**SnapshotTable(spark, path).read().first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            weights.cast("map<string, double>").alias("weights"),
        )
        SnapshotTable(spark, path).replace(model_df)

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def ridge_regression() -> LinearRegression:
    """Return a single-pass least-squares estimator, lightly regularized to handle collinearity."""
    return LinearRegression(solver="normal", regParam=1e-3)


def clamp(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def safe_exp(exponent: Column) -> Column:
    """Compute exp() with the exponent clamped so the result stays positive and finite."""
    return F.exp(clamp(exponent, _MAX_EXPONENT))
