"""Linear regression over an array column ``features``, saved as a small table of weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

# Round the weights so they are reproducible regardless of task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> LinearModel:
        """Fit weighted least squares on ``(features, label, weight)`` with light L2 regularization.

        Empty input returns a model that always predicts 0.
        """
        if train_df.isEmpty():
            return cls(0.0, ())
        vectors_df = train_df.withColumn("features", array_to_vector("features"))
        model = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        ).fit(vectors_df)
        weights = tuple(
            round(float(weight), _DECIMALS) for weight in model.coefficients
        )
        return cls(round(model.intercept, _DECIMALS), weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        row = spark.read.parquet(path).first()
        return cls(row.intercept, tuple(row.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            lit(list(self.weights)).cast("array<double>").alias("weights"),
        ).write.parquet(path, mode="overwrite")

    def predict(self, features: Column) -> Column:
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))
