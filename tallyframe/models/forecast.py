"""Forecast next year's count for each name from its recent history.

The model uses ``ln(1 + count)`` so rare and common names carry similar weight. It learns a
correction to the naive forecast (last year's count) from moving averages over increasing
lookback windows, which smooths noise in small counts while still tracking trends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    explode,
    expm1,
    expr,
    greatest,
    lit,
)

from tallyframe.cluster import materialize
from tallyframe.models.linear import LinearModel
from tallyframe.operators.names import build_name_curves
from tallyframe.operators.wide import get_year_range

_LOOKBACK_WINDOWS = (1, 2, 4, 8, 16)


def _build_features(target_index: str) -> Column:
    """Build log moving averages of ``counts`` before ``target_index``; missing years count as 0."""

    def build_log_average_sql(window: int) -> str:
        lag_exprs = (
            f"coalesce(get(counts, {target_index} - {lag}), 0)"
            for lag in range(1, window + 1)
        )
        return f"log1p(({' + '.join(lag_exprs)}) / {window})"

    return expr(f"array({', '.join(map(build_log_average_sql, _LOOKBACK_WINDOWS))})")


def fit_forecast(curves_df: DataFrame, half_life_years: float = 20) -> LinearModel:
    """Fit an autoregressive model using every year of each curve as a training example.

    Sample weights decay exponentially with age, halving every ``half_life_years``.
    """
    target_indices = expr("sequence(0, size(counts) - 1)")
    train_df = curves_df.withColumn("target", explode(target_indices)).withColumn(
        "features", _build_features("target")
    )
    label_expr = "log1p(counts[target]) - features[0] AS label"
    weight_expr = f"pow(0.5, (size(counts) - target) / {half_life_years}) AS weight"
    return LinearModel.fit(train_df.selectExpr("features", label_expr, weight_expr))


def forecast(curves_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted``, the one-year-ahead count forecast for each curve."""
    features = col("features")
    predicted = greatest(expm1(features[0] + model.predict(features)), lit(0.0))
    features_df = curves_df.withColumn("features", _build_features("size(counts)"))
    return features_df.withColumn("predicted", predicted).drop("features")


def train_forecast_model(
    sheets: DataFrame, output: str, half_life_years: float = 20
) -> DataFrame:
    """Train with the final year held out, save the model, and backtest it on that year.

    Returns ``(given_name, previous, actual, predicted)`` for names with a positive count before
    the holdout year.
    """
    n_train_years = len(get_year_range(sheets)) - 1
    history_df = (
        materialize(build_name_curves(sheets))
        .withColumns(
            {
                "actual": col("counts")[n_train_years],
                "counts": F.slice("counts", 1, n_train_years),
            }
        )
        .filter(array_max("counts") > 0)
    )
    model = fit_forecast(history_df, half_life_years)
    model.save(sheets.sparkSession, output)
    previous = element_at("counts", -1).alias("previous")
    return forecast(history_df, model).select(
        "given_name", previous, "actual", "predicted"
    )
