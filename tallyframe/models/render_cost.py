"""Predict a render's mean iterations per pixel from its six parameters, without rendering it.

Most of the Mandelbrot set lies in two closed-form regions: the main cardioid and the period-2
bulb. The features measure a viewport's overlap with and distance from these regions. A random
forest trained on rendered requests predicts the mean iteration count, on a log scale between 1
and ``max_iterations``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    zeroifnull,
)

from tallyframe.cluster import materialize, get_parallelism
from tallyframe.functions.plane import pixel_count
from tallyframe.operators.pixels import select_valid_views
from tallyframe.operators.render_stats import compute_total_steps

_HOLDOUT_MODULUS = 5
# Grid cells per side of a viewport. Areas are estimated by sampling the cell centres.
_GRID_SIZE = 6
# Approximate signed distance from a point (x, y) to the cardioid and the bulb; negative inside.
_SIGNED_DISTANCE_SQL = """least(
    hypot(p.x - 0.25D, p.y) - (1 - cos(atan2(p.y, p.x - 0.25D))) / 2,
    hypot(p.x + 1, p.y) - 0.25D
)"""
_FEATURES = (
    "ln(max_iterations)",
    "ln(zoom)",
    "atan(offset_x)",
    "atan(abs(offset_y))",
    "ln(least(width, height))",
    "atan(array_min(outside))",
    "atan(array_max(outside))",
    "ln(1 + overlap * max_iterations) / ln(1D + max_iterations)",
    *(
        f"size(filter(outside, distance -> distance < {threshold}))"
        for threshold in (0.0, 0.05, 0.3)
    ),
)


def _build_features(requests: DataFrame) -> DataFrame:
    def build_coordinate_sql(cell_index: str, offset_col: str) -> str:
        return (
            f"(({cell_index} + 0.5D) / {_GRID_SIZE} - 0.5D) * 4 / zoom + {offset_col}"
        )

    x = build_coordinate_sql(f"n % {_GRID_SIZE}", "offset_x")
    y = build_coordinate_sql(f"n div {_GRID_SIZE}", "offset_y")
    grid_sql = f"transform(sequence(0, {_GRID_SIZE**2 - 1}), n -> named_struct('x', {x}, 'y', {y}))"
    features = array(*(expr(feature).cast("double") for feature in _FEATURES))
    return (
        select_valid_views(requests)
        .withColumn(
            "outside", expr(f"transform({grid_sql}, p -> {_SIGNED_DISTANCE_SQL})")
        )
        .withColumn(
            "overlap", expr("size(filter(outside, d -> d < 0)) / size(outside)")
        )
        .withColumn("features", array_to_vector(features))
        .drop("outside", "overlap")
    )


def _score(features_df: DataFrame, model: RandomForestRegressionModel) -> DataFrame:
    exponent = least(greatest("prediction", lit(0.0)), lit(1.0))
    return model.transform(features_df).withColumn(
        "predicted", F.pow("max_iterations", exponent)
    )


def load_model(path: str) -> RandomForestRegressionModel:
    """Load a model saved by `train_cost_model`."""
    return RandomForestRegressionModel.load(f"{path}/forest")


def predict_costs(requests: DataFrame, model: RandomForestRegressionModel) -> DataFrame:
    """Return ``(work_id, predicted)`` for each valid request.

    Inference is cheap, and its cost does not depend on the render size.
    """
    return _score(_build_features(requests), model).select("work_id", "predicted")


def train_cost_model(requests: DataFrame, output: str) -> DataFrame:
    """Render the requests, train on an 80% split, save the model, and score all requests.

    Returns ``(work_id, mean_count, held_out, predicted)``. If the training set is empty, no model
    is saved and predictions fall back to ``sqrt(max_iterations)``.
    """
    labelled_df = materialize(
        _build_features(requests)
        .join(compute_total_steps(requests), "work_id")
        .withColumn("mean_count", col("total_steps") / pixel_count())
        .withColumn("held_out", col("work_id") % _HOLDOUT_MODULUS == 0)
        .repartition(get_parallelism(requests.sparkSession), "work_id")
        .sortWithinPartitions("work_id")
    )
    exponent = zeroifnull(try_divide(ln("mean_count"), ln("max_iterations")))
    train_df = labelled_df.filter("NOT held_out").select(
        "features", exponent.alias("label")
    )
    if train_df.isEmpty():
        scored_df = labelled_df.withColumn("predicted", sqrt("max_iterations"))
    else:
        model = RandomForestRegressor(numTrees=30, maxDepth=8, seed=0).fit(train_df)
        model.write().overwrite().save(f"{output}/forest")
        scored_df = _score(labelled_df, model)
    return scored_df.select("work_id", "mean_count", "held_out", "predicted")
