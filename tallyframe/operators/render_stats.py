"""Render cost and escape count distributions, computed without storing pixels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lag,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.functions.plane import VIEW, pixel_count
from tallyframe.operators.blocks import (
    Points,
    split_into_bands,
    compute_blocks,
    plane_points,
)
from tallyframe.operators.keyed import union_inputs
from tallyframe.operators.pixels import compute_pixel_iterations, select_valid_views

_INITIAL_ITERATION_CAP = 16
# `deepen_until_converged` renders once per pass, at its last round's cap: 256, 4096, 65536, ...
_LAST_ROUNDS = (5, 9, 13, 17, 21, 25, 28)


def compute_total_steps(requests: DataFrame) -> DataFrame:
    """Return ``(work_id, total_steps)``: the sum of iteration counts per valid request."""
    band_totals = compute_blocks(
        split_into_bands(select_valid_views(requests)),
        "steps",
        "bigint",
        lambda _, counts: counts.sum(),
    )
    return band_totals.groupBy("work_id").agg(F.sum("steps").alias("total_steps"))


def summarize_render_cost(requests: DataFrame) -> DataFrame:
    """Return each render's total steps, costliest image row, and capped pixel count and area."""
    pixels = compute_pixel_iterations(requests)
    row_stats = pixels.groupBy("work_id", "y").agg(
        F.sum("iterations").alias("steps"),
        count_if(col("iterations") == col("max_iterations")).alias("capped"),
        F.max(pixel_count() * col("zoom") * col("zoom")).alias("scale"),
    )
    costliest_row = F.min(struct((-col("steps")).alias("rank"), "y"))
    # The scale can underflow to zero, and unlike IEEE 754, Spark fails on division by zero.
    n_capped, scale = F.sum("capped"), F.max("scale")
    area = when(scale > 0, n_capped * 16.0 / scale).otherwise(n_capped * float("inf"))
    return row_stats.groupBy("work_id").agg(
        F.sum("steps").alias("total_steps"),
        costliest_row["y"].alias("costliest_y"),
        F.max("steps").alias("costliest_steps"),
        n_capped.alias("capped_pixels"),
        area.alias("capped_area"),
    )


def compute_iteration_histogram(requests: DataFrame) -> DataFrame:
    """Return ``(work_id, iterations, n_pixels, share_up_to)`` per render and iteration count.

    Window partitions stay small: producing n distinct counts takes over n * n / 2 steps.
    """
    histogram = (
        compute_pixel_iterations(requests).groupBy("work_id", "iterations").count()
    )
    window = Window.partitionBy("work_id")
    cumulative_share = F.sum("count").over(window.orderBy("iterations")) / F.sum(
        "count"
    ).over(window)
    return histogram.select(
        "work_id",
        "iterations",
        col("count").alias("n_pixels"),
        cumulative_share.alias("share_up_to"),
    )


def sample_escape_counts(requests: DataFrame, n_samples: int) -> DataFrame:
    """Return each valid request's view with escape ``counts`` for up to ``n_samples`` pixels.

    Uses stratified sampling with a fixed seed, drawing one pixel from each equal-sized range.
    Images with at most ``n_samples`` pixels are computed in full.
    """
    positions = (
        np.arange(n_samples) + np.random.default_rng(0).random(n_samples)
    ) / n_samples

    def sample_points(view: dict) -> Points:
        n_pixels = view["width"] * view["height"]
        indices = (
            np.arange(n_pixels)
            if n_pixels <= n_samples
            else (positions * n_pixels).astype(int)
        )
        y, x = np.divmod(indices, view["width"])
        return plane_points(view, x, y)

    return compute_blocks(
        select_valid_views(requests), points=sample_points, n_points=n_samples
    )


def capped_share(requests: DataFrame, n_samples: int = 768) -> DataFrame:
    """Return ``(work_id, n_pixels, capped_share)``, estimating the share of capped (black) pixels.

    By Hoeffding's bound, the default sample size is accurate to 0.05 with at least 95% confidence.
    """
    capped_counts = F.filter("counts", lambda count: count == col("max_iterations"))
    return sample_escape_counts(requests, n_samples).select(
        "work_id",
        pixel_count().alias("n_pixels"),
        (size(capped_counts) / size("counts")).alias("capped_share"),
    )


def deepen_until_converged(requests: DataFrame) -> DataFrame:
    """Return ``(work_id, round_no, cap, capped_pixels)``, doubling the cap until convergence.

    A view converges when the cap reaches its ``max_iterations``, when no pixel is capped, or when
    some pixels have escaped but under 1% of the image did so in the last doubling. One render
    also gives the results for all lower caps, so each pass covers several rounds. Only
    unconverged views continue to the next pass.
    """
    pending = select_valid_views(requests)
    converged = []
    for last_round in _LAST_ROUNDS:
        rounds = materialize(_compute_rounds_up_to(pending, last_round))
        converged.append(rounds.filter(col("round_no") <= col("settled_in")))
        pending = rounds.filter("settled_in IS NULL AND round_no = 1").select(
            "work_id", *VIEW
        )
        if pending.isEmpty():
            break
    return union_inputs(*converged).select(
        "work_id", "round_no", "cap", "capped_pixels"
    )


def _compute_rounds_up_to(pending: DataFrame, last_round: int) -> DataFrame:
    caps = [_INITIAL_ITERATION_CAP << doublings for doublings in range(last_round)]

    def count_capped_pixels(block: dict, counts: np.ndarray) -> list[int]:
        return [
            np.count_nonzero(counts >= min(cap, block["max_iterations"]))
            for cap in caps
        ]

    clamped_views = pending.withColumns(
        {
            "own_cap": col("max_iterations"),
            "max_iterations": least("max_iterations", lit(caps[-1])).cast("int"),
        }
    )
    rounds = (
        compute_blocks(
            split_into_bands(clamped_views),
            "tallies",
            "array<bigint>",
            count_capped_pixels,
        )
        .withColumn("max_iterations", col("own_cap"))
        .select("work_id", *VIEW, posexplode("tallies").alias("doublings", "capped"))
        .groupBy("work_id", *VIEW, "doublings")
        .agg(F.sum("capped").alias("capped_pixels"))
        .withColumn("round_no", col("doublings") + 1)
        .withColumn(
            "cap", least("max_iterations", get(lit(caps), "doublings")).cast("int")
        )
    )
    window = Window.partitionBy("work_id")
    n_capped = col("capped_pixels")
    n_newly_escaped = lag(n_capped).over(window.orderBy("round_no")) - n_capped
    has_stalled = (n_capped < pixel_count()) & (n_newly_escaped * 100 < pixel_count())
    has_converged = (
        (col("cap") == col("max_iterations")) | (n_capped == 0) | has_stalled
    )
    return rounds.withColumn(
        "settled_in", when(has_converged, col("round_no"))
    ).withColumn("settled_in", F.min("settled_in").over(window))
