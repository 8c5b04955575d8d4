"""Render requests into DataFrames of pixels or image rows.

The composable steps (`build_pixel_grid`, `add_plane_coordinates`, `add_escape_counts`,
`add_gray_levels`, `assemble_scanlines`) work on any DataFrame of pixels or points.
`compute_pixel_iterations` and `render_rows` produce the same results for whole requests at a
fraction of the cost, because they do not send individual pixels to Python workers.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
    struct,
)

from tallyframe.functions.escape import compute_escape_counts
from tallyframe.functions.plane import VIEW, gray_level, plane_position
from tallyframe.operators.blocks import (
    band_pixels,
    split_into_bands,
    compute_blocks,
    repartition_by_cost,
)
from tallyframe.operators.requests import filter_valid_requests


def select_valid_views(requests: DataFrame) -> DataFrame:
    """Select ``work_id`` and the view columns of each valid request."""
    return filter_valid_requests(requests).select("work_id", *VIEW)


def _index_to_coordinates(pixels: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert ``index``, a pixel's row-major offset within its block, to ``x`` and ``y``."""
    x = "x0 + index % block_width AS x"
    y = "y0 + int(index div block_width) AS y"
    return pixels.selectExpr("work_id", *VIEW, x, y, *passthrough_columns)


def build_pixel_grid(requests: DataFrame) -> DataFrame:
    """Return one ``(work_id, <view>, x, y)`` row per pixel of each valid request."""
    indices = expr("explode(sequence(0, block_width * block_height - 1))")
    return _index_to_coordinates(
        repartition_by_cost(split_into_bands(select_valid_views(requests))).withColumn(
            "index", indices
        )
    )


def add_plane_coordinates(pixels: DataFrame) -> DataFrame:
    """Add ``cx`` and ``cy``, each pixel's coordinates in the complex plane."""
    return pixels.withColumns(
        {
            "cx": plane_position(*map(col, ("x", "width", "zoom", "offset_x"))),
            "cy": plane_position(*map(col, ("y", "height", "zoom", "offset_y"))),
        }
    )


def _count_escape_iterations(cx: pa.Array, cy: pa.Array, cap: pa.Array) -> pa.Array:
    return pa.array(compute_escape_counts(cx.to_numpy(), cy.to_numpy(), cap.to_numpy()))


def add_escape_counts(points: DataFrame) -> DataFrame:
    """Add ``iterations`` to any DataFrame with ``cx``, ``cy`` and ``max_iterations``."""
    escape_count_udf = arrow_udf(_count_escape_iterations, "int")
    return points.withColumn(
        "iterations", escape_count_udf("cx", "cy", "max_iterations")
    )


def add_gray_levels(pixels: DataFrame) -> DataFrame:
    """Add ``gray``, a grayscale level from 0 to 255."""
    return pixels.withColumn(
        "gray", gray_level(col("iterations"), col("max_iterations"))
    )


def assemble_scanlines(
    pixels: DataFrame, value_column: str = "iterations"
) -> DataFrame:
    """Collect ``value_column`` into arrays ordered by ``x``, as ``(work_id, y, pixels)``."""
    sorted_pixels = sort_array(collect_list(struct("x", value_column)))
    return pixels.groupBy("work_id", "y").agg(
        sorted_pixels[value_column].alias("pixels")
    )


def compute_pixel_iterations(requests: DataFrame) -> DataFrame:
    """Return the same rows as `build_pixel_grid`, with an ``iterations`` column."""
    blocks = compute_blocks(split_into_bands(select_valid_views(requests)))
    pixels = blocks.select("*", posexplode("counts").alias("index", "iterations"))
    return _index_to_coordinates(pixels, "iterations")


def build_pixel_table(requests: DataFrame) -> DataFrame:
    """Return ``(work_id, x, y, cx, cy, iterations, gray)`` per pixel of each valid request."""
    pixels = add_gray_levels(add_plane_coordinates(compute_pixel_iterations(requests)))
    return pixels.select("work_id", "x", "y", "cx", "cy", "iterations", "gray")


def render_rows(
    requests: DataFrame, start_y: Column | int = 0, stop_y: Column | None = None
) -> DataFrame:
    """Render valid requests as ``(work_id, y, pixels)``, optionally limited to a row range.

    Pixels are shuffled only for image rows wide enough to be split across tasks.
    """

    def render_segments(selected_requests: DataFrame) -> DataFrame:
        blocks = compute_blocks(split_into_bands(selected_requests, start_y, stop_y))
        rows = blocks.selectExpr("*", "explode(sequence(0, block_height - 1)) AS row")
        segment_sql = "slice(counts, row * block_width + 1, block_width) AS pixels"
        return rows.selectExpr("work_id", "y0 + row AS y", "x0 AS x", segment_sql)

    valid_requests = filter_valid_requests(requests)
    is_wide = col("width") > band_pixels()
    unsplit_rows = render_segments(valid_requests.filter(~is_wide)).drop("x")
    if valid_requests.filter(is_wide).isEmpty():
        return unsplit_rows
    assembled_rows = assemble_scanlines(
        render_segments(valid_requests.filter(is_wide)), "pixels"
    )
    return unsplit_rows.unionByName(
        assembled_rows.withColumn("pixels", flatten("pixels"))
    )
