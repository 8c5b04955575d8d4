"""Queries for inspecting each rendering stage, from the pixel grid to assembled rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import pixels, results
from tallyframe.plans.rendering import PIXELS_SQL
from tallyframe.sources.tables import load

_PIXEL = ("work_id", "x", "y")
_SELECT_PIXEL = f"WITH RECURSIVE {PIXELS_SQL} SELECT work_id, x, y"


def _load_requests(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "render_requests")


def _build_plane_points(spark: SparkSession, tables: str) -> DataFrame:
    return pixels.add_plane_coordinates(
        pixels.build_pixel_grid(_load_requests(spark, tables))
    )


def pixel_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Generate one row per pixel for each valid request."""
    return pixels.build_pixel_grid(_load_requests(spark, tables)).select(*_PIXEL)


PIXEL_GRID_SQL = f"{_SELECT_PIXEL} FROM points"


def to_plane(spark: SparkSession, tables: str) -> DataFrame:
    """Map each pixel to its coordinates in the complex plane."""
    return _build_plane_points(spark, tables).select(*_PIXEL, "cx", "cy")


TO_PLANE_SQL = f"{_SELECT_PIXEL}, cx, cy FROM points"


def escape_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pixel's escape count from its plane coordinates."""
    return pixels.add_escape_counts(_build_plane_points(spark, tables)).select(
        *_PIXEL, "iterations"
    )


ESCAPE_COUNTS_SQL = f"{_SELECT_PIXEL}, iterations FROM pixels"


def shade(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pixel's gray level."""
    return pixels.add_gray_levels(
        pixels.compute_pixel_iterations(_load_requests(spark, tables))
    ).select(*_PIXEL, "gray")


SHADE_SQL = f"{_SELECT_PIXEL}, gray FROM pixels"


def scanlines(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate per-pixel gray levels into scanlines."""
    return pixels.assemble_scanlines(shade(spark, tables), "gray")


SCANLINES_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, y, list(gray ORDER BY x) AS pixels FROM pixels GROUP BY ALL"""


def assemble_rasters(spark: SparkSession, tables: str) -> DataFrame:
    """Render each valid request and assemble its rows into a row-major raster of escape counts."""
    requests = _load_requests(spark, tables)
    return results.assemble_rasters(
        pixels.render_rows(pixels.select_valid_views(requests)), requests
    )


ASSEMBLE_RASTERS_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, width, height, list(iterations ORDER BY y, x) AS pixels FROM pixels GROUP BY ALL"""
