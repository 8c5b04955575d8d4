"""Expressions for render requests and their pixels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col

# Request columns that determine the rendered image.
VIEW = ("width", "height", "max_iterations", "zoom", "offset_x", "offset_y")


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. Spark orders NaN above infinity, so this excludes both."""
    return F.abs(value) < float("inf")


def pixel_count() -> Column:
    return col("width").cast("bigint") * col("height")


def plane_position(pixel, size, zoom, offset):
    """Map a pixel index to a coordinate on an axis spanning ``4 / zoom`` around ``offset``.

    Accepts columns or NumPy arrays. The order of operations determines floating-point rounding,
    which affects escape counts near the boundary of the Mandelbrot set.
    """
    return (pixel - size / 2.0) * 4.0 / (size * zoom) + offset


def gray_level(count: Column, max_iterations: Column) -> Column:
    """Map an escape count to gray, from near white (immediate escape) to black (iteration limit)."""
    return (
        255 - call_function("div", count.cast("bigint") * 255, max_iterations)
    ).cast("int")
