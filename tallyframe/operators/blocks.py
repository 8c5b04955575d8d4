"""Split render requests into pixel blocks and compute them in parallel.

A block is a request row plus the rectangle ``(x0, y0, block_width, block_height)``. Only this
metadata is shuffled; pixels are generated in the task that computes them. A large request
simply produces more blocks, so it is distributed like any other work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tallyframe.cluster import repartition_for_compute
from tallyframe.functions.escape import compute_escape_counts
from tallyframe.functions.plane import plane_position
from tallyframe.operators.sequences import explode_range

# Maximum pixels per band. Bands shrink if their worst-case iterations exceed the step budget.
_BAND_PIXELS = 1 << 15
_BAND_STEPS = 1 << 27
_MIN_BAND_PIXELS = 256
# Batch small blocks up to this many pixels to keep NumPy vectorization efficient.
_BATCH_PIXELS = 1 << 19
# Size tasks at about a minute if every pixel reaches max_iterations, so retries are cheap.
_TASK_STEPS = 1 << 34
_MAX_TASKS = 1 << 17

Points = tuple[np.ndarray, np.ndarray]


def band_pixels() -> Column:
    """Return the maximum number of pixels per band for a request."""
    pixel_budget = f"least({_BAND_PIXELS}, {_BAND_STEPS} div max_iterations)"
    return expr(f"greatest({_MIN_BAND_PIXELS}, {pixel_budget})")


def split_into_bands(
    requests: DataFrame, start_y: Column | int = 0, stop_y: Column | None = None
) -> DataFrame:
    """Split requests into blocks of full image rows, or partial rows if one row is too large."""
    n_rows = greatest(floor(band_pixels() / col("width")), lit(1))
    stop_y = col("height") if stop_y is None else stop_y
    return _split_into_blocks(requests, band_pixels(), n_rows, start_y, stop_y)


def split_into_tiles(requests: DataFrame, side: int) -> DataFrame:
    """Split requests into square blocks, clipped at the right and bottom edges."""
    return _split_into_blocks(requests, lit(side), lit(side), 0, col("height"))


def _split_into_blocks(
    requests: DataFrame,
    width: Column,
    height: Column,
    start_y: Column | int,
    stop_y: Column,
) -> DataFrame:
    strips = explode_range(requests, "y0", start_y, stop_y, height)
    blocks = explode_range(strips, "x0", 0, col("width"), width)
    return blocks.withColumns(
        {
            "y0": col("y0").cast("int"),
            "x0": col("x0").cast("int"),
            "block_width": least(width, col("width") - col("x0")).cast("int"),
            "block_height": least(height, stop_y - col("y0")).cast("int"),
        }
    )


def plane_points(view: dict, x: np.ndarray, y: np.ndarray) -> Points:
    return (
        plane_position(x, view["width"], view["zoom"], view["offset_x"]),
        plane_position(y, view["height"], view["zoom"], view["offset_y"]),
    )


def _block_points(block: dict) -> Points:
    x = np.arange(block["block_width"])
    y = np.arange(block["block_height"])
    cx, cy = plane_points(block, x + block["x0"], y + block["y0"])
    return np.tile(cx, len(cy)), np.repeat(cy, len(cx))


def compute_blocks(
    blocks: DataFrame,
    output_col: str = "counts",
    data_type: str = "array<int>",
    postprocess: Callable[[dict, np.ndarray], object] = lambda block, counts: counts,
    points: Callable[[dict], Points] = _block_points,
    n_points: int | None = None,
) -> DataFrame:
    """Add ``output_col``, which by default holds each block's escape counts in row-major order.

    ``postprocess`` reduces the counts to a smaller value before they leave Python. ``points``
    can select up to ``n_points`` custom points of a view instead of a rectangle.
    """
    field = StructField(output_col, DataType.fromDDL(data_type))
    arrow_type = to_arrow_type(field.dataType)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for block_batch in _batch_blocks(batch.to_pylist(), points):
                values = [
                    postprocess(block, counts)
                    for block, counts in _compute_batch_counts(block_batch)
                ]
                yield batch.slice(offset, len(block_batch)).append_column(
                    output_col, pa.array(values, arrow_type)
                )
                offset += len(block_batch)

    return repartition_by_cost(blocks, n_points).mapInArrow(
        compute_partition, StructType([*blocks.schema, field])
    )


def repartition_by_cost(blocks: DataFrame, n_points: int | None = None) -> DataFrame:
    """Repartition blocks across all cores, using more partitions if the worst-case cost is high."""
    cost_expr = (
        f"sum(double(max_iterations) * {n_points or 'block_width * block_height'})"
    )
    n_tasks = (blocks.selectExpr(cost_expr).first()[0] or 0) / _TASK_STEPS
    return repartition_for_compute(blocks, math.ceil(min(n_tasks, _MAX_TASKS)))


def _batch_blocks(
    blocks: Iterable[dict], points: Callable[[dict], Points]
) -> Iterator[list[tuple]]:
    block_batch, n_points = [], 0
    for block in blocks:
        with np.errstate(over="ignore"):
            cx, cy = points(block)
        block_batch.append((block, cx, cy))
        n_points += len(cx)
        if n_points >= _BATCH_PIXELS:
            yield block_batch
            block_batch, n_points = [], 0
    if block_batch:
        yield block_batch


def _compute_batch_counts(
    block_batch: list[tuple],
) -> Iterable[tuple[dict, np.ndarray]]:
    blocks, cx, cy = zip(*block_batch)
    sizes = [len(block_cx) for block_cx in cx]
    max_iterations = np.repeat([block["max_iterations"] for block in blocks], sizes)
    counts = compute_escape_counts(
        np.concatenate(cx), np.concatenate(cy), max_iterations
    )
    return zip(blocks, np.split(counts, np.cumsum(sizes)[:-1]))
