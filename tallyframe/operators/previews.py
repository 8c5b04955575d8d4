"""Build a pyramid of downsampled raster previews from the image rows received so far.

Rows are split into square tiles and shuffled once, as arrays. Repeatedly downsampling a tile by
two yields all of its cells in a few array additions, whereas an aggregation would hash every
pixel once per level. Cells larger than a tile need only one sum per row segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, size, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.operators.results import filter_valid_results

_CELL_SCHEMA = "work_id bigint, level_no int, cell_x int, cell_y int, n_pixels bigint, mean_count double"
_TILE_LEVEL = 8
_TILE_SIDE = 1 << _TILE_LEVEL
_TILES_PER_BATCH = 32


def build_preview_pyramid(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the unweighted mean pixel value of each non-empty cell of side ``2 ** level_no``.

    Levels start at 1 and increase until a single cell covers the image.
    """
    segments = (
        filter_valid_results(results, requests)
        .selectExpr(
            "*", f"explode(sequence(0, (width - 1) >> {_TILE_LEVEL})) AS tile_x"
        )
        .selectExpr(
            "work_id",
            "length(bin(greatest(width, height) - 1)) AS top_level",
            "tile_x",
            f"y >> {_TILE_LEVEL} AS tile_y",
            "y",
            f"slice(pixels, tile_x * {_TILE_SIDE} + 1, {_TILE_SIDE}) AS pixels",
        )
    )
    return _downsample_within_tiles(segments).unionByName(
        _downsample_across_tiles(segments)
    )


def _downsample_across_tiles(segments: DataFrame) -> DataFrame:
    segment_stats = {
        "n": size("pixels"),
        "total": expr("aggregate(pixels, 0L, (sum, n) -> sum + n)"),
    }
    cell_coordinates = (
        expr(f"tile_{axis} >> (level_no - {_TILE_LEVEL}) AS cell_{axis}")
        for axis in "xy"
    )
    return (
        segments.filter(col("top_level") > _TILE_LEVEL)
        .withColumns(segment_stats)
        .drop("pixels")
        .distinct()
        .selectExpr("*", f"explode(sequence({_TILE_LEVEL + 1}, top_level)) AS level_no")
        .groupBy("work_id", "level_no", *cell_coordinates)
        .agg(
            F.sum("n").alias("n_pixels"),
            (F.sum("total") / F.sum("n")).alias("mean_count"),
        )
    )


def _downsample_within_tiles(segments: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CELL_SCHEMA))

    def downsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _TILES_PER_BATCH):
                chunk = batch.slice(offset, _TILES_PER_BATCH)
                tiles = zip(chunk.drop_columns("rows").to_pylist(), chunk["rows"])
                levels = [
                    level
                    for tile, rows in tiles
                    for level in _iter_tile_levels(tile, rows.values)
                ]
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in zip(*levels)], schema
                )

    return (
        segments.groupBy("work_id", "top_level", "tile_x", "tile_y")
        .agg(collect_set(struct("y", "pixels")).alias("rows"))
        .mapInArrow(downsample_batches, _CELL_SCHEMA)
    )


def _sum_adjacent_pairs(values: np.ndarray) -> np.ndarray:
    """Sum adjacent pairs along the first axis, keeping an unpaired last element unchanged."""
    pair_sums = values[::2].copy(order="K")
    pair_sums[: len(values) // 2] += values[1::2]
    return pair_sums


def _iter_tile_levels(
    tile: dict, rows: pa.StructArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield column arrays matching `_CELL_SCHEMA` for each pyramid level within a tile."""
    y = rows.field("y").to_numpy() % _TILE_SIDE
    values = rows.field("pixels").flatten().to_numpy().reshape(len(y), -1)
    sums = np.zeros((y.max() + 1, values.shape[1]), np.int64)
    sums[y] = values
    n_rows = np.bincount(y)
    n_columns = np.ones(values.shape[1], np.int64)
    for level in range(1, min(tile["top_level"], _TILE_LEVEL) + 1):
        sums = _sum_adjacent_pairs(_sum_adjacent_pairs(sums).T).T
        n_rows = _sum_adjacent_pairs(n_rows)
        n_columns = _sum_adjacent_pairs(n_columns)
        n_pixels = n_rows[:, None] * n_columns
        cell_y, cell_x = nonempty_indices = np.nonzero(n_pixels)
        yield (
            np.full(len(cell_x), tile["work_id"]),
            np.full(len(cell_x), level),
            cell_x + (tile["tile_x"] << (_TILE_LEVEL - level)),
            cell_y + (tile["tile_y"] << (_TILE_LEVEL - level)),
            n_pixels[nonempty_indices],
            sums[nonempty_indices] / n_pixels[nonempty_indices],
        )
