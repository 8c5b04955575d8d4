"""Build DataFrames of grayscale PNG files from render requests or workers' row results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.functions import png
from tallyframe.functions.escape import gray_levels
from tallyframe.functions.plane import VIEW
from tallyframe.operators.blocks import (
    split_into_bands,
    compute_blocks,
    split_into_tiles,
)
from tallyframe.operators.pixels import select_valid_views
from tallyframe.operators.results import SIZE, raster_strips, filter_valid_results

_FIGURES = (
    "width int, height int, gray_sum bigint, gray_weighted bigint, black_pixels bigint"
)
_BIGINT_MAX = 2**63 - 1
_STRIP_PIXELS = 1 << 16


def _to_grayscale(block: dict, counts: np.ndarray) -> np.ndarray:
    return gray_levels(counts, block["max_iterations"]).reshape(
        block["block_height"], -1
    )


def _compress_block(block: dict, counts: np.ndarray) -> dict:
    return png.compress_band(_to_grayscale(block, counts), starts_rows=block["x0"] == 0)


def _assemble_pngs(widths: pa.Array, heights: pa.Array, parts: pa.Array) -> pa.Array:
    images = zip(widths.to_pylist(), heights.to_pylist(), parts.to_pylist())
    return pa.array([png.assemble_png(*image) for image in images], pa.binary())


def render_images(requests: DataFrame) -> DataFrame:
    """Render each valid request and return ``(work_id, <view>, png)``.

    Bands are computed and compressed independently, so only compressed bytes are grouped.
    Each PNG is a single binary value, limited to 2 GiB; `render_tiles` has no such limit.
    """
    compressed = compute_blocks(
        split_into_bands(select_valid_views(requests)),
        "band",
        png.BAND_TYPE,
        _compress_block,
    )
    sorted_bands = sort_array(collect_list(struct("y0", "x0", "band")))["band"]
    image_bands = compressed.groupBy("work_id", *VIEW).agg(sorted_bands.alias("bands"))
    png_bytes = arrow_udf(_assemble_pngs, "binary")("width", "height", "bands")
    return image_bands.select("work_id", *VIEW, png_bytes.alias("png"))


def build_images_from_rows(row_results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(work_id, png)`` for each request that has a valid result for every row.

    Rows are used as received if all their counts are between 0 and a positive ``max_iterations``.
    They are shuffled once and compressed in strips; only compressed bytes are grouped per image.
    """
    keys = [*SIZE, "max_iterations", "lane"]
    valid_requests = requests.filter("max_iterations > 0")
    valid_results = filter_valid_results(
        row_results, valid_requests, strip_pixels=_STRIP_PIXELS
    )
    rows = valid_results.filter(
        "array_min(pixels) >= 0 AND array_max(pixels) <= max_iterations"
    )
    band = arrow_udf(_compress_strips, png.BAND_TYPE)(
        "width", "max_iterations", "pixels"
    )
    strips = raster_strips(rows, *keys, strip_pixels=_STRIP_PIXELS).withColumn(
        "band", band
    )
    image_bands = strips.groupBy(*SIZE).agg(
        sort_array(collect_list(struct("strip", "band")))["band"].alias("bands"),
        expr("sum(size(pixels) div width) AS n_rows"),
    )
    png_bytes = arrow_udf(_assemble_pngs, "binary")("width", "height", "bands")
    return image_bands.filter("n_rows = height").select(
        "work_id", png_bytes.alias("png")
    )


def _compress_strips(widths: pa.Array, caps: pa.Array, strips: pa.Array) -> pa.Array:
    gray_strips = (
        gray_levels(counts.values.to_numpy(), max_iterations).reshape(-1, width)
        for width, max_iterations, counts in zip(
            widths.to_pylist(), caps.to_pylist(), strips
        )
    )
    return pa.array([png.compress_band(strip) for strip in gray_strips])


def render_tiles(requests: DataFrame, side: int = 64) -> DataFrame:
    """Render each valid request as ``(work_id, tile_x, tile_y, png)`` tiles covering the image."""
    if side < 1:
        raise ValueError("the tile side must be positive")
    encoded = compute_blocks(
        split_into_tiles(select_valid_views(requests), side),
        "png",
        "binary",
        lambda block, counts: png.encode(_to_grayscale(block, counts)),
    )
    return encoded.selectExpr(
        "work_id",
        f"int(x0 div {side}) AS tile_x",
        f"int(y0 div {side}) AS tile_y",
        "png",
    )


def describe_images(images: DataFrame) -> DataFrame:
    """Decode each ``png`` and add its dimensions and checksums to verify stored images.

    ``gray_weighted`` weights each pixel by its 1-based row-major position, so it also detects
    reordered pixels. It is null on 64-bit overflow.
    """
    stats_schema = StructType.fromDDL(_FIGURES)
    arrow_type = to_arrow_type(stats_schema)

    def compute_stats(files: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_image_stats(file.as_py()) for file in files], arrow_type
        )

    with_stats = images.drop(*stats_schema.names).withColumn(
        "_of", arrow_udf(compute_stats, stats_schema)("png")
    )
    return with_stats.select("*", "_of.*").drop("_of")


def _compute_image_stats(file: bytes) -> dict:
    width, height = png.image_size(file)
    n_pixels = gray_sum = weighted_sum = n_nonzero = 0
    for band in png.decode(file):
        band_sum = int(band.sum(dtype=np.int64))
        weighted_sum += n_pixels * band_sum + int(band @ np.arange(1, band.size + 1))
        gray_sum += band_sum
        n_nonzero += np.count_nonzero(band)
        n_pixels += band.size
    return {
        "width": width,
        "height": height,
        "gray_sum": gray_sum,
        "gray_weighted": weighted_sum if weighted_sum <= _BIGINT_MAX else None,
        "black_pixels": n_pixels - n_nonzero,
    }
