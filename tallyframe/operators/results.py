"""Validate and assemble worker results: unordered image rows ``(work_id, y, pixels, received_at)``.

A result is *valid* if its request has a positive size, ``y`` is within the image, and
``pixels`` has the request's width and no nulls. Worker-reported sizes are not trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyframe.cluster import materialize, get_small_table_threshold
from tallyframe.functions.arrays import has_no_nulls
from tallyframe.functions.clock import micros_between
from tallyframe.operators.running import RangePartitioner, add_running_aggregates

SIZE = ("work_id", "width", "height")

_ROWS_PER_RANGE = 1 << 14
_ROWS_PER_LANE = 64
_MAX_LANES = 4096
# Exceeds the pixel count of any 32-bit width and height, so each image is a single strip.
_WHOLE_IMAGE = 1 << 62


def filter_nonempty_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a positive width and height."""
    return requests.filter((col("width") > 0) & (col("height") > 0))


def add_row_length(results: DataFrame) -> DataFrame:
    """Add ``length``: the size of ``pixels``, or -1 if the array is null or contains a null.

    Stored results that already have the column are unchanged, so validating them reads no pixels.
    """
    if "length" in results.columns:
        return results
    length = when(has_no_nulls(col("pixels")), size("pixels")).otherwise(-1)
    return results.drop("width", "height").withColumn("length", length)


def _rows_per_strip_sql(strip_pixels: int, width: str = "width") -> str:
    """Return a SQL expression for the number of whole rows in a strip."""
    return f"greatest({strip_pixels} div {width}, 1)"


def _join_requests(
    results: DataFrame,
    requests: DataFrame,
    max_requests: int | None,
    strip_pixels: int | None,
) -> DataFrame:
    """Left join results to requests on ``work_id``, avoiding skew from very large images.

    A small requests table is broadcast. Otherwise the join is salted with ``lane``: image rows
    are spread across lanes, and each request is replicated to every lane its height spans.
    """

    def get_rows_per_lane(width: str) -> str | int:
        return (
            _rows_per_strip_sql(strip_pixels, width) if strip_pixels else _ROWS_PER_LANE
        )

    nonempty_requests = filter_nonempty_requests(requests)
    salt = expr(f"y div {get_rows_per_lane('greatest(length, 1)')} % {_MAX_LANES}")
    rows = results.withColumn("lane", salt)
    n_requests = requests.count() if max_requests is None else max_requests
    if n_requests <= get_small_table_threshold(requests.sparkSession):
        # A row with a null y still matches in this join and must not form its own group.
        return rows.fillna(0, "lane").join(
            broadcast(nonempty_requests), "work_id", "left"
        )
    salts = expr(
        f"sequence(0, least((height - 1) div {get_rows_per_lane('width')}, {_MAX_LANES - 1}))"
    )
    salted_requests = nonempty_requests.withColumn("lane", explode(salts)).hint("merge")
    return rows.join(salted_requests, ["work_id", "lane"], "left")


def validate_results(
    results: DataFrame,
    requests: DataFrame,
    max_requests: int | None = None,
    strip_pixels: int | None = None,
) -> DataFrame:
    """Return every result with its request's columns and a ``fault``, which is null if valid.

    Row length is computed before the join, so ``pixels`` is pruned unless the caller needs it.
    Pass ``max_requests``, a known upper bound on the number of requests, to skip counting them.
    ``strip_pixels`` is for `filter_valid_results`; when set, a damaged row may get either fault.
    """
    is_requested = col("y").between(0, coalesce("height", lit(0)) - 1)
    fault = when(~is_requested, "not_requested").when(
        expr("length != width"), "damaged"
    )
    joined = _join_requests(
        add_row_length(results), requests, max_requests, strip_pixels
    )
    validated = joined.withColumn("fault", fault).drop("length")
    return validated if strip_pixels else validated.drop("lane")


def filter_valid_results(
    results: DataFrame,
    requests: DataFrame,
    max_requests: int | None = None,
    strip_pixels: int | None = None,
) -> DataFrame:
    """Return the valid results with their request's columns, without deduplicating.

    With ``strip_pixels``, all rows of a strip (see `raster_strips`) share a ``lane``. Grouping by
    ``work_id`` and ``lane`` then reuses the join's shuffle, if there was one.
    """
    validated = validate_results(results, requests, max_requests, strip_pixels)
    return validated.filter(col("fault").isNull()).drop("fault")


def _get_complete_raster_rows(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct rows of complete images, so incomplete ones are never assembled."""
    received = filter_valid_results(results, requests).select(*SIZE, "y").distinct()
    complete = materialize(received.groupBy(*SIZE).count().filter("count = height"))
    return (
        filter_valid_results(results, complete).select(*SIZE, "y", "pixels").distinct()
    )


def assemble_rasters(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a row-major raster ``(work_id, width, height, pixels)`` for each complete request.

    A raster is a single value and must fit in one task; `assemble_strips` has no such limit.
    Pixels are shuffled once, directly to that task, and rows are deduplicated there.
    """
    rows = filter_valid_results(results, requests, strip_pixels=_WHOLE_IMAGE)
    # Repartition first: map-side aggregation would hold a split's images on the heap, unable to spill.
    repartitioned = rows.repartition("work_id", "lane")
    rasters = repartitioned.groupBy(*SIZE, "lane").agg(_collect_row_major_pixels())
    return rasters.filter("size(pixels) div width = height").drop("lane")


def assemble_strips(
    results: DataFrame, requests: DataFrame, strip_pixels: int
) -> DataFrame:
    """Assemble the same images as `assemble_rasters`, split into strips by `raster_strips`."""
    return raster_strips(
        _get_complete_raster_rows(results, requests), *SIZE, strip_pixels=strip_pixels
    )


def raster_strips(
    rows: DataFrame, *keys: str, strip_pixels: int = 1 << 21
) -> DataFrame:
    """Combine deduplicated rows into row-major strips ``(*keys, strip, n_strips, y, pixels)``.

    ``keys`` must include the image size. An image of any size is split into ``n_strips`` strips,
    numbered from 0, each holding whole rows starting at its ``y``.
    """
    n_rows = _rows_per_strip_sql(strip_pixels)
    strip_exprs = (
        f"int(y div {n_rows}) AS strip",
        f"int((height - 1) div {n_rows} + 1) AS n_strips",
    )
    return rows.groupBy(*keys, *map(expr, strip_exprs)).agg(
        F.min("y").alias("y"), _collect_row_major_pixels()
    )


def _collect_row_major_pixels() -> Column:
    """Concatenate the ``pixels`` of a group's distinct rows in ``y`` order."""
    sorted_rows = sort_array(collect_set(struct("y", "pixels")))
    return flatten(sorted_rows["pixels"]).alias("pixels")


def compute_checksums(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute ``(*keys, count_sum, count_weighted)`` over rows or strips ``(width, y, pixels)``.

    Values are weighted by 1-based row-major position. The weighted sum is null on 64-bit overflow.
    """
    values = rows.selectExpr(
        *keys, "bigint(y) * width AS start", "posexplode(pixels) AS (at, n)"
    )
    return values.groupBy(*keys).agg(
        expr("sum(n) AS count_sum"),
        expr("try_sum(n * (start + at + 1)) AS count_weighted"),
    )


def find_missing_rows(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(work_id, first_y, last_y, n_damaged)`` for each range of rows to retry."""
    validated = validate_results(results, requests).filter(
        "fault IS NULL OR fault = 'damaged'"
    )
    received = validated.groupBy("work_id", "y").agg(
        bool_or(col("fault").isNull()).alias("usable")
    )
    return find_row_gaps(received, filter_nonempty_requests(requests))


def find_row_gaps(received: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the gaps between valid rows, given distinct rows ``(work_id, y, usable)``.

    Missing rows are never enumerated. Each valid row ends the gap above it, as does a
    sentinel row just below the image.
    """
    with_sentinels = received.unionByName(
        requests.selectExpr("work_id", "height AS y", "true AS usable")
    )
    with_gap_starts = add_running_aggregates(
        with_sentinels,
        ["work_id"],
        ["y"],
        before={"above": (F.max, when(col("usable"), col("y")))},
        ranges=RangePartitioner.by(expr(f"y div {_ROWS_PER_RANGE}")),
    ).withColumn("first_y", coalesce(col("above") + 1, lit(0)))
    return (
        with_gap_starts.filter("NOT usable OR y > first_y")
        .groupBy("work_id", "first_y")
        .agg(
            (F.max("y") - 1).alias("last_y"),
            count_if(~col("usable")).alias("n_damaged"),
        )
    )


def compute_daily_latency(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Return completion counts and exact latency percentiles (microseconds) per request date."""
    arrivals = (
        filter_valid_results(results, requests)
        .select("work_id", "y", "received_at")
        .distinct()
    )
    progress = arrivals.groupBy("work_id").agg(
        count("*").alias("n_rows"), F.max("received_at").alias("last_at")
    )
    latency = micros_between(col("requested_at"), col("last_at"))
    latencies = (
        filter_nonempty_requests(requests)
        .join(progress, "work_id", "left")
        .select(
            col("requested_at").cast("date").alias("on_day"),
            when(col("n_rows") == col("height"), latency).alias("wait"),
            "work_id",
        )
    )
    completed_count = (F.sum, col("wait").isNotNull().cast("int"))
    ranked = add_running_aggregates(
        latencies,
        ["on_day"],
        ["wait", "work_id"],
        {"faster": completed_count},
        {"slower": completed_count},
    ).fillna(0, ["faster", "slower"])

    def compute_percentile(percent: int) -> Column:
        rank = col("faster") + 1
        reaches_percentile = rank * 100 >= (rank + col("slower")) * percent
        return F.min(when(reaches_percentile, col("wait"))).alias(f"p{percent}_wait")

    return ranked.groupBy("on_day").agg(
        count("*").alias("n_requests"),
        count("wait").alias("n_complete"),
        compute_percentile(50),
        compute_percentile(95),
        F.max("wait").alias("max_wait"),
    )
