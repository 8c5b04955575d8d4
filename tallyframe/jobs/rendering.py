"""Batch jobs that turn calls and requests into stored images and scanlines.

Images are stored in a ``png`` column of Parquet tables: one file per thumbnail would overwhelm
the file system with millions of small files, and a table supports ``work_id`` lookups just as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, size

from tallyframe.cluster import materialize
from tallyframe.folders import exists
from tallyframe.functions.plane import VIEW
from tallyframe.operators import images, results
from tallyframe.operators.keyed import join_summary
from tallyframe.operators.pixels import render_rows, select_valid_views
from tallyframe.operators.requests import (
    get_distinct_views,
    assign_work_ids,
    parse_calls,
    find_rejected_requests,
)
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tallyframe.sinks.files import overwrite_table
from tallyframe.sinks.quarantine import quarantine

# Prime, so that evenly spaced ids are still distributed across all buckets.
_NUM_BUCKETS = 31


def ingest_calls(calls: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with a request table of the accepted calls, and quarantine the rest.

    Returns one row per call: ``(call_id, accepted, work_id, <view>)``.
    """
    parsed = materialize(parse_calls(calls))
    requests = overwrite_table(assign_work_ids(parsed), output)
    rejected = parsed.filter(col("reason").isNotNull()).drop(*VIEW)
    quarantine(rejected, output, "calls")
    return requests.selectExpr(
        "call_id", "true AS accepted", "work_id", *VIEW
    ).unionByName(
        rejected.selectExpr("call_id", "false AS accepted"), allowMissingColumns=True
    )


def write_images(requests: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with one PNG per valid request; quarantine invalid requests."""
    stored = _write_bucketed_by_work_id(images.render_images(requests), output)
    quarantine(find_rejected_requests(requests), output, "requests")
    return stored


def write_tiles(requests: DataFrame, output: str, side: int = 64) -> DataFrame:
    """Overwrite ``output`` with each valid request's PNG tiles; quarantine invalid requests."""
    stored = _write_bucketed_by_work_id(
        images.render_tiles(requests, side), output, "tile_y", "tile_x"
    )
    quarantine(find_rejected_requests(requests), output, "requests")
    return stored


def write_scanlines(requests: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with scanlines of iteration counts; quarantine invalid requests."""
    stored = overwrite_table(render_rows(select_valid_views(requests)), output)
    quarantine(find_rejected_requests(requests), output, "requests")
    return stored


def publish_images(
    row_results: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``output`` with one PNG per request for which workers have returned every row."""
    return _write_bucketed_by_work_id(
        images.build_images_from_rows(row_results, requests), output
    )


def read_by_work_id(spark: SparkSession, path: str, work_id: int) -> DataFrame:
    """Read the image or tiles of one request, listing and scanning only its bucket."""
    bucket_path = f"{path}/bucket={work_id % _NUM_BUCKETS}"
    if not exists(spark, bucket_path):
        return spark.read.parquet(path).drop("bucket").limit(0)
    return spark.read.parquet(bucket_path).filter(col("work_id") == work_id)


def _write_bucketed_by_work_id(
    df: DataFrame, output: str, *sort_cols: str
) -> DataFrame:
    """Write Parquet partitioned by ``work_id`` bucket, sorted to enable data skipping on lookup."""
    bucketed = df.withColumn("bucket", pmod("work_id", lit(_NUM_BUCKETS)))
    rebalanced = bucketed.hint("rebalance", "bucket")
    sorted_df = rebalanced.sortWithinPartitions("bucket", "work_id", *sort_cols)
    sorted_df.write.parquet(output, mode="overwrite", partitionBy="bucket")
    return df.sparkSession.read.schema(bucketed.schema).parquet(output).drop("bucket")


def view_cache_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the cache table, which holds one image per distinct view."""
    view_schema = "width int, height int, max_iterations int, zoom double, offset_x double, offset_y double"
    return AppendTable(
        spark, f"{path}/views", f"{view_schema}, png binary, gray_sum bigint"
    )


def render_with_cache(requests: DataFrame, output: str) -> DataFrame:
    """Serve all valid requests from the cache at ``output``, rendering only uncached views.

    Returns ``(work_id, source_work_id, n_requests, gray_sum)``, where ``source_work_id`` is the
    earliest input request with the same view.
    """
    cache = view_cache_table(requests.sparkSession, output)
    view_cols = list(VIEW)
    requested_views = materialize(get_distinct_views(requests))
    cache_misses = requested_views.join(cache.read(), view_cols, "left_anti")
    rendered = images.render_images(
        cache_misses.withColumnRenamed("source_work_id", "work_id")
    )
    cache.append(images.describe_images(rendered))
    joined = join_summary(
        select_valid_views(requests),
        requested_views.join(cache.read().drop("png"), view_cols),
        view_cols,
    )
    return joined.select("work_id", "source_work_id", "n_requests", "gray_sum")


def scanline_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of scanlines received from workers or ``computed`` by `repair_rasters`."""
    schema = "work_id bigint, y int, computed boolean, pixels array<int>"
    return KeyedTable(spark, f"{path}/scanlines", schema, ["work_id", "y"])


def repair_rasters(
    row_results: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Backfill the scanline table for every valid request, computing only the missing rows.

    Valid rows from workers are upserted unchanged, replacing any previously computed rows.
    All changes are made in a single commit, so an interrupted run is safe to retry.
    Returns ``(work_id, computed_rows, count_sum, count_weighted)`` for these requests.
    """
    table = scanline_table(requests.sparkSession, output)
    valid_requests = select_valid_views(requests)
    stored = table.read()
    received = materialize(
        results.filter_valid_results(row_results, valid_requests)
        .select(*table.keys, "pixels")
        .distinct()
        .join(stored.filter("NOT computed"), table.keys, "left_anti")
    )
    available_keys = (
        received.select(*table.keys).union(stored.select(*table.keys)).distinct()
    )
    gaps = results.find_row_gaps(
        available_keys.withColumn("usable", lit(True)), valid_requests
    )
    missing_ranges = materialize(gaps.join(valid_requests, "work_id"))
    computed = render_rows(missing_ranges, col("first_y"), col("last_y") + 1)
    table.upsert(
        received.withColumn("computed", lit(False)).unionByName(
            computed.withColumn("computed", lit(True))
        )
    )
    scanlines = table.read().withColumn("width", size("pixels"))
    computed_counts = scanlines.groupBy("work_id").agg(
        count_if("computed").alias("computed_rows")
    )
    summary = computed_counts.join(
        results.compute_checksums(scanlines, "work_id"), "work_id"
    )
    return summary.join(valid_requests, "work_id", "left_semi")
