"""Queries over the image rows returned by render workers (``row_results``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.jobs.rendering import publish_images, repair_rasters
from tallyframe.operators import results
from tallyframe.operators.images import describe_images
from tallyframe.operators.previews import build_preview_pyramid
from tallyframe.operators.regions import find_capped_regions
from tallyframe.plans.rendering import PIXELS_SQL
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming import rendering as streams

_USABLE = """
sized AS (SELECT * FROM render_requests WHERE width > 0 AND height > 0), usable AS (
    SELECT DISTINCT work_id, y, sized.width, sized.height, pixels, received_at
    FROM row_results JOIN sized USING (work_id)
    WHERE y BETWEEN 0 AND sized.height - 1
      AND len(pixels) = sized.width AND list_count(pixels) = sized.width
), received AS (
    SELECT * EXCLUDE (pixels), generate_subscripts(pixels, 1) - 1 AS x, unnest(pixels) AS n
    FROM usable
)"""


def _load_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables, "row_results"), load(spark, tables, "render_requests")


def raster_assemble(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble a row-major raster for each request with no missing rows."""
    return results.assemble_rasters(*_load_inputs(spark, tables))


RASTER_ASSEMBLE_SQL = f"""WITH {_USABLE}
SELECT work_id, width, height, flatten(list(pixels ORDER BY y)) AS pixels
FROM usable GROUP BY work_id, width, height HAVING count(*) = height"""


def raster_strips(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble complete rasters in strips of up to 4,096 pixels (or one row) to support any size."""
    return results.assemble_strips(*_load_inputs(spark, tables), strip_pixels=4096)


RASTER_STRIPS_SQL = f"""WITH {_USABLE}
SELECT work_id, width, height, y // greatest(4096 // width, 1) AS strip,
       (count(*) OVER (PARTITION BY work_id))::INTEGER AS n_strips,
       min(y) AS y, flatten(list(pixels ORDER BY y)) AS pixels
FROM (SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY work_id) = height)
GROUP BY work_id, width, height, strip"""


def raster_publish_images(spark: SparkSession, tables: str) -> DataFrame:
    """Write each complete raster as a PNG and return its decoded dimensions and checksums."""
    images = publish_images(*_load_inputs(spark, tables), scratch_path(spark, "images"))
    return describe_images(images).select(
        "work_id", "width", "height", "gray_sum", "gray_weighted"
    )


RASTER_PUBLISH_IMAGES_SQL = f"""WITH {_USABLE}, shaded AS (
    SELECT received.*, if(n = max_iterations, 0, 255 - n::BIGINT * 255 // max_iterations) AS gray
    FROM received JOIN sized USING (work_id)
    WHERE max_iterations > 0 AND n BETWEEN 0 AND max_iterations
)
SELECT work_id, width, height, sum(gray)::BIGINT AS gray_sum,
       try_cast(sum(gray * (y::BIGINT * width + x + 1)) AS BIGINT) AS gray_weighted
FROM shaded GROUP BY ALL HAVING count(*) = width::BIGINT * height"""


def raster_gather_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all image rows and return the checksums of the completed rasters."""
    rows = load_stream(spark, tables, "row_results")
    output_path = scratch_path(spark, "rasters")
    requests = load(spark, tables, "render_requests")
    streams.start_raster_assembly(rows, requests, output_path).awaitTermination()
    rasters = streams.raster_table(spark, output_path).read()
    return results.compute_checksums(
        rasters, "work_id", "width", "height", "completed_at"
    )


RASTER_GATHER_STREAM_SQL = f"""WITH {_USABLE}
SELECT work_id, width, height, max(received_at) AS completed_at, sum(n)::BIGINT AS count_sum,
       sum(n * (y::BIGINT * width + x + 1))::BIGINT AS count_weighted
FROM received GROUP BY work_id, width, height HAVING count(DISTINCT y) = height"""


def raster_missing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Find contiguous ranges of missing or malformed image rows."""
    return results.find_missing_rows(*_load_inputs(spark, tables))


RASTER_MISSING_ROWS_SQL = f"""WITH {_USABLE}, missing AS (
    SELECT work_id, y, y - row_number() OVER (PARTITION BY work_id ORDER BY y) AS island,
           (work_id, y) IN (SELECT (work_id, y) FROM row_results) AS is_damaged
    FROM (SELECT work_id, unnest(range(height))::INTEGER AS y FROM sized)
    ANTI JOIN usable USING (work_id, y)
)
SELECT work_id, min(y) AS first_y, max(y) AS last_y, count(*) FILTER (is_damaged) AS n_damaged
FROM missing GROUP BY work_id, island"""


def raster_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute missing rows and return the checksums of each raster."""
    return repair_rasters(*_load_inputs(spark, tables), scratch_path(spark, "repaired"))


RASTER_REPAIR_SQL = f"""WITH RECURSIVE {PIXELS_SQL}, {_USABLE}
SELECT work_id, count(DISTINCT y) FILTER (n IS NULL) AS computed_rows,
       sum(coalesce(n, iterations))::BIGINT AS count_sum,
       sum(coalesce(n, iterations) * (y::BIGINT * width + x + 1))::BIGINT AS count_weighted
FROM pixels LEFT JOIN received USING (work_id, width, y, x) GROUP BY work_id"""


def raster_preview_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Build a pyramid of downsampled previews for each raster from the rows received so far."""
    return build_preview_pyramid(*_load_inputs(spark, tables))


RASTER_PREVIEW_LEVELS_SQL = f"""WITH {_USABLE}
SELECT work_id, level::INTEGER AS level_no, (x >> level)::INTEGER AS cell_x,
       (y >> level)::INTEGER AS cell_y, count(*) AS n_pixels, avg(n) AS mean_count
FROM received JOIN range(1, 32) AS l(level) ON level = 1 OR 1 << level - 1 < greatest(width, height)
GROUP BY ALL"""


def raster_capped_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of non-escaping pixels, with their sizes and bounding boxes."""
    return find_capped_regions(*_load_inputs(spark, tables))


def render_latency_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily render completion counts and latency percentiles."""
    return results.compute_daily_latency(*_load_inputs(spark, tables))


RENDER_LATENCY_DAILY_SQL = f"""WITH {_USABLE}, waits AS (
    SELECT requested_at::DATE AS on_day,
           if(count(y) = height, epoch_us(max(received_at)) - epoch_us(requested_at), NULL) AS wait
    FROM sized LEFT JOIN usable USING (work_id, height) GROUP BY work_id, requested_at, height
), ranked AS (
    SELECT *, count(wait) OVER (PARTITION BY on_day ORDER BY wait) AS up_to,
           count(wait) OVER (PARTITION BY on_day) AS n_complete
    FROM waits
)
SELECT on_day, count(*) AS n_requests, n_complete,
       min(wait) FILTER (100 * up_to >= 50 * n_complete) AS p50_wait,
       min(wait) FILTER (100 * up_to >= 95 * n_complete) AS p95_wait, max(wait) AS max_wait
FROM ranked GROUP BY on_day, n_complete"""


def render_overdue_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all rows and requests and return alerts for renders incomplete after one minute."""
    rows, requests = (
        load_stream(spark, tables, t) for t in ("row_results", "render_requests")
    )
    output_path = scratch_path(spark, "alerts")
    streams.start_overdue_monitor(rows, requests, output_path).awaitTermination()
    return streams.read_alerts(spark, output_path)


RENDER_OVERDUE_STREAM_SQL = f"""WITH {_USABLE}
SELECT work_id, deadline, height - count(*) FILTER (received_at <= deadline) AS rows_missing
FROM (SELECT *, requested_at + INTERVAL 60 SECONDS AS deadline FROM sized)
LEFT JOIN usable USING (work_id, height)
GROUP BY work_id, deadline, height HAVING rows_missing > 0"""
