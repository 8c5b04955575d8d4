"""Queries that process ``render_requests`` or parse requests from ``render_calls``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.jobs import rendering as jobs
from tallyframe.models.render_cost import train_cost_model
from tallyframe.operators import render_stats
from tallyframe.operators.images import describe_images
from tallyframe.operators.pixels import build_pixel_table
from tallyframe.operators.requests import validate_requests
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming.rendering import response_table, start_image_service

# Shared CTEs for the valid requests and their pixels. Requires WITH RECURSIVE.
PIXELS_SQL = """
valid AS (
    SELECT * FROM render_requests
    WHERE least(width, height, max_iterations) > 0 AND zoom > 0
      AND isfinite(zoom) AND isfinite(offset_x) AND isfinite(offset_y)
), points AS (
    SELECT *, (x - width / 2e0) * 4 / (width * zoom) + offset_x AS cx,
           (y - height / 2e0) * 4 / (height * zoom) + offset_y AS cy
    FROM (
        SELECT *, unnest(range(width))::INTEGER AS x
        FROM (SELECT *, unnest(range(height))::INTEGER AS y FROM valid)
    )
), orbits AS (
    SELECT work_id, x, y, cx, cy, max_iterations, 0e0 AS a, 0e0 AS b, 0 AS n FROM points
    UNION ALL
    SELECT work_id, x, y, cx, cy, max_iterations, a * a - b * b + cx, 2 * a * b + cy, n + 1
    FROM orbits WHERE a * a + b * b < 4 AND n < max_iterations
), pixels AS (
    SELECT valid.*, x, y, cx, cy, n AS iterations,
           (255 - n::BIGINT * 255 // valid.max_iterations)::INTEGER AS gray
    FROM orbits JOIN valid USING (work_id)
    WHERE NOT (a * a + b * b < 4 AND n < orbits.max_iterations)
)"""


def _load_requests(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "render_requests")


def render_calls_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each image endpoint call into a typed request with a work ID, or mark it rejected."""
    return jobs.ingest_calls(
        load(spark, tables, "render_calls"), scratch_path(spark, "requests")
    )


RENDER_CALLS_INTAKE_SQL = r"""WITH calls AS (SELECT DISTINCT * FROM render_calls), pieces AS (
    SELECT call_id, lower(split_part(piece, '=', 1)) AS name, piece[strpos(piece, '=') + 1:] AS text
    FROM (SELECT call_id, unnest(string_split(query_string, '&')) AS piece FROM calls)
    WHERE regexp_matches(piece, '^[A-Za-z]+=')
    QUALIFY count(*) OVER (PARTITION BY call_id, name) = 1
), numbers AS (
    SELECT call_id, name, try_cast(text AS DOUBLE) AS number FROM pieces
    WHERE CASE WHEN name IN ('width', 'height', 'maxiterations')
               THEN regexp_full_match(text, '[0-9]+') AND number BETWEEN 1 AND 2147483647
               WHEN name IN ('zoom', 'offsetx', 'offsety')
               THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND isfinite(number) AND (name <> 'zoom' OR number > 0) END
), complete AS (
    SELECT call_id, map_from_entries(list((name, number))) AS given,
           row_number() OVER (ORDER BY received_at, call_id) - 1 AS work_id
    FROM numbers JOIN calls USING (call_id) GROUP BY call_id, received_at HAVING count(*) = 6
)
SELECT call_id, work_id IS NOT NULL AS accepted, work_id, given['width']::INTEGER AS width,
       given['height']::INTEGER AS height, given['maxiterations']::INTEGER AS max_iterations,
       given['zoom'] AS zoom, given['offsetx'] AS offset_x, given['offsety'] AS offset_y
FROM calls LEFT JOIN complete USING (call_id)"""


def render_request_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return each request's first validation error, or its pixel count if it is valid."""
    return validate_requests(_load_requests(spark, tables))


RENDER_REQUEST_CHECK_SQL = """
SELECT work_id,
       CASE WHEN width < 1 OR height < 1 THEN 'bad_size'
            WHEN max_iterations < 1 THEN 'bad_cap'
            WHEN zoom <= 0 OR NOT isfinite(zoom) THEN 'bad_zoom'
            WHEN NOT (isfinite(offset_x) AND isfinite(offset_y)) THEN 'bad_offset'
            ELSE 'ok' END AS status,
       if(status = 'ok', width::BIGINT * height, NULL) AS n_pixels
FROM render_requests"""


def render_pixel_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pixel's complex-plane coordinates, iteration count and gray level."""
    return build_pixel_table(_load_requests(spark, tables))


RENDER_PIXEL_TABLE_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, x, y, cx, cy, iterations, gray FROM pixels"""


def render_scanlines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the iteration counts of each scanline and return the stored table."""
    return jobs.write_scanlines(
        _load_requests(spark, tables), scratch_path(spark, "scanlines")
    )


RENDER_SCANLINES_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, y, list(iterations ORDER BY x) AS pixels FROM pixels GROUP BY ALL"""


def render_images(spark: SparkSession, tables: str) -> DataFrame:
    """Write a PNG per valid request and return each decoded image's dimensions and checksums."""
    images = jobs.write_images(
        _load_requests(spark, tables), scratch_path(spark, "images")
    )
    return describe_images(images).select(
        "work_id", "width", "height", "gray_sum", "gray_weighted"
    )


RENDER_IMAGES_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, width, height, sum(gray)::BIGINT AS gray_sum,
       sum(gray * (y::BIGINT * width + x + 1))::BIGINT AS gray_weighted
FROM pixels GROUP BY ALL"""


def render_images_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the image service and return one response per request, with decoded image statistics."""
    requests = load_stream(spark, tables, "render_requests")
    output = scratch_path(spark, "served")
    start_image_service(requests, output).awaitTermination()
    responses = response_table(spark, output).read()
    rendered = describe_images(responses.filter("status = 'rendered'"))
    combined = rendered.unionByName(
        responses.filter("status = 'refused'"), allowMissingColumns=True
    )
    return combined.select("work_id", "status", "gray_sum", "black_pixels")


RENDER_IMAGES_STREAM_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, if(count(gray) > 0, 'rendered', 'refused') AS status,
       sum(gray)::BIGINT AS gray_sum, sum((gray = 0)::INTEGER)::BIGINT AS black_pixels
FROM render_requests LEFT JOIN pixels USING (work_id) GROUP BY work_id"""


def render_image_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Write 64x64 pixel tiles and return each decoded tile's dimensions and gray-level sum."""
    tiles = jobs.write_tiles(
        _load_requests(spark, tables), scratch_path(spark, "tiles")
    )
    return describe_images(tiles).selectExpr(
        "work_id",
        "tile_x",
        "tile_y",
        "width AS tile_width",
        "height AS tile_height",
        "gray_sum",
    )


RENDER_IMAGE_TILES_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, x // 64 AS tile_x, y // 64 AS tile_y, count(DISTINCT x)::INTEGER AS tile_width,
       count(DISTINCT y)::INTEGER AS tile_height, sum(gray)::BIGINT AS gray_sum
FROM pixels GROUP BY ALL"""


def render_repeat_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Serve requests from a cache, rendering each distinct view only once."""
    return jobs.render_with_cache(
        _load_requests(spark, tables), scratch_path(spark, "views")
    )


RENDER_REPEAT_REQUESTS_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, first(work_id) OVER (same_view ORDER BY requested_at, work_id) AS source_work_id,
       count(*) OVER same_view AS n_requests, gray_sum
FROM valid JOIN (SELECT work_id, sum(gray)::BIGINT AS gray_sum FROM pixels GROUP BY ALL)
     USING (work_id)
WINDOW same_view AS (PARTITION BY width, height, max_iterations, zoom, offset_x, offset_y)"""


def render_cost_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each render's total iterations, most expensive scanline and non-escaping area."""
    return render_stats.summarize_render_cost(_load_requests(spark, tables))


RENDER_COST_SUMMARY_SQL = f"""WITH RECURSIVE {PIXELS_SQL}, per_row AS (
    SELECT work_id, y, width::BIGINT * height * zoom * zoom AS scale, sum(iterations) AS steps,
           count(*) FILTER (iterations = max_iterations) AS capped
    FROM pixels GROUP BY ALL
)
SELECT work_id, sum(steps)::BIGINT AS total_steps, first(y ORDER BY steps DESC, y) AS costliest_y,
       max(steps)::BIGINT AS costliest_steps, sum(capped)::BIGINT AS capped_pixels,
       capped_pixels * 16 / scale AS capped_area
FROM per_row GROUP BY work_id, scale"""


def escape_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return each render's iteration histogram, for tuning iteration caps and contrast."""
    return render_stats.compute_iteration_histogram(_load_requests(spark, tables))


ESCAPE_COUNT_HISTOGRAM_SQL = f"""WITH RECURSIVE {PIXELS_SQL}
SELECT work_id, iterations, count(*) AS n_pixels,
       sum(count(*)) OVER (PARTITION BY work_id ORDER BY iterations) / width / height AS share_up_to
FROM pixels GROUP BY work_id, width, height, iterations"""


def escape_deepening(spark: SparkSession, tables: str) -> DataFrame:
    """Double each view's iteration cap until the image converges, returning one row per round."""
    return render_stats.deepen_until_converged(_load_requests(spark, tables))


ESCAPE_DEEPENING_SQL = f"""WITH RECURSIVE {PIXELS_SQL}, caps AS (
    SELECT work_id, round_no::INTEGER AS round_no, least(8 << round_no, max_iterations) AS cap
    FROM valid JOIN range(1, 29) AS r(round_no) ON round_no = 1 OR 4 << round_no < max_iterations
), counted AS (
    SELECT work_id, round_no, cap, max_iterations, count(*) AS n_pixels,
           count(*) FILTER (iterations >= cap) AS capped_pixels
    FROM pixels JOIN caps USING (work_id) GROUP BY ALL
), marked AS (
    SELECT *, cap = max_iterations OR capped_pixels = 0 OR capped_pixels < n_pixels AND 100 * (
        lag(capped_pixels) OVER (PARTITION BY work_id ORDER BY round_no) - capped_pixels
    ) < n_pixels AS is_last
    FROM counted
)
SELECT work_id, round_no, cap::INTEGER AS cap, capped_pixels FROM marked
QUALIFY round_no <= min(round_no) FILTER (is_last) OVER (PARTITION BY work_id)"""


def approx_capped_share(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the fraction of black pixels in each image without a full render."""
    return render_stats.capped_share(_load_requests(spark, tables))


def render_cost_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a cost model on request parameters and return actual and predicted steps per pixel."""
    return train_cost_model(
        _load_requests(spark, tables), scratch_path(spark, "cost-model")
    )
