"""Streaming jobs that serve render requests, assemble worker results and alert on missing rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyframe.cluster import materialize
from tallyframe.functions.clock import micros_between
from tallyframe.functions.plane import pixel_count
from tallyframe.operators import results
from tallyframe.operators.images import render_images
from tallyframe.operators.keyed import deduplicate, deduplicate_locally
from tallyframe.operators.requests import find_rejected_requests, filter_valid_requests
from tallyframe.operators.results import SIZE
from tallyframe.operators.sequences import explode_range
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tallyframe.streaming.batches import checkpoint_of, start

_RASTER = "work_id bigint, width int, height int, completed_at timestamp_ntz"
_WAITING_BUCKETS = 1024
# For a row result: its offset within the band, its length and its arrival time.
# For a request: the band's row count, the expected width and the deadline.
_EVENT = ("row", "length", "time")


def response_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the response table, which has one row per request.

    Each row is either ``rendered`` with a ``png`` or ``refused`` with a ``reason``.
    """
    schema = "work_id bigint, status string, reason string, png binary"
    return AppendTable(spark, f"{path}/answers", schema)


def start_image_service(
    requests: DataFrame,
    output: str,
    interval: str | None = None,
    max_pixels: int = 10**9,
) -> StreamingQuery:
    """Write exactly one response, an image or a rejection, for each incoming request.

    Responses go to `response_table` in one commit per batch. Requests above ``max_pixels`` are
    rejected as ``too_large``, since the PNG might not fit in a single column value and would
    fail its batch on every restart.
    """
    responses = response_table(requests.sparkSession, output)
    within_limit = pixel_count() <= max_pixels

    def write_responses(batch_df: DataFrame, number: int) -> None:
        rendered = render_images(batch_df.filter(within_limit)).withColumn(
            "status", lit("rendered")
        )
        too_large = (
            filter_valid_requests(batch_df)
            .filter(~within_limit)
            .withColumn("reason", lit("too_large"))
        )
        rejected = find_rejected_requests(batch_df).unionByName(
            too_large, allowMissingColumns=True
        )
        rejected = rejected.withColumn("status", lit("refused"))
        responses.append(
            rendered.unionByName(rejected, allowMissingColumns=True), number
        )

    return start(requests, write_responses, checkpoint_of(output), interval)


def raster_table(spark: SparkSession, path: str) -> AppendTable:
    """The complete rasters, each as the ``n_strips`` rows of `results.raster_strips`."""
    strip_schema = "strip int, n_strips int, y int, pixels array<int>"
    return AppendTable(spark, f"{path}/rasters", f"{_RASTER}, {strip_schema}")


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of invalid row results, with the rejection reason in ``fault``."""
    schema = "work_id bigint, y int, received_at timestamp_ntz, fault string"
    return AppendTable(spark, f"{path}/set_aside", schema)


def start_raster_assembly(
    row_results: DataFrame,
    requests: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Buffer incoming image rows and emit each raster once all its rows have arrived.

    Pixels are buffered in a table; the state store holds only the deduplication keys. Since rows
    are unique, a row count per ``work_id`` detects completion exactly once.
    Each batch reads its own rows, the requests in their id range, and the row counts of
    incomplete renders. To populate `raster_table`, it also reads the buckets of the renders it
    completes, limited to the earlier batches that contributed rows to them.
    """
    spark = row_results.sparkSession
    request_sizes = requests.select(*SIZE)
    n_requests = requests.count()
    bucket = pmod(F.hash("work_id"), lit(_WAITING_BUCKETS))
    bucketed = results.add_row_length(row_results).withColumn("bucket", bucket)
    deduplicated = deduplicate(bucketed, ["work_id", "y"])
    row_buffer = AppendTable(spark, f"{output}/received", deduplicated.schema)
    rasters = raster_table(spark, output)
    quarantine = quarantine_table(spark, output)
    progress_schema = f"{_RASTER}, n_rows bigint, batches array<bigint>"
    progress = AppendTable(spark, f"{output}/progress", progress_schema)

    def assemble_rasters(batch_df: DataFrame, number: int) -> None:
        row_buffer.append(batch_df.sortWithinPartitions("bucket"), number)
        if rasters.has(number):
            return
        rows = row_buffer.read([number])
        min_id, max_id = rows.agg(F.min("work_id"), F.max("work_id")).first()
        requests_in_range = request_sizes.filter(col("work_id").between(min_id, max_id))
        validated = results.validate_results(rows, requests_in_range, n_requests)
        quarantine.append(validated.filter("fault IS NOT NULL"), number)
        incomplete = progress.read(range(number)[-1:]).filter("n_rows < height")
        progress.append(
            _update_progress(incomplete, validated.filter("fault IS NULL"), number),
            number,
        )

        completed = progress.read([number]).filter("n_rows = height")
        earlier_batches = completed.withColumn("batch", explode("batches")).filter(
            col("batch") < number
        )
        batch_ids, buckets = earlier_batches.agg(
            collect_set("batch"), collect_set(bucket)
        ).first()
        buffered_rows = row_buffer.read(batch_ids).filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        raster_rows = results.filter_valid_results(
            rows.union(buffered_rows), completed, n_requests
        )
        rasters.append(
            results.raster_strips(raster_rows, *SIZE, "completed_at"), number
        )

    return start(deduplicated, assemble_rasters, checkpoint_of(output), interval)


def _update_progress(incomplete: DataFrame, rows: DataFrame, number: int) -> DataFrame:
    """Merge the rows from batch ``number`` into the progress of incomplete and new renders."""
    batch_progress = rows.groupBy(*SIZE).agg(
        F.max("received_at").alias("last_at"), count("*").alias("n_added")
    )
    return batch_progress.join(incomplete, list(SIZE), "full").selectExpr(
        *SIZE,
        "greatest(completed_at, last_at) AS completed_at",
        "coalesce(n_rows, 0) + coalesce(n_added, 0) AS n_rows",
        f"if(n_added > 0, array_append(coalesce(batches, array()), {number}L), batches) AS batches",
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of bands that are or were missing rows; ``y0`` is a band's first row."""
    schema = "work_id bigint, y0 bigint, deadline timestamp_ntz, rows_missing bigint"
    return KeyedTable(spark, f"{path}/alerts", schema, ["work_id", "y0"])


def read_alerts(
    spark: SparkSession, path: str, now: datetime | None = None
) -> DataFrame:
    """Return ``(work_id, deadline, rows_missing)`` for renders with rows not received on time.

    While the streams are running, pass ``now`` in UTC to exclude renders that are not yet due.
    """
    bands = alert_table(spark, path).read().filter("rows_missing > 0")
    alerts = bands.groupBy("work_id", "deadline").agg(
        F.sum("rows_missing").alias("rows_missing")
    )
    return alerts if now is None else alerts.filter(f"deadline < TIMESTAMP_NTZ '{now}'")


def band_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-band state table.

    Each band stores its request and ``missing`` rows, or its ``early`` rows until the request is
    read. The key is a single struct so that bands with a null ``work_id`` still match on lookup.
    """
    event_type = "struct<row: int, length: int, time: bigint>"
    schema = (
        f"band struct<work_id: bigint, y0: bigint>, request {event_type}, "
        f"missing array<int>, early array<{event_type}>, alert_changed boolean"
    )
    return KeyedTable(spark, f"{path}/bands", schema, ["band"])


def start_overdue_monitor(
    row_results: DataFrame,
    requests: DataFrame,
    output: str,
    interval: str | None = None,
    patience_seconds: int = 60,
    band_rows: int = 1024,
) -> StreamingQuery:
    """Alert on renders that are still missing rows ``patience_seconds`` after their request.

    The two streams may be read in any order; `read_alerts` returns the current alerts.
    A row that was received on time but processed late is retracted from the alert. Progress is
    tracked per band of rows in `band_table` so that tall images do not become hot keys. Each
    batch reads the bands in its id range and upserts the affected ones. Only changes are written
    to `alert_table`, so a render that is complete when first evaluated stores no alert.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    deadline_micros = (
        micros_between(epoch, col("requested_at")) + patience_seconds * 1_000_000
    )
    bands = explode_range(
        results.filter_nonempty_requests(requests), "y0", 0, col("height"), band_rows
    )
    request_events = bands.withColumn("time", deadline_micros).selectExpr(
        "work_id", "y0", "true", f"least(height - y0, {band_rows})", "width", "time"
    )
    valid_rows = results.add_row_length(row_results).filter("y >= 0 AND length > 0")
    row_events = valid_rows.withColumn(
        "time", micros_between(epoch, col("received_at"))
    ).selectExpr(
        "work_id", f"y - y % {band_rows}", "false", f"y % {band_rows}", "length", "time"
    )
    columns = ["work_id", "y0", "is_request", *_EVENT]
    events = request_events.toDF(*columns).union(
        deduplicate_locally(row_events.toDF(*columns), columns)
    )
    spark = requests.sparkSession
    band_state = band_table(spark, output)
    alerts = alert_table(spark, output)

    def update_alerts(batch_df: DataFrame, number: int) -> None:
        if number and not band_state.changes.has(number - 1):
            raise RuntimeError(
                f"{band_state.path} lacks earlier batches; start on a new output"
            )
        band_events = materialize(_aggregate_band_events(batch_df))
        band_state.upsert(
            _update_band_state(
                band_events, _lookup_band_state(band_state, band_events)
            ),
            number,
        )
        changed_bands = band_state.changes.read([number]).filter("alert_changed")
        deadline = (epoch + expr("request.time * INTERVAL 1 MICROSECOND")).alias(
            "deadline"
        )
        rows_missing = size("missing").alias("rows_missing")
        alerts.upsert(changed_bands.select("band.*", deadline, rows_missing), number)

    return start(events, update_alerts, checkpoint_of(output), interval)


def _aggregate_band_events(events: DataFrame) -> DataFrame:
    """Return ``(band, asked, arrivals)``: each band's first request, if any, and distinct rows."""
    event = struct(*_EVENT)
    is_request = col("is_request")
    band_events = events.groupBy("work_id", "y0").agg(
        first(when(is_request, event), ignorenulls=True).alias("asked"),
        collect_set(when(~is_request, event)).alias("arrivals"),
    )
    return band_events.select(
        struct("work_id", "y0").alias("band"), "asked", "arrivals"
    )


def _lookup_band_state(band_state: KeyedTable, band_events: DataFrame) -> DataFrame:
    """Read the state of these bands, scanning only their id range. May return extra bands."""
    work_id = col("band.work_id")
    min_id, max_id = band_events.agg(F.min(work_id), F.max(work_id)).first()
    stored_state = band_state.read(keys_of=band_events, exact=False)
    return stored_state.filter(work_id.between(min_id, max_id) | work_id.isNull())


def _update_band_state(band_events: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Update each band's missing rows, buffering rows in ``early`` until their request arrives."""
    bands = band_events.join(stored_state, "band", "left").selectExpr(
        "band",
        "coalesce(request, asked) AS request",
        "coalesce(missing, sequence(0, asked.row - 1)) AS awaited",
        "coalesce(array_size(missing), 0) AS n_alerted",
        "coalesce(sort_array(concat(early, arrivals)), arrivals) AS arrivals",
    )
    on_time_arrivals = (
        "filter(arrivals, it -> it.length = request.length AND it.time <= request.time)"
    )
    distinct_arrivals = (
        "filter(arrivals, (it, n) -> it IS DISTINCT FROM get(arrivals, n - 1))"
    )
    return bands.withColumn(
        "missing", expr(f"array_except(awaited, {on_time_arrivals}.row)")
    ).selectExpr(
        "band",
        "request",
        "missing",
        f"if(request IS NULL, {distinct_arrivals}, NULL) AS early",
        "array_size(missing) != n_alerted AS alert_changed",
    )
