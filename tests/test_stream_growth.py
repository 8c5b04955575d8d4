"""Tests that micro-batch cost scales with batch size rather than with stream history."""

import math
import time
from unittest.mock import Mock

import pyarrow.dataset as ds
import pytest

from tallyframe import folders
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tallyframe.sources.tables import load, read_table_stream
from tallyframe.streaming import chat, rendering
from tests.awkward import START, timestamp_at
from tests.helpers import (
    create_df,
    get_physical_plan,
    override_spark_conf,
    write_tables,
)

N_BATCHES = 40


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Record the row count of the input files for each table read, and fail on directory listings."""
    row_counts, original_read = [], AppendTable.read

    def read_and_count_rows(table, versions=None):
        df = original_read(table, versions)
        row_counts.append(
            sum(ds.dataset(path).count_rows() for path in df.inputFiles())
        )
        return df

    monkeypatch.setattr(AppendTable, "read", read_and_count_rows)
    monkeypatch.setattr(folders, "list_names", Mock(side_effect=AssertionError))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 1}):
        yield row_counts


def test_upsert_write_amplification_is_logarithmic(spark, tmp_path, rows_read):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], compact_every=4
    )
    for batch_id in range(N_BATCHES):
        table.upsert(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr("id", "id AS n"),
            batch_id,
        )
    assert sum(rows_read) <= N_BATCHES * math.log(N_BATCHES, 4)
    rows_read.clear()
    assert table.read().count() == N_BATCHES and rows_read == [16, 16, 4, 4]


def test_raster_assembly_reads_bounded_rows_per_batch(spark, tmp_path, rows_read):
    requests = [
        (work_id, START, 1, 2, 9, 1.0, 0.0, 0.0) for work_id in range(N_BATCHES)
    ]
    for batch_id in range(N_BATCHES):
        write_tables(
            tmp_path,
            {"row_results": [(batch_id - y, y, 1, 2, [1], START) for y in (0, 1)]},
        )
        time.sleep(0.005)
    results_stream = read_table_stream(
        spark, f"{tmp_path}/row_results.parquet", "row_results", files_per_batch=1
    )
    requests_df = create_df(spark, requests, "render_requests")
    output_dir = f"{tmp_path}/out"
    rendering.start_raster_assembly(
        results_stream, requests_df, output_dir
    ).awaitTermination()
    assert max(rows_read) == 2 and len(rows_read) == 4 * N_BATCHES
    assert rendering.raster_table(spark, output_dir).read().count() == N_BATCHES - 1


def test_overdue_monitor_writes_no_alert_for_complete_render(spark, tmp_path):
    requests = [(work_id, START, 1, 3, 9, 1.0, 0.0, 0.0) for work_id in (0, 1)]
    row_results = [
        (work_id, y, 1, 3, [1], START) for work_id in (0, 1) for y in range(3 - work_id)
    ]
    write_tables(tmp_path, {"row_results": row_results, "render_requests": requests})
    streams = (
        read_table_stream(spark, f"{tmp_path}/{table}.parquet", table)
        for table in ("row_results", "render_requests")
    )
    rendering.start_overdue_monitor(
        *streams, f"{tmp_path}/out", band_rows=2
    ).awaitTermination()
    assert rendering.alert_table(spark, f"{tmp_path}/out").read().collect() == [
        (1, 2, timestamp_at(1), 1)
    ]


def test_chat_batch_time_range_is_pushed_down_to_sessions_scan(spark, small_tables):
    messages_df = create_df(
        spark,
        [(1, timestamp_at(5)), (1, timestamp_at(150))],
        "hub_id bigint, sent_at timestamp_ntz",
    )
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            chat._filter_overlapping_sessions(
                messages_df, load(spark, small_tables, "chat_sessions")
            )
        )
    assert "LessThanOrEqual(connected_at,2025-03-09T02:30)" in plan
    assert "GreaterThan(disconnected_at,2025-03-09T00:05)" in plan
