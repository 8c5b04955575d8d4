"""Tests for overdue render alerts across micro-batches. All requests and rows are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.sources.tables import read_table_stream
from tallyframe.streaming import rendering
from tests.awkward import START, timestamp_at
from tests.helpers import (
    to_multiset,
    get_physical_plan,
    override_spark_conf,
    write_tables,
)


def build_render_request(work_id, width=1, height=3, requested_at=START):
    return work_id, requested_at, width, height, 9, 1.0, 0.0, 0.0


def row(work_id, y, pixels=(1,), received_at=START):
    return work_id, y, 1, 1, pixels, received_at


@pytest.fixture
def send(spark, tmp_path):
    """Yield a function that runs one batch with four-row bands and returns the terminated query."""

    def run_batch(requests=(), rows=(), output=f"{tmp_path}/out"):
        tables = {"row_results": rows, "render_requests": requests}
        write_tables(tmp_path, tables)
        streams = (
            read_table_stream(spark, f"{tmp_path}/{name}.parquet", name)
            for name in tables
        )
        query = rendering.start_overdue_monitor(*streams, output, band_rows=4)
        query.awaitTermination()
        return query

    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run_batch


def test_plan_has_no_per_band_python_udf(send, capsys):
    send([build_render_request(0)], [row(0, 0)]).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "FlatMapGroups" not in plan


@pytest.mark.parametrize("ansi", [True, False])
def test_handles_nulls_duplicate_ids_and_invalid_rows_across_batches(
    spark, tmp_path, send, ansi
):
    requests = [
        build_render_request(None),
        build_render_request(1),
        build_render_request(1),
        build_render_request(2, requested_at=None),
    ]
    requests += [
        build_render_request(3, height=1),
        build_render_request(4, width=None),
        build_render_request(5, height=0),
    ]
    invalid_rows = [row(1, None), row(1, -1), row(1, 3), row(1, 1, None), row(1, 1, [])]
    invalid_rows += [row(1, 1, [None]), row(1, 1, [1, 1]), row(1, 2, received_at=None)]
    early_rows = [
        row(6, 0),
        row(6, 1, received_at=timestamp_at(2)),
        row(6, 2, [1, 1]),
        row(6, 5),
        row(7, 0),
    ]
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        send(
            requests,
            [row(None, 0), row(1, 0), row(1, 0), row(2, 0), row(3, 0), *invalid_rows],
        )
        send(rows=early_rows)
        send()
        resubmitted_requests = [
            build_render_request(1, width=2),
            build_render_request(3, height=2, requested_at=timestamp_at(5)),
        ]
        send(
            [*resubmitted_requests, build_render_request(6, height=6)],
            [row(None, 1), row(6, 3, received_at=timestamp_at(1))],
        )
    assert to_multiset(rendering.read_alerts(spark, f"{tmp_path}/out")) == to_multiset(
        [
            (None, timestamp_at(1), 1),
            (1, timestamp_at(1), 2),
            (2, None, 3),
            (6, timestamp_at(1), 3),
        ]
    )


def test_early_rows_are_deduplicated_and_buffered_until_request_arrives(
    spark, tmp_path, send
):
    bands = rendering.band_table(spark, f"{tmp_path}/out")
    send(rows=[row(0, 2), row(0, 0), row(0, 2)])
    send(rows=[row(0, 0), row(0, 2)])
    assert [arrival.row for arrival in bands.read().first().early] == [0, 2]
    send([build_render_request(0)])
    assert bands.read().select("missing", "early").collect() == [([1], None)]


def test_batch_pushes_down_id_range_and_writes_only_affected_bands(
    spark, tmp_path, send
):
    bands = rendering.band_table(spark, f"{tmp_path}/out")
    send([build_render_request(work_id) for work_id in range(10)])
    send(rows=[row(5, 0), row(7, 0)])
    changes_df = bands.changes.read([1])
    assert to_multiset(changes_df.select("band.work_id")) == to_multiset([(5,), (7,)])
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(rendering._lookup_band_state(bands, changes_df))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "missing" in line
    ]
    pushed_filters = (
        "GreaterThanOrEqual(band.work_id,5),LessThanOrEqual(band.work_id,7)"
    )
    assert len(scans) == 2 and all(pushed_filters in scan for scan in scans)
    assert plan.index("Exchange hashpartitioning(band") < plan.index("LeftSemi")


def test_resuming_from_checkpoint_fails_without_band_state(tmp_path, send, monkeypatch):
    monkeypatch.setattr(rendering, "checkpoint_of", lambda _: f"{tmp_path}/checkpoint")
    send([build_render_request(0)])
    with pytest.raises(StreamingQueryException, match="lacks earlier batches"):
        send(rows=[row(0, 0)], output=f"{tmp_path}/other")
