"""Tests that streaming results are independent of arrival order, batch boundaries and crashes."""

from __future__ import annotations

import inspect
import itertools
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.plans.catalog import PLANS, get_reference_sql
from tallyframe.sinks import hourly
from tallyframe.streaming.batches import checkpoint_of
from tests.awkward import TABLES
from tests.compare import assert_matches_sql
from tests.helpers import override_spark_conf, write_tables

UPSERT_PATCH_TARGET = "tallyframe.sinks.commits.KeyedTable.upsert"

# Stream name -> (streaming source tables, patch target used to inject a mid-batch crash).
STREAMS = {
    "year_totals_stream": (["csv_lines"], UPSERT_PATCH_TARGET),
    "initial_counts_stream": (["text_lines"], "tallyframe.folders.move"),
    "initial_updates_stream": (["text_lines"], UPSERT_PATCH_TARGET),
    "word_counts_upsert_stream": (["text_lines"], UPSERT_PATCH_TARGET),
    "render_images_stream": (
        ["render_requests"],
        "tallyframe.sinks.commits.write_once",
    ),
    "raster_gather_stream": (
        ["row_results"],
        "tallyframe.operators.results.raster_strips",
    ),
    "render_overdue_stream": (["row_results", "render_requests"], UPSERT_PATCH_TARGET),
    "message_feed_stream": (["chat_messages"], "tallyframe.streaming.chat.fan_out"),
    "chat_hourly_traffic_stream": (["chat_messages"], UPSERT_PATCH_TARGET),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's last write and its commit."""
    commits_dir = Path(checkpoint_of(str(output_dir))) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def simulate_crash(*_args, **_options):
    raise RuntimeError("a crash made up for the test")


def test_every_stream_is_covered():
    assert set(STREAMS) == {name for name in PLANS if name.endswith("_stream")}


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_reference_sql_after_crash_and_replay(
    spark, tmp_path, monkeypatch, name
):
    plan = PLANS[name]
    output_dir = tmp_path / "output"
    streaming_tables, crash_target = STREAMS[name]
    hours = (f"2030-01-01--{hour:02d}" for hour in itertools.count())
    monkeypatch.setattr(
        inspect.getmodule(plan), "scratch_path", lambda *_: str(output_dir)
    )
    shuffled_rows = {
        table: random.Random(7).sample(TABLES[table], len(TABLES[table]))
        for table in streaming_tables
    }
    tables = write_tables(
        tmp_path,
        {
            table: rows
            for table, rows in TABLES.items()
            if table not in streaming_tables
        },
    )

    def run_at_next_hour():
        monkeypatch.setattr(hourly, "hour_of", next(hours).format)
        with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
            return plan(spark, tables)

    def append_chunk_and_run(chunk_index: int):
        write_tables(
            tmp_path,
            {table: rows[chunk_index::3] for table, rows in shuffled_rows.items()},
        )
        return run_at_next_hour()

    append_chunk_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(crash_target, simulate_crash)
        append_chunk_and_run(1)
    append_chunk_and_run(2)
    delete_last_commit(output_dir)
    assert_matches_sql(run_at_next_hour(), get_reference_sql(name), tables)
