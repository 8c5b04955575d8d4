import itertools
import re
from unittest.mock import DEFAULT, Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe import folders
from tallyframe.sinks import files, hourly
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tests.helpers import (
    HOURLY_FILES_GLOB,
    to_multiset,
    create_df,
    override_spark_conf,
    read_output_lines,
)

KEY_COUNT_SCHEMA = "key string, n bigint"


def test_line_formats(spark, tmp_path):
    pairs_df = create_df(
        spark, [("1900", 18), ("Č,(", None)], KEY_COUNT_SCHEMA
    ).coalesce(1)
    files.write_key_value(pairs_df, f"{tmp_path}/tabs")
    files.write_tuples(pairs_df, f"{tmp_path}/tuples")
    files.write_csv(pairs_df, f"{tmp_path}/csv")
    assert read_output_lines(tmp_path / "tabs") == ["1900\t18", "Č,(\t"]
    assert read_output_lines(tmp_path / "tuples") == ["(1900,18)", "(Č,(,)"]
    assert read_output_lines(tmp_path / "csv") == ["key,n", "1900,18", '"Č,(",']
    with pytest.raises(Exception, match="already exists"):
        files.write_key_value(pairs_df, f"{tmp_path}/tabs")


def test_repeated_writes_append_to_hourly_partition(spark, tmp_path):
    for _ in range(2):
        hourly.write_hourly(
            create_df(spark, [("(Č,65)",)], "line string"), str(tmp_path)
        )
    assert read_output_lines(tmp_path, HOURLY_FILES_GLOB) == ["(Č,65)"] * 2
    assert hourly.hour_of(86_400 + 3599) == "1970-01-02--00"


def test_files_roll_at_one_mebibyte(spark, tmp_path):
    lines_df = spark.range(300_000, numPartitions=1).selectExpr(
        "concat('(Ž,', id, ')') AS line"
    )
    hourly.write_hourly(lines_df, str(tmp_path), hourly.RollingPolicy(clock=float))
    sizes = [path.stat().st_size for path in sorted(tmp_path.glob(HOURLY_FILES_GLOB))]
    assert len(sizes) == 4 and all(2**20 - 12 < size <= 2**20 for size in sizes[:-1])
    assert read_output_lines(tmp_path, HOURLY_FILES_GLOB) == [
        f"(Ž,{n})" for n in range(300_000)
    ]


def test_files_roll_after_ten_seconds():
    rolled_files = hourly.RollingPolicy(clock=itertools.count(step=4).__next__).cut(
        [b"a\n"] * 5
    )
    assert [content for _, content in rolled_files] == [b"a\na\na\n", b"a\na\n"]


@given(st.lists(st.lists(st.integers(0, 30), max_size=6)), st.integers(1, 40))
def test_rolling_policy_respects_line_boundaries_and_size_limit(
    line_lengths, max_bytes
):
    chunks = [b"".join(b"x" * n + b"\n" for n in group) for group in line_lengths]
    contents = [content for _, content in hourly.RollingPolicy(max_bytes).cut(chunks)]
    assert b"".join(contents) == b"".join(chunks)
    assert all(
        c.endswith(b"\n") and (len(c) <= max_bytes or c.count(b"\n") == 1)
        for c in contents
    )


def write_across_hour_boundary(spark, output, start_epoch_seconds):
    """Write 40 single-line files, advancing a fake clock by one second per line."""
    lines_df = spark.range(10, 50, numPartitions=1).selectExpr("string(id) AS line")
    policy = hourly.RollingPolicy(
        max_bytes=3, clock=iter(range(start_epoch_seconds, 10**9)).__next__
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    ):
        hourly.write_hourly(lines_df, str(output), policy, "batch")


def test_write_across_hour_boundary_commits_each_partition_with_one_rename(
    spark, tmp_path, monkeypatch
):
    move_spy = Mock(wraps=folders.move)
    monkeypatch.setattr(folders, "move", move_spy)
    write_across_hour_boundary(spark, tmp_path, 3590)
    assert read_output_lines(tmp_path / "1970-01-01--00/batch") == [
        str(n) for n in range(10, 20)
    ]
    assert read_output_lines(tmp_path / "1970-01-01--01/batch") == [
        str(n) for n in range(20, 50)
    ]
    assert (len(list(tmp_path.glob(HOURLY_FILES_GLOB))), move_spy.call_count) == (40, 2)


def test_replay_completes_partially_committed_hourly_write(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            folders,
            "move",
            Mock(wraps=folders.move, side_effect=[DEFAULT, InterruptedError]),
        )
        write_across_hour_boundary(spark, tmp_path, 3590)
    assert len(read_output_lines(tmp_path, HOURLY_FILES_GLOB)) == 10
    write_across_hour_boundary(spark, tmp_path, 10**6)
    assert read_output_lines(tmp_path, HOURLY_FILES_GLOB) == [
        str(n) for n in range(10, 50)
    ]


def test_append_is_atomic_and_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(1), 0)
    table.append(spark.range(5, 9), 0)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(9).filter("assert_true(id < 8, 'made-up failure') IS NULL")
        )
    assert table.read().collect() == [(0,)]
    table.append(spark.range(1, 2))
    assert (table.versions(), to_multiset(table.read())) == (
        [0, 1],
        to_multiset([(0,), (1,)]),
    )


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], compact_every=2)
    expected = {}
    for changes in [{"a": 1, None: 1}, {"a": None, "b": 2}, {}, {None: 4}, {"b": 0}]:
        table.upsert(create_df(spark, list(changes.items()), KEY_COUNT_SCHEMA))
        expected |= changes
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/merged-2/version=1")
    ) == to_multiset([(None, 4)])
    assert {
        re.search(r"[\w-]+/version=\d", path)[0] for path in table.read().inputFiles()
    } == {
        "merged-4/version=0",
        "changes/version=4",
    }
