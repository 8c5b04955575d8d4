import inspect
import subprocess
import sys
from pathlib import Path

import pytest

from tallyframe import cli


def test_missing_arguments_exit_with_usage_message():
    command = [sys.executable, "-m", "tallyframe", "year-totals", "only-one"]
    root = Path(__file__).parents[1]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=root, timeout=120
    )
    assert result.returncode == 2 and result.stderr.startswith(
        "usage: tallyframe year-totals"
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "prefix-total in",
        "count-initials --input in",
        "count-initials --output out",
        "count-initials --input in --output out --discovery-interval soon",
        "query no_such_query tables out",
    ],
)
def test_invalid_arguments_exit_with_status_2(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(line.split())
    assert exc_info.value.code == 2


def test_missing_input_returns_status_1(spark, tmp_path):
    assert cli.main(["year-totals", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1


@pytest.mark.parametrize(
    ("text", "interval"),
    [("250", "250 milliseconds"), ("10s", "10 seconds"), ("2 Min", "2 minutes")],
)
def test_parse_duration(text, interval):
    assert cli.parse_duration(text) == interval


@pytest.mark.parametrize("command", cli.TABLE_JOBS)
def test_table_commands_match_job_signatures(command):
    job, readers = cli.TABLE_JOBS[command]
    assert list(inspect.signature(job).parameters)[len(readers)] == "output"


def test_named_query_writes_parquet(spark, small_tables, tmp_path):
    assert cli.main(["query", "people_per_year", small_tables, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 117
