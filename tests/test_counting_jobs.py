import pytest

from tallyframe.cli import main
from tallyframe.jobs.counting import (
    backfill_hours,
    compact_log,
    consolidate_runs,
    latest_counts_table,
)
from tallyframe.plans.text import INITIAL_UPDATES_STREAM_SQL, rolling_output_files
from tallyframe.streaming.counting import run_initial_counts
from tests.awkward import timestamp_at
from tests.compare import run_sql
from tests.helpers import (
    HOURLY_FILES_GLOB,
    to_multiset,
    create_df,
    read_quarantine,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


def read_hourly_lines(output) -> list[str]:
    return sorted(read_output_lines(output, HOURLY_FILES_GLOB))


def test_batch_runs_read_recursively_and_preserve_existing_output(tmp_path):
    write_files(tmp_path, {"x/a.txt": "Ab ab,\r\n", "x/sub/b.txt": "Ab", "y.txt": "(x"})
    inputs = ["--input", f"{tmp_path}/x", "--input", f"{tmp_path}/y.txt"]
    arguments = [*inputs, "--output", f"{tmp_path}/out"]
    assert main(["count-initials", *arguments]) == 0
    initials = ["((,1)", "(A,2)", "(a,1)"]
    assert read_hourly_lines(tmp_path / "out") == initials
    assert main(["count-words", *arguments]) == 0
    assert read_hourly_lines(tmp_path / "out") == sorted(
        [*initials, "((x,1)", "(Ab,2)", "(ab,,1)"]
    )


def test_batch_runs_roll_files_at_size_limit(tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": "a b c d e f g"})
    output = tmp_path / "out"
    command = [
        "count-words",
        "--input",
        input_dir,
        "--output",
        str(output),
        "--roll-bytes",
        "12",
    ]
    assert main(command) == 0
    assert len(read_hourly_lines(output)) == 7
    assert max(file.stat().st_size for file in output.glob(HOURLY_FILES_GLOB)) <= 12


@pytest.mark.parametrize(
    ("mode", "first"),
    [([], ["(A,1)", "(A,2)", "(M,1)"]), (["--per-batch"], ["(A,2)", "(M,1)"])],
)
def test_restarted_stream_resumes_counts(tmp_path, mode, first):
    input_dir = write_files(tmp_path / "in", {"1.txt": "ANNA ADAM\nMARIE"})
    output = tmp_path / "out"
    command = ["count-initials", "--input", input_dir, "--output", str(output), *mode]
    assert main([*command, "--discovery-interval", "1s", "--drain"]) == 0
    assert read_hourly_lines(output) == first
    write_files(tmp_path / "in", {"2.txt": "ALEŠ ŠÁRKA"})
    assert main([*command, "--discovery-interval", "1s", "--drain"]) == 0
    assert read_hourly_lines(output) == sorted([*first, "(A,3)", "(Š,1)"])


def test_stream_discovers_new_files_and_second_stream_appends(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"1.txt": "a"})
    output = str(tmp_path / "out")
    query = run_initial_counts(spark, input_dir, output, "100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"new.txt": "a"})
        (tmp_path / "new.txt").rename(tmp_path / "in/2.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_hourly_lines(output) == ["(a,1)", "(a,2)"]
    command = ["count-initials", "--input", input_dir, "--output", output, "--drain"]
    assert (
        main(
            [
                *command,
                "--discovery-interval",
                "1s",
                "--checkpoint",
                f"{tmp_path}/other",
            ]
        )
        == 0
    )
    assert read_hourly_lines(output) == ["(a,1)", "(a,1)", "(a,2)", "(a,2)"]


def test_rolled_files_account_for_every_update(spark, any_tables):
    updates = run_sql(INITIAL_UPDATES_STREAM_SQL, any_tables).to_pylist()
    files = rolling_output_files(spark, any_tables).collect()
    assert sum(file.n_lines for file in files) == len(updates)
    text = "".join("({initial},{n})\n".format(**update) for update in updates)
    assert sum(file.n_bytes for file in files) == len(text.encode())


def test_backfill_is_idempotent_and_updates_only_affected_hours(spark, tmp_path):
    write_files(
        tmp_path,
        {"2025-03-09--00/part-a": "(y,1)\n", "2025-03-09--01/part-b": "(z,9)\n"},
    )
    lines = create_df(
        spark,
        [(1, 1, timestamp_at(5), "a ab"), (2, 1, timestamp_at(150), "a b")],
        "text_lines",
    )
    truncated_lines = lines.withColumn("line", lines["line"].substr(1, 1))
    for input_df in (truncated_lines, lines, lines):
        backfill_hours(input_df, str(tmp_path))
    assert {
        f.name: sorted(read_output_lines(f, "**/part-*"))
        for f in tmp_path.glob("2025*")
    } == {
        "2025-03-09--00": ["(a,2)", "(y,1)"],
        "2025-03-09--01": ["(z,9)"],
        "2025-03-09--02": ["(a,3)", "(b,1)"],
    }


def test_compacts_hourly_partitions_into_latest_counts(spark, tmp_path):
    # The last line is deliberately truncated.
    files = {"2025-01-01--00/p": "(,,9)\n", "2025-01-01--01/p": "(,,10)\n(,,1"}
    run_dir = write_files(tmp_path / "run", files)
    assert main(["compact-counts", run_dir, f"{tmp_path}/out"]) == 0
    latest = latest_counts_table(spark, f"{tmp_path}/out", "string").read()
    assert latest.collect() == [(run_dir, ",", 10, "2025-01-01--01")]
    assert [
        row.line for row in read_quarantine(spark, tmp_path / "out", "lines").collect()
    ] == ["(,,1"]


def test_replay_never_decreases_latest_counts(spark, tmp_path):
    first_batch = create_df(
        spark, [(1, "h2", f"({key},5)") for key in "abcd"], "count_log_lines"
    )
    compact_log(first_batch, str(tmp_path))
    lines = [(1, "h3", "(a,4)"), (1, "h1", "(b,5)"), (1, "h3", "(c,6)")]
    replay_batch = create_df(spark, lines, "count_log_lines")
    expected = [
        (1, "a", 5, "h2"),
        (1, "b", 5, "h1"),
        (1, "c", 6, "h3"),
        (1, "d", 5, "h2"),
    ]
    assert to_multiset(compact_log(replay_batch, str(tmp_path))) == to_multiset(
        expected
    )


def test_latest_run_replaces_input_counts_regardless_of_load_order(spark, tmp_path):
    def load_runs(*runs):
        run_rows = [
            (run_id, "out", source, timestamp_at(0), timestamp_at(minute))
            for run_id, source, minute, _ in runs
        ]
        lines = [
            (run_id, "h", line)
            for run_id, *_, output_text in runs
            for line in output_text.split()
        ]
        tables = create_df(spark, run_rows, "count_runs"), create_df(
            spark, lines, "count_run_lines"
        )
        return to_multiset(
            consolidate_runs(*tables, str(tmp_path)).drop("output_folder")
        )

    first_result = load_runs((1, 7, 10, "(a,1) (a,2) (b,5)"), (2, 8, 10, "(a,10)"))
    assert first_result == to_multiset([("a", 2, 12), ("b", 1, 5)])
    rerun = (3, 7, 20, "(a,3) (c,1)")
    older_run = (4, 7, 5, "(a,99)")
    assert (
        load_runs(rerun)
        == load_runs(rerun, older_run)
        == to_multiset([("a", 2, 13), ("c", 1, 1)])
    )
