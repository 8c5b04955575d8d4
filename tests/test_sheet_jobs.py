"""End-to-end tests for the sheet and export jobs, run through the CLI on real files."""

import csv
from unittest.mock import Mock

import pytest

from tallyframe.cli import main
from tallyframe.jobs.sheets import prepare_exports, report_year_totals
from tallyframe.plans.sheets import (
    CSV_BAD_LINES_SQL,
    PREFIX_TOTAL_JOB_SQL,
    YEAR_TOTALS_JOB_SQL,
)
from tallyframe.sources.sheets import read_prepared_csv
from tallyframe.sources.tables import load
from tallyframe.streaming.sheets import totals_table
from tests.awkward import HEADER, make_export_line, make_sheet_line
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import (
    to_multiset,
    read_quarantine,
    override_spark_conf,
    read_table_rows,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 4000}


def write_text_files(directory, files: dict[str, list[str]]) -> str:
    return write_files(
        directory, {name: "\n".join(lines) + "\n" for name, lines in files.items()}
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def sheets(tmp_path):
    # The footnote line and the line with an unclosed quote are intentionally malformed.
    return write_text_files(
        tmp_path / "sheets",
        {
            "a.csv": [
                HEADER,
                make_sheet_line("MARIE", "3", "40"),
                "footnote",
                make_sheet_line('"MAX'),
            ],
            "b.csv": [make_sheet_line("MAREK", "10", "500")],
        },
    )


def test_totals_from_sample_files_match_reference_sql(small_tables, tmp_path):
    files = {}
    for file_id, _, line in sorted(read_table_rows(small_tables, "csv_lines")):
        files.setdefault(f"{file_id}.csv", []).append(line)
    input_dir = write_text_files(tmp_path / "in", files)
    assert (
        main(
            [
                "year-totals",
                *(f"{input_dir}/{name}" for name in files),
                f"{tmp_path}/years",
            ]
        )
        == 0
    )
    assert main(["prefix-total", input_dir, f"{tmp_path}/prefix"]) == 0
    year_totals = run_sql(YEAR_TOTALS_JOB_SQL, small_tables).to_pylist()
    prefix_total = run_sql(PREFIX_TOTAL_JOB_SQL, small_tables)
    assert read_output_lines(tmp_path / "years") == sorted(
        map("{year}\t{total}".format_map, year_totals)
    )
    assert read_output_lines(tmp_path / "prefix/tuples") == [
        f"(2016,{prefix_total['total'][0]})"
    ]


def test_year_totals_quarantine_bad_lines_and_fail_if_output_exists(
    spark, sheets, output
):
    assert main(["year-totals", sheets, str(output)]) == 0
    assert main(["year-totals", f"{sheets}/b.csv", str(output)]) == 1
    zero_total_lines = (f"{year}\t0" for year in range(1901, 2016))
    assert read_output_lines(output) == ["1900\t14", *zero_total_lines, "2016\t542"]
    (bad_row,) = read_quarantine(spark, output, "lines").collect()
    assert (bad_row.line, bad_row.reason) == (
        "footnote",
        "short",
    ) and bad_row.file_path.endswith("a.csv")


@pytest.mark.parametrize("command", ["year-totals", "prefix-total", "unpivot-sheets"])
def test_strict_mode_fails_on_bad_input_without_writing_output(
    sheets, output, capsys, command
):
    assert main([command, "--strict", sheets, str(output)]) == 1
    assert "BadInputError" in capsys.readouterr().err and not output.exists()


def test_prefix_total_overwrites_both_outputs_and_quarantines_bad_input(
    spark, sheets, output
):
    assert (
        main(["prefix-total", "--year", "1900", "--prefix", "M", sheets, str(output)])
        == 0
    )
    assert read_output_lines(output / "tuples") == ["(1900,3)"]
    assert main(["prefix-total", sheets, str(output)]) == 0
    assert read_output_lines(output / "csv") == ["sum(2016)", "40"]
    assert read_output_lines(output / "tuples") == ["(2016,40)"]
    assert read_quarantine(spark, output, "files").collect() == [
        ("b.csv", None, "no_header")
    ]
    malformed_df = read_quarantine(spark, output, "lines").drop("line")
    assert malformed_df.collect() == [("a.csv", 4, "broken_quoting")]


def test_combine_sheets_aligns_columns_by_header(spark, tmp_path, output):
    files = {
        "a": ["JMÉNO,2001,2000", "A,1,2"],
        "b": ["JMÉNO,2000", "B,5"],
        "c": ["JMÉNO,x", "C,9"],
    }
    assert (
        main(["combine-sheets", write_text_files(tmp_path / "in", files), str(output)])
        == 0
    )
    assert read_output_lines(output) == [
        "year,n_files,n_cells,total",
        "2000,2,2,7",
        "2001,1,1,1",
    ]
    assert read_quarantine(spark, output, "files").collect() == [
        ("c", "JMÉNO,x", "unexpected_header")
    ]


def test_unpivot_sheets_writes_cells_table(spark, sheets, output, capsys):
    assert main(["unpivot-sheets", sheets, str(output)]) == 0
    assert f"quarantined: 1 in {output}" in capsys.readouterr().err
    assert spark.read.parquet(f"{output}/cells").count() == 3 * 117
    assert [row[:2] for row in read_quarantine(spark, output, "lines").collect()] == [
        ("a.csv", 3)
    ]


def test_streaming_year_totals_accumulate_across_runs(spark, sheets, tmp_path, output):
    assert main(["watch-year-totals", sheets, str(output)]) == 0
    write_text_files(
        tmp_path / "sheets", {"c.csv": [make_sheet_line("EVA", "0", "1000"), ""]}
    )
    assert main(["watch-year-totals", sheets, str(output)]) == 0
    totals_df = totals_table(spark, str(output)).read().filter("total != 0")
    assert to_multiset(totals_df) == to_multiset([("1900", 14, 3), ("2016", 1542, 4)])
    assert to_multiset(
        read_quarantine(spark, output, "lines").select("line")
    ) == to_multiset([("footnote",), ("",)])


def test_prepare_exports_preserves_line_order_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    valid_lines = [f'"N,{n}",a,"b,b", {n},c,d\r' for n in range(500)]
    edge_case_lines = ["a,b,c,d", 'x",1,2,3,4', "A,,,,"]
    input_dir = write_text_files(
        tmp_path / "in", {"long.csv": valid_lines, "odd.csv": edge_case_lines}
    )
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        assert [
            main(["prepare-exports", input_dir, str(output)]) for _ in range(2)
        ] == [0, 0]
    assert len(list(output.glob("file_id=long.csv/*/part-*"))) > 1
    expected = [f'"N,{n}", {n}' for n in range(500)]
    assert read_output_lines(output, "file_id=long.csv/*/part-*") == expected
    assert read_output_lines(output, "file_id=odd.csv/*/part-*") == ["A"]
    assert to_multiset(
        read_quarantine(spark, output, "lines").drop("line")
    ) == to_multiset([("odd.csv", 1, "short"), ("odd.csv", 2, "broken_quoting")])


def test_export_report_end_to_end(spark, tmp_path, output):
    valid_lines = [make_export_line('"MAX, ""M"""', '"3"'), make_export_line("EVA")]
    lines = [*valid_lines, make_export_line("MAJA", "x"), "a,b", '"']
    assert (
        main(
            [
                "export-report",
                write_text_files(tmp_path / "in", {"a.csv": lines}),
                str(output),
            ]
        )
        == 0
    )
    report = read_output_lines(output / "report")
    assert report[:3] == [
        "year,total,prefix_total,prefix_share",
        "1900,4,3,0.75",
        "1901,0,0,",
    ]
    header, *records = csv.reader(read_output_lines(output / "records"))
    assert header == HEADER.split(",")
    assert [(r[0], r[1], len(r)) for r in records] == [
        ('MAX, "M"', "3", 118),
        ("EVA", "1", 118),
    ]
    reasons = [row.reason for row in read_quarantine(spark, output, "lines").collect()]
    assert sorted(reasons) == ["broken_quoting", "field_count", "not_integer"]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_unordered_lines_are_written_in_order(spark, output, id_type):
    line_no_expr = "id * 37 % 400"
    lines_df = spark.range(400).selectExpr(
        f"{id_type}(id % 2) AS file_id",
        f"{line_no_expr} AS line_no",
        f"({line_no_expr}) || ',,,,' AS line",
    )
    prepare_exports(lines_df, str(output))
    assert read_output_lines(output / "file_id=1") == [str(n) for n in range(1, 400, 2)]


@pytest.mark.parametrize("target", ["sheets", ".", "sheets/../sheets/inner"])
def test_rejects_output_path_overlapping_input(sheets, tmp_path, target):
    assert main(["prepare-exports", sheets, f"{tmp_path}/{target}"]) == 1
    assert sorted(path.name for path in (tmp_path / "sheets").iterdir()) == [
        "a.csv",
        "b.csv",
    ]


def test_jobs_read_multipart_export_without_checkpointing_full_input(
    spark, tmp_path, monkeypatch
):
    header = ",".join(["JMÉNO", "x", "y", *HEADER.split(",")[1:], "z", "sum"])
    records = [
        make_export_line("MARIE" if n % 2 else "EVA", "1", str(n)) for n in range(300)
    ]
    exports_dir = write_text_files(tmp_path / "in", {"a b.csv": [header, *records]})
    sheets_dir = f"{tmp_path}/sheets"
    checkpoint_row_counts = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_and_record_count(df):
        checkpoint_row_counts.append(
            (checkpointed_df := original_checkpoint(df)).count()
        )
        return checkpointed_df

    with monkeypatch.context() as patch, override_spark_conf(spark, SMALL_SPLITS_CONF):
        patch.setattr(type(spark.range(0)), "checkpoint", checkpoint_and_record_count)
        assert main(["prepare-exports", exports_dir, sheets_dir]) == 0
        assert main(["prefix-total", "--strict", sheets_dir, f"{tmp_path}/prefix"]) == 0
        assert (
            main(
                [
                    "combine-sheets",
                    f"{sheets_dir}/file_id=a b.csv",
                    f"{tmp_path}/combined",
                ]
            )
            == 0
        )
    assert main(["year-totals", sheets_dir, f"{tmp_path}/years"]) == 0
    assert (
        len(list(tmp_path.glob("sheets/*/*/part-*"))) > 5
        and max(checkpoint_row_counts) <= 117
    )
    assert read_output_lines(tmp_path / "prefix/tuples") == ["(2016,22500)"]
    assert read_output_lines(tmp_path / "combined")[1::116] == [
        "1900,1,300,300",
        "2016,1,300,44850",
    ]
    assert read_quarantine(spark, tmp_path / "combined", "files").isEmpty()
    assert read_output_lines(tmp_path / "years")[::116] == ["1900\t300", "2016\t44850"]
    assert (
        read_prepared_csv(spark, sheets_dir).groupBy().sum("2016").first()[0] == 44850
    )


def test_prefix_total_by_label_reports_source_line_numbers_across_splits(
    spark, tmp_path, output
):
    # The line with an unclosed quote is intentionally malformed.
    large_file_lines = [
        '"JMÉNO",2017,"2016"',
        *["MARIE,5,1"] * 2000,
        '"MAX,1,1',
        "MAJA,7",
        "EVA,1,1",
    ]
    files = {
        "a": large_file_lines,
        "b": ["JMÉNO,2016", '"MA,X",-3'],
        "c": ["JMÉNO,2016,2016", "MA,9,9"],
    }
    input_dir = write_text_files(tmp_path / "in", files)
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        assert (
            main(
                ["prefix-total", "--by-label", input_dir, f"{input_dir}/a", str(output)]
            )
            == 0
        )
    assert read_output_lines(output / "csv") == ["sum(2016)", "3997"]
    assert [
        row.file_id for row in read_quarantine(spark, output, "files").collect()
    ] == ["c"]
    assert [row[:2] for row in read_quarantine(spark, output, "lines").collect()] == [
        ("a", 2002)
    ] * 2


def test_failed_year_totals_job_leaves_no_partial_output_and_can_be_rerun(
    sheets, output, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("tallyframe.jobs.sheets.quarantine", Mock(side_effect=OSError))
        assert main(["year-totals", sheets, str(output)]) == 1
    assert [path.name for path in output.parent.iterdir()] == ["sheets"]
    assert main(["year-totals", sheets, str(output)]) == 0


def test_quarantine_records_every_bad_line_with_occurrence_count(
    spark, awkward_tables, output
):
    report_year_totals(
        load(spark, awkward_tables, "csv_lines").select("line"), str(output)
    )
    exploded_df = read_quarantine(spark, output, "lines").selectExpr(
        "*", "explode(sequence(1, n_copies))"
    )
    expected_sql = f"SELECT * EXCLUDE (file_id, line_no) FROM ({CSV_BAD_LINES_SQL})"
    assert_matches_sql(
        exploded_df.drop("line", "n_copies", "col"), expected_sql, awkward_tables
    )


def test_every_input_line_is_prepared_or_quarantined(spark, awkward_tables, output):
    lines_df = load(spark, awkward_tables, "export_lines")
    prepared_df = prepare_exports(lines_df, str(output))
    combined_df = prepared_df.unionByName(
        read_quarantine(spark, output, "lines").drop("reason")
    )
    assert to_multiset(combined_df.drop("line")) == to_multiset(lines_df.drop("line"))
