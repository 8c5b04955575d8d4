import csv

import pytest

from tallyframe.jobs import names
from tallyframe.jobs.register import load_sheets, register_table
from tallyframe.plans.names import NAME_REGISTER_MERGE_SQL
from tallyframe.sinks.commits import KeyedTable
from tallyframe.sources.tables import load
from tests.awkward import make_name_row
from tests.compare import assert_matches_sql
from tests.helpers import (
    to_multiset,
    create_df,
    get_physical_plan,
    override_spark_conf,
    read_output_lines,
)


@pytest.fixture
def sheets(spark, awkward_tables):
    return load(spark, awkward_tables, "name_counts")


def test_read_long_table_prunes_year_partitions(spark, sheets, tmp_path):
    names.write_long_table(sheets.select(*sheets.columns[:14]), str(tmp_path))
    result_df = names.read_long_table(spark, str(tmp_path), [1900])
    assert to_multiset(result_df.drop("year")) == to_multiset(
        sheets.select("sheet_id", "given_name", "y1900")
    )
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(result_df)


def test_extract_prefix_preserves_special_characters(spark, tmp_path):
    given_names = ['MA,"X" ', "MA\nX", "MA\rX", "MA\\", 'MA\\"', "MAŽ\t"]
    rows = [make_name_row(1, name, y2016=None) for name in [*given_names, "EVA", None]]
    sheets_df = create_df(spark, rows, "name_counts")
    names.extract_prefix(sheets_df, str(tmp_path), "E")
    names.extract_prefix(sheets_df.coalesce(1), str(tmp_path))
    (part_path,) = tmp_path.glob("part-*")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert (header, records) == (
        ["sheet_id", "given_name", "y2016"],
        [["1", n, ""] for n in given_names],
    )
    with pytest.raises(ValueError, match="2017"):
        names.extract_prefix(sheets_df, str(tmp_path), years=[2017])


def test_name_totals_are_sorted_within_and_across_files(spark, small_tables, tmp_path):
    sheets_df = load(spark, small_tables, "name_counts")
    output = tmp_path / "totals"
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        totals = sorted(names.report_name_totals(sheets_df, str(output)).collect())
    assert len(list(output.glob("part-*"))) > 1
    assert read_output_lines(output) == [
        f"{name}\t{'' if n is None else n}" for name, n, _ in totals
    ]
    with pytest.raises(FileExistsError):
        names.report_name_totals(sheets_df, str(output))


def test_register_loads_are_atomic_and_idempotent(
    spark, sheets, awkward_tables, tmp_path, monkeypatch
):
    path = str(tmp_path)
    load_sheets(sheets.filter("sheet_id IN (1, 4)"), path)
    snapshot = to_multiset(register_table(spark, path).read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        load_sheets(sheets, path)
    assert to_multiset(register_table(spark, path).read()) == snapshot
    for predicate in ("sheet_id IN (1, 2)", "true", "sheet_id = 3"):
        load_sheets(sheets.filter(predicate), path)
    assert_matches_sql(
        register_table(spark, path).read(), NAME_REGISTER_MERGE_SQL, awkward_tables
    )
