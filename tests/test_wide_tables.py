"""Tests for reading name-count CSV files and reshaping wide tables."""

import pytest

from tallyframe.operators import keyed, labelled, positional, wide
from tallyframe.sources.sheets import read_positional_csv, read_wide_csv
from tests.helpers import to_multiset, create_df, write_files

YEARS = range(2014, 2017)
HEADER = "JMÉNO,2014,2015,2016\n"
SHEETS = {
    "a.csv": HEADER
    + "MARIE,5,6,7\nMARTIN,1,0,3\nMÁŠA,2,2,2\nJAN,10,20,30\nANNA MARIE,0,1,1\n",
    "b.csv": "\N{BOM}"
    + (HEADER + "MARIE,1,1,1\nmarek,4,4,4\nŠÁRKA,0,0,9\n").replace("\n", "\r\n"),
}


@pytest.fixture
def sheets(spark, tmp_path):
    return read_wide_csv(spark, write_files(tmp_path, SHEETS))


def test_wide_reader_infers_schema_and_matches_positional_reader(
    spark, sheets, tmp_path
):
    assert sheets.dtypes == [
        ("JMÉNO", "string"),
        ("2014", "int"),
        ("2015", "int"),
        ("2016", "int"),
    ]
    assert to_multiset(read_positional_csv(spark, str(tmp_path), YEARS)) == to_multiset(
        sheets
    )


def test_year_totals_are_sorted_and_match_across_aggregation_methods(sheets):
    expected = [("2014", 23), ("2015", 34), ("2016", 57)]
    unpivoted_df = wide.unpivot_years(sheets)
    assert unpivoted_df.count() == 24
    assert wide.people_per_year(sheets).collect() == expected
    assert to_multiset(keyed.sum_by_key(unpivoted_df, "year", "n")) == to_multiset(
        expected
    )
    assert wide.sum_year_columns(sheets).first().asDict() == {
        f"sum({year})": total for year, total in expected
    }


def test_prefixes_are_matched_literally(sheets):
    assert wide.count_people_with_prefix(sheets, name="JMÉNO").collect() == [
        ("2016", 11)
    ]
    assert wide.count_people_with_prefix(sheets, "M_", name="JMÉNO").collect() == []


def test_unmatched_prefix_returns_no_year_totals_and_null_column_sum(sheets):
    empty_df = wide.filter_prefix(sheets, "JMÉNO", "ZZ")
    assert wide.people_per_year(empty_df).collect() == []
    assert wide.sum_year_columns(empty_df, [2016]).collect() == [(None,)]


def test_totals_do_not_overflow_int32(spark):
    df = create_df(spark, [("EVA", 2**31 - 1)] * 2, "given_name string, y1900 int")
    assert wide.people_per_year(df).collect() == [("1900", 4294967294)]


def test_select_years_rejects_unknown_year(sheets):
    with pytest.raises(ValueError, match="1999"):
        wide.select_years(sheets, [2016, 1999])


def test_wide_reader_unquotes_fields_and_reads_missing_values_as_null(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": HEADER + '"EVA, ""A""",1,,3\n"",1,2,3\n,1,2\n'}
    )
    expected = [('EVA, "A"', 1, None, 3), ("", 1, 2, 3), (None, 1, 2, None)]
    assert read_wide_csv(spark, input_dir).collect() == expected


def test_wide_reader_rejects_reordered_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {**SHEETS, "c.csv": "JMÉNO,2016,2015,2014\nEVA,1,2,3\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_wide_csv(spark, input_dir).collect()


@pytest.mark.parametrize(
    "line", ["EVA,1,2", "EVA,1,,3", "EVA,1,x,3", '"EVA, ANNA",1,2,3']
)
def test_positional_reader_rejects_malformed_line_despite_column_pruning(
    spark, tmp_path, line
):
    input_dir = write_files(tmp_path, {"a.csv": f"JAN,1,2,3,99\n{line}\n"})
    assert read_positional_csv(spark, input_dir, YEARS, strict=False).collect() == [
        ("JAN", 1, 2, 3)
    ]
    with pytest.raises(Exception, match="line in .*a.csv"):
        read_positional_csv(spark, input_dir, YEARS).count()


def test_position_and_label_totals_are_compared_when_no_file_has_a_header(spark):
    lines_df = create_df(spark, [(1, 1, "EVA,1,2,3"), (2, 1, "")], "csv_lines")
    expected = [(1, 3, None, False), (2, None, None, True)]
    assert to_multiset(
        labelled.compare_position_and_label_totals(lines_df, 2016, YEARS)
    ) == to_multiset(expected)


def test_parse_counts(spark):
    raw_df = create_df(spark, [("+07",), (None,), (" 7",)], "n string")
    assert positional.parse_counts(raw_df, ["n"], strict=False).collect() == [
        (7,),
        (None,),
        (None,),
    ]
    with pytest.raises(Exception, match="column n is not an integer"):
        positional.parse_counts(raw_df, ["n"]).collect()


def test_split_fields_treats_separator_as_literal(spark):
    lines_df = create_df(spark, [("a|b.c||",)], "line string")
    assert positional.split_fields(lines_df, "|").first().fields == ["a", "b.c", "", ""]


def test_drop_columns_by_position_removes_extra_export_columns(spark):
    schema = ", ".join(f"c{i} string" for i in range(8))
    raw_df = create_df(spark, [tuple("EVA,a,b,1,2,3,c,d".split(","))], schema)
    assert wide.drop_positions(raw_df).collect() == [("EVA", "1", "2", "3")]


def test_sort_by_key_uses_binary_ordering(spark):
    keys = ["", "10", "9", "Z", "a", "Č", "Ａ", "😀"]
    df = create_df(spark, [(key,) for key in reversed(keys)], "key string")
    assert [row.key for row in keyed.sort_by_key(df, "key").collect()] == keys
