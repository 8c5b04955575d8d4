"""Tests that reports match hand-computed results on a small synthetic dataset."""

import pytest

from tallyframe.plans.catalog import PLANS
from tests.awkward import (
    HEADER,
    START,
    timestamp_at,
    make_export_line,
    make_name_row,
    make_sheet_line,
)
from tests.helpers import to_multiset, write_tables


def build_numbered_lines(file_id, *lines):
    return [(file_id, line_number, line) for line_number, line in enumerate(lines, 1)]


def build_log_rows(run_id, folder, log_text):
    return [(run_id, folder, line) for line in log_text.split()]


# Several lines are intentionally malformed.
TABLES = {
    "csv_lines": [
        *build_numbered_lines(
            1, "JMÉNO,2016,x,y", '"MA,B",7,3000000000,', "C,+1,2,", 'D",9,9,9'
        ),
        *build_numbered_lines(
            2, make_sheet_line("E", "1", "5"), make_sheet_line("F", " 1", "9"), HEADER
        ),
    ],
    "export_lines": build_numbered_lines(
        3,
        make_export_line('"JAN, ML."', "3", "4"),
        make_export_line("WIDE") + ",5",
        make_export_line('"OPEN'),
    ),
    "name_counts": [
        make_name_row(1, "MA", y2015=2, y2016=1),
        make_name_row(2, "MA", y2015=1, y2016=-4),
        make_name_row(1, "MI", y2015=1, y2016=1),
        make_name_row(1, "E", fill=None, y2016=2),
        make_name_row(1, None, y2016=50),
    ],
    "prefix_requests": [
        (1, "M", None, 2015),
        (2, "", 2016, 3000),
        (3, "M%", None, None),
        (4, "E", 9, 1),
    ],
    "text_lines": [
        (4, 1, START, "MA MI\tMA x"),
        (5, 1, START, "MA"),
        (5, 2, START, None),
    ],
    "input_files": [(1, "top.csv"), (3, "a/e.csv"), (4, "a/b/t.txt"), (9, "a/b/empty")],
    "count_log_lines": build_log_rows(1, "h1", "(a,2) (a,3) (a,7) (a,")
    + build_log_rows(1, "h2", "(a,2) (a,3)")
    + build_log_rows(1, "h3", "(a,8)"),
    "count_runs": [
        (run_id, "out", 7 if run_id < 5 else None, START, timestamp_at(run_id))
        for run_id in range(1, 6)
    ],
    "count_run_lines": build_log_rows(1, "h", "(a,1) (a,2) (b,1)")
    + build_log_rows(2, "h", "(a,02) (b,1)")
    + build_log_rows(3, "h", "(a,2) (c,0)")
    + build_log_rows(4, "h", "(a,9) (b,1)"),
    "chat_messages": [
        (2, 1, timestamp_at(0), timestamp_at(0), None, "é "),
        (2, 1, timestamp_at(0), timestamp_at(0), None, "é "),
        (1, 1, timestamp_at(30), timestamp_at(30), "Al", "hi"),
        (3, 1, timestamp_at(45), timestamp_at(45), "Al", " "),
        (4, 1, timestamp_at(61), timestamp_at(61), "", "x"),
    ],
    "chat_sessions": [
        (1, 1, "c", timestamp_at(0), timestamp_at(30)),
        (2, 1, "c", timestamp_at(0), None),
        (3, 1, "c", timestamp_at(5), timestamp_at(5)),
    ],
    "render_requests": [
        (1, START, 3, 1, 9, 1.0, 0.0, 2.0),
        (2, START, 1, 2, 9, 1.0, 2.0, 0.0),
    ],
    "row_results": [
        (1, 0, 3, 1, [1, 2, 9], timestamp_at(1)),
        (2, 1, 1, 2, [4], timestamp_at(2)),
    ],
}

EXPECTED = {
    "csv_bad_lines": [
        (1, 2, 5, "short", None, None),
        (1, 3, 4, "short", None, None),
        (1, 4, 4, "short", None, None),
        (2, 2, 118, "not_integer", "1900", " 1"),
    ],
    "csv_infer_column_types": [
        (1, 1, "JMÉNO", 2, "string"),
        (1, 2, "2016", 2, "int"),
        (1, 3, "x", 2, "bigint"),
        (1, 4, "y", 0, "string"),
    ],
    "csv_reading_mismatches": [(1, None, 8, False), (2, 5, None, False)],
    "prefix_total_by_label": [("2016", 1, 7)],
    "drop_positions": [("JAN, ML.", "3", *["0"] * 115, "4")],
    "top_names_per_year": [
        ("2015", 1, "MA", 3, 0.75),
        ("2015", 2, "MI", 1, 0.25),
        ("2016", 1, "E", 2, 0.5),
        ("2016", 2, "MA", 1, 0.25),
        ("2016", 3, "MI", 1, 0.25),
    ],
    "name_diversity_per_year": [("2015", 2, 4, 0.811278, 1), ("2016", 3, 4, 1.5, 1)],
    "name_yearly_movers": [
        ("2015", "up", 1, "MA", 3, 3),
        ("2015", "up", 2, "MI", 1, 1),
        ("2016", "up", 1, "E", 2, 2),
        ("2016", "down", 1, "MA", 1, -2),
    ],
    "name_profiles": [
        ("MA", 4, 2015, 2016, 3, 2015, 2015),
        ("MI", 2, 2015, 2016, 1, 2015, 2015),
        ("E", 2, 2016, 2016, 2, 2016, 2016),
    ],
    "prefix_totals_batch": [(1, 2, 4), (2, 3, 0), (3, 0, None), (4, 1, None)],
    "prefix_year_rollup": [
        (prefix, str(year), total)
        for prefix, earlier_year_total, last_two_totals in [
            ("", 0, [4, 0]),
            ("M", 0, [4, -2]),
            ("MA", 0, [3, -3]),
            ("MI", 0, [1, 1]),
            ("E", None, [None, 2]),
        ]
        for year, total in enumerate([earlier_year_total] * 115 + last_two_totals, 1900)
    ],
    "filter_years": [
        (sheet_id, name, year, count)
        for sheet_id, name, earlier_year_count, count_2016 in [
            (1, "MA", 0, 1),
            (2, "MA", 0, -4),
            (1, "MI", 0, 1),
            (1, "E", None, 2),
            (1, None, 0, 50),
        ]
        for year, count in [
            ("1900", earlier_year_count),
            ("1950", earlier_year_count),
            ("2016", count_2016),
        ]
    ],
    "top_words_per_initial": [
        ("M", 1, "MA", 3, 0.75),
        ("M", 2, "MI", 1, 0.25),
        ("x", 1, "x", 1, 1),
    ],
    "name_mentions": [("MA", 4, 3, 2), ("MI", 2, 1, 1), ("E", 2, 0, 0)],
    "initial_shares_compared": [
        ("M", 4, 6, 0.8, 0.75),
        ("x", 1, 0, 0.2, 0),
        ("E", 0, 2, 0, 0.25),
    ],
    "text_folder_scan": [("a", 1, 3, 3, 4), ("a/b", 2, 1, 2, 1)],
    "count_log_gaps": [(1, "a", 2, 3, "repeated"), (1, "a", 4, 6, "lost")],
    "count_log_hourly_growth": [
        (1, "a", "h1", 7, None),
        (1, "a", "h2", 7, 0),
        (1, "a", "h3", 8, 1),
    ],
    "count_log_run_comparison": [
        (1, "out", 7, 2, 4, 2, 0),
        (2, "out", 7, 2, 4, 2, 0),
        (3, "out", 7, 2, 4, 1, 2),
        (4, "out", 7, 2, 4, 1, 1),
        (5, "out", None, 0, 1, 1, 0),
    ],
    "count_runs_consolidate": [("out", "a", 1, 9), ("out", "b", 1, 1)],
    "chat_transcript": [
        (2, 1, timestamp_at(0), 1, ": é "),
        (1, 1, timestamp_at(30), 2, "Al: hi"),
        (4, 1, timestamp_at(61), 3, ": x"),
    ],
    "session_inbox_totals": [
        (1, 1, 5, timestamp_at(0), timestamp_at(0)),
        (2, 3, 14, timestamp_at(0), timestamp_at(61)),
        (3, 0, 0, None, None),
    ],
    "chat_conversations": [
        (1, timestamp_at(0), timestamp_at(30), 2, 2, 1, 1),
        (1, timestamp_at(61), timestamp_at(61), 1, 1, 1, 0),
    ],
    "render_latency_daily": [(START.date(), 2, 1, *[60_000_000] * 3)],
    "raster_preview_levels": [
        (1, 1, 0, 0, 2, 1.5),
        (1, 1, 1, 0, 1, 9),
        (1, 2, 0, 0, 3, 4),
        (2, 1, 0, 0, 1, 4),
    ],
    "raster_publish_images": [(1, 3, 1, 227 + 199, 227 + 2 * 199)],
    # Render 1 samples the points -2, -2/3 and 2/3; render 2 samples -2i and 0.
    "escape_count_histogram": [
        (1, 1, 1, 0.333333),
        (1, 4, 1, 0.666667),
        (1, 9, 1, 1),
        (2, 1, 1, 0.5),
        (2, 9, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(spark, tables, name):
    rows = PLANS[name](spark, tables).collect()
    rounded_rows = (
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in rows
    )
    assert to_multiset(rounded_rows) == to_multiset(EXPECTED[name])
