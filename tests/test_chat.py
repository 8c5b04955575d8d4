"""Tests for chat delivery, presence and traffic. All messages are synthetic."""

from tallyframe.jobs.chat import write_feed
from tallyframe.operators import delivery
from tallyframe.operators.messages import drop_blank, compute_hourly_traffic
from tallyframe.operators.presence import compute_daily_peak_concurrency
from tallyframe.plans.chat import CHAT_HOURLY_TRAFFIC_STREAM_SQL
from tallyframe.sources.tables import load
from tests.awkward import timestamp_at
from tests.compare import assert_matches_sql
from tests.helpers import to_multiset, create_df


def create_messages_df(spark, *minutes):
    rows = [
        (n, 1, timestamp_at(minute), timestamp_at(0), None, "hi ")
        for n, minute in enumerate(minutes, 1)
    ]
    return create_df(spark, rows, "chat_messages")


def create_sessions_df(spark, *sessions):
    rows = [
        (n, 1, user, timestamp_at(start), end and timestamp_at(end))
        for n, (user, start, end) in enumerate(sessions)
    ]
    return create_df(spark, rows, "chat_sessions")


def test_drop_blank_uses_unicode_whitespace(spark):
    non_blank = [" a", "\N{ZERO WIDTH SPACE}", "\x1c"]
    texts = [None, "", "  ", "\t", "\xa0", "\N{EM SPACE}", "\x85", *non_blank]
    df = create_df(spark, [(text,) for text in texts], "message string")
    assert [row.message for row in drop_blank(df).collect()] == non_blank


def test_sessions_are_half_open_and_exclude_earlier_messages(spark, tmp_path):
    sessions = create_sessions_df(spark, ("a", 0, None), ("b", 20, 30), ("c", 20, 20))
    write_feed(create_messages_df(spark, 1, 2, 3, 4), sessions, str(tmp_path))
    feed = write_feed(create_messages_df(spark, 10, 20, 30), sessions, str(tmp_path))
    expected = [(0, 1, "a", 1), (0, 2, "a", 2), (0, 3, "a", 3), (1, 2, "b", 1)]
    assert to_multiset(feed) == to_multiset((*row, ": hi ") for row in expected)


def test_adjacent_and_overlapping_sessions_have_no_gap(spark):
    intervals = [(0, 10), (10, 30), (15, 20), (40, None), (50, 60)]
    sessions = create_sessions_df(spark, *(("a", *interval) for interval in intervals))
    messages = create_messages_df(spark, 17, 30, 39, 40)
    assert delivery.count_missed_messages(messages, sessions).collect() == [
        (1, "a", timestamp_at(30), timestamp_at(40), 2)
    ]
    expected_counts = [(1, 1, 2, 1), (2, 1, 0, 0), (3, 1, 0, 0), (4, 1, 1, 1)]
    assert to_multiset(
        delivery.count_message_recipients(messages, sessions)
    ) == to_multiset(expected_counts)


def test_daily_peak_can_occur_at_start_of_day(spark):
    sessions = create_sessions_df(spark, ("a", -60, 10), ("b", -30, 20), ("c", 10, 30))
    expected = [
        (1, timestamp_at(-1).date(), 2, timestamp_at(-30)),
        (1, timestamp_at(0).date(), 2, timestamp_at(0)),
    ]
    assert to_multiset(compute_daily_peak_concurrency(sessions)) == to_multiset(
        expected
    )


def test_hourly_traffic_matches_sql_in_batch_mode(spark, awkward_tables):
    traffic = compute_hourly_traffic(load(spark, awkward_tables, "chat_messages"))
    assert_matches_sql(traffic, CHAT_HOURLY_TRAFFIC_STREAM_SQL, awkward_tables)
