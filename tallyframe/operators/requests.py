"""Validate render requests and parse them from raw calls to the image endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tallyframe.functions.plane import VIEW, is_finite, pixel_count
from tallyframe.operators.keyed import deduplicate
from tallyframe.operators.running import sort_and_number

# Request column -> query parameter name.
_PARAMETERS = {
    "width": "width",
    "height": "height",
    "max_iterations": "maxIterations",
    "zoom": "zoom",
    "offset_x": "offsetX",
    "offset_y": "offsetY",
}
_INTEGER_COLUMNS = ("width", "height", "max_iterations")
_POSITIVE_COLUMNS = (*_INTEGER_COLUMNS, "zoom")
_DIGITS_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Spark orders NaN above infinity, so comparing with infinity catches both.
_STATUS_SQL = """CASE
    WHEN width < 1 OR height < 1 THEN 'bad_size'
    WHEN max_iterations < 1 THEN 'bad_cap'
    WHEN zoom <= 0 OR zoom >= double('inf') THEN 'bad_zoom'
    WHEN greatest(abs(offset_x), abs(offset_y)) >= double('inf') THEN 'bad_offset'
    ELSE 'ok'
END"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return ``(work_id, status, n_pixels)``: ``ok`` and the size, or the first failed check."""
    n_pixels = when(col("status") == "ok", pixel_count()).alias("n_pixels")
    return requests.withColumn("status", expr(_STATUS_SQL)).select(
        "work_id", "status", n_pixels
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(f"{_STATUS_SQL} = 'ok'")


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the rejection ``reason``."""
    return requests.withColumn("reason", expr(_STATUS_SQL)).filter("reason != 'ok'")


def get_distinct_views(requests: DataFrame) -> DataFrame:
    """Group valid requests by view, returning ``n_requests`` and the earliest request's ID."""
    earliest_work_id = F.min(struct("requested_at", "work_id"))["work_id"]
    return (
        filter_valid_requests(requests)
        .groupBy(*VIEW)
        .agg(earliest_work_id.alias("source_work_id"), count("*").alias("n_requests"))
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and parse each into view columns or a rejection ``reason``."""
    raw_params = {
        column: regexp_extract_all(
            "query_string", lit(rf"(?i)(?:\A|&){name}=([^&]*+)"), 1
        )
        for column, name in _PARAMETERS.items()
    }
    parsed = (
        deduplicate(calls, ["call_id"])
        .withColumn(
            "given",
            struct(*(values.alias(column) for column, values in raw_params.items())),
        )
        .withColumns(
            {
                column: _parse_parameter(column, get(f"given.{column}", 0))
                for column in VIEW
            }
        )
    )
    reason = when(col("query_string").isNull(), "no query string")
    for column, name in _PARAMETERS.items():
        reason = (
            reason.when(size(f"given.{column}") == 0, f"{name} is missing")
            .when(size(f"given.{column}") > 1, f"{name} is repeated")
            .when(col(column).isNull(), f"{name} has a bad value")
        )
    accepted_values = {
        column: when(col("reason").isNull(), col(column)) for column in VIEW
    }
    return (
        parsed.withColumn("reason", reason).withColumns(accepted_values).drop("given")
    )


def _parse_parameter(column: str, raw_value: Column) -> Column:
    """Parse a query parameter, returning null if invalid. Adding 0.0 normalises negative zero."""
    if column in _INTEGER_COLUMNS:
        number = when(raw_value.rlike(_DIGITS_PATTERN), raw_value.try_cast("int"))
    else:
        number = when(
            raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double") + 0.0
        )
    in_range = is_finite(number) & ((number > 0) | lit(column not in _POSITIVE_COLUMNS))
    return when(in_range, number)


def assign_work_ids(parsed_calls: DataFrame) -> DataFrame:
    """Convert accepted calls to requests, numbering ``work_id`` from 0 in arrival order."""
    accepted = parsed_calls.filter(col("reason").isNull()).select(
        "call_id", "received_at", *VIEW
    )
    numbered = sort_and_number(accepted, ["received_at", "call_id"], "work_id", start=0)
    return numbered.selectExpr(
        "work_id", "received_at AS requested_at", *VIEW, "call_id"
    )
