"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.wide import YEARS
from tallyframe.sources.lines import create_file_stream_reader

_NUMBERED_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
_COUNT_LINES_SCHEMA = "run_id bigint, hour_folder string, line string"

SCHEMAS = {
    "input_files": "file_id bigint, file_path string",
    "csv_lines": _NUMBERED_LINES_SCHEMA,
    "export_lines": _NUMBERED_LINES_SCHEMA,
    "name_counts": "sheet_id bigint, given_name string, "
    + ", ".join(f"y{y} int" for y in YEARS),
    "prefix_requests": "request_id bigint, name_prefix string, first_year int, last_year int",
    "text_lines": "file_id bigint, line_no bigint, arrived_at timestamp_ntz, line string",
    "count_log_lines": _COUNT_LINES_SCHEMA,
    "count_run_lines": _COUNT_LINES_SCHEMA,
    "count_runs": (
        "run_id bigint, output_folder string, input_id bigint, "
        "started_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "render_calls": "call_id bigint, received_at timestamp_ntz, query_string string",
    "render_requests": (
        "work_id bigint, requested_at timestamp_ntz, width int, height int, "
        "max_iterations int, zoom double, offset_x double, offset_y double"
    ),
    "row_results": (
        "work_id bigint, y int, width int, height int, pixels array<int>, "
        "received_at timestamp_ntz"
    ),
    "chat_sessions": (
        "session_id bigint, hub_id bigint, client_id string, "
        "connected_at timestamp_ntz, disconnected_at timestamp_ntz"
    ),
    "chat_messages": (
        "msg_id bigint, hub_id bigint, sent_at timestamp_ntz, logged_at timestamp_ntz, "
        "sender string, message string"
    ),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, reading each file once."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir}/{name}.parquet", name)


def load_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Streaming version of `load`. Spark needs a glob pattern to stream a single file."""
    return read_table_stream(spark, f"{tables_dir}/{{{name}}}.parquet", name)
