"""Command-line interface: ``python -m tallyframe COMMAND ...``.

Exits with 0 on success, 1 if the job fails, and 2 (with a usage message) on invalid arguments.
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys
import traceback
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.cluster import create_spark_session
from tallyframe.folders import require_no_overlap
from tallyframe.jobs import chat, counting, names, register, rendering, sheets
from tallyframe.models import era, forecast, generations, render_cost
from tallyframe.plans.catalog import PLANS
from tallyframe.sinks.hourly import RollingPolicy
from tallyframe.sinks.quarantine import count_quarantined_rows
from tallyframe.sources.lines import (
    read_hour_folders,
    read_lines,
    read_numbered_lines,
    read_split_lines,
    read_line_stream,
)
from tallyframe.sources.tables import read_table, read_table_stream
from tallyframe.streaming import chat as chat_streams
from tallyframe.streaming import counting as counting_streams
from tallyframe.streaming import rendering as rendering_streams
from tallyframe.streaming.sheets import start_year_totals

# Duration units and their aliases; a number without a unit means milliseconds.
_UNITS = {
    "milliseconds": ("", "ms", "milli", "millis", "millisecond", "milliseconds"),
    "seconds": ("s", "sec", "secs", "second", "seconds"),
    "minutes": ("m", "min", "minute", "minutes"),
    "hours": ("h", "hour", "hours"),
    "days": ("d", "day", "days"),
}


def parse_duration(text: str) -> str:
    """Convert a duration such as ``10s`` or ``2 min`` to a Spark interval string."""
    if match := re.fullmatch(r"([0-9]+)\s*([a-z]*)", text.strip().lower()):
        for unit, aliases in _UNITS.items():
            if match[2] in aliases:
                return f"{match[1]} {unit}"
    raise ValueError(f"not a duration: {text}")


# A job gets the option ``--<name>`` if its function has a parameter of that name.
_OPTIONS = {
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "prefix": {"help": "the beginning of the names to count (default: MA)"},
    "year": {"type": int, "help": "the year of birth (default: 2016)"},
    "by_label": {
        "action": "store_true",
        "help": "accept any header that has the year once",
    },
    "side": {"type": int, "help": "the side of a tile in pixels (default: 64)"},
    "interval": {
        "type": parse_duration,
        "help": "keep running, and look for new input this often",
    },
}

# Jobs that read any number of text files or directories: command -> (job, reader).
TEXT_JOBS = {
    "prepare-exports": (sheets.prepare_exports, read_split_lines),
    "export-report": (sheets.report_exports, read_lines),
    "year-totals": (sheets.report_year_totals, read_lines),
    "prefix-total": (sheets.report_prefix_total, read_split_lines),
    "combine-sheets": (sheets.combine_sheets, read_split_lines),
    "unpivot-sheets": (sheets.write_cells, read_numbered_lines),
    "compact-counts": (counting.compact_log, read_hour_folders),
    "watch-year-totals": (start_year_totals, read_line_stream),
}

# Jobs that read Parquet tables: command -> (job, {table name: reader}).
TABLE_JOBS = {
    "long-table": (names.write_long_table, {"name_counts": read_table}),
    "extract-prefix": (names.extract_prefix, {"name_counts": read_table}),
    "name-totals": (names.report_name_totals, {"name_counts": read_table}),
    "load-register": (register.load_sheets, {"name_counts": read_table}),
    "learn-generations": (
        generations.train_generation_model,
        {"name_counts": read_table},
    ),
    "learn-forecast": (forecast.train_forecast_model, {"name_counts": read_table}),
    "learn-eras": (era.train_era_model, {"name_counts": read_table}),
    "backfill-hours": (counting.backfill_hours, {"text_lines": read_table}),
    "consolidate-runs": (
        counting.consolidate_runs,
        {"count_runs": read_table, "count_run_lines": read_table},
    ),
    "watch-words": (
        counting_streams.start_word_counts,
        {"text_lines": read_table_stream},
    ),
    "take-in-calls": (rendering.ingest_calls, {"render_calls": read_table}),
    "render": (rendering.write_images, {"render_requests": read_table}),
    "render-tiles": (rendering.write_tiles, {"render_requests": read_table}),
    "render-scanlines": (rendering.write_scanlines, {"render_requests": read_table}),
    "render-views": (rendering.render_with_cache, {"render_requests": read_table}),
    "learn-costs": (render_cost.train_cost_model, {"render_requests": read_table}),
    "watch-requests": (
        rendering_streams.start_image_service,
        {"render_requests": read_table_stream},
    ),
    "repair-rasters": (
        rendering.repair_rasters,
        {"row_results": read_table, "render_requests": read_table},
    ),
    "publish-images": (
        rendering.publish_images,
        {"row_results": read_table, "render_requests": read_table},
    ),
    "watch-rows": (
        rendering_streams.start_raster_assembly,
        {"row_results": read_table_stream, "render_requests": read_table},
    ),
    "watch-overdue": (
        rendering_streams.start_overdue_monitor,
        {"row_results": read_table_stream, "render_requests": read_table_stream},
    ),
    "chat-feed": (
        chat.write_feed,
        {"chat_messages": read_table, "chat_sessions": read_table},
    ),
    "watch-chat": (
        chat_streams.start_feed,
        {"chat_messages": read_table_stream, "chat_sessions": read_table},
    ),
    "watch-traffic": (
        chat_streams.start_hourly_traffic,
        {"chat_messages": read_table_stream},
    ),
}


def _count_initials(
    spark: SparkSession, args: argparse.Namespace
) -> StreamingQuery | None:
    """Count the words in text files by first character, once or as new files arrive."""
    interval = args.discovery_interval
    rolling = RollingPolicy(args.roll_bytes, args.roll_seconds)
    if args.per_batch:
        stream = counting_streams.extract_initials(read_line_stream(spark, args.input))
        interval = None if args.drain else interval
        return counting_streams.start_changed_counts(
            stream, "initial", args.output, interval, args.checkpoint, rolling
        )
    return counting_streams.run_initial_counts(
        spark, args.input, args.output, interval, args.checkpoint, args.drain, rolling
    )


def _count_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the occurrences of each word in text files."""
    lines = read_lines(spark, args.input, recursive=True)
    counting.count_words(
        lines, args.output, RollingPolicy(args.roll_bytes, args.roll_seconds)
    )


def _fetch_image(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export an image stored by `render` or `publish-images` to a new local PNG file."""
    image_row = rendering.read_by_work_id(spark, args.images, args.work_id).first()
    if image_row is None:
        raise LookupError(f"no image for work id {args.work_id}")
    with Path(args.file).open("xb") as file:
        file.write(image_row.png)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of tables and write the result to a new Parquet directory."""
    PLANS[args.name](spark, args.tables).write.parquet(args.output)


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler).replace("`", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in inspect.signature(handler).parameters:
        if option in _OPTIONS:
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    command.set_defaults(run=handler)
    return command


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: value
        for name, value in vars(args).items()
        if name in {*_OPTIONS, "years"}
    }


def _add_text_job(
    subparsers, name: str, job: Callable, reader: Callable[..., DataFrame]
) -> None:
    def run(spark: SparkSession, args: argparse.Namespace):
        return job(reader(spark, args.input), args.output, **_get_job_options(args))

    command = _add_command(subparsers, name, job)
    command.add_argument("input", nargs="+", help="a file or a folder of files")
    command.add_argument("output", help="the output folder")
    command.set_defaults(run=run)


def _add_table_job(
    subparsers, name: str, job: Callable, readers: dict[str, Callable]
) -> None:
    def run(spark: SparkSession, args: argparse.Namespace):
        tables = (
            readers[table](spark, path, table)
            for table, path in zip(readers, args.input)
        )
        return job(*tables, args.output, **_get_job_options(args))

    command = _add_command(subparsers, name, job)
    for table in readers:
        command.add_argument(
            "input", action="append", metavar=table, help="a Parquet table"
        )
    command.add_argument("output", help="the output folder")
    command.set_defaults(run=run)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (job, reader) in TEXT_JOBS.items():
        _add_text_job(subparsers, name, job, reader)

    initials_cmd = _add_command(subparsers, "count-initials", _count_initials)
    for command in (
        initials_cmd,
        _add_command(subparsers, "count-words", _count_words),
    ):
        command.add_argument("--input", action="extend", nargs="+", required=True)
        command.add_argument("--output", required=True)
        for unit, limit in (
            ("bytes", RollingPolicy.max_bytes),
            ("seconds", RollingPolicy.max_seconds),
        ):
            help_text = f"close an output file after so many {unit} (default: {limit})"
            command.add_argument(
                f"--roll-{unit}", type=type(limit), default=limit, help=help_text
            )
    initials_cmd.add_argument(
        "--checkpoint", help="a folder of its own makes a stream count anew"
    )
    initials_cmd.add_argument("--discovery-interval", **_OPTIONS["interval"])
    initials_cmd.add_argument(
        "--drain", action="store_true", help="stop once no new file is left"
    )
    initials_cmd.add_argument(
        "--per-batch",
        action="store_true",
        help="stream one count per batch, not one per word",
    )

    for name, (job, readers) in TABLE_JOBS.items():
        _add_table_job(subparsers, name, job, readers)
    subparsers.choices["extract-prefix"].add_argument(
        "--years", type=int, nargs="+", default=argparse.SUPPRESS, help="default: 2016"
    )

    fetch_cmd = _add_command(subparsers, "fetch-image", _fetch_image)
    fetch_cmd.add_argument("images")
    fetch_cmd.add_argument("work_id", type=int)
    fetch_cmd.add_argument("file")

    query_cmd = _add_command(subparsers, "query", _run_query)
    query_cmd.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "tables", help="the folder that holds each table as <name>.parquet"
    )
    query_cmd.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        spark = create_spark_session(f"tallyframe {args.command}")
        if "input" in args:
            require_no_overlap(spark, args.input, args.output)
        result = args.run(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        if "output" in args:
            for path, n_rows in count_quarantined_rows(spark, args.output).items():
                print(f"quarantined: {n_rows} in {path}", file=sys.stderr)
    except Exception:
        traceback.print_exc()
        return 1
    return 0
