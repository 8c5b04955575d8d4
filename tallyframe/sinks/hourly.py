"""Write text lines to hourly directories named ``yyyy-MM-dd--HH``.

Each write is staged in ``_writes/<id>``, which is hidden from readers. The files for each hour
are then published as ``<hour>/<id>`` with a single rename. The staging directory remains as a
commit marker: retrying with the same id only publishes the remaining files, so writes are
idempotent even when replayed in a later hour.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe import folders
from tallyframe.sinks.commits import write_once


@dataclass(frozen=True)
class RollingPolicy:
    """Size and age limits for output files. Files also close when the hour or the write ends."""

    max_bytes: int = 1 << 20
    max_seconds: float = 10.0
    clock: Callable[[], float] = time.time

    def cut(self, chunks: Iterable[bytes]) -> Iterator[tuple[str, bytes]]:
        """Regroup chunks of complete lines into files, yielding ``(hour opened, content)`` pairs.

        A file exceeds ``max_bytes`` only if it consists of a single oversized line.
        """
        buffer, opened_at = b"", 0.0
        for chunk in chunks:
            now = self.clock()
            should_roll = now - opened_at >= self.max_seconds or hour_of(
                now
            ) != hour_of(opened_at)
            if buffer and should_roll:
                yield hour_of(opened_at), buffer
            if should_roll or not buffer:
                buffer, opened_at = b"", now
            buffer += chunk
            while len(buffer) >= self.max_bytes:
                end = (
                    buffer.rfind(b"\n", 0, self.max_bytes) + 1 or buffer.find(b"\n") + 1
                )
                yield hour_of(opened_at), buffer[:end]
                buffer, opened_at = buffer[end:], now
        if buffer:
            yield hour_of(opened_at), buffer


def hour_of(seconds: float) -> str:
    """Return the hourly directory name, in UTC, for a Unix timestamp."""
    return time.strftime("%Y-%m-%d--%H", time.gmtime(seconds))


def write_hourly(
    lines: DataFrame,
    path: str,
    policy: RollingPolicy = RollingPolicy(),
    write_id: str | None = None,
) -> None:
    """Append the ``line`` column, partitioning files by the hour in which they were opened."""
    write_id = write_id or uuid.uuid4().hex
    file_contents = _build_file_contents(lines, policy)
    for hour, staged_path in _stage_lines(
        file_contents, f"{path}/_writes/{write_id}", maxRecordsPerFile=1
    ):
        folders.move(lines.sparkSession, staged_path, f"{path}/{hour}/{write_id}")


def overwrite_hourly_folders(lines: DataFrame, path: str, name: str) -> None:
    """Write each ``line`` to the subdirectory ``name`` of its ``hour_folder``.

    For the affected hours, any existing subdirectory with that name is moved to this write's
    staging directory. Other subdirectories and other hours are unchanged.
    """
    spark = lines.sparkSession
    staging_dir = f"{path}/_writes/{uuid.uuid4().hex}"
    rebalanced = lines.select("line", "hour_folder").hint("rebalance", "hour_folder")
    for hour, staged_path in _stage_lines(rebalanced, staging_dir):
        target_path = f"{path}/{hour}/{name}"
        if folders.exists(spark, target_path):
            folders.move(spark, target_path, f"{staging_dir}/replaced/{hour}")
        folders.move(spark, staged_path, target_path)


def _build_file_contents(lines: DataFrame, policy: RollingPolicy) -> DataFrame:
    """Build one row per output file, since Spark rolls files by row count but not size or age."""

    def join_lines(batch: pa.RecordBatch) -> bytes:
        line_list = pa.ListArray.from_arrays(
            [0, batch.num_rows], batch["line"].cast(pa.binary())
        )
        return pc.binary_join(line_list, b"\n")[0].as_py() + b"\n"

    def roll_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hour, content in policy.cut(
            join_lines(batch) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch({"line": [content[:-1]], "hour_folder": [hour]})

    file_contents = lines.select("line").mapInArrow(
        roll_files, "line binary, hour_folder string"
    )
    return file_contents.withColumn("line", col("line").cast("string"))


def _stage_lines(
    lines: DataFrame, staging_dir: str, **options
) -> Iterator[tuple[str, str]]:
    """Stage the lines idempotently and yield ``(hour, path)`` for each unpublished partition."""
    write_once(lines, staging_dir, format="text", partitionBy="hour_folder", **options)
    for partition in folders.list_names(lines.sparkSession, staging_dir):
        if partition.startswith("hour_folder="):
            yield partition.removeprefix("hour_folder="), f"{staging_dir}/{partition}"
