"""Helpers for building test inputs and inspecting outputs."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sinks.quarantine import quarantine_path
from tallyframe.sources.tables import SCHEMAS

HOURLY_FILES_GLOB = "????-??-??--??/*/part-*"


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(base_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each table's directory."""
    for name, rows in tables.items():
        (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, name),
            base_dir / f"{name}.parquet/{uuid.uuid4().hex}.parquet",
        )
    return str(base_dir)


def read_table_rows(tables_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    ]


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def read_output_lines(output_dir: Path | str, pattern: str = "part-*") -> list[str]:
    """Read the lines of all files matching ``pattern``, in file path order."""
    content = b"".join(
        path.read_bytes() for path in sorted(Path(output_dir).glob(pattern))
    )
    return content.decode().split("\n")[:-1]


def read_quarantine(
    spark: SparkSession, output_dir: Path | str, kind: str
) -> DataFrame:
    return spark.read.parquet(quarantine_path(str(output_dir), kind))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, with arrays converted to tuples."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in collected_rows
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
