"""Batch writers for Parquet tables and text report formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from tallyframe.functions.text import null_to_empty, format_tuple_line


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header and RFC 4180 quoting, preserving whitespace around values."""
    df.write.csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_key_value(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a two-column DataFrame as unescaped ``key<TAB>value`` lines."""
    key, value = (null_to_empty(pairs[name]) for name in pairs.columns)
    pairs.select(concat_ws("\t", key, value)).write.mode(mode).text(path)


def write_tuples(pairs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a two-column DataFrame as unescaped ``(key,value)`` lines."""
    format_tuple_lines(pairs).write.mode(mode).text(path)


def format_tuple_lines(pairs: DataFrame) -> DataFrame:
    """Format a two-column DataFrame as a single ``line`` column of ``(key,value)`` strings."""
    key, value = (pairs[name] for name in pairs.columns)
    return pairs.select(format_tuple_line(key, value).alias("line"))
