"""Quarantine storage for rejected input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.folders import list_names


class BadInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def quarantine_path(output: str, category: str) -> str:
    """Return a quarantine path under ``output``; the underscore hides it from output readers."""
    return f"{output}/_quarantine/{category}"


def quarantine(rejected: DataFrame, output: str, category: str) -> None:
    """Write rejected rows as Parquet, overwriting those from any previous run."""
    rejected.write.parquet(quarantine_path(output, category), mode="overwrite")


def count_quarantined_rows(spark: SparkSession, output: str) -> dict[str, int]:
    """Return the row count for each quarantine directory under ``output``."""
    categories = list_names(spark, quarantine_path(output, ""))
    paths = (quarantine_path(output, category) for category in categories)
    return {path: spark.read.parquet(path).count() for path in paths}


def raise_if_any_rejected(rejected: DataFrame) -> None:
    """Raise `BadInputError` with a sample row if any rows were rejected."""
    sample_row = rejected.first()
    if sample_row is not None:
        raise BadInputError(f"bad input: {sample_row.asDict()}")
