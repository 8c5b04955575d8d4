"""A persistent register with one row per name, updated incrementally as sheets are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, zip_with

from tallyframe.operators.names import drop_null_names
from tallyframe.operators.wide import build_year_array
from tallyframe.sinks.commits import AppendTable, KeyedTable


def register_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the register table. ``counts`` holds a name's totals in year order, with nulls as 0."""
    schema = "given_name string, n_sheets bigint, counts array<bigint>"
    return KeyedTable(spark, f"{path}/names", schema, ["given_name"])


def load_sheets(sheets: DataFrame, output: str) -> None:
    """Merge whole sheets into the register, skipping those already loaded.

    Sheet ids are recorded first but take effect only once the same version of the register
    is committed. A load that fails in between has no effect and can be rerun.
    """
    register = register_table(sheets.sparkSession, output)
    loaded_ids = AppendTable(sheets.sparkSession, f"{output}/sheets", "sheet_id bigint")
    version = register.changes.next_version()
    incoming_ids = sheets.select("sheet_id").distinct()
    loaded_ids.replace(
        incoming_ids.join(loaded_ids.read(range(version)), "sheet_id", "left_anti"),
        version,
    )
    new_rows = sheets.join(loaded_ids.read([version]), "sheet_id", "left_semi")

    # Aggregate the distinct count separately from the sums so that it shuffles only two columns.
    by_name = drop_null_names(new_rows).groupBy("given_name")
    deltas = by_name.agg(
        build_year_array(sheets, "sum(coalesce({}, 0))").alias("new_counts")
    ).join(by_name.agg(count_distinct("sheet_id").alias("new_sheets")), "given_name")
    summed_counts = zip_with("counts", "new_counts", lambda old, new: old + new)
    merged = deltas.join(register.read(), "given_name", "left").select(
        "given_name",
        (coalesce("n_sheets", lit(0)) + col("new_sheets")).alias("n_sheets"),
        coalesce(summed_counts, "new_counts").alias("counts"),
    )
    register.upsert(merged, version)
