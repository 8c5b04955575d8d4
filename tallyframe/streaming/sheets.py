"""Running totals of people per year over a stream of name sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.positional import compute_year_totals
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tallyframe.sinks.quarantine import quarantine_path
from tallyframe.streaming.batches import checkpoint_of, start


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "year string, total bigint, n_lines bigint"
    return KeyedTable(spark, f"{path}/totals", schema, ["year"])


def start_year_totals(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals per year as sheets arrive, and quarantine invalid lines.

    Each batch's totals are merged into `totals_table`.
    """
    totals = totals_table(lines.sparkSession, output)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals, invalid_lines = compute_year_totals(batch_df)
        quarantine = AppendTable(
            lines.sparkSession, quarantine_path(output, "lines"), invalid_lines.schema
        )
        quarantine.append(invalid_lines, batch_id)
        # Every commit contains all years, so only the previous commit needs to be read.
        combined = batch_totals.unionByName(totals.changes.read(range(batch_id)[-1:]))
        sum_exprs = (F.sum(column).alias(column) for column in ("total", "n_lines"))
        totals.upsert(combined.groupBy("year").agg(*sum_exprs), batch_id)

    return start(lines, update_totals, checkpoint_of(output), interval)
