"""Skew-resistant running aggregates and row numbers.

A plain window sorts all rows of a key in one task. Here the sort order is split into ranges
of roughly equal size. Each range runs its own window, seeded by a carry-in row that holds
the aggregates of the key's other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyframe.cluster import materialize, get_small_table_threshold, get_parallelism

# Output column -> (F.sum, F.min or F.max, the expression to aggregate).
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]

_RANGES_PER_TASK = 8
# There are 2 ** depth ranges, so this limits the sample to about 260,000 rows.
_MAX_DEPTH = 14
_SAMPLES_PER_RANGE = 16
# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_SERIAL_BITS = 33


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns each row a range ID, which must be non-decreasing in each key's sort order.

    The ``steps`` are applied in order to compute ``_range``. No steps means a single range.
    """

    steps: tuple[dict[str, Column], ...] = ()

    @classmethod
    def sample(
        cls, reference_df: DataFrame, columns: Sequence[str], always: bool = False
    ) -> RangePartitioner:
        """Build balanced ranges ordered by ``columns``, or one range if ``reference_df`` is small.

        Boundaries come from a bounded sample and are materialized so that retried tasks see
        the same ranges. They affect only balance, never results, so ``reference_df`` may be
        any cheap table of similar size and distribution. Set ``always`` to split even a small
        table, e.g. when its rows will be exploded later.
        """
        spark = reference_df.sparkSession
        n_rows = max(reference_df.count(), 1)
        if n_rows <= get_small_table_threshold(spark) and not always:
            return cls()
        depth = min(
            (_RANGES_PER_TASK * get_parallelism(spark) - 1).bit_length(), _MAX_DEPTH
        )
        fraction = min(1.0, (_SAMPLES_PER_RANGE << depth) / n_rows)
        sample = reference_df.select(*columns).sample(fraction, seed=0)
        sorted_sample = sample.agg(
            sort_array(collect_list(struct(*columns))).alias("rows")
        )
        nth_boundary_sql = f"n -> get(rows, int(n * size(rows) >> {depth}))"
        boundaries_sql = (
            f"transform(sequence(0L, {(1 << depth) - 1}), {nth_boundary_sql})"
        )
        boundaries = materialize(
            sorted_sample.selectExpr(f"{boundaries_sql} AS cuts")
        ).scalar()

        # Unroll the binary search so that it runs in generated code. Comparing whole structs keeps
        # each step to one call; per-column comparisons make the method too large to compile.
        steps = [{"_range": lit(0), "_position": struct(*columns)}]
        for bit in reversed(range(depth)):
            candidate = expr(f"_range + {1 << bit}")
            reaches_boundary = get(boundaries, candidate) <= col("_position")
            steps.append(
                {"_range": when(reaches_boundary, candidate).otherwise(col("_range"))}
            )
        return cls(tuple(steps))

    @classmethod
    def by(cls, range_id: Column) -> RangePartitioner:
        """Build ranges from an expression, for sort keys whose values bound the rows per range."""
        return cls(({"_range": range_id},))

    def assign(self, df: DataFrame, output_col: str = "_range") -> DataFrame:
        """Add each row's range ID as a column."""
        with_ranges = reduce(lambda acc, step: acc.withColumns(step), self.steps, df)
        return with_ranges.drop("_position").withColumnRenamed("_range", output_col)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Add per-key aggregates over the rows strictly ``before`` and ``after`` each row.

    An aggregate over no rows is null. ``order_by`` must be unique within each key.
    If ``ranges`` is omitted, the input is materialized and sampled to derive them.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}
    if ranges is None:
        df = materialize(df)
        ranges = RangePartitioner.sample(df, [*keys, *order_by])

    def apply_windows(
        input_df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        preceding = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        forward = preceding.orderBy("_is_row", *sort_cols)
        backward = preceding.orderBy("_is_row", *map(desc, sort_cols))
        return input_df.withColumns(
            {
                name: agg_func(name).over(forward if name in before else backward)
                for name, (agg_func, _) in aggregates.items()
            }
        )

    values = {name: value for name, (_, value) in aggregates.items()}
    with_values = df.withColumns({**values, "_is_row": lit(True)})
    if not ranges.steps:
        return apply_windows(with_values, keys, order_by).drop("_is_row")
    with_values = ranges.assign(with_values)
    per_range = with_values.groupBy(*keys, "_range").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    carry_in_rows = apply_windows(
        per_range.withColumn("_is_row", lit(False)), keys, ["_range"]
    )
    seeded = with_values.unionByName(carry_in_rows, allowMissingColumns=True)
    return (
        apply_windows(seeded, [*keys, "_range"], order_by)
        .filter("_is_row")
        .drop("_is_row", "_range")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each key, starting at 1."""
    with_counts = add_running_aggregates(
        df, keys, order_by, before={output_col: (F.sum, lit(1))}, ranges=ranges
    )
    return with_counts.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def sort_and_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Globally sort and materialize ``df``, adding consecutive row numbers from ``start``.

    After a distributed sort, each partition numbers its own rows. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _SERIAL_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = []
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (index << _SERIAL_BITS)}L")
        start += partition_sizes.get(index, 0)
    offset = get(expr(f"array({', '.join(offsets)})"), partition_id)
    return sorted_df.withColumn(output_col, col(output_col) + offset)
