"""Use a k-d tree to group rows with similar metadata into shards of equal byte size.

The tree is built level by level. Each node is split along its widest dimension at the weighted
median, or at a nearby quantile if the node covers an odd number of shards. Medians are exact.
They are found by iteratively refining histograms for all nodes of a level at once, so no input
rows are shuffled to fit or traverse the tree, and only one row per node is collected at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyframe.cluster import get_parallelism
from tallyframe.llm.storage import temporary_tables
from tallyframe.operators.running import RangePartitioner, add_row_numbers

# A position packs a coordinate with an id hash as tiebreaker, so a split can divide a hot value.
_COORDINATE_BITS = 22
_TIEBREAKER_BITS = 40
_POSITION_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIEBREAKER_BITS)
_NUM_BINS = 4096
_ROW_OVERHEAD_BYTES = 16


class Split(NamedTuple):
    """A node split: rows whose position along ``axis`` is at least ``cut`` go to the right child."""

    axis: int = 0
    cut: int = _POSITION_UPPER_BOUND


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree. Nodes are numbered from 0 per level; node n has children 2n and 2n + 1."""

    extents: dict[str, tuple[float, float]]
    levels: list[list[Split]]
    leaf_shards: list[int]


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 text bytes (0 if null) plus fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


def fit_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> KdTree:
    """Fit a tree with shards of about ``target_bytes`` each, or ``n_shards`` equal-sized shards.

    ``size`` is each row's size in bytes, clamped to at least 1. Every split is accurate to within
    half a row. Numeric values are min-max scaled and other values are hashed; nulls and non-finite
    numbers sort first. Rows with the same ``doc_id`` (including null) and the same values in all
    dimensions go to the same shard. Small or empty inputs may leave some shards empty.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("give either target_bytes or n_shards")
    with temporary_tables(docs.sparkSession) as materialize:
        size = greatest(size.cast("long"), lit(1)).alias("size")
        points = materialize(docs.select(size, *_raw_coordinates(docs, dimensions)))
        total_bytes, lows, highs = points.agg(
            *_bounds_aggregates("values", len(dimensions))
        ).first()
        extents = {
            name: (low or 0, high or 0)
            for name, low, high in zip(dimensions, lows, highs)
        }
        points, levels = (
            materialize(_with_positions(points, extents).select("size", "positions")),
            [],
        )
        nodes = [range(n_shards or -(-(total_bytes or 1) // target_bytes))]
        while any(len(shards) > 1 for shards in nodes):
            levels.append(
                _split_level(_assign_nodes(points, levels), nodes, len(dimensions))
            )
            nodes = [half for shards in nodes for half in _bisect_shards(shards)]
    return KdTree(extents, levels, [shards.start for shards in nodes])


def assign_shards(docs: DataFrame, tree: KdTree) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard.

    Slots are numbered consecutively from 0 in pseudorandom order. All rows and columns are
    preserved, except that existing ``shard`` and ``slot`` columns are replaced. The rows need not
    be the ones the tree was fitted on.
    """
    docs = docs.drop("shard", "slot")
    points = docs.select(
        struct("*").alias("row"), *_raw_coordinates(docs, list(tree.extents))
    )
    points = _assign_nodes(_with_positions(points, tree.extents), tree.levels)
    sharded_df = points.select(
        "row", "tie", _lookup_by_node(tree.leaf_shards).cast("int").alias("shard")
    )
    partitioner = RangePartitioner.by(
        shiftright(
            "tie", _TIEBREAKER_BITS - get_parallelism(docs.sparkSession).bit_length()
        )
    )
    numbered_df = add_row_numbers(sharded_df, ["shard"], ["tie"], "slot", partitioner)
    return numbered_df.select("row.*", "shard", (col("slot") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``. ``path`` must not exist."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _raw_coordinates(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return when(docs[name].isNotNull(), F.hash(docs[name]).cast("double"))
        number = docs[name].cast("double")
        return when(F.abs(number) < float("inf"), number)

    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 64 - _TIEBREAKER_BITS)
    return [
        array(*map(to_coordinate, dimensions)).alias("values"),
        tiebreaker.alias("tie"),
    ]


def _with_positions(
    points: DataFrame, extents: dict[str, tuple[float, float]]
) -> DataFrame:
    positions = []
    for axis, (low, high) in enumerate(extents.values()):
        normalized = (col("values")[axis] - low) / (high - low or 1.0)
        coordinate = least(greatest(normalized, lit(0)), lit(1)) * (
            (1 << _COORDINATE_BITS) - 1
        )
        positions.append(shiftleft(floor(coordinate), _TIEBREAKER_BITS) + col("tie"))
    return points.withColumn("positions", array(*positions))


def _bounds_aggregates(array_col: str, n_axes: int) -> list[Column]:
    """Return aggregate expressions for the total size and the per-axis minimum and maximum."""
    entries = [col(array_col)[axis] for axis in range(n_axes)]
    return [F.sum("size"), array(*map(F.min, entries)), array(*map(F.max, entries))]


def _array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _lookup_by_node(values: Iterable[int]) -> Column:
    return expr(f"{_array_sql(values)}[node]")


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[Split]]) -> DataFrame:
    """Add the ``node`` each point reaches below the last level.

    The traversal uses 1-based heap indexing across all levels.
    """
    axes, thresholds = map(_array_sql, zip(Split(), *chain.from_iterable(levels)))
    child_sql = f"2 * at + int(positions[{axes}[at]] >= {thresholds}[at])"
    leaf_sql = (
        f"aggregate(array_repeat(0, {len(levels)}), 1, (at, step) -> {child_sql})"
    )
    # Use a generator so the optimizer does not inline the traversal into every filter on `node`.
    return points.withColumn(
        "node", expr(f"explode(array({leaf_sql} - {1 << len(levels)}))")
    )


def _bisect_shards(shards: range) -> tuple[range, range]:
    middle = (len(shards) + 1) // 2
    return shards[:middle], shards[middle:]


def _split_level(points: DataFrame, nodes: Sequence[range], n_axes: int) -> list[Split]:
    splits, searches = [Split()] * len(nodes), {}
    bounds = points.groupBy("node").agg(*_bounds_aggregates("positions", n_axes))
    for node, total_bytes, lows, highs in bounds.collect():
        if len(nodes[node]) > 1:
            axis = max(range(n_axes), key=lambda axis: highs[axis] - lows[axis])
            target_offset = (
                total_bytes * len(_bisect_shards(nodes[node])[0]) // len(nodes[node])
            )
            splits[node], searches[node] = Split(axis), (
                lows[axis],
                highs[axis],
                target_offset,
            )
    position = get("positions", _lookup_by_node(axis for axis, _ in splits).cast("int"))
    projected = points.select("node", "size", position.alias("position"))
    while searches:
        for node, low, high, size, target_offset in _find_median_bins(
            projected, searches, len(nodes)
        ).collect():
            searches[node] = (low, high, target_offset)
            if low == high:
                splits[node] = splits[node]._replace(
                    cut=low + (2 * target_offset >= size)
                )
                del searches[node]
    return splits


def _find_median_bins(
    projected: DataFrame, searches: dict[int, tuple[int, int, int]], n_nodes: int
) -> DataFrame:
    """Narrow each search, ``(low, high, target bytes before the split)``, to one histogram bin."""
    empty_search = (0, -1, 0)
    low, high, target_offset = map(
        _lookup_by_node, zip(*(searches.get(n, empty_search) for n in range(n_nodes)))
    )
    bins = (
        projected.withColumns({"low": low, "high": high})
        .filter("position BETWEEN low AND high")
        .groupBy(
            "node", expr(f"(position - low) div ((high - low) div {_NUM_BINS} + 1)")
        )
        .agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("low")
    ) - col("size")
    candidate_bins = bins.select(
        "node", "low", "high", "size", (target_offset - preceding_bytes).alias("wanted")
    )
    return candidate_bins.filter("wanted >= 0 AND wanted < size")
