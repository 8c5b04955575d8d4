"""Connected regions of capped pixels (those that reached ``max_iterations``).

Rows are run-length encoded before any shuffle. Runs are labelled in bands of bounded size,
each overlapping the next band by one row (the seam). Band components that share a run on a
seam are then merged with connected components, across any number of bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyframe.operators.results import filter_valid_results

_REGION_SCHEMA = "work_id bigint, top_y int, top_x int, n_pixels bigint, min_x int, max_x int, max_y int"
# Positions are packed as ``row << _X_BITS | x`` so that they sort by row and then by x.
_X_BITS = 32


def find_capped_regions(
    results: DataFrame, requests: DataFrame, band_pixels: int = 1 << 18
) -> DataFrame:
    """Return one row per 4-connected region with its top-left pixel, size and bounding box."""
    valid_results = filter_valid_results(results, requests)
    rows = valid_results.select("work_id", "y", "width", "max_iterations", "pixels")
    runs = rows.mapInArrow(
        _find_runs, "work_id bigint, y int, width int, cuts array<int>"
    )
    labelled = _group_into_bands(runs, band_pixels).mapInArrow(
        _label_bands, f"{_REGION_SCHEMA}, seams array<bigint>"
    )
    band_components = materialize(
        labelled.withColumn("node", monotonically_increasing_id())
    )
    interior = band_components.filter(size("seams") == 0).drop("seams", "node")
    return interior.unionByName(
        _merge_band_components(band_components.filter(size("seams") > 0))
    )


def _group_into_bands(runs: DataFrame, band_pixels: int) -> DataFrame:
    """Collect each band's distinct ``rows`` in order, replicating seam rows to the band above."""
    rows_per_band = f"greatest({band_pixels} div width, 1)"
    is_seam = expr(f"y > 0 AND y % {rows_per_band} = 0")
    owner_band = expr(f"y div {rows_per_band}")
    target_bands = when(is_seam, array(owner_band - 1, owner_band)).otherwise(
        array(owner_band)
    )
    is_own = owner_band == col("band")
    band_row = struct("y", is_seam.alias("is_seam"), is_own.alias("is_own"), "cuts")
    return (
        runs.withColumn("band", explode(target_bands))
        .groupBy("work_id", "band")
        .agg(sort_array(collect_set(band_row)).alias("rows"))
    )


def _merge_band_components(band_components: DataFrame) -> DataFrame:
    """Merge band components into regions. Every seam run belongs to exactly two components."""
    edges = (
        band_components.select("work_id", "node", explode("seams").alias("run"))
        .groupBy("work_id", "run")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    top_left = F.min(struct("top_y", "top_x"))
    return (
        band_components.join(connected_components(edges), "node")
        .groupBy("work_id", "component")
        .agg(
            top_left["top_y"].alias("top_y"),
            top_left["top_x"].alias("top_x"),
            F.sum("n_pixels").alias("n_pixels"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
            F.max("max_y").alias("max_y"),
        )
        .drop("component")
    )


def _build_list_array(
    values: np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``pixels`` with ``cuts``: the interleaved first and last x of each capped run."""
    for batch in batches:
        widths = batch["width"].to_numpy()
        row_starts = np.cumsum(widths) - widths
        caps = np.repeat(batch["max_iterations"].to_numpy(), widths)
        is_capped = batch["pixels"].flatten().to_numpy() >= caps
        continues_run = is_capped & np.roll(is_capped, 1)
        continues_run[row_starts] = False
        run_starts = np.flatnonzero(is_capped & ~continues_run)
        run_ends = np.flatnonzero(is_capped & ~np.roll(continues_run, -1))
        endpoints = np.column_stack([run_starts, run_ends]).ravel()
        row_idx = np.searchsorted(row_starts, endpoints, side="right") - 1
        run_bounds = _build_list_array(
            (endpoints - row_starts[row_idx]).astype(np.int32), row_idx, batch.num_rows
        )
        encoded = batch.drop_columns(["max_iterations", "pixels"]).append_column(
            "cuts", run_bounds
        )
        yield encoded.take(np.unique(row_idx))


def _label_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per connected component of each band, labelling a whole batch at once."""
    for batch in batches:
        rows, band_idx = batch["rows"].flatten(), _get_parent_indices(batch["rows"])
        y, is_seam, is_own = (
            rows.field(name).to_numpy(zero_copy_only=False)
            for name in ("y", "is_seam", "is_own")
        )
        row_idx = _get_parent_indices(rows.field("cuts"))[::2]
        first_x, last_x = rows.field("cuts").flatten().to_numpy().reshape(-1, 2).T
        has_row_above = np.r_[False, (np.diff(y) == 1) & (np.diff(band_idx) == 0)]
        edges = _find_adjacent_runs(row_idx, first_x, last_x, has_row_above)
        # Runs are in row-major order, so a component's root (lowest index) is its top-left run.
        roots, labels = np.unique(
            local_connected_components(len(row_idx), *edges), return_inverse=True
        )

        by_label = np.argsort(labels, kind="stable")
        offsets = np.searchsorted(labels[by_label], np.arange(len(roots)))
        # Count a replicated row's pixels only in the band that owns it.
        sizes = (last_x - first_x + 1).astype(np.int64) * is_own[row_idx]
        seam_runs = by_label[is_seam[row_idx[by_label]]]
        seam_keys = (
            y[row_idx[seam_runs]].astype(np.int64) << _X_BITS | first_x[seam_runs]
        )
        yield pa.record_batch(
            {
                "work_id": batch["work_id"].take(band_idx[row_idx[roots]]),
                "top_y": y[row_idx[roots]],
                "top_x": first_x[roots],
                "n_pixels": np.add.reduceat(sizes[by_label], offsets),
                "min_x": np.minimum.reduceat(first_x[by_label], offsets),
                "max_x": np.maximum.reduceat(last_x[by_label], offsets),
                "max_y": np.maximum.reduceat(y[row_idx[by_label]], offsets),
                "seams": _build_list_array(seam_keys, labels[seam_runs], len(roots)),
            }
        )


def _find_adjacent_runs(
    row_idx, first_x, last_x, has_row_above
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of runs in adjacent rows that overlap in x. Runs must be in row-major order."""
    row_key = row_idx << _X_BITS
    above_key = (row_idx - 1) << _X_BITS
    overlap_start = np.searchsorted(row_key | last_x, above_key | first_x)
    overlap_stop = np.searchsorted(row_key | first_x, above_key | last_x, side="right")
    n_overlaps = (overlap_stop - overlap_start) * has_row_above[row_idx]
    lower_runs = np.repeat(np.arange(len(row_idx)), n_overlaps)
    offsets = (
        np.arange(len(lower_runs)) - (np.cumsum(n_overlaps) - n_overlaps)[lower_runs]
    )
    return overlap_start[lower_runs] + offsets, lower_runs
