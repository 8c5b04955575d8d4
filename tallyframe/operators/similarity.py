"""Approximate nearest neighbour search over name popularity curves.

Curves with high cosine similarity tend to share their peak years. Names are sorted by a
signature of their peak years in several orderings, each with slightly different year weights,
and each name is scored against its block in every ordering. Blocks are assigned by rank, so
they stay balanced however many names share a curve. The search adds orderings until a sample
of names, evaluated against an exact search, reaches the target accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    expr,
    posexplode,
    xxhash64,
)

from tallyframe.cluster import materialize, get_parallelism
from tallyframe.operators.keyed import top_per_key, union_inputs
from tallyframe.operators.names import build_name_curves
from tallyframe.operators.running import add_row_numbers

_YEARS_PER_SIGNATURE = 6
_WEIGHT_JITTER = 0.25
_RECALL_SAMPLE_SIZE = 400
_MAX_ORDERINGS = 512


def find_similar_curves(
    sheets: DataFrame,
    k: int = 5,
    tolerance: float = 0.05,
    target_recall: float = 0.96,
    block_size: int = 256,
) -> DataFrame:
    """Return ``(given_name, similar_name, similarity)`` for ``k`` approximate neighbours per name.

    ``similarity`` is the exact cosine similarity. The number of orderings doubles until recall
    reaches ``target_recall``, where recall is the share of the sampled names' neighbours scoring
    at least the true ``k``-th best minus ``tolerance``. Raises ``RuntimeError`` if the target
    is not met within ``_MAX_ORDERINGS`` orderings.
    """
    if block_size <= k:
        raise ValueError("block_size must exceed k")
    curves = materialize(build_name_curves(sheets)).filter(array_max("counts") > 0)
    n_names = curves.count()
    bounds = materialize(_compute_exact_kth_similarity(curves, k))
    within_tolerance = (col("similarity") >= col("bound") - tolerance).cast("int")
    previous_top_k, orderings = [], range(2)
    while orderings.stop <= _MAX_ORDERINGS:
        candidates = union_inputs(
            *previous_top_k,
            _search_neighbors(curves, n_names, orderings, k, block_size),
        )
        pairs = (
            candidates.repartition("given_name")
            .groupBy("given_name", "similar_name")
            .agg(F.max("similarity").alias("similarity"))
        )
        top_k = top_per_key(
            pairs, ["given_name"], [desc("similarity"), "similar_name"], k
        )
        top_k = materialize(top_k.drop("place"))
        recall = (
            top_k.join(broadcast(bounds), "given_name")
            .agg(avg(within_tolerance))
            .first()[0]
        )
        if recall is None or recall >= target_recall:
            return top_k
        previous_top_k = [top_k]
        orderings = range(orderings.stop, 2 * orderings.stop)
    raise RuntimeError(
        f"only {recall:.1%} of the rows are close enough; use a larger block_size"
    )


def _compute_exact_kth_similarity(curves: DataFrame, k: int) -> DataFrame:
    """Return ``(given_name, bound)``: the exact ``k``-th best similarity for a bounded sample."""
    sample = curves.orderBy(xxhash64("given_name")).limit(_RECALL_SAMPLE_SIZE).toArrow()
    names, counts = (
        sample[column].combine_chunks() for column in ("given_name", "counts")
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _normalize_curves(counts) @ _normalize_curves(batch["counts"]).T
            top_scores = np.sort(scores)[:, -(k + 1) :]
            query_idx = np.arange(len(names)).repeat(top_scores.shape[1])
            yield pa.record_batch(
                {"given_name": names.take(query_idx), "similarity": top_scores.ravel()}
            )

    # Keep k + 1 scores because each name's best match is itself.
    scores = curves.mapInArrow(
        compute_top_scores, "given_name string, similarity double"
    )
    top_scores = top_per_key(scores, ["given_name"], [desc("similarity")], k + 1)
    return top_scores.groupBy("given_name").agg(F.min("similarity").alias("bound"))


def _search_neighbors(
    curves: DataFrame, n_names: int, orderings: range, k: int, block_size: int
) -> DataFrame:
    """Find each name's ``k`` nearest neighbours within its block, for each ordering."""

    def compute_batch_signatures(counts: pa.Array) -> pa.Array:
        return _compute_signatures(counts, orderings)

    signatures = posexplode(
        arrow_udf(compute_batch_signatures, "array<bigint>")("counts")
    )
    with_signatures = curves.select(
        "given_name", signatures.alias("ordering", "signature")
    )
    ranked = add_row_numbers(
        with_signatures, ["ordering"], ["signature", "given_name"], "rank"
    )
    n_blocks = max(1, n_names // block_size)
    block_id = expr(f"(rank - 1) * {n_blocks} div {max(n_names, 1)}").alias("block")
    return (
        ranked.select("given_name", "ordering", block_id)
        .join(curves, "given_name")
        .repartition(get_parallelism(curves.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, k),
            "given_name string, similar_name string, similarity double",
        )
    )


def _normalize_curves(counts: pa.Array) -> np.ndarray:
    curves = counts.flatten().to_numpy().reshape(len(counts), -1).astype(np.float64)
    return curves / np.linalg.norm(curves, axis=1, keepdims=True)


def _compute_signatures(counts: pa.Array, orderings: range) -> pa.Array:
    """Encode each curve's peak years as the digits of one integer signature per ordering.

    Later orderings add more jitter to the year weights to find pairs that earlier ones missed.
    """
    curves, signatures = _normalize_curves(counts), []
    n_years = curves.shape[1]
    place_values = n_years ** np.arange(min(_YEARS_PER_SIGNATURE, n_years))[::-1]
    for ordering in orderings:
        jitter = _WEIGHT_JITTER * np.log2(ordering + 2)
        weighted = curves * np.random.default_rng(ordering).lognormal(
            0, jitter, n_years
        )
        signatures.append(
            np.argsort(-weighted, kind="stable")[:, : len(place_values)] @ place_values
        )
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * len(orderings)
    return pa.ListArray.from_arrays(offsets, np.column_stack(signatures).ravel())


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Find each name's top ``k`` neighbours in the block in float32, then rescore in float64."""
    curves = _normalize_curves(block["counts"].combine_chunks())
    curves_f32 = curves.astype(np.float32)
    row_idx = np.arange(len(curves))
    scores = curves_f32 @ curves_f32.T
    selected = [row_idx]
    for _ in range(min(k, len(curves) - 1)):
        scores[row_idx, selected[-1]] = -1.0
        selected.append(scores.argmax(axis=1))
    query_idx = np.tile(row_idx, len(selected) - 1)
    neighbor_idx = np.concatenate(selected)[len(curves) :]
    return pa.table(
        {
            "given_name": block["given_name"].take(query_idx),
            "similar_name": block["given_name"].take(neighbor_idx),
            "similarity": np.minimum(
                np.vecdot(curves[query_idx], curves[neighbor_idx]), 1.0
            ),
        }
    )
