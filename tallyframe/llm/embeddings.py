"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Each distinct vector is assigned to one index cell (as a "resident") and probes its nearest cells
(as a "visitor"). A cell's indexed and query vectors are compared in tiles of bounded size, so a
skewed cell is split across many tasks. Each tile returns link counts and a spanning forest
instead of individual pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallyframe.cluster import get_parallelism
from tallyframe.llm.multi_index import MultiIndex, normalize_rows
from tallyframe.llm.sampling import bounded_sample
from tallyframe.llm.storage import (
    Materializer,
    materialize_to_parquet,
    temporary_tables,
)
from tallyframe.operators.components import (
    connected_components,
    local_connected_components,
)

_CELL_ROWS = 32
_SAMPLE_ROWS_PER_CENTRE = 8
_CELL = ["label", "width", "cell"]
_TILE = [*_CELL, "resident_block", "visitor_block"]


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    target_recall: float = 0.99,
    sample_rows: int = 32_768,
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension are linked if the index selects them as candidates
    and their double-precision cosine similarity is at least ``min_cosine``. The index is fitted
    on at most ``sample_rows`` distinct vectors and probes enough cells to reach
    ``target_recall``. ``component_id`` is the minimum ``vec_id`` in the connected component,
    and ``kept`` is true for rows with that id.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains
    a null or non-finite value. Otherwise identical vectors are always linked, including duplicate
    rows. A null ``vec_id`` sorts last. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = vectors.select(
        "vec_id", "label", "embedding", _vector_digest().alias("digest")
    )
    with temporary_tables(vectors.sparkSession) as materialize:
        distinct_vectors = materialize(
            rows.dropna(subset="digest")
            .groupBy("digest", "label")
            .agg(
                first("embedding").alias("embedding"),
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumns(
                {"width": size("embedding"), "node": monotonically_increasing_id()}
            )
        )
        index = _fit_index(distinct_vectors, min_cosine, target_recall, sample_rows)
        tiles = _assign_tiles(
            materialize(_with_cells(distinct_vectors, index)), tile_rows, materialize
        )
        components = materialize_to_parquet(
            _resolve_components(
                distinct_vectors,
                materialize(_compare_tiles(tiles, min_cosine)),
                materialize,
            )
        )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(components, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    is_valid = col("label").isNotNull() & is_finite & is_nonzero
    hashes = (
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    return when(is_valid, struct(*hashes))


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalized rows."""
    fixed_size = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return normalize_rows(
        pc.list_flatten(fixed_size).fill_null(0).to_numpy().reshape(-1, width)
    )


def _fit_index(
    distinct_vectors: DataFrame,
    min_cosine: float,
    target_recall: float,
    sample_rows: int,
) -> MultiIndex:
    largest_group = (
        distinct_vectors.groupBy("label", "width")
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1))))
    same_width = distinct_vectors.filter(col("width") == largest_group["width"])
    sample = (
        bounded_sample(same_width, sample_rows, "digest")
        .select("embedding")
        .toArrow()[0]
    )
    n_centroids = min(
        math.sqrt(largest_group["count"] / _CELL_ROWS),
        len(sample) / _SAMPLE_ROWS_PER_CENTRE,
    )
    return MultiIndex.fit(
        _to_unit_matrix(sample, largest_group["width"]),
        math.ceil(n_centroids),
        min_cosine,
        target_recall,
    )


def _with_cells(distinct_vectors: DataFrame, index: MultiIndex) -> DataFrame:
    @arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(_to_unit_matrix(vectors, index.width))
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * index.n_visits, cells.ravel()
        )

    return distinct_vectors.drop("digest", "first_id").withColumn(
        "cells", nearest_cells("embedding")
    )


def _assign_tiles(
    indexed: DataFrame, tile_rows: int, materialize: Materializer
) -> DataFrame:
    """Replicate each vector to every tile that uses it as an indexed or query vector."""
    probes = indexed.select("*", posexplode("cells").alias("nth", "cell"))
    block_counts = probes.groupBy(*_CELL).agg(
        ceil(count_if(col("nth") == 0) / tile_rows).alias("resident_blocks"),
        ceil(count("*") / tile_rows).alias("visitor_blocks"),
    )
    block_counts = materialize(block_counts.filter("resident_blocks > 0"))

    def replicate_to_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        return df.join(block_counts, _CELL).selectExpr(
            *_CELL,
            "node",
            "copies",
            "embedding",
            f"{role == 'resident'} AS is_resident",
            f"pmod(xxhash64(node), {role}_blocks) AS {role}_block",
            f"explode(sequence(0, {other_role}_blocks - 1)) AS {other_role}_block",
        )

    index_side = replicate_to_tiles(
        indexed.withColumn("cell", col("cells")[0]), "resident", "visitor"
    )
    return index_side.unionByName(replicate_to_tiles(probes, "visitor", "resident"))


def _compare_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    # Tiles are small but compute-heavy, so repartition explicitly to prevent coalescing.
    grouped = tiles.repartition(get_parallelism(tiles.sparkSession), *_TILE).groupBy(
        *_TILE
    )
    schema = "node long, links long, root long"
    return grouped.applyInArrow(lambda tile: _compare_tile(tile, min_cosine), schema)


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and local component root of each linked vector in a tile."""
    nodes, row_counts, is_indexed = (
        tile[name].to_numpy() for name in ("node", "copies", "is_resident")
    )
    vectors = _to_unit_matrix(tile["embedding"], tile["width"][0].as_py())
    query_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    is_similar = vectors[query_rows] @ vectors[indexed_rows].T >= min_cosine
    # Two vectors may probe each other's cell, so only count the match from the lower node id.
    rows, columns = np.nonzero(
        is_similar & (nodes[query_rows, None] < nodes[indexed_rows])
    )
    endpoints = np.stack([query_rows[rows], indexed_rows[columns]])
    linked_nodes, local_ids = np.unique(nodes[endpoints], return_inverse=True)
    link_counts = np.bincount(
        local_ids.ravel(), row_counts[endpoints[::-1]].ravel(), len(linked_nodes)
    ).astype(np.int64)
    roots = linked_nodes[local_connected_components(len(linked_nodes), *local_ids)]
    return pa.table({"node": linked_nodes, "links": link_counts, "root": roots})


def _resolve_components(
    distinct_vectors: DataFrame, tile_results: DataFrame, materialize: Materializer
) -> DataFrame:
    """Merge tile results into ``(digest, n_links, component_id)`` for each distinct vector."""
    edges = tile_results.filter("node != root").selectExpr("node AS a", "root AS b")
    nodes = materialize(
        distinct_vectors.join(connected_components(edges), "node", "left")
        .join(
            tile_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return nodes.join(component_ids, "component").select(
        "digest", "n_links", "component_id"
    )
