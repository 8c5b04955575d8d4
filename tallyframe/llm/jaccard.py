"""Exact Jaccard self-join on word shingles, using the grouped `tallyframe.llm.prefix_filter`.

Deduplication only needs connected components, so documents already known to be connected are
never compared, and a cluster of near-duplicates costs about one comparison per document.
`similarity_join` also lists every link, which is quadratic in the size of such a cluster.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallyframe.llm import shingles
from tallyframe.llm.batches import configure_arrow_batch_size
from tallyframe.llm.documents import (
    KEY,
    key_columns,
    split_by_annotations,
    temp_column_name,
    join_text,
)
from tallyframe.llm.prefix_filter import (
    pairs_across_components,
    pairs_with_leaders,
    generate_candidate_pairs,
    filter_candidates,
    group_by_prefix,
)
from tallyframe.llm.storage import (
    Materializer,
    materialize_to_parquet,
    temporary_tables,
)
from tallyframe.operators.components import connected_components

# Pairs within a cluster are verified between blocks of about this many sets or shingles.
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 1 << 20


class SimilarityJoinResult(NamedTuple):
    """Similar pairs of distinct shingle sets, and the documents that belong to each set."""

    pairs: DataFrame
    members: DataFrame


def find_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, class_size, kept)`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or a single shingle if the text is shorter.
    Shingles are stored as 64-bit hashes. Two documents are linked if their Jaccard similarity is
    at least ``min_percent`` percent. ``component_id`` is the minimum ``doc_id`` in the connected
    component, and ``kept`` marks exactly one row with that id per cluster.

    A text that is null or has no words has no links. Duplicate rows are linked to each other.
    A null ``doc_id`` sorts last. Other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, min_percent).drop(*KEY)


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return the row that `find_duplicate_clusters` keeps for each cluster, with all columns."""
    duplicates = _cluster_documents(docs, shingle_words, min_percent).filter(
        "class_size > 1"
    )
    keep_flags = materialize_to_parquet(
        duplicates.groupBy(*KEY).agg(F.max("kept").alias("kept"))
    )
    annotation_col = temp_column_name()
    row_number_col = temp_column_name()
    annotated, remaining = split_by_annotations(docs, keep_flags, annotation_col)
    row_number = F.row_number().over(Window.partitionBy(*key_columns()).orderBy(lit(0)))
    retained = annotated.filter(
        coalesce(col(annotation_col)["kept"], lit(True))
    ).withColumn(row_number_col, row_number)
    return (
        retained.filter(isnull(annotation_col) | (col(row_number_col) == 1))
        .drop(row_number_col)
        .union(remaining)
        .drop(annotation_col)
    )


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> SimilarityJoinResult:
    """Return all links defined by `find_duplicate_clusters`, without expanding identical sets.

    ``members`` is the output of `find_duplicate_clusters` plus ``set_id`` (the minimum ``doc_id``
    with the same shingles) and ``n_links`` (the number of other rows linked to this one).
    ``pairs`` contains one ``(set_id, other_id, n_shared, jaccard)`` row per pair of linked sets,
    with the smaller id first.

    A row with no words forms its own set. A ``set_id`` is null, and sorts last, if all its rows
    have null ids. An id shared by several texts can refer to several sets.
    """
    with temporary_tables(docs.sparkSession) as materialize:
        rows, representatives, sets = _deduplicate_sets(
            docs, shingle_words, min_percent, materialize
        )
        grouped = materialize(group_by_prefix(sets, min_percent, materialize))
        components = materialize(
            _find_components(grouped, sets, min_percent, materialize)
        )
        candidates = generate_candidate_pairs(grouped, min_percent, materialize)
        overlaps = _compare_in_tiles(candidates, components, sets, materialize)
        links = materialize(
            overlaps.filter(f"100 * n_shared >= {min_percent} * n_either")
        )
        digest_stats = rows.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
        set_stats = materialize(
            representatives.select("digest", "node").join(digest_stats, "digest")
        )
        set_metadata = (
            _with_link_counts(set_stats, links)
            .join(components, "node", "left")
            .selectExpr(
                "digest", "set_id", "n_links", "coalesce(component, node) AS component"
            )
        )
        members = rows.join(materialize(set_metadata), "digest", "left").withColumns(
            {
                "set_id": coalesce("set_id", "doc_id"),
                "n_links": coalesce("n_links", lit(0)),
            }
        )
        members = _assign_cluster_ids(members, materialize, "set_id", "n_links").drop(
            *KEY
        )
        return SimilarityJoinResult(
            materialize_to_parquet(_map_links_to_set_ids(links, set_stats)),
            materialize_to_parquet(members),
        )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    with temporary_tables(docs.sparkSession) as materialize:
        rows, representatives, sets = _deduplicate_sets(
            docs, shingle_words, min_percent, materialize
        )
        members = materialize(group_by_prefix(sets, min_percent, materialize))
        labelled = representatives.join(
            _find_components(members, sets, min_percent, materialize), "node", "left"
        )
        components = materialize(
            labelled.selectExpr("digest", "coalesce(component, node) AS component")
        )
        return materialize_to_parquet(
            _assign_cluster_ids(rows.join(components, "digest", "left"), materialize)
        )


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, min_percent: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set ``digest``, one row per candidate set, and those sets."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    configure_arrow_batch_size(docs.sparkSession)
    summaries = docs.select(
        *key_columns(), col("doc_id").cast("long"), "text"
    ).mapInArrow(
        partial(shingles.summarise_sets, shingle_words, min_percent),
        "id long, variant int, doc_id long, size long, digest binary, probes array<long>",
    )
    rows = materialize(summaries.withColumn("node", monotonically_increasing_id()))
    representatives = materialize(
        filter_candidates(rows, min_percent)
        .groupBy("digest", "size")
        .agg(F.min(struct("node", *KEY)).alias("first"))
        .select("digest", "size", "first.*")
    )
    texts = join_text(representatives, docs).select("node", "size", "text")
    schema = "node long, size long, shingles array<long>"
    sets = materialize(
        texts.mapInArrow(partial(shingles.with_shingle_sets, shingle_words), schema)
    )
    return rows.drop("probes"), representatives, sets


def _assign_cluster_ids(
    rows: DataFrame, materialize: Materializer, *extra_cols: str
) -> DataFrame:
    """Add the minimum id and size of each row's ``component``; rows without one are singletons."""
    members = materialize(
        rows.drop("digest").withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("class_size"),
        F.min(struct(isnull("doc_id"), *KEY, "node"))["node"].alias("keeper"),
    )
    labelled = members.join(materialize(clusters), "component").withColumn(
        "kept", expr("node = keeper")
    )
    output_cols = ["doc_id", "size AS n_shingles", "component_id", "class_size", "kept"]
    return labelled.selectExpr(*KEY, *output_cols, *extra_cols)


def _find_components(
    members: DataFrame, sets: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(node, component)`` for linked sets, verifying likely pairs before the rest."""
    likely_pairs = materialize(pairs_with_leaders(members, min_percent, materialize))
    links = materialize(_verify_pairs(likely_pairs, sets, min_percent))
    labelled = members.join(connected_components(links), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    cross_component_pairs = pairs_across_components(labelled, min_percent, materialize)
    unverified_pairs = materialize(
        cross_component_pairs.join(likely_pairs, ["a", "b"], "left_anti")
    )
    component_edges = _verify_pairs(unverified_pairs, sets, min_percent).select(
        "one.component", "other.component"
    )
    merged = connected_components(materialize(component_edges.toDF("a", "b"))).toDF(
        "component", "merged"
    )
    relabelled = labelled.join(merged, "component", "left")
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    set_structs = sets.select("node", struct("size", "shingles"))
    joined = pairs.join(set_structs.toDF("a", "x"), "a").join(
        set_structs.toDF("b", "y"), "b"
    )
    overlap = "size(array_intersect(x.shingles, y.shingles))"
    meets_threshold = (
        f"{100 + min_percent}L * {overlap} >= {min_percent} * (x.size + y.size)"
    )
    return joined.filter(meets_threshold).select(pairs.columns)


def _compare_in_tiles(
    pairs: DataFrame, components: DataFrame, sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Apply `shingles.count_shared` to pairs within a component, as no other pair can match.

    A tile contains the pairs between two blocks, so each set is shuffled once per block rather
    than once per pair.
    """
    set_sizes = components.join(sets.select("node", "size"), "node")
    required_blocks = greatest(
        count("*") / _BLOCK_SETS, F.sum("size") / _BLOCK_SHINGLES
    )
    block_counts = materialize(
        set_sizes.groupBy("component").agg(ceil(required_blocks).alias("n_blocks"))
    )
    block = struct("component", pmod(xxhash64("node"), "n_blocks").alias("number"))
    blocks = materialize(
        set_sizes.join(block_counts, "component").select("node", block.alias("block"))
    )
    tiled_pairs = materialize(
        pairs.join(blocks.toDF("a", "x"), "a")
        .join(blocks.toDF("b", "y"), "b")
        .filter("x.component = y.component")
        .selectExpr("xxhash64(least(x, y), greatest(x, y)) AS tile", "a", "b")
    )
    tile_nodes = tiled_pairs.selectExpr(
        "tile AS needed_in", "explode(array(a, b)) AS node"
    ).distinct()
    tiles = tiled_pairs.groupBy("tile").cogroup(
        tile_nodes.join(sets, "node").groupBy("needed_in")
    )
    return tiles.applyInArrow(
        shingles.count_shared, "a long, b long, n_shared long, n_either long"
    )


def _with_link_counts(set_stats: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other rows in the same set or any directly linked set."""
    directed_edges = links.selectExpr("stack(2, a, b, b, a) AS (node, partner)")
    neighbors = directed_edges.join(
        set_stats.selectExpr("node AS partner", "copies"), "partner"
    )
    with_counts = set_stats.join(
        neighbors.groupBy("node").agg(F.sum("copies").alias("n")), "node", "left"
    )
    return with_counts.withColumn("n_links", expr("coalesce(n, 0) + copies - 1"))


def _map_links_to_set_ids(links: DataFrame, set_stats: DataFrame) -> DataFrame:
    set_ids = set_stats.select(
        "node", struct(isnull("set_id").alias("is_last"), "set_id")
    )
    return (
        links.join(set_ids.toDF("a", "x"), "a")
        .join(set_ids.toDF("b", "y"), "b")
        .selectExpr(
            "least(x, y).set_id AS set_id",
            "greatest(x, y).set_id AS other_id",
            "n_shared",
            "n_shared / n_either AS jaccard",
        )
    )
