"""Grouped prefix filtering to generate candidate pairs for a set similarity join.

Shingles are sorted by ascending frequency. Two sets can be similar only if their *prefixes*
(their first few shingles) overlap. Sets with the same size and prefix form a *group*, and the
filter runs on groups. Only the members of group pairs that pass it are compared (Bouros,
Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyframe.llm.ranking import RANK_BITS, rank_duplicate_keys
from tallyframe.llm.storage import Materializer

# Approximate number of groups per block when joining groups that share a shingle.
_BLOCK_GROUPS = 256
# Approximate number of members per subgroup when expanding a group into all its pairs.
_PART_MEMBERS = 64
_MAY_LINK = "x.size <= y.max_size AND y.size <= x.max_size"


def filter_candidates(rows: DataFrame, min_percent: int) -> DataFrame:
    """Drop rows whose prefix is known to contain only shingles unique to that row.

    This prunes most of a corpus and only requires counting the probe shingles.
    """
    unique_counts = (
        rows.select("node", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("frequency"), F.min("node").alias("node"))
        .filter("frequency = 1")
        .groupBy("node")
        .agg(count("*").alias("n_unique"))
    )
    with_counts = rows.drop("probes").join(unique_counts, "node", "left")
    return with_counts.filter(
        f"size > 0 AND 100 * (size - coalesce(n_unique, 0)) >= {min_percent} * size"
    )


def group_by_prefix(
    sets: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(node, size, prefix, group)``, omitting unique shingles, which always sort first."""
    occurrences = sets.select("node", explode("shingles").alias("shingle"))
    token = expr(f"shiftleft(floor(16 * log2(frequency)), {RANK_BITS}) + rank")
    shared_shingles = rank_duplicate_keys(occurrences, ["shingle"], materialize)
    sorted_tokens = shared_shingles.groupBy("node").agg(
        sort_array(collect_list(token)).alias("tokens")
    )
    prefix_length = f"int(size(tokens) - {_min_overlap_sql(min_percent)} + 1)"
    return (
        sorted_tokens.join(sets.select("node", "size"), "node")
        .filter(f"{prefix_length} > 0")
        .selectExpr("node", "size", f"slice(tokens, 1, {prefix_length}) AS prefix")
        .withColumn("group", xxhash64("size", "prefix"))
    )


def pairs_with_leaders(
    members: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Pair each set with its group's representative, and that with each prefix token's leader.

    A token's leader is the group with the fewest unique shingles, most likely the original.
    """
    groups = materialize(
        members.groupBy("group", "size", "prefix").agg(F.min("node").alias("head"))
    )
    within_group = members.select("group", "node").join(
        groups.select("group", "head"), "group"
    )
    postings = _build_postings(
        groups.withColumn("shared", size("prefix") / col("size")), min_percent
    )
    leaders = (
        postings.groupBy("token")
        .agg(
            F.max(struct("shared", "head", "size", "max_size")).alias("y"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    across_groups = (
        postings.alias("x").join(materialize(leaders), "token").filter(_MAY_LINK)
    )
    pairs = _to_ordered_pairs(within_group, "node", "head").union(
        _to_ordered_pairs(across_groups, "x.head", "y.head")
    )
    return pairs.filter("a != b").distinct()


def pairs_across_components(
    members: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return member pairs from groups that pass the filter and are not already connected.

    For each token, groups outside its largest component form the probe side of the join. Groups
    that cannot meet even the token's best-case size bounds, such as pages generated from the
    same template, are pruned before the join.
    """
    groups = materialize(
        members.select("group", "component", "size", "prefix").distinct()
    )
    postings = _build_postings(groups, min_percent)
    cross_component_tokens = (
        postings.groupBy("token", "component")
        .agg(
            count("*").alias("count"),
            F.min("size").alias("low"),
            F.max("max_size").alias("high"),
        )
        .groupBy("token")
        .agg(
            struct(F.min("low").alias("size"), F.max("high").alias("max_size")).alias(
                "y"
            ),
            max_by("component", "count").alias("largest"),
            ceil(F.sum("count") / _BLOCK_GROUPS).alias("n_blocks"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    postings = materialize(
        postings.alias("x")
        .join(materialize(cross_component_tokens), "token")
        .filter(_MAY_LINK)
        .drop("y")
    )
    index_side = postings.withColumn(
        "block", pmod(xxhash64("group", "component"), "n_blocks")
    )
    probe_side = postings.filter("component != largest").withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    group_pairs = (
        probe_side.alias("x")
        .join(index_side.alias("y"), ["token", "block"])
        .filter("y.component = y.largest OR x.component < y.component")
        .filter(_MAY_LINK)
        .selectExpr(
            "struct(x.group, x.component) AS x", "struct(y.group, y.component) AS y"
        )
        # The probe side of a pair varies by token, so normalize the order before deduplicating.
        .selectExpr("least(x, y) AS one", "greatest(x, y) AS other")
        .distinct()
    )
    nodes = members.select(struct("group", "component"), "node")
    left_nodes = nodes.toDF("one", "x")
    right_nodes = nodes.toDF("other", "y")
    member_pairs = (
        materialize(group_pairs).join(left_nodes, "one").join(right_nodes, "other")
    )
    return _to_ordered_pairs(member_pairs, "x", "y", "one", "other")


def generate_candidate_pairs(
    members: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return each member pair ``(a, b)`` that passes the filter exactly once.

    Large groups are split into subgroups to spread pair expansion across many tasks.
    """
    subgroup_counts = members.groupBy("group").agg(
        ceil(count("*") / _PART_MEMBERS).alias("n_parts")
    )
    subgroup_window = Window.partitionBy("group", pmod(xxhash64("node"), "n_parts"))
    with_counts = members.join(materialize(subgroup_counts), "group")
    subgroups = materialize(
        with_counts.withColumn("component", F.min("node").over(subgroup_window))
    )
    nodes = subgroups.select("component", "node")
    within_subgroup = nodes.toDF("component", "a").join(
        nodes.toDF("component", "b"), "component"
    )
    across_subgroups = pairs_across_components(subgroups, min_percent, materialize)
    return (
        within_subgroup.filter("a < b")
        .select("a", "b")
        .union(across_subgroups.select("a", "b"))
    )


def _min_overlap_sql(min_percent: int) -> str:
    """Return SQL for the minimum number of shingles a set must share with any match."""
    return f"(({min_percent} * size + 99) div 100)"


def _build_postings(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per prefix ``token``, with the ``max_size`` of a match first found there.

    The overlap with such a match is at most the number of shingles from that token onward.
    """
    max_overlap = expr(f"size(prefix) + {_min_overlap_sql(min_percent)} - 1")
    postings = groups.withColumn("room", max_overlap).select(
        "*", posexplode("prefix").alias("place", "token")
    )
    max_size = expr(f"{100 + min_percent} * (room - place) div {min_percent} - size")
    return postings.withColumn("max_size", max_size).drop("prefix", "room", "place")


def _to_ordered_pairs(rows: DataFrame, x: str, y: str, *kept: str) -> DataFrame:
    return rows.select(least(x, y).alias("a"), greatest(x, y).alias("b"), *kept)
