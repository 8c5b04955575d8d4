"""Group spelling variants of a name using normalisation and fuzzy matching."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.operators.components import connected_components
from tallyframe.operators.keyed import join_summary
from tallyframe.operators.names import count_people_per_name

_DIGEST_LENGTH = 64


def _normalize_names(names: pa.Array) -> pa.Array:
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(names, "NFD"), r"\p{Mn}", ""
    )
    return pc.utf8_trim(pc.ascii_upper(unaccented), " ")


def group_accent_variants(sheets: DataFrame) -> DataFrame:
    """Group spellings that differ only in accents, ASCII case or surrounding spaces.

    Spark has no Unicode normalisation, so an Arrow UDF applies it once per distinct spelling.
    """
    normalized_name = arrow_udf(_normalize_names, "string")("given_name")
    most_common = F.min(struct((-col("people")).alias("rank"), "given_name"))
    return (
        count_people_per_name(sheets)
        .withColumn("plain_name", normalized_name)
        .groupBy("plain_name")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("people").alias("people"),
            most_common["given_name"].alias("main_spelling"),
        )
    )


def group_similar_spellings(sheets: DataFrame, min_length: int = 6) -> DataFrame:
    """Group names that are transitively connected by single-character edits.

    Returns ``(given_name, group_name, group_size, group_people)``. Names shorter than
    ``min_length`` remain singletons, since one edit often turns them into a different name.
    """
    names = materialize(
        count_people_per_name(sheets).withColumn("node", monotonically_increasing_id())
    )
    eligible_names = names.filter(length("given_name") >= min_length)
    components = connected_components(_build_single_edit_edges(eligible_names))
    members = names.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        F.min("given_name").alias("group_name"),
        count("*").alias("group_size"),
        F.sum("people").alias("group_people"),
    )
    return join_summary(members, groups, ["component"]).select(
        "given_name", *groups.columns[1:]
    )


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` connecting all names at edit distance 1, without listing every pair.

    Each name is indexed by itself and by each of its single-deletion variants. Names with the
    same variant and deletion position differ by a substitution, and a name equal to the variant
    is one deletion from all of them. Each entry links to a single representative of its group.
    """
    name, position = col("given_name"), col("cut")
    variant = concat(left(name, position - 1), substr(name, position + 1))
    deletion_index = names.withColumn(
        "cut", explode(sequence(lit(0), length(name)))
    ).select(col("node").alias("a"), "cut", _hash_long_key(variant).alias("rest"))
    deletion_match = F.min(when(position == 0, col("a"))).over(
        Window.partitionBy("rest")
    )
    substitution_match = F.min("a").over(Window.partitionBy("rest", "cut"))
    return deletion_index.select(
        "a", coalesce(deletion_match, substitution_match).alias("b")
    ).filter("a != b")


def _hash_long_key(key: Column) -> Column:
    """Hash long keys so that a name of length n does not shuffle n * n characters."""
    return when(octet_length(key) < _DIGEST_LENGTH, key).otherwise(sha2(key, 256))
