import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tallyframe.llm import queries, sharding
from tests.llm.corpus import (
    create_documents_df,
    assert_columns_preserved,
    to_multiset,
    build_edge_case_documents,
    uses_python_udf,
    load_sample_documents,
    with_conflicting_columns,
)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # Along x, the first quarter of the rows holds half of the bytes.
    grid = spark.range(64).selectExpr("id AS doc_id", "id div 8 AS x", "id % 8 AS y")
    tree = sharding.fit_tree(grid, ["x", "y"], expr("IF(x < 2, 3, 1)"), target_bytes=24)
    quadrants_per_shard = [
        {(row.x < 2, row.y < 4) for row in rows}
        for rows in group_by_shard(sharding.assign_shards(grid, tree)).values()
    ]
    assert len(quadrants_per_shard) == 4 and all(
        len(quadrants) == 1 for quadrants in quadrants_per_shard
    )


def test_skewed_key_is_split_into_balanced_shards(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 10 = 0, string(id), 'hot') AS source"
    )
    tree = sharding.fit_tree(df, ["source"], lit(7), n_shards=3)
    assert tree == sharding.fit_tree(df.repartition(5), ["source"], lit(7), n_shards=3)
    shards = group_by_shard(sharding.assign_shards(df, tree))
    assert [len(shard) for shard in shards.values()] == [1000] * 3


def test_edge_case_documents_are_written_in_slot_order(spark, tmp_path):
    extreme_value_sql = (
        "get(array(double('nan'), double('-inf'), 1e308, -1e308), int(-doc_id % 5))"
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, build_edge_case_documents())
    ).withColumns({"number": expr(extreme_value_sql), "lang": lit(None).cast("string")})
    tree = sharding.fit_tree(
        docs, ["number", "lang"], sharding.stored_size(), n_shards=3
    )
    sharded_df = sharding.assign_shards(docs.withColumn("slot", lit("old")), tree)
    assert_columns_preserved(sharded_df.drop("shard", "slot"), docs)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(group_by_shard(written_df)) <= {0, 1, 2}
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        build_edge_case_documents()
    )


def test_empty_input_produces_no_rows(spark):
    docs = create_documents_df(spark, [])
    tree = sharding.fit_tree(docs, ["doc_id"], sharding.stored_size(), n_shards=3)
    assert sharding.assign_shards(docs, tree).isEmpty()
    with pytest.raises(ValueError, match="either"):
        sharding.fit_tree(docs, ["doc_id"], sharding.stored_size())


def test_sample_shards_are_balanced_within_max_document_size(
    spark, medium_tables, lost_shuffles
):
    manifest = queries.shard_manifest(spark, medium_tables)
    assert not uses_python_udf(manifest)
    shards = group_by_shard(manifest)
    rows = [row for shard in shards.values() for row in shard]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in load_sample_documents(medium_tables)
    )
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(40)]
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in rows
    )
