"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tallyframe.cluster import materialize, scratch_path, get_shared_dir
from tallyframe.operators import delivery, results, wide
from tallyframe.operators.blocks import split_into_bands, compute_blocks
from tallyframe.operators.keyed import join_summary
from tallyframe.operators.pixels import render_rows, select_valid_views
from tallyframe.operators.running import RangePartitioner
from tallyframe.plans.catalog import PLANS
from tallyframe.sources.tables import load
from tests.helpers import get_physical_plan, override_spark_conf


def test_prefix_total_prunes_columns_and_pushes_down_filter(spark, small_tables):
    plan = get_physical_plan(
        wide.count_people_with_prefix(load(spark, small_tables, "name_counts"))
    )
    assert "StringStartsWith(given_name,MA)" in plan
    assert "ReadSchema: struct<given_name:string,y2016:int>" in plan


@pytest.mark.parametrize(
    "name", ["top_names_per_year", "name_yearly_movers", "top_words_per_initial"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(PLANS[name](spark, small_tables)),
    )


@pytest.mark.parametrize(
    "name", ["text_tokens", "csv_bad_lines", "unpivot_positional", "unpivot_years"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, small_tables, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(PLANS[name](spark, small_tables))
    )


def test_rendering_shuffles_blocks_not_pixels(spark, small_tables):
    plan = get_physical_plan(PLANS["render_pixel_table"](spark, small_tables))
    assert re.findall("MapInArrow|Exchange", plan) == ["MapInArrow", "Exchange"]


def test_filter_years_prunes_columns(spark, small_tables):
    plan = get_physical_plan(PLANS["filter_years"](spark, small_tables))
    assert (
        "struct<sheet_id:bigint,given_name:string,y1900:int,y1950:int,y2016:int>"
        in plan
    )


def test_raster_assembly_renders_once_and_running_counts_do_not_materialize_words(
    spark, small_tables
):
    rasters_plan = get_physical_plan(PLANS["assemble_rasters"](spark, small_tables))
    rows_plan = get_physical_plan(
        render_rows(select_valid_views(load(spark, small_tables, "render_requests")))
    )
    assert (
        rasters_plan.count("MapInArrow") == rows_plan.count("MapInArrow")
        and "ExistingRDD" not in rasters_plan
    )
    counts_plan = get_physical_plan(PLANS["running_counts"](spark, small_tables))
    assert set(re.findall(r"ExistingRDD\[(\w+)", counts_plan)) <= {"cuts"}


def test_render_partition_count_scales_with_workload(spark, small_tables):
    view_df = select_valid_views(load(spark, small_tables, "render_requests")).limit(1)
    large_view_df = view_df.withColumns(
        dict.fromkeys(["width", "height", "max_iterations"], lit(1 << 14))
    )
    assert "RoundRobinPartitioning(256)" in get_physical_plan(
        compute_blocks(split_into_bands(large_view_df))
    )


def test_message_feed_joins_on_hub_id_and_page(spark, small_tables):
    inputs = (
        load(spark, small_tables, name) for name in ("chat_messages", "chat_sessions")
    )
    plan = get_physical_plan(delivery.build_message_feed(*inputs))
    assert re.findall(r"\w*Join|Cartesian", plan) == ["SortMergeJoin"]
    assert re.search(r"SortMergeJoin \[hub_id#\d+L, page#", plan)


def test_large_request_table_joins_on_work_id_and_lane_without_broadcast(
    spark, small_tables, as_if_large
):
    inputs = (
        load(spark, small_tables, name) for name in ("row_results", "render_requests")
    )
    plan = get_physical_plan(results.validate_results(*inputs))
    assert "Broadcast" not in plan and re.search(
        r"SortMergeJoin \[work_id#\d+L, lane#", plan
    )


def test_range_lookup_plan_and_codegen_stay_small_with_many_partitions(
    spark, small_tables
):
    lines_df = load(spark, small_tables, "text_lines")
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": 4000,
        "spark.sql.adaptive.enabled": False,
    }
    with override_spark_conf(spark, large_cluster_conf):
        assigned_df = RangePartitioner.sample(
            lines_df, lines_df.columns, always=True
        ).assign(lines_df)
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            assigned_df._jdf.queryExecution(), "codegen"
        )
    assert len(get_physical_plan(assigned_df)) < 50_000
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < 8_000
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, as_if_large):
    skewed_df = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with override_spark_conf(spark, skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_scratch_data_uses_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert (spark.conf.get("spark.checkpoint.dir", None) or "") in shared_dir
    assert scratch_path(spark, "x").startswith(shared_dir)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
