"""Test raster and image assembly from worker row results. All requests and rows are synthetic."""

import numpy as np
import pytest

from tallyframe.functions import png
from tallyframe.operators import images, results
from tallyframe.sources.tables import load
from tests.awkward import INT_MAX, START, timestamp_at
from tests.helpers import (
    to_multiset,
    create_df,
    get_physical_plan,
    override_spark_conf,
    write_tables,
)

# Work ID -> (width, height).
SIZES = {
    None: (1, 1),
    0: (2, 3),
    1: (2, 2),
    2: (2, 2),
    3: (1, 2),
    4: (None, 1),
    5: (0, 1),
}
SIZES |= {6: (2, 1), 7: (1, 130), 8: (1, 1)}
ROWS = {
    None: [(0, [1])],
    # Complete but out of order, with a duplicate and some invalid rows.
    0: [(2, [5, 0]), (0, [1, 2]), (1, [1, 2]), (0, [1, 2]), (1, [3]), (3, [3, 3])],
    # Duplicate or malformed rows must not make up for a missing row.
    1: [(0, [1, 2]), (0, [1, 2])],
    2: [(0, [1, 2]), (1, None), (1, []), (1, [1, None]), (-1, [1, 2])],
    # Two conflicting rows have the same y coordinate.
    3: [(0, [1]), (1, [2]), (1, [3])],
    4: [(0, [1])],
    5: [(0, [])],
    6: [(0, [INT_MAX, -INT_MAX - 1])],
    7: [(y, [y % 6]) for y in reversed(range(130))],
    9: [(0, [1])],
}


@pytest.fixture(params=["broadcast", "lanes"])
def inputs(request, spark, tmp_path):
    """Load results written to two files with different timestamps, and requests with one duplicate."""
    if request.param == "lanes":
        request.getfixturevalue("as_if_large")
    request_rows = [
        (work_id, START, *SIZES[work_id], 5, 1.0, 0.0, 0.0) for work_id in [*SIZES, 0]
    ]
    tables = write_tables(tmp_path, {"render_requests": request_rows})
    for timestamp in (START, timestamp_at(1)):
        result_rows = [
            (work_id, y, 1, 1, pixels, timestamp)
            for work_id in ROWS
            for y, pixels in ROWS[work_id]
        ]
        write_tables(tmp_path, {"row_results": result_rows})
    return load(spark, tables, "row_results"), load(spark, tables, "render_requests")


@pytest.fixture
def with_null_y(spark):
    row_results = create_df(
        spark, [(0, y, 1, 1, [1], START) for y in (0, None)], "row_results"
    )
    return row_results, create_df(
        spark, [(0, START, 1, 1, 5, 1.0, 0.0, 0.0)], "render_requests"
    )


def count_hash_shuffles(df) -> int:
    """Count hash shuffles in the physical plan, excluding the request side of a sort-merge join."""
    plan = get_physical_plan(df)
    return plan.count("Exchange hashpartitioning") - plan.count("SortMergeJoin")


def test_raster_assembly_shuffles_pixels_once_before_aggregating(inputs):
    rasters = results.assemble_rasters(*inputs)
    assert count_hash_shuffles(rasters) == 1
    assert "collect_" not in get_physical_plan(rasters).partition("Exchange")[2]


@pytest.mark.parametrize("groups_before_sorting", [1, 128])
def test_raster_assembly_handles_nulls_duplicates_and_invalid_rows(
    spark, inputs, groups_before_sorting
):
    threshold_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with override_spark_conf(spark, {threshold_key: groups_before_sorting}):
        assert to_multiset(results.assemble_rasters(*inputs)) == to_multiset(
            [
                (0, 2, 3, [1, 2, 1, 2, 5, 0]),
                (6, 2, 1, [INT_MAX, -INT_MAX - 1]),
                (7, 1, 130, [y % 6 for y in range(130)]),
            ]
        )
    assert results.assemble_rasters(inputs[0].limit(0), inputs[1]).collect() == []


def test_extra_row_with_null_y_invalidates_raster(with_null_y):
    assert results.assemble_rasters(*with_null_y).collect() == []


def test_image_assembly_shuffles_pixels_and_compressed_strips_once_each(inputs):
    assert count_hash_shuffles(images.build_images_from_rows(*inputs)) == 2


@pytest.mark.parametrize("strip_pixels", [5, 1 << 16])
def test_image_assembly_handles_nulls_duplicates_and_invalid_rows(
    inputs, monkeypatch, strip_pixels
):
    monkeypatch.setattr(images, "_STRIP_PIXELS", strip_pixels)
    monkeypatch.setattr(results, "_MAX_LANES", 7)
    files = dict(images.build_images_from_rows(*inputs).collect())
    strips = {work_id: list(png.decode(bytes(file))) for work_id, file in files.items()}
    assert {
        work_id: np.concatenate(gray).tolist() for work_id, gray in strips.items()
    } == {
        0: [204, 153, 204, 153, 0, 255],
        7: [255 - 51 * (y % 6) for y in range(130)],
    }
    assert len(strips[7]) == len(range(0, 130, strip_pixels))


def test_extra_row_with_null_y_invalidates_image(with_null_y):
    assert images.build_images_from_rows(*with_null_y).collect() == []
