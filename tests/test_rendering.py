"""Tests for escape counts, PNG encoding and the rendering jobs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallyframe.cli import main
from tallyframe.functions import png
from tallyframe.functions.escape import compute_escape_counts
from tallyframe.jobs import rendering as jobs
from tallyframe.operators import pixels, render_stats, results
from tallyframe.plans.rasters import RASTER_REPAIR_SQL
from tallyframe.sources.tables import load
from tallyframe.streaming import rendering as streams
from tests import brute_force
from tests.awkward import INT_MAX, START, timestamp_at
from tests.compare import assert_matches_sql
from tests.helpers import to_multiset, create_df, read_quarantine, write_tables

# View -> (sum of escape counts, number of pixels at max_iterations, sum of gray levels).
KNOWN_VIEWS = {
    (1, 1, 5, 1.0, 0.0, 0.0): (1, 0, 204),
    (4, 4, 10, 1.0, 0.0, 0.0): (59, 4, 2580),
    (5, 3, 20, 1.0, 0.0, 0.0): (53, 0, 3157),
    (64, 48, 100, 1.0, 0.0, 0.0): (39123, 302, 684559),
    (64, 48, 200, 50.0, -0.75, 0.1): (471978, 2131, 182041),
    (1200, 900, 1000, 1.0, 0.0, 0.0): (105775562, 102079, 248864746),
}
# Each row of this view is computed in two segments, split inside the Mandelbrot set.
WIDE_VIEW = (50_000, 2, 30, 1.0, -0.7, 0.5)
TINY_VIEW = (4, 4, 10, 1.0, 0.0, 0.0)
TINY_ESCAPE_COUNTS = [[1, 1, 1, 1], [1, 3, 10, 2], [1, 10, 10, 2], [1, 3, 10, 2]]


def create_requests_df(spark, *views):
    return create_df(
        spark, [(n, START, *view) for n, view in enumerate(views)], "render_requests"
    )


def render_grayscale_image(view) -> np.ndarray:
    return 255 - brute_force.render(*view) * 255 // view[2]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.complex_numbers(max_magnitude=2.5), st.integers(1, 400)),
        min_size=1,
    )
)
def test_escape_counts_match_brute_force(points):
    c, max_iterations = map(np.array, zip(*points))
    expected = [brute_force.compute_escape_count(*point) for point in points]
    assert compute_escape_counts(c.real, c.imag, max_iterations).tolist() == expected


def test_interior_checks_match_brute_force_at_cardioid_and_bulb_boundaries():
    radii = 1 + np.array([-1e-2, -1e-5, 0, 1e-5, 1e-2])
    circle_points = np.outer(radii, np.exp(2j * np.pi * np.arange(48) / 48))
    c = np.concatenate(
        [circle_points / 2 - circle_points**2 / 4, circle_points / 4 - 1]
    ).ravel()
    expected = [brute_force.compute_escape_count(complex(point), 3000) for point in c]
    assert (
        compute_escape_counts(c.real, c.imag, np.full(len(c), 3000)).tolist()
        == expected
    )


def test_cycle_detection_exits_early_with_large_iteration_limit():
    c = np.array([-0.1225 + 0.7449j, -1.7549, 1j, -2, 0.26])
    assert compute_escape_counts(c.real, c.imag, np.full(5, INT_MAX)).tolist() == [
        INT_MAX
    ] * 3 + [1, 30]


@given(arrays(np.uint8, array_shapes(min_dims=2, max_dims=2, min_side=2, max_side=40)))
def test_compressed_bands_assemble_into_valid_png(gray):
    first_row = [
        png.compress_band(gray[:1, :1]),
        png.compress_band(gray[:1, 1:], False),
    ]
    bands = [*first_row, png.compress_band(gray[1:])]
    for png_bytes in (png.encode(gray), png.assemble_png(*gray.shape[::-1], bands)):
        np.testing.assert_array_equal(brute_force.read_png(png_bytes), gray)
        np.testing.assert_array_equal(
            np.concatenate(list(png.decode(png_bytes))), gray.ravel()
        )


def test_known_views(spark):
    pixels_df = pixels.add_gray_levels(
        pixels.compute_pixel_iterations(create_requests_df(spark, *KNOWN_VIEWS))
    )
    stats_df = pixels_df.groupBy("work_id").agg(
        F.sum("iterations"),
        count_if(expr("iterations = max_iterations")),
        F.sum("gray"),
    )
    assert [row[1:] for row in sorted(stats_df.collect())] == list(KNOWN_VIEWS.values())


def test_stepwise_pipeline_matches_render_rows(spark):
    requests_df = create_requests_df(
        spark, TINY_VIEW, WIDE_VIEW, (0, 1, 1, 1.0, 0.0, 0.0)
    )
    stepwise_df = pixels.assemble_scanlines(
        pixels.add_escape_counts(
            pixels.add_plane_coordinates(pixels.build_pixel_grid(requests_df))
        )
    )
    assert to_multiset(stepwise_df) == to_multiset(pixels.render_rows(requests_df))
    assert [
        row.pixels for row in sorted(stepwise_df.filter("work_id = 0").collect())
    ] == TINY_ESCAPE_COUNTS


def test_deepening_converges_before_large_iteration_limit(spark):
    rounds = render_stats.deepen_until_converged(
        create_requests_df(spark, (40, 30, INT_MAX, 1.0, 0.0, 0.0))
    ).collect()
    assert 1 < len(rounds) < 6


def test_deepening_reaches_iteration_limit_for_all_black_view(spark):
    rounds = render_stats.deepen_until_converged(
        create_requests_df(spark, (2, 2, INT_MAX, 99.0, 0.0, 0.0))
    ).collect()
    assert sorted(rounds) == [(0, n, min(8 << n, INT_MAX), 4) for n in range(1, 29)]


def test_stored_images_are_lossless_and_overwritten_on_rerun(spark, tmp_path):
    views = [(300, 250, 30, 1.0, -0.5, 0.0), WIDE_VIEW, (3, 3, 0, 1.0, 0.0, 0.0)]
    requests = [(work_id, START, *view) for work_id, view in enumerate(views)]
    tables_dir = write_tables(tmp_path, {"render_requests": requests})
    for _ in range(2):
        assert (
            main(
                [
                    "render",
                    f"{tables_dir}/render_requests.parquet",
                    f"{tmp_path}/images",
                ]
            )
            == 0
        )
    images_df = spark.read.parquet(f"{tmp_path}/images")
    assert sorted(row.work_id for row in images_df.collect()) == [0, 1]
    for work_id in (0, 1):
        png_path = tmp_path / f"{work_id}.png"
        assert (
            main(["fetch-image", f"{tmp_path}/images", str(work_id), str(png_path)])
            == 0
        )
        decoded = brute_force.read_png(png_path.read_bytes())
        np.testing.assert_array_equal(decoded, render_grayscale_image(views[work_id]))
    rejected_df = read_quarantine(spark, tmp_path / "images", "requests")
    assert rejected_df.select("work_id", "reason").collect() == [(2, "bad_cap")]


def test_tiles_reassemble_into_full_image(spark, tmp_path):
    view = (21, 17, 30, 1.3, -0.5, 0.2)
    tile_records = jobs.write_tiles(
        create_requests_df(spark, view), str(tmp_path), side=8
    ).collect()
    tiles = {
        (row.tile_y, row.tile_x): brute_force.read_png(row.png) for row in tile_records
    }
    full_image = np.block([[tiles[y, x] for x in range(3)] for y in range(3)])
    np.testing.assert_array_equal(full_image, render_grayscale_image(view))


def test_read_by_work_id_scans_only_matching_bucket(spark, tmp_path):
    images_df = jobs.write_images(
        create_requests_df(spark, *[TINY_VIEW] * 5), str(tmp_path)
    )
    result_df = jobs.read_by_work_id(spark, str(tmp_path), 3)
    assert [row.work_id for row in result_df.collect()] == [3]
    assert (len(result_df.inputFiles()), len(images_df.inputFiles())) == (1, 5)
    assert jobs.read_by_work_id(spark, str(tmp_path), -1).isEmpty()


def test_publishes_only_complete_rasters_using_received_pixels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyframe.operators.images._STRIP_PIXELS", 2)
    requests_df = create_requests_df(spark, *[(2, 2, 10, -1.0, 0.0, 0.0)] * 3)
    scanlines = [
        (0, 1, [10, 5]),
        (0, 0, [0, 1]),
        (0, 0, [0, 1]),
        (1, 0, [1, 1]),
        (2, 0, [1, 1]),
        (2, 1, [1, 11]),
    ]
    results_df = create_df(
        spark,
        [(work_id, y, 2, 2, counts, START) for work_id, y, counts in scanlines],
        "row_results",
    )
    (image,) = jobs.publish_images(results_df, requests_df, str(tmp_path)).collect()
    assert image.work_id == 0 and brute_force.read_png(image.png).tolist() == [
        [255, 230],
        [0, 128],
    ]


def test_image_service_rejects_oversized_requests(spark, tmp_path):
    oversized_request = (1, START, INT_MAX, INT_MAX, 9, 1.0, 0.0, 0.0)
    tables_dir = write_tables(
        tmp_path, {"render_requests": [(0, START, *TINY_VIEW), oversized_request]}
    )
    assert (
        main(
            [
                "watch-requests",
                f"{tables_dir}/render_requests.parquet",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    responses_df = streams.response_table(spark, f"{tmp_path}/out").read().drop("png")
    assert to_multiset(responses_df) == to_multiset(
        [(0, "rendered", None), (1, "refused", "too_large")]
    )


def test_rerun_renders_only_uncached_views(spark, tmp_path):
    jobs.render_with_cache(
        create_requests_df(spark, TINY_VIEW, TINY_VIEW), str(tmp_path)
    )
    rerun_requests_df = create_requests_df(
        spark, (4, 4, 10, 1.0, -0.0, 0.0), (1, 1, 5, 1.0, 0.0, 0.0)
    )
    responses_df = jobs.render_with_cache(rerun_requests_df, str(tmp_path))
    assert to_multiset(responses_df) == to_multiset([(0, 0, 1, 2580), (1, 1, 1, 204)])
    cache_table = jobs.view_cache_table(spark, str(tmp_path))
    commits = [
        cache_table.read([version]).collect() for version in cache_table.versions()
    ]
    assert [[row.width for row in commit] for commit in commits] == [[4], [1]]


def test_invalid_calls_are_quarantined_with_reason(spark, tmp_path):
    valid_query = "width=4&height=3&maxIterations=9&zoom=1&offsetX=-0&offsetY=0"
    query_strings = [
        valid_query,
        None,
        valid_query[8:],
        f"{valid_query}&ZOOM=1",
        valid_query.replace("=9", "=0"),
    ]
    calls_df = create_df(
        spark,
        [(n, START, query) for n, query in enumerate(query_strings)],
        "render_calls",
    )
    jobs.ingest_calls(calls_df, str(tmp_path))
    (request,) = spark.read.parquet(str(tmp_path)).collect()
    assert (
        request == (0, START, 4, 3, 9, 1.0, 0.0, 0.0, 0)
        and str(request.offset_x) == "0.0"
    )
    assert [
        row.reason
        for row in sorted(read_quarantine(spark, tmp_path, "calls").collect())
    ] == [
        "no query string",
        "width is missing",
        "zoom is repeated",
        "maxIterations has a bad value",
    ]


def test_repair_prefers_received_rows_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    results_df, requests_df = (
        load(spark, awkward_tables, t) for t in ("row_results", "render_requests")
    )
    for received_df in (results_df.filter("y < 2"), results_df, results_df):
        summary_df = jobs.repair_rasters(received_df, requests_df, str(tmp_path))
    assert_matches_sql(summary_df, RASTER_REPAIR_SQL, awkward_tables)
    assert jobs.scanline_table(spark, str(tmp_path)).changes.read([2]).count() == 0


def test_raster_is_emitted_once_when_last_row_arrives(spark, tmp_path):
    def run_batch(*rows):
        records = [(work_id, y, 4, 4, values, START) for work_id, y, values in rows]
        write_tables(tmp_path, {"row_results": records})
        inputs = (
            f"{tmp_path}/{name}.parquet" for name in ("row_results", "render_requests")
        )
        assert main(["watch-rows", *inputs, f"{tmp_path}/out"]) == 0
        rasters_df = streams.raster_table(spark, f"{tmp_path}/out").read()
        return [row.pixels for row in rasters_df.collect()]

    write_tables(
        tmp_path, {"render_requests": [(0, START, *TINY_VIEW), (1, START, *TINY_VIEW)]}
    )
    rows = [(0, y, values) for y, values in enumerate(TINY_ESCAPE_COUNTS)]
    assert (
        run_batch(*rows[1:], rows[1], (0, 4, [1] * 4), (1, 0, [1]), (9, 0, None)) == []
    )
    assert run_batch(rows[0]) == run_batch(*rows) == [sum(TINY_ESCAPE_COUNTS, [])]
    assert to_multiset(
        streams.quarantine_table(spark, f"{tmp_path}/out").read().drop("received_at")
    ) == to_multiset(
        [(0, 4, "not_requested"), (1, 0, "damaged"), (9, 0, "not_requested")]
    )


def test_rasters_of_any_size_are_split_into_numbered_strips(spark):
    unordered_rows = [(2, 5, y, [y, -y]) for y in (4, 2, 0, 3, 1)]
    scanlines_df = create_df(
        spark, unordered_rows, "width int, height int, y int, pixels array<int>"
    )
    strips_df = results.raster_strips(scanlines_df, "width", "height", strip_pixels=5)
    assert to_multiset(strips_df.drop("width", "height")) == to_multiset(
        [(0, 3, 0, [0, 0, 1, -1]), (1, 3, 2, [2, -2, 3, -3]), (2, 3, 4, [4, -4])]
    )
    (single_strip,) = results.raster_strips(scanlines_df, "width", "height").collect()
    assert (single_strip.strip, single_strip.n_strips, single_strip.y) == (0, 1, 0)
    assert to_multiset(results.compute_checksums(strips_df, "width")) == to_multiset(
        results.compute_checksums(scanlines_df, "width")
    )


def test_missing_rows_of_large_image_are_reported_as_ranges(spark, as_if_large):
    requests_df = create_requests_df(spark, (1, INT_MAX, 9, 1.0, 0.0, 0.0))
    results_df = create_df(
        spark, [(0, 7, 1, 1, None, START), (0, 2**30, 1, 1, [1], START)], "row_results"
    )
    expected = [(0, 0, 2**30 - 1, 1), (0, 2**30 + 1, INT_MAX - 1, 0)]
    assert to_multiset(
        results.find_missing_rows(results_df, requests_df)
    ) == to_multiset(expected)


def test_alert_fires_after_deadline_and_is_cleared_by_late_ingested_rows(
    spark, tmp_path
):
    def run_batch(row_indices, requests=()):
        records = [
            (0, y, 4, 4, TINY_ESCAPE_COUNTS[y], timestamp_at(0.5)) for y in row_indices
        ]
        write_tables(tmp_path, {"row_results": records, "render_requests": requests})
        inputs = (
            f"{tmp_path}/{name}.parquet" for name in ("row_results", "render_requests")
        )
        assert main(["watch-overdue", *inputs, f"{tmp_path}/out"]) == 0

    run_batch([0], [(0, START, *TINY_VIEW)])
    assert (
        streams.read_alerts(spark, f"{tmp_path}/out", timestamp_at(0.9)).collect() == []
    )
    assert streams.read_alerts(
        spark, f"{tmp_path}/out", timestamp_at(1.1)
    ).collect() == [(0, timestamp_at(1), 3)]
    run_batch([1, 2, 3])
    assert streams.read_alerts(spark, f"{tmp_path}/out").collect() == []
