import random

import pytest

from tallyframe.operators.components import connected_components
from tallyframe.operators.regions import find_capped_regions
from tallyframe.sources.tables import load
from tests import brute_force
from tests.awkward import START
from tests.helpers import to_multiset, create_df, read_table_rows


def flood_fill(results: list[tuple], requests: list[tuple]) -> list[tuple]:
    params_by_work_id = {row[0]: row[2:5] for row in requests}
    capped_pixels = set()
    for work_id, y, _, _, pixels, _ in results:
        width, height, max_iterations = params_by_work_id.get(work_id, (0, 0, 0))
        if 0 <= y < height and pixels and len(pixels) == width and None not in pixels:
            capped_pixels.update(
                (work_id, y, x)
                for x, count in enumerate(pixels)
                if count >= max_iterations
            )

    def get_neighbours(pixel):
        work_id, y, x = pixel
        return [
            (work_id, y + dy, x + dx) for dy, dx in ((0, 1), (1, 0), (0, -1), (-1, 0))
        ]

    regions = []
    for region in brute_force.find_connected_components(capped_pixels, get_neighbours):
        _, ys, xs = zip(*region)
        regions.append((*min(region), len(region), min(xs), max(xs), max(ys)))
    return regions


@pytest.mark.parametrize("band_pixels", [1 << 18, 100])
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_regions_match_flood_fill(spark, request, tables, band_pixels):
    tables_dir = request.getfixturevalue(tables)
    table_names = ("row_results", "render_requests")
    expected = flood_fill(*(read_table_rows(tables_dir, name) for name in table_names))
    regions_df = find_capped_regions(
        *(load(spark, tables_dir, name) for name in table_names), band_pixels
    )
    assert to_multiset(regions_df) == to_multiset(expected)


def test_spiral_is_one_region_and_diagonal_pixels_are_not_connected(spark, as_if_large):
    mask = [
        "#######.#",
        "......##.",
        "#####.#.#",
        "#...#.#..",
        "#.###.#..",
        "#.....#..",
        "#######..",
    ]
    counts = [[9 if char == "#" else 1 for char in row] for row in mask]
    results = [(1, y, 0, 0, row, START) for y, row in enumerate(counts)]
    requests_df = create_df(
        spark, [(1, START, 9, 7, 9, 1.0, 0.0, 0.0)], "render_requests"
    )
    regions_df = find_capped_regions(
        create_df(spark, results, "row_results"), requests_df, band_pixels=1
    )
    expected = [(1, 0, 0, 32, 0, 7, 6), (1, 0, 8, 1, 8, 8, 0), (1, 2, 8, 1, 8, 8, 2)]
    assert to_multiset(regions_df) == to_multiset(expected)


def test_connected_components_handles_paths_stars_self_loops_and_duplicate_edges(
    spark, as_if_large
):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((-1, leaf) for leaf in range(200, 260)),
        (500, 500),
        (-1, 200),
    ]
    labels = dict(
        connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    components = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert components == {
        frozenset(path),
        frozenset([-1, *range(200, 260)]),
        frozenset([500]),
    }
    assert all(labels[label] == label for label in labels.values())
