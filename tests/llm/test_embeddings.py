import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import embeddings
from tallyframe.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.corpus import (
    to_multiset,
    find_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def create_vectors_df(spark, matrix, labels):
    columns = {
        "vec_id": np.arange(len(matrix)),
        "embedding": list(matrix),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def compute_expected_adjacency(matrix, labels):
    unit_vectors = normalize_rows(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(matrix), dtype=bool)


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    left_codebook = rng.normal(size=(5, 4))
    right_codebook = rng.normal(size=(5, 3))
    vectors = rng.normal(size=(50, 7))
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    expected = np.argsort(np.square(vectors[:, None] - centroids).sum(axis=2), axis=1)
    for n_probes in (1, 3, 25):
        cells = MultiIndex((left_codebook, right_codebook), n_probes).nearest_cells(
            vectors
        )
        assert np.array_equal(cells, expected[:, :n_probes])


def test_recall_of_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(2000, 64)))
    matrix = np.vstack(
        [originals, originals + rng.normal(0, 0.047, (2000, 64))]
    ).astype("f4")
    labels = np.zeros(4000, int)
    result_df = embeddings.find_near_duplicates(
        create_vectors_df(spark, matrix, labels), sample_rows=1000
    )
    actual_degrees = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    expected_degrees = compute_expected_adjacency(matrix, labels).sum(axis=1)
    assert 1000 < expected_degrees.sum() < 3800
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.97 * expected_degrees.sum()


@pytest.mark.parametrize("tile_rows", [40, 512])
def test_dense_clusters_and_duplicates_match_brute_force_for_any_tile_size(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=16) + rng.normal(0, 0.05, (200, 16))
    matrix = np.vstack(
        [
            rng.normal(size=(300, 16)),
            dense_cluster,
            dense_cluster[:9],
            2 * dense_cluster[:5],
        ]
    ).astype("f4")
    labels = rng.integers(0, 2, len(matrix))
    adjacency = compute_expected_adjacency(matrix, labels)
    component_ids = [
        min(nodes)
        for nodes in find_connected_components(len(matrix), zip(*np.nonzero(adjacency)))
    ]
    vectors_df = create_vectors_df(spark, matrix, labels)
    assert to_multiset(
        embeddings.find_near_duplicates(
            vectors_df, target_recall=1, tile_rows=tile_rows
        )
    ) == to_multiset(
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(matrix))
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    # Add a transitive chain 1 - 2 - 3 with a duplicate row and a null ID, plus a 3-dimensional pair.
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.3], 1),
        (3, [1.0, 0.7], 1),
        (3, [1.0, 0.7], 1),
    ]
    rows += [(None, [1e38, 0.0], 1), (5, [0.0, 0.0, 1.0], 1), (6, [0.0, 0.0, 1e-40], 1)]
    expected_clustered = [
        (1, 2, 1, True),
        (2, 4, 1, False),
        (3, 2, 1, False),
        (3, 2, 1, False),
    ]
    expected_clustered += [(None, 2, 1, False), (5, 1, 5, True), (6, 1, 5, False)]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert to_multiset(embeddings.find_near_duplicates(vectors_df)) == to_multiset(
        expected_singletons + expected_clustered
    )


def test_empty_input_returns_no_rows(spark):
    assert embeddings.find_near_duplicates(
        spark.createDataFrame([], VECTORS_SCHEMA)
    ).isEmpty()
