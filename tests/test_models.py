"""Test that models beat naive baselines on held-out data, avoid leakage, and can be reloaded."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyframe.models import era, forecast, generations, render_cost
from tallyframe.models.linear import LinearModel
from tallyframe.operators.names import build_name_curves
from tallyframe.sources.tables import load
from tests import brute_force
from tests.awkward import TABLES, make_name_row
from tests.helpers import to_multiset, create_df, get_physical_plan


@pytest.fixture
def sheets(spark, medium_tables):
    return load(spark, medium_tables, "name_counts")


def test_generation_clusters_are_compact_and_stable(
    spark, sheets, medium_tables, tmp_path
):
    curves = {
        name: c
        for name, c in brute_force.compute_yearly_counts(medium_tables).items()
        if c.any()
    }
    rows = generations.train_generation_model(sheets, str(tmp_path)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (name, c.sum()) for name, c in curves.items()
    )
    profiles = np.array(
        [
            np.add.reduceat(curves[row.given_name], range(0, 117, 10)) / row.people
            for row in rows
        ]
    )
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
    within_cluster_sse = ((profiles - centroids[cluster_ids]) ** 2).sum()
    assert within_cluster_sse <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    saved_centroids = [
        centroid for _, centroid in sorted(spark.read.parquet(str(tmp_path)).collect())
    ]
    np.testing.assert_allclose(saved_centroids, centroids, atol=0.05)


def test_forecast_beats_previous_year_baseline_without_leakage(
    spark, sheets, medium_tables, tmp_path
):
    result = forecast.train_forecast_model(sheets, str(tmp_path))
    curves = brute_force.compute_yearly_counts(medium_tables).items()
    assert to_multiset(result.drop("predicted")) == to_multiset(
        (n, *c[-2:]) for n, c in curves if c[:-1].any()
    )
    previous, actual, predicted = np.log1p([row[1:] for row in result.collect()]).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) <= 0.85 * np.mean(
        (previous - actual) ** 2
    )

    expected = to_multiset(result.select("given_name", "predicted"))
    retrained_result = forecast.train_forecast_model(
        sheets.withColumn("y2016", lit(77)), str(tmp_path)
    )
    assert to_multiset(retrained_result.select("given_name", "predicted")) == expected
    model = LinearModel.load(spark, str(tmp_path))
    reloaded_result = forecast.forecast(build_name_curves(sheets.drop("y2016")), model)
    assert to_multiset(reloaded_result.select("given_name", "predicted")) >= expected


def test_era_model_beats_mean_baseline_without_leakage(
    spark, sheets, medium_tables, tmp_path
):
    curves = {
        name: c
        for name, c in brute_force.compute_yearly_counts(medium_tables).items()
        if c.any()
    }
    rows = era.train_era_model(sheets, f"{tmp_path}/model").collect()
    assert sorted(row.given_name for row in rows) == sorted(curves)
    for row in rows:
        assert row.held_out == (zlib.crc32(row.given_name.encode()) % 5 == 0)
        assert row.mean_year == pytest.approx(
            np.average(range(1900, 2017), weights=curves[row[0]])
        )
    actual, held_out, predicted = map(np.array, list(zip(*rows))[1:])
    assert 1900 <= predicted.min() and predicted.max() <= 2016
    baseline_error = np.abs(actual - actual[~held_out].mean())[held_out].mean()
    assert np.abs(actual - predicted)[held_out].mean() <= 0.8 * baseline_error

    is_held_out = col("given_name").isin(
        [row.given_name for row in rows if row.held_out]
    )
    perturbed_df = sheets.withColumn(
        "y1900", when(is_held_out, 999).otherwise(col("y1900"))
    )
    retrained_result = era.train_era_model(perturbed_df, f"{tmp_path}/other").select(
        "given_name", "predicted_year"
    )
    assert to_multiset(retrained_result) == to_multiset(
        (row.given_name, row.predicted_year) for row in rows
    )

    unseen_names = create_df(
        spark, [(f"NEW{rows[0].given_name}",), ("",), ("😀",)], "given_name string"
    )
    predicted_years = dict(
        era.predict_years(
            unseen_names, spark.read.parquet(f"{tmp_path}/model")
        ).collect()
    )
    assert (
        predicted_years[""]
        == predicted_years["😀"]
        == pytest.approx(actual[~held_out].mean(), abs=0.5)
    )


def test_cost_model_beats_geometric_mean_baseline(spark, medium_tables, tmp_path):
    requests = load(spark, medium_tables, "render_requests")
    result = render_cost.train_cost_model(requests, str(tmp_path))
    work_id, actual, held_out, predicted = map(np.array, zip(*result.collect()))
    assert (held_out == (work_id % 5 == 0)).all()
    baseline_error = np.abs(np.log(actual) - np.log(actual[~held_out]).mean())[
        held_out
    ].mean()
    assert np.abs(np.log(predicted / actual))[held_out].mean() <= 0.7 * baseline_error
    reloaded_result = render_cost.predict_costs(
        requests, render_cost.load_model(str(tmp_path))
    )
    assert to_multiset(reloaded_result) == to_multiset(
        result.select("work_id", "predicted")
    )
    assert "Arrow" not in get_physical_plan(reloaded_result)

    untrained_result = render_cost.train_cost_model(
        requests.filter("work_id % 5 = 0"), f"{tmp_path}/none"
    )
    assert (
        untrained_result.selectExpr("avg(abs(ln(predicted / mean_count)))").first()[0]
        > 0.7 * baseline_error
    )


def test_cost_model_handles_edge_case_requests(spark, tmp_path):
    requests = TABLES["render_requests"]
    render_params = {
        work_id: params
        for work_id, _, *params in requests
        if brute_force.is_valid(*params)
    }
    requests_df = create_df(spark, requests, "render_requests")
    rows = render_cost.train_cost_model(requests_df, str(tmp_path)).collect()
    assert sorted(row.work_id for row in rows) == sorted(render_params)
    for row in rows:
        assert row.mean_count == pytest.approx(
            brute_force.render(*render_params[row.work_id]).mean()
        )
        assert 1 <= row.predicted <= render_params[row.work_id][2]


@pytest.mark.parametrize("n_names", [0, 1])
@pytest.mark.parametrize(
    "learn",
    [
        generations.train_generation_model,
        forecast.train_forecast_model,
        era.train_era_model,
    ],
)
def test_name_models_handle_zero_or_one_valid_name(spark, tmp_path, learn, n_names):
    rows = [make_name_row(1, None, y1950=1), make_name_row(1, "NULLA", fill=None)]
    rows += [make_name_row(1, "EVA", y1950=3)] * n_names
    result = learn(create_df(spark, rows, "name_counts"), str(tmp_path)).collect()
    assert len(result) == n_names and all(np.isfinite(row[-1]) for row in result)


def test_name_models_handle_edge_case_names(
    spark, awkward_tables, as_if_large, tmp_path
):
    name_counts = load(spark, awkward_tables, "name_counts")
    output = str(tmp_path)
    curves = {
        name: c
        for name, c in brute_force.compute_yearly_counts(awkward_tables).items()
        if c.any()
    }

    clusters = generations.train_generation_model(name_counts, output).collect()
    assert to_multiset(row[:2] for row in clusters) == to_multiset(
        (name, c.sum()) for name, c in curves.items()
    )
    rows_1950s = [row for row in clusters if curves[row[0]][50:60].sum() == row.people]
    assert len(rows_1950s) > 1 and len({row.cluster_id for row in rows_1950s}) == 1

    forecasts = forecast.train_forecast_model(name_counts, output).collect()
    expected_counts = ((name, *c[-2:]) for name, c in curves.items() if c[:-1].any())
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(expected_counts)
    assert all(0 <= row.predicted < np.inf for row in forecasts)

    eras = era.train_era_model(name_counts, output).collect()
    mean_years = {
        name: np.average(range(1900, 2017), weights=c) for name, c in curves.items()
    }
    assert dict(row[:2] for row in eras) == pytest.approx(mean_years)
    assert all(1900 <= row.predicted_year <= 2016 for row in eras)
