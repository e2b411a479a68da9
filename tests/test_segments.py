"""Tests for k-means and the segment analysis against a reference k-means on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from tillmine.analyses.segments import FEATURES, analyse_segments
from tillmine.operators import kmeans, kmeans_points
from tillmine.operators.kmeans import Centers, fit_kmeans, refine_kmeans
from tillmine.plans import segments
from tillmine.sources.store import Store

SCHEMA = "amount double, rating double"


def create_points_df(spark, points):
    return spark.createDataFrame(np.asarray(points, float).tolist(), SCHEMA)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(data_dir):
    sql = "SELECT amount, rating FROM purchases WHERE isfinite(amount) AND isfinite(rating)"
    return np.array(run_sql(data_dir, sql)[1])


def squared_distances_to_centers(points, centers):
    scaled_centers = (np.asarray(centers) - points.mean(axis=0)) / points.std(axis=0)
    return brute_force.squared_distances(
        brute_force.standardised(points), scaled_centers
    )


def test_four_synthetic_segments_get_distinct_strategies(spark):
    report = analyse_segments(
        create_points_df(spark, [(20, 2), (20, 5), (200, 2), (200, 5)] * 5)
    )
    inertias = {row.k: row.inertia for row in report.tables["elbow"].collect()}
    assert inertias == pytest.approx(
        {1: 40, 2: 20, 3: 10, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0}
    )
    columns = (
        "cluster_id",
        "avg_amount",
        "avg_rating",
        "share_pct",
        "strategy",
        "priority",
    )
    assert_same_rows(
        report.tables["profiles"].select(*columns),
        [
            (0, 20.0, 2.0, 25.0, "engage", 4),
            (1, 20.0, 5.0, 25.0, "retain", 2),
            (2, 200.0, 2.0, 25.0, "improve_service", 3),
            (3, 200.0, 5.0, 25.0, "premium_service", 1),
        ],
    )


def test_elbow_curve_inertia_is_exact_and_within_reference_tolerance(
    spark, data_dir, points
):
    curve = segments.elbow_curve(spark, data_dir).collect()
    assert [row.k for row in curve] == list(range(1, 9))
    for k, n, inertia, amounts, ratings in curve:
        centers = list(zip(amounts, ratings))
        assert (n, len(centers), centers) == (len(points), k, sorted(centers))
        assert inertia == pytest.approx(
            squared_distances_to_centers(points, centers).min(axis=1).sum()
        )
        assert inertia <= 1.03 * brute_force.best_inertia(
            brute_force.standardised(points), k
        )


def test_profiles_match_stored_assignments(spark, data_dir, points, tmp_path):
    profiles = sorted(
        segments.segment_analysis(spark, data_dir, str(tmp_path)).collect()
    )
    distances = squared_distances_to_centers(
        points, [(row.center_amount, row.center_rating) for row in profiles]
    )
    stored_counts = dict(
        Store(spark, tmp_path)
        .read("assignments")
        .groupBy("cluster_id")
        .count()
        .collect()
    )
    for row in profiles:
        in_cluster = distances.argmin(axis=1) == row.cluster_id
        mean = points[in_cluster].mean(axis=0)
        assert row.n == in_cluster.sum() == stored_counts[row.cluster_id]
        assert (row.avg_amount, row.avg_rating) == pytest.approx(mean, abs=0.00501)
        assert row.inertia == pytest.approx(distances[in_cluster, row.cluster_id].sum())
        center_offset = (mean - (row.center_amount, row.center_rating)) / points.std(
            axis=0
        )
        assert np.linalg.norm(center_offset) <= 0.01


def test_assignment_inertia_is_within_reference_tolerance(spark, data_dir, points):
    rows = segments.segment_assignments(spark, data_dir).collect()
    assert len({row.row_id for row in rows}) == len(rows) == len(points)
    assert {row.cluster_id for row in rows} == {0, 1, 2, 3}
    reference_inertia = brute_force.best_inertia(brute_force.standardised(points), 4)
    assert sum(row.squared_distance for row in rows) <= 1.01 * reference_inertia


def test_customer_cluster_inertia_is_within_reference_tolerance(spark, data_dir):
    rows = segments.customer_clusters(spark, data_dir).collect()
    means = brute_force.standardised([(row.avg_amount, row.avg_rating) for row in rows])
    clusters = [
        means[[row.cluster_id == cluster_id for row in rows]] for cluster_id in range(4)
    ]
    inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
    assert inertia <= 1.03 * brute_force.best_inertia(means, 4)


def test_extreme_outlier_does_not_distort_other_clusters(spark):
    amounts = [center + step / 10 for center in (10, 50, 90) for step in range(10)] + [
        1e10
    ]
    model = fit_kmeans(
        create_points_df(spark, [(amount, 3) for amount in amounts]), FEATURES, [4]
    )[4]
    assert [amount for amount, _ in model.centers.points] == pytest.approx(
        [10.45, 50.45, 90.45, 1e10]
    )


def test_every_initialization_is_run_and_evaluated_on_all_rows(spark, monkeypatch):
    runs, original_iterate = [], kmeans._iterate
    monkeypatch.setattr(
        kmeans, "_iterate", lambda *args: runs.extend(original_iterate(*args)) or runs
    )
    points = (
        np.random.default_rng(0).normal(size=(600, 2))
        + np.repeat([0, 3, 9], 200)[:, None]
    )
    model = fit_kmeans(create_points_df(spark, points), FEATURES, [3])[3]
    assert model.inertia <= 1.01 * brute_force.best_inertia(
        brute_force.standardised(points), 3
    )
    assert [run.weights.sum() for run in runs] == [600] * 10
    assert model.inertia == pytest.approx(min(run.inertias.sum() for run in runs))


def test_fit_is_independent_of_partitioning_and_aggregation_strategy(
    spark, monkeypatch
):
    points = (
        np.random.default_rng(1).normal(size=(300, 2))
        + np.repeat([0, 8, 20], 100)[:, None]
    )

    def fit_centers():
        model = fit_kmeans(
            create_points_df(spark, points), FEATURES, [4], n_starts=2, max_iterations=2
        )[4]
        return np.array(model.centers.points)

    single_task_centers = fit_centers()
    monkeypatch.setattr(kmeans_points, "MAX_TASK_POINTS", 100)
    assert fit_centers() == pytest.approx(single_task_centers)
    monkeypatch.setattr(kmeans_points, "MAX_UNMERGED_TASKS", 1)
    assert fit_centers() == pytest.approx(single_task_centers)


def test_iteration_reads_all_points_from_packed_blocks(spark):
    columns = (
        "id AS hash",
        "2d AS weight",
        "double(id) AS z_0",
        "1d AS z_1",
        "-1d AS z_2",
    )
    with kmeans_points.spread_points(
        spark.range(25_000).selectExpr(*columns), 25_000
    ) as points:
        assert points.frame.count() == 3
        (cluster_stats,) = kmeans._run_iteration(
            points, [np.array([[0.0, 0, 0], [10_001, 0, 0]])]
        )
    assert cluster_stats.weights.tolist() == [10_002, 39_998]
    assert cluster_stats.means.tolist() == [[2_500, 1, -1], [15_000, 1, -1]]


def test_identical_points_produce_single_cluster(spark):
    model = fit_kmeans(create_points_df(spark, [(0.1, 4.3)] * 7), FEATURES, [4])[4]
    assert (model.centers.points, model.n, model.inertia) == (((0.1, 4.3),), 7, 0)


def test_refine_preserves_cluster_ids_and_empty_cluster_center(spark):
    df = create_points_df(spark, [(1, 1), (3, 1), (100, 5), (102, 5)])
    model = refine_kmeans(df, FEATURES, [(90, 4), (1e6, 0), (0, 0)])
    assert model.centers.points == ((101, 5), (1e6, 0), (2, 1))
    assert_same_rows(model.table(spark).select("cluster_id", "n"), [(0, 2), (2, 2)])


def test_refine_computes_inertia_from_cluster_means_before_convergence(spark):
    df = create_points_df(spark, [(1, 3), (3, 3), (5, 3), (7, 3)])
    model = refine_kmeans(df, FEATURES, [(0, 0), (8, 9)], max_iterations=1)
    assert model.centers.points == ((2, 3), (6, 3))
    assert model.inertia == pytest.approx(4 / 5)


def test_assign_breaks_ties_by_lowest_id_and_returns_null_for_nan(spark):
    centers = Centers(FEATURES, (2.0, 1.0), ((4.0, 0.0), (0.0, 0.0)))
    assigned_df = centers.assign(create_points_df(spark, [(2, 1), (np.nan, 1)]))
    assert assigned_df.select("cluster_id", "squared_distance").collect() == [
        (0, 2.0),
        (None, None),
    ]
