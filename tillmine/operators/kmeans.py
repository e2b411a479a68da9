"""K-means clustering on standardised columns.

Duplicate rows are aggregated into weighted points, which stay on the executors. Every run, for
every k, is initialised and iterated on the full dataset. Runs share the same passes, so the slowest
to converge determines the number of Spark jobs. Tasks return only per-cluster sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions.numbers import sum_columns
from tillmine.operators import kernels
from tillmine.operators.columns import all_present, drop_missing
from tillmine.operators.kmeans_points import PointBlocks, spread_points
from tillmine.operators.kmeans_starts import init_centers
from tillmine.operators.moments import (
    Moments,
    column_moments,
    weighted_moments,
    z_score,
)
from tillmine.runtime.sizing import local_table, measure

MAX_ITERATIONS = 300
# Convergence threshold for the sum of squared centre shifts, in standardised units.
TOLERANCE = 1e-4
# Keep iterating while an update would reduce inertia by more than this fraction.
LEAST_GAIN = 1e-3


@dataclass(frozen=True)
class Centers:
    """Cluster centres in original units, and the standard deviation used to scale each feature."""

    features: tuple[str, ...]
    scales: tuple[float, ...]
    points: tuple[tuple[float, ...], ...]

    @classmethod
    def scaled_by(
        cls, rows: DataFrame, features: Sequence[str], points: Sequence[Sequence[float]]
    ) -> Centers:
        """Create centres at `points`, computing scales from the rows with no missing features."""
        moments = column_moments(drop_missing(rows, features), features)
        scales = tuple(moments[name].scale for name in features)
        return cls(
            tuple(features), scales, tuple(tuple(map(float, point)) for point in points)
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the nearest `cluster_id` and `squared_distance`; both null if a feature is missing.

        Ties go to the lowest cluster ID.
        """
        distances = F.array(*map(self._distance_to, self.points)).cast("array<double>")
        return _with_nearest_center(
            rows, F.when(all_present(rows, self.features), distances)
        )

    def _distance_to(self, point: Sequence[float]) -> Column:
        axes = zip(self.features, point, self.scales, strict=True)
        diffs = [(F.col(name) - value) / scale for name, value, scale in axes]
        return sum_columns(diff * diff for diff in diffs)


def _with_nearest_center(rows: DataFrame, distances: Column) -> DataFrame:
    """Add the minimum of `distances` as `squared_distance` and its first index as `cluster_id`."""
    min_distance = F.array_min("_distances")
    cluster_id = (F.array_position("_distances", min_distance) - 1).cast("int")
    output_cols = {"cluster_id": cluster_id, "squared_distance": min_distance}
    return (
        rows.withColumn("_distances", distances)
        .withColumns(output_cols)
        .drop("_distances")
    )


@dataclass(frozen=True)
class Cluster:
    """A cluster centre, and the weight, mean and inertia of the rows assigned to it."""

    center: tuple[float, ...]
    weight: float
    mean: tuple[float, ...]
    inertia: float


@dataclass(frozen=True)
class Clustering:
    """Fitted clusters in original units, indexed by cluster ID."""

    features: tuple[str, ...]
    scales: tuple[float, ...]
    clusters: tuple[Cluster, ...]

    @property
    def centers(self) -> Centers:
        """The fitted centres, used to assign rows to clusters."""
        return Centers(
            self.features, self.scales, tuple(c.center for c in self.clusters)
        )

    @property
    def n(self) -> int:
        """The number of clustered rows."""
        return round(sum(cluster.weight for cluster in self.clusters))

    @property
    def inertia(self) -> float:
        """The within-cluster sum of squared distances, in standardised units."""
        return sum(cluster.inertia for cluster in self.clusters)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return non-empty clusters: `(cluster_id, n, inertia, center_<feature>, avg_<feature>)`."""
        rows = [
            (
                cluster_id,
                round(cluster.weight),
                cluster.inertia,
                *cluster.center,
                *cluster.mean,
            )
            for cluster_id, cluster in enumerate(self.clusters)
            if cluster.weight
        ]
        fields = [
            f"{stat}_{name} double"
            for stat in ("center", "avg")
            for name in self.features
        ]
        schema = ", ".join(["cluster_id int", "n bigint", "inertia double", *fields])
        return local_table(spark, rows, schema).frame


def fit_kmeans(
    rows: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    n_starts: int = 10,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 42,
) -> dict[int, Clustering]:
    """Fit k-means for each k on rows with no missing features, keeping the lowest-inertia run.

    Cluster IDs follow the lexicographic order of the centres, in feature order. There are fewer
    than k clusters only if the input has fewer than k distinct points.
    """
    if min(*k_values, n_starts, max_iterations) < 1:
        raise ValueError(
            "The numbers of clusters, starts and iterations must all be at least 1"
        )
    k_values = sorted(set(k_values))
    with _weighted_points(rows, features) as (scaler, points):
        if not scaler.n:
            return {k: scaler.clustering([]) for k in k_values}
        starts = init_centers(points, k_values[-1], n_starts, seed)
        runs = [(k, start[:k]) for k in k_values for start in starts]
        results = _iterate(
            points, [centers for _, centers in runs], max_iterations, TOLERANCE
        )

    def select_best_run(k: int) -> Clustering:
        results_for_k = (
            result for (run_k, _), result in zip(runs, results) if run_k == k
        )
        clusters = scaler.clusters(
            min(results_for_k, key=lambda result: result.inertias.sum())
        )
        return scaler.clustering(sorted(clusters, key=lambda cluster: cluster.center))

    return {k: select_best_run(k) for k in k_values}


def refine_kmeans(
    rows: DataFrame,
    features: Sequence[str],
    start: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run k-means from the given centres until assignments stop changing, preserving cluster IDs.

    The centres of empty clusters are left unchanged.
    """
    with _weighted_points(rows, features) as (scaler, points):
        if not scaler.n:
            return scaler.clustering([])
        (result,) = _iterate(
            points, [scaler.standardised(start)], max_iterations, tolerance=None
        )
    return scaler.clustering(scaler.clusters(result.moved()))


@contextmanager
def _weighted_points(
    rows: DataFrame, features: Sequence[str]
) -> Iterator[tuple[_FeatureScaler, PointBlocks]]:
    """Yield a scaler and the distinct complete rows as weighted, standardised points (one scan)."""
    distinct = measure(drop_missing(rows, features).groupBy(*features).count())
    moments = weighted_moments(distinct.frame, features, "count")
    scaler = _FeatureScaler(tuple(features), tuple(moments.values()))
    with spread_points(
        scaler.points(distinct.frame, F.col("count")), distinct.n_rows
    ) as points:
        yield scaler, points


@dataclass(frozen=True)
class _IterationResult:
    """Per-cluster statistics from one iteration with one set of standardised centres."""

    centers: np.ndarray
    members: tuple[int, ...]
    weights: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    @classmethod
    def of(
        cls, centers: np.ndarray, members: tuple[int, ...], sums: np.ndarray
    ) -> _IterationResult:
        """Build a result from per-cluster sums of weights, squared distances and coordinates."""
        weights, inertias, coord_sums = np.hsplit(sums, [1, 2])
        means = np.divide(coord_sums, weights, out=centers.copy(), where=weights > 0)
        return cls(centers, members, weights.ravel(), inertias.ravel(), means)

    def moved(self) -> _IterationResult:
        """Return a copy with each centre moved to its cluster mean and the inertias updated."""
        reduction = self.weights * np.square(self.means - self.centers).sum(axis=1)
        return replace(
            self, centers=self.means, inertias=np.maximum(self.inertias - reduction, 0)
        )

    def is_still(self, tolerance: float | None) -> bool:
        """Return whether the centres have converged.

        The next update must be within `tolerance`, barely reduce inertia and preserve the centres'
        sort order. The inertia check matters when an outlier inflates the standard deviations,
        which makes every shift look tiny.
        """
        if tolerance is None or np.square(self.means - self.centers).sum() > tolerance:
            return False
        if self.moved().inertias.sum() < (1 - LEAST_GAIN) * self.inertias.sum():
            return False
        order, next_order = (
            np.lexsort(points.T[::-1]) for points in (self.centers, self.means)
        )
        return np.array_equal(order, next_order)


@dataclass(frozen=True)
class _FeatureScaler:
    """Converts between original and standardised units."""

    features: tuple[str, ...]
    moments: tuple[Moments, ...]

    @property
    def n(self) -> int:
        return self.moments[0].n

    def points(self, rows: DataFrame, weight: Column) -> DataFrame:
        """Return `(hash, weight, z_0, z_1, ...)`; XORing hashes fingerprints a set of points."""
        axes = enumerate(zip(self.features, self.moments))
        return rows.select(
            F.xxhash64(*self.features).alias("hash"),
            weight.cast("double").alias("weight"),
            *(
                z_score(name, moments).alias(f"z_{axis}")
                for axis, (name, moments) in axes
            ),
        )

    def standardised(self, points: Sequence[Sequence[float]]) -> np.ndarray:
        """Convert points to z-scores, mapping constant features to 0."""
        means, scales = np.array([(m.mean, m.scale) for m in self.moments]).T
        return (
            (np.array(points, float) - means)
            / scales
            * [m.variance > 0 for m in self.moments]
        )

    def original(self, point: np.ndarray) -> tuple[float, ...]:
        """Convert a point back to original units, rounding off floating-point error."""
        return tuple(
            float(f"{m.mean + z * m.scale:.14g}") for z, m in zip(point, self.moments)
        )

    def clusters(self, result: _IterationResult) -> list[Cluster]:
        stats = zip(
            result.centers,
            result.weights.tolist(),
            result.means,
            result.inertias.tolist(),
        )
        return [
            Cluster(self.original(center), weight, self.original(mean), inertia)
            for center, weight, mean, inertia in stats
        ]

    def clustering(self, clusters: Sequence[Cluster]) -> Clustering:
        return Clustering(
            self.features, tuple(m.scale for m in self.moments), tuple(clusters)
        )


def _run_iteration(
    points: PointBlocks, center_sets: Sequence[np.ndarray]
) -> list[_IterationResult]:
    """Assign all points to each set of centres; tasks return only per-cluster partial sums."""
    sum_cols = [f"sum_{i}" for i in range(2 + points.n_axes)]
    fields = [
        "set_no bigint, cluster_id bigint, members bigint",
        *(f"{c} double" for c in sum_cols),
    ]
    kernel = partial(kernels.sum_clusters, center_sets)
    agg_exprs = [F.bit_xor("members"), *map(F.sum, sum_cols)]
    rows = points.summaries(
        kernel, ", ".join(fields), ["set_no", "cluster_id"], agg_exprs
    )

    members = [[0] * len(centers) for centers in center_sets]
    totals = [np.zeros((len(centers), len(sum_cols))) for centers in center_sets]
    for set_id, cluster_id, fingerprint, *partial_sums in rows:
        members[set_id][cluster_id] ^= fingerprint
        totals[set_id][cluster_id] += partial_sums
    return list(map(_IterationResult.of, center_sets, map(tuple, members), totals))


def _iterate(
    points: PointBlocks,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float | None,
) -> list[_IterationResult]:
    """Run Lloyd's algorithm on all sets of centres together, until convergence or `max_iterations`.

    A run has converged when its assignments stop changing or, if `tolerance` is set, its centres
    barely move.
    """
    results = _run_iteration(points, starts)
    active_runs = [
        run_id
        for run_id, result in enumerate(results)
        if not result.is_still(tolerance)
    ]
    for _ in range(max_iterations - 1):
        if not active_runs:
            break
        previous = {run_id: results[run_id] for run_id in active_runs}
        for run_id, result in zip(
            active_runs, _run_iteration(points, [p.means for p in previous.values()])
        ):
            results[run_id] = result
        active_runs = [
            run_id
            for run_id in active_runs
            if results[run_id].members != previous[run_id].members
            and not results[run_id].is_still(tolerance)
        ]
    return results
