"""Initialize k-means centers with greedy k-means++ (Arthur and Vassilvitskii 2007) on all points.

All initializations share the same passes over the data, one per center.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from tillmine.operators import kernels
from tillmine.operators.kmeans_points import PointBlocks

TRIAL_DRAW_SCHEMA = "start bigint, trial bigint, draw bigint, inertia double, speed double, point array<double>"


def init_centers(
    points: PointBlocks, k: int, n_starts: int, seed: int
) -> list[np.ndarray]:
    """Return `k` initial centers for each start, or all points if there are fewer than `k`.

    Each step samples a few candidates in proportion to their weight times their squared distance
    from the current centers, and keeps the one that reduces inertia most. The pass that evaluates
    these trials also samples the next candidates for each of them. Any prefix of the returned
    centers is itself a valid initialization.
    """
    rng = np.random.default_rng(seed)
    trials = [[np.zeros((0, points.n_axes))]] * n_starts
    for n_centers in range(k + 1):
        n_draws = 2 + int(math.log(k)) if 0 < n_centers < k else 1
        salts = rng.integers(1 << 64, size=(n_starts, n_draws), dtype=np.uint64) | 1
        best = _select_best_trials(points, trials, salts)
        trials = [
            [np.vstack([centers, point]) for point in samples]
            for centers, samples in best
        ]
        if not all(trials):
            break
    return [centers for centers, _ in best]


def _select_best_trials(
    points: PointBlocks, trials: Sequence[Sequence[np.ndarray]], salts: np.ndarray
) -> list[tuple[np.ndarray, list]]:
    """Return each start's lowest-inertia trial and the candidates sampled for its next center."""
    kernel = partial(kernels.race_points, trials, salts)
    merge_aggs = [F.sum("inertia"), F.max("speed"), F.max_by("point", "speed")]
    rows = points.summaries(
        kernel, TRIAL_DRAW_SCHEMA, ["start", "trial", "draw"], merge_aggs
    )

    inertias = [np.zeros(len(start_trials)) for start_trials in trials]
    top_draws = [
        [[(0.0, [])] * salts.shape[1] for _ in start_trials] for start_trials in trials
    ]
    for start, trial, draw, inertia, priority, point in rows:
        inertias[start][trial] += inertia if draw == 0 else 0
        top_draws[start][trial][draw] = max(
            top_draws[start][trial][draw], (priority, point)
        )
    return [
        (
            start_trials[best_idx],
            [point for priority, point in draws[best_idx] if priority > 0],
        )
        for start_trials, draws, best_idx in zip(
            trials, top_draws, map(np.argmin, inertias)
        )
    ]
