"""Exact inner-product search within a block using a vertical scan (BOND; de Vries et al. 2002).

The block is stored in columnar layout. A search reads the dimensions in descending order of the
query's absolute values and accumulates a partial score per row. The remaining score is bounded by
the sums of the minimum and maximum contributions of the unread dimensions. A row is pruned from the
candidate bitmap once those bounds exclude it from every requested score range. No row is extreme in
all dimensions at once, so the maximum row norm tightens the bounds (Cauchy-Schwarz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of candidate pruning rounds per scan.
N_PRUNING_ROUNDS = 8
# Below this fraction of candidates, gathering their values is faster than reading full columns.
SPARSE_THRESHOLD = 0.25
# float32 is twice as fast as float64 and represents every integer below this exactly.
MAX_EXACT_FLOAT32_INT = 1 << 24


class ColumnarBlock:
    """Vectors in columnar layout; `values_read` counts the values scanned across all searches."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        self.longest = np.hypot.reduce(vectors, axis=1, initial=0).max()
        fits_float32 = np.abs(
            self.extremes
        ).max() < MAX_EXACT_FLOAT32_INT and _is_integral(vectors)
        self.columns = np.ascontiguousarray(
            vectors.T, np.float32 if fits_float32 else np.float64
        )
        self.values_read = 0

    def search(
        self,
        query: np.ndarray,
        candidate_mask: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top `k` candidates and their scores for each inclusive `(low, high)` range.

        `candidate_mask` is a bitmap over the rows. Ties preserve row order.
        """
        rows, scores = self._scan(query, candidate_mask, score_ranges, k)
        score_order = np.argsort(-scores, kind="stable")
        rows = rows[score_order]
        scores = scores[score_order].astype(np.float64)
        for low, high in score_ranges:
            top_indices = np.flatnonzero((scores >= low) & (scores <= high))[:k]
            yield rows[top_indices], scores[top_indices]

    def _scan(
        self,
        query: np.ndarray,
        candidate_mask: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that remain after pruning, with their final scores."""
        dim_order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        lower, upper, max_magnitude = self._unread_ranges(query[dim_order], dim_order)
        fits_float32 = max_magnitude < MAX_EXACT_FLOAT32_INT and _is_integral(query)
        weights = query.astype(self.columns.dtype if fits_float32 else np.float64)
        step = max(1, -(-len(dim_order) // N_PRUNING_ROUNDS))

        rows = np.arange(len(candidate_mask))
        scores = np.zeros(len(candidate_mask), weights.dtype)
        is_dense = True
        for start in range(0, len(dim_order), step):
            if not candidate_mask.any():
                break
            if start and _is_worth_pruning(
                scores, lower[start], upper[start], score_ranges
            ):
                candidate_mask = candidate_mask & _can_reach_top_k(
                    scores, candidate_mask, lower[start], upper[start], score_ranges, k
                )
            if not is_dense or np.count_nonzero(
                candidate_mask
            ) < SPARSE_THRESHOLD * len(candidate_mask):
                selected = np.flatnonzero(candidate_mask)
                is_dense = False
                rows = rows[selected]
                scores = scores[selected]
                candidate_mask = candidate_mask[selected]
            dimensions = dim_order[start : start + step]
            values = self._read(dimensions, None if is_dense else rows)
            _accumulate_products(scores, weights[dimensions], values)
        return rows[candidate_mask], scores[candidate_mask]

    def _read(self, dimensions: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
        """Read the given dimensions for `rows`, or for all rows if it is None."""
        if rows is None:
            values = self.columns[dimensions]
        else:
            values = self.columns.take(
                dimensions[:, None] * self.columns.shape[1] + rows
            )
        self.values_read += values.size
        return values

    def _unread_ranges(
        self, weights: np.ndarray, dim_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return lower and upper bounds on the score contribution of each suffix of `dim_order`.

        The third return value bounds the magnitude of every weight and partial score.
        """
        contributions = np.sort(self.extremes[:, dim_order] * weights, axis=0)
        lower, upper = np.cumsum(contributions[:, ::-1], axis=1)[:, ::-1]
        norm_bound = self.longest * np.hypot.accumulate(np.abs(weights[::-1]))[::-1]
        max_magnitude = np.abs(contributions).sum() + np.abs(weights).max(initial=0)
        relative_error = 4 * len(self.columns) * np.finfo(float).eps
        tolerance = relative_error * (np.abs(contributions).sum() + norm_bound)
        lower = np.maximum(lower, -norm_bound)
        upper = np.minimum(upper, norm_bound)
        return lower - tolerance, upper + tolerance, max_magnitude


def _is_integral(values: np.ndarray) -> bool:
    return bool((values == np.rint(values)).all())


def _accumulate_products(
    scores: np.ndarray, weights: np.ndarray, columns: np.ndarray
) -> None:
    """Add weighted columns to `scores`. float32 sums are exact; others use a fixed order so duplicates tie."""
    if scores.dtype == np.float32:
        scores += weights @ columns
    else:
        for weight, column in zip(weights, columns):
            scores += weight * column


def _is_worth_pruning(
    scores: np.ndarray, lower: float, upper: float, score_ranges: np.ndarray
) -> bool:
    """Check whether the bounds are tight enough to separate scores from each other or the ranges."""
    min_upper = np.float64(scores.min()) + upper
    max_lower = np.float64(scores.max()) + lower
    return (
        min_upper < max(max_lower, score_ranges[:, 0].min())
        or max_lower > score_ranges[:, 1].max()
    )


def _can_reach_top_k(
    scores: np.ndarray,
    candidate_mask: np.ndarray,
    lower: float,
    upper: float,
    score_ranges: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the partial scores that can still reach the top `k` of any score range.

    The top `k` rows that cannot exceed a range raise its cutoff to their lowest guaranteed score.
    """
    lows, highs = score_ranges.T
    sorted_scores = np.sort(
        scores.compress(candidate_mask & (scores >= lows.min() - upper))
    )
    kth_index = np.searchsorted(sorted_scores, highs - upper, "right") - k
    kth_min_score = (
        np.append(-np.inf, sorted_scores)[np.maximum(kth_index + 1, 0)] + lower
    )
    # Rounding the cutoffs to the dtype of the scores never excludes a score that lies between them.
    with np.errstate(over="ignore"):
        cutoffs = np.array(
            [np.maximum(lows, kth_min_score) - upper, highs - lower], scores.dtype
        )
    return ((scores >= cutoffs[0, :, None]) & (scores <= cutoffs[1, :, None])).any(
        axis=0
    )
