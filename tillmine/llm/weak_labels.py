"""Combine heuristic labellers without ground truth, using expectation-maximisation (EM).

Each labeller votes good or junk, or abstains. Following Dawid and Skene (1979), its unknown
accuracy is estimated from how often it agrees with the other labellers where they overlap.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.llm.covariance import sum_over_batches
from tillmine.runtime.sizing import measure

GOOD, JUNK = 1, -1
# A prior of 7 correct votes out of 10 per labeller breaks the symmetry between good and junk.
PRIOR_ACCURACY, PRIOR_VOTES = 0.7, 10
MAX_ROUNDS, TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows, and each labeller's accuracy and coverage."""

    good_share: float
    accuracies: Mapping[str, float]
    coverages: Mapping[str, float]

    def posterior(self, labellers: Mapping[str, Column]) -> Column:
        """Return P(good | votes) for each row, or `good_share` if all labellers abstain."""
        log_odds = F.lit(float(_logit(self.good_share)))
        for name, accuracy in self.accuracies.items():
            log_odds += F.zeroifnull(labellers[name]) * float(_logit(accuracy))
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, labellers: Mapping[str, Column]) -> LabelModel:
    """Fit the label model on all rows; each labeller is a column of `GOOD`, `JUNK` or null.

    Spark counts the rows per vote pattern, which is a sufficient statistic for the fit. If the
    patterns do not fit in one task, they stay distributed and each EM iteration runs as a job.
    """
    if not labellers:
        raise ValueError("Give at least one labeller")
    votes = [
        F.zeroifnull(vote).alias(f"vote_{i}")
        for i, vote in enumerate(labellers.values())
    ]
    patterns = measure(df.groupBy(*votes).count())
    table = patterns.frame.toArrow() if patterns.fits_one_task else None

    good_share = 0.5
    accuracies = np.full(len(votes), PRIOR_ACCURACY)
    for _ in range(MAX_ROUNDS):
        e_step = partial(_expected_counts, good_share, accuracies)
        shape = (2, 1 + len(votes))
        sums = (
            sum_over_batches(patterns.frame, e_step, shape)
            if table is None
            else e_step(table)
        )
        (n_rows, n_good), (n_votes, n_correct) = sums[:, 0], sums[:, 1:]
        prev_accuracies = accuracies
        accuracies = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            n_votes + PRIOR_VOTES
        )
        good_share = (n_good + 1) / (n_rows + 2)
        if np.abs(accuracies - prev_accuracies).max() < TOLERANCE:
            break
    coverages = n_votes / max(n_rows, 1)
    return LabelModel(
        float(good_share),
        dict(zip(labellers, accuracies.tolist())),
        dict(zip(labellers, coverages.tolist())),
    )


def _expected_counts(
    good_share: float, accuracies: np.ndarray, counted: pa.RecordBatch
) -> np.ndarray:
    """Run the E-step on a batch of vote pattern counts and return a two-row matrix.

    Row 0 holds the total row count followed by each labeller's vote count. Row 1 holds the expected
    number of good rows followed by each labeller's expected number of correct votes.
    """
    *votes, counts = (column.to_numpy() for column in counted.columns)
    patterns = np.stack(votes, axis=1)
    log_odds = _logit(good_share) + patterns @ _logit(accuracies)
    n_good = counts * (1 + np.tanh(log_odds / 2)) / 2
    n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (patterns == JUNK)
    return np.array(
        [[counts.sum(), *counts @ np.abs(patterns)], [n_good.sum(), *n_correct]]
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
