"""Class impurity metrics: Gini impurity and entropy in bits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column

# Per-class term of each criterion for a proportion p > 0. The backend is Spark's `F` or NumPy.
IMPURITY_TERMS = {
    "gini": lambda p, _: p * (1 - p),
    "entropy": lambda p, backend: -p * backend.log2(p),
}
CRITERIA = tuple(IMPURITY_TERMS)


def validate_criterion(criterion: str) -> None:
    """Raise `ValueError` if the impurity criterion is unknown."""
    if criterion not in CRITERIA:
        raise ValueError(
            f"Unknown criterion {criterion!r}; choose from {', '.join(CRITERIA)}"
        )


def impurity(class_counts: ColumnOrName, n: ColumnOrName, criterion: str) -> Column:
    """Compute impurity from an array of class counts summing to `n`; exactly 0 for one class."""
    validate_criterion(criterion)

    def add_class_term(acc: Column, count: Column) -> Column:
        term = IMPURITY_TERMS[criterion](count / as_column(n), F)
        return F.when(count > 0, acc + term).otherwise(acc)

    return F.aggregate(class_counts, F.lit(0.0), add_class_term)


def rowwise_impurity(class_counts: np.ndarray, criterion: str) -> np.ndarray:
    """Compute `impurity` for each row of a matrix of class counts."""
    proportions = class_counts / class_counts.sum(axis=1, keepdims=True)
    return IMPURITY_TERMS[criterion](
        np.where(proportions > 0, proportions, 1.0), np
    ).sum(axis=1)
