"""Mergeable mean and variance statistics aggregated in Spark, and z-score standardization."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import finite_or_null
from tillmine.operators.columns import missing_to_null
from tillmine.runtime.sizing import collect_up_to

# Groups are classes or (class, fold) pairs, so their number does not depend on the row count.
MAX_GROUPS = 20_000


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations of a sample."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two samples (Chan, Golub and LeVeque 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        squares = self.squares + other.squares + delta * delta * (self.n * other.n / n)
        return Moments(n, self.mean + delta * (other.n / n), squares)

    @property
    def variance(self) -> float:
        """The population variance, or 0 for an empty sample."""
        return self.squares / self.n if self.n else 0.0

    @property
    def scale(self) -> float:
        """The scaling divisor: the population standard deviation, or 1 if zero or undefined."""
        return math.sqrt(self.variance) or 1.0

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation (divisor n - 1), or None for fewer than two values."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None


ColumnMoments = dict[str, Moments]


def grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, ColumnMoments]:
    """Compute the moments of each column's finite values per group in a single pass."""
    aggregates = [
        _aggregate_moments(missing_to_null(df, name).cast("double")) for name in columns
    ]
    groups = collect_up_to(df.groupBy(*by).agg(F.array(*aggregates)), MAX_GROUPS)
    if groups is None:
        raise ValueError(
            f"{', '.join(by)} form over {MAX_GROUPS} groups, too many for a model"
        )
    return {
        tuple(key): {
            name: Moments(*stats) for name, stats in zip(columns, column_stats)
        }
        for *key, column_stats in groups
    }


def _aggregate_moments(value: Column) -> Column:
    """Build a moments aggregate; constant values get their exact mean and exactly zero variance."""
    n = F.count(value)
    varies = F.min(value) < F.max(value)
    mean = F.when(varies, F.avg(value)).otherwise(F.coalesce(F.min(value), F.lit(0.0)))
    return F.struct(n, mean, F.when(varies, F.var_pop(value) * n).otherwise(0.0))


def column_moments(df: DataFrame, columns: Sequence[str]) -> ColumnMoments:
    """Compute the moments of each column's finite values over the whole table."""
    return grouped_moments(df, columns, ())[()]


def weighted_moments(
    counts_df: DataFrame, columns: Sequence[str], weight: str
) -> ColumnMoments:
    """Compute `column_moments` with `weight` as the row frequency; assumes no missing values."""
    n = F.sum(weight)

    def weighted_mean(name: str) -> Column:
        average = F.sum(F.col(weight) * F.col(name).cast("double")) / n
        return F.when(F.min(name) < F.max(name), average).otherwise(F.min(name))

    n_rows, *means = counts_df.agg(n, *map(weighted_mean, columns)).first()
    if not n_rows:
        return dict.fromkeys(columns, Moments())
    sum_squares = (
        F.sum(F.col(weight) * (F.col(name) - m) ** 2) for name, m in zip(columns, means)
    )
    stats = zip(columns, means, counts_df.agg(*sum_squares).first())
    return {name: Moments(n_rows, mean, squares) for name, mean, squares in stats}


def pool_moments(
    groups: Iterable[Mapping[str, Moments]], columns: Sequence[str]
) -> ColumnMoments:
    """Merge each column's moments across groups."""
    groups = list(groups)
    return {name: sum((group[name] for group in groups), Moments()) for name in columns}


def z_score(name: str, moments: Moments) -> Column:
    """Center and scale a column using `moments`; missing values become null."""
    return (finite_or_null(name) - moments.mean) / moments.scale


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    fitted_on: DataFrame | None = None,
    suffix: str = "",
) -> DataFrame:
    """Convert columns to z-scores, keeping every row; a constant column becomes 0.

    Means and standard deviations come from `fitted_on` if given, such as the training set. With a
    `suffix`, the scores are added as new columns instead of replacing the originals.
    """
    if not columns:
        return df
    moments = column_moments(df if fitted_on is None else fitted_on, columns)
    return df.withColumns(
        {name + suffix: z_score(name, moments[name]) for name in columns}
    )
