"""Exact, linearly interpolated percentiles, and sketch-based approximations for many groups.

Spark's `percentile` holds every distinct value of a group in one buffer. The exact operators here
first count values rounded to a coarse precision to find the buckets containing each percentile.
A second pass uses full precision only within those buckets. Both passes shuffle only counts,
regardless of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.lookups import array_literal
from tillmine.functions.numbers import is_finite, integer_divide
from tillmine.operators.columns import drop_missing
from tillmine.operators.counting import (
    RowsOrCounts,
    count_rows,
    bound_aggregate_size,
    rows_and_weight,
)
from tillmine.operators.ordering import with_group_totals, with_running_totals
from tillmine.runtime.sizing import SizedFrame, local_table

DECILES = tuple(range(10, 100, 10))
COARSE_PRECISION_BITS = 8
# For count tables with at most this many rows, sorting directly is faster than a coarse pass.
LOW_CARDINALITY_THRESHOLD = 50_000


class _QuantileBounds(NamedTuple):
    """The interpolation bounds `low` and `high` for a percentile of `n` values."""

    column_no: int
    pct: int
    n: int
    low: float
    high: float

    @property
    def value(self) -> float:
        return self.low + (self.high - self.low) * ((self.n - 1) * self.pct % 100 / 100)


def exact_quantiles(
    table: RowsOrCounts, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return `(column_name, pct, n, quantile_value)` over each column's finite values.

    `quantile_value` is null for a column with no finite values.
    """
    results = {(name, pct): (0, None) for name in columns for pct in percents}
    for bounds in _locate_quantiles(table, columns, percents):
        results[columns[bounds.column_no], bounds.pct] = (bounds.n, bounds.value)
    rows = [(*key, *result) for key, result in results.items()]
    schema = "column_name string, pct int, n bigint, quantile_value double"
    return local_table(rows_and_weight(table)[0].sparkSession, rows, schema).frame


def quantile_values(
    table: RowsOrCounts, column: str, percents: Sequence[int]
) -> list[float]:
    """Return the percentiles of a column's finite values, or an empty list if it has none."""
    return quantiles_by_column(table, [column], percents)[column]


def quantiles_by_column(
    table: RowsOrCounts, columns: Sequence[str], percents: Sequence[int]
) -> dict[str, list[float]]:
    """Compute `quantile_values` for several columns in shared passes over the data."""
    all_bounds = _locate_quantiles(table, columns, percents) if columns else []
    values = {
        (columns[bounds.column_no], bounds.pct): bounds.value for bounds in all_bounds
    }
    return {
        c: [values[c, pct] for pct in percents if (c, pct) in values] for c in columns
    }


def grouped_quantiles(
    table: RowsOrCounts, by: str, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return `(by, quantiles)` for each group with a finite value.

    Quantiles are sorted in ascending order. There is no limit on the number of groups.
    """
    counts = count_rows(table, by, F.col(column).cast("double").alias("value"))
    bounds_df = _grouped_quantile_bounds(counts.where(is_finite("value")), by, percents)
    fraction = (F.col("total") - 1) * F.col("pct") % 100 / 100
    value = F.col("low") + (F.col("high") - F.col("low")) * fraction
    return bounds_df.groupBy(by).agg(
        F.sort_array(F.collect_list(value)).alias("quantiles")
    )


def _locate_quantiles(
    table: RowsOrCounts, columns: Sequence[str], percents: Sequence[int]
) -> list[_QuantileBounds]:
    if not all(isinstance(pct, int) and 0 <= pct <= 100 for pct in percents):
        raise ValueError(
            f"Percentiles must be whole numbers from 0 to 100, but are {percents}"
        )
    df, weight = rows_and_weight(table)
    values = F.array(*(F.col(name).cast("double") for name in columns))
    unpivoted_df = df.select(
        F.posexplode(values).alias("column_no", "value"), weight.alias("n")
    )

    def find_bounds(value: Column) -> list[_QuantileBounds]:
        groups = unpivoted_df.where(is_finite("value")).groupBy(
            "column_no", value.alias("value")
        )
        return _bounds_from_counts(
            bound_aggregate_size(
                table, groups.agg(F.sum("n").alias("n")), len(columns)
            ),
            percents,
        )

    exact = F.col("value")
    if isinstance(table, SizedFrame) and table.n_rows <= LOW_CARDINALITY_THRESHOLD:
        return find_bounds(exact)
    coarse = _round_to_coarse_precision(exact)
    buckets = {
        bucket for bounds in find_bounds(coarse) for bucket in (bounds.low, bounds.high)
    }
    return find_bounds(F.when(coarse.isin(list(buckets)), exact).otherwise(coarse))


def _round_to_coarse_precision(value: Column) -> Column:
    """Round to `COARSE_PRECISION_BITS` significant bits (Veltkamp splitting), preserving order."""
    scaled = value * (2.0 ** (53 - COARSE_PRECISION_BITS) + 1)
    return F.when(F.abs(value) < 2.0**900, scaled - (scaled - value)).otherwise(value)


def _bounds_from_counts(
    counts: SizedFrame, percents: Sequence[int]
) -> list[_QuantileBounds]:
    """Collect the percentile bounds from a count table `(column_no, value, n)`."""
    return [
        _QuantileBounds(*row)
        for row in _grouped_quantile_bounds(counts, "column_no", percents).collect()
    ]


def _grouped_quantile_bounds(
    counts: SizedFrame, by: str, percents: Sequence[int]
) -> DataFrame:
    """Return `(by, pct, total, low, high)` with the values bracketing each group's percentiles."""
    cumulative = with_running_totals(counts, {"upto": "n"}, ["value"], [by])
    cumulative = with_group_totals(cumulative, {"total": "n"}, [by])
    # Scale positions by 100 so the two adjacent ranks can be found without rounding error.
    position = (F.col("total") - 1) * F.col("pct")
    lower_rank = integer_divide(position, 100)
    upper_rank = integer_divide(position + 99, 100)
    return (
        cumulative.frame.withColumn("pct", F.explode(array_literal(percents, "int")))
        .where(
            (lower_rank < F.col("upto")) & (F.col("upto") - F.col("n") <= upper_rank)
        )
        .groupBy(by, "pct", "total")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )


def approximate_quantiles(
    df: DataFrame,
    by: str,
    column: str,
    percents: Sequence[int],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return `(by, pct, n, estimate)` from one mergeable sketch per group, within `rank_error`."""
    probabilities = [pct / 100 for pct in percents]
    estimates_df = (
        drop_missing(df, [by, column])
        .groupBy(by)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(column, probabilities, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    estimate_by_pct = F.map_from_arrays(F.lit(list(percents)), "estimates")
    exploded_df = estimates_df.select(
        by, "n", F.explode(estimate_by_pct).alias("pct", "estimate")
    )
    return exploded_df.select(by, "pct", "n", "estimate")
