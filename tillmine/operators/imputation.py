"""Missing value imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.operators.columns import missing_to_null
from tillmine.operators.counting import RowsOrCounts
from tillmine.operators.quantiles import quantile_values


def fill_constants(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null, NaN and infinite values with a per-column constant, skipping absent columns."""
    filled_cols = {
        name: F.coalesce(missing_to_null(df, name), F.lit(value))
        for name, value in fill_values.items()
        if name in df.columns
    }
    return df.withColumns(filled_cols)


def median_or_zero(table: RowsOrCounts, column: str) -> float:
    """Return the exact median of a column's finite values, or 0 if it has none."""
    medians = quantile_values(table, column, [50])
    return medians[0] if medians else 0.0


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Impute a column's missing values with its exact median."""
    return fill_constants(df, {column: median_or_zero(df, column)})


def assert_filled(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a lazy check that fails any job that reads a missing value from `columns`."""
    checked_cols = {
        name: F.coalesce(
            missing_to_null(df, name), F.raise_error(f"{name} still has missing values")
        )
        for name in columns
    }
    return df.withColumns(checked_cols)
