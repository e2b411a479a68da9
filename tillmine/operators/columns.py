"""Validate, select and reshape columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tillmine.functions.numbers import finite_or_null, is_finite


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], job: str) -> None:
    """Fail fast with `MissingColumnsError` if `df` is missing a column that `job` requires."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"The {job} needs the missing column(s) {', '.join(missing)}; "
            f"the input has {', '.join(df.columns) or 'none'}"
        )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, or all columns if none are given."""
    require_columns(df, columns, "selection")
    return df.select(*(columns or df.columns))


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether a column has a numeric type; all other columns are treated as categorical."""
    return isinstance(df.schema[name].dataType, NumericType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [name for name in df.columns if name not in exclude and is_numeric(df, name)]


def type_name(df: DataFrame, name: str) -> str:
    """Return a column's type as written in a DDL schema string."""
    return df.schema[name].dataType.simpleString()


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return finite_or_null(name) if _is_floating(df, name) else F.col(name)


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate that is true for rows with no missing value in `columns`."""
    conditions = (
        is_finite(c) if _is_floating(df, c) else F.col(c).isNotNull() for c in columns
    )
    return reduce(operator.and_, conditions, F.lit(True))


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which any of `columns` is null, NaN or infinite."""
    return df.where(all_present(df, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
