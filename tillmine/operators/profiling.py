"""Profile columns: missing values, distinct counts, frequencies and outcome rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import percent
from tillmine.operators.columns import (
    drop_missing,
    is_numeric,
    missing_to_null,
    union_all,
)
from tillmine.operators.counting import (
    RowsOrCounts,
    count_feature_values,
    rows_and_weight,
)
from tillmine.operators.ordering import with_group_totals, with_rank


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact `(column_name, is_numeric, n_rows, n_missing, n_distinct)` for each column.

    Each column is aggregated separately in its native type. Columnar files are still read only
    once in total, and this avoids the row expansion caused by multiple `count_distinct` calls.
    """
    return union_all(_profile_column(df, name) for name in columns)


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    counts_df = df.groupBy(missing_to_null(df, name).alias("value")).agg(
        F.count("*").alias("n")
    )
    return counts_df.agg(
        F.lit(name).alias("column_name"),
        F.lit(is_numeric(df, name)).alias("is_numeric"),
        F.zeroifnull(F.sum("n")).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("n")))).alias(
            "n_missing"
        ),
        F.count("value").alias("n_distinct"),
    )


def value_counts(table: RowsOrCounts, columns: Sequence[str]) -> DataFrame:
    """Return the count, row share and frequency rank of each column's non-missing values."""
    counts = count_feature_values(table, columns)
    ranked = with_rank(
        counts, "value_rank", [F.desc("n"), "feature_value"], ["feature"]
    )
    return with_group_totals(ranked, {"total": "n"}, ["feature"]).frame.select(
        F.col("feature").alias("column_name"),
        F.col("feature_value").alias("column_value"),
        "n",
        (F.col("n") / F.col("total")).alias("row_share"),
        "value_rank",
    )


def approximate_distinct(
    df: DataFrame, by: str, column: str, relative_error: float = 0.02
) -> DataFrame:
    """Return `(by, n_rows, n_distinct)`, estimating the last by a fixed-size HyperLogLog sketch."""
    n_rows = F.count("*")
    estimate = F.least(F.approx_count_distinct(column, relative_error), n_rows)
    groups = drop_missing(df, [by, column]).groupBy(by)
    return groups.agg(n_rows.alias("n_rows"), estimate.alias("n_distinct"))


def outcome_overview(table: RowsOrCounts, is_positive: Column) -> DataFrame:
    """Return one row `(n, positives, negatives, positive_pct)`, or no rows for empty input."""
    df, weight = rows_and_weight(table)
    totals_df = df.agg(
        F.sum(weight).alias("n"),
        F.sum(F.when(is_positive, weight).otherwise(0)).alias("positives"),
    )
    return totals_df.where(F.col("n") > 0).withColumns(
        {
            "negatives": F.col("n") - F.col("positives"),
            "positive_pct": percent("positives", "n"),
        }
    )
