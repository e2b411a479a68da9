"""Count tables: distinct combinations of column values, each with its row count `n`.

Most statistics here need only these counts, so a job scans its input once, with map-side
aggregation handling hot keys, and does the rest of its work on the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName
from tillmine.functions.lookups import array_literal
from tillmine.operators.columns import drop_missing, missing_to_null
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, measure

# Either raw rows, each with weight 1, or a count table weighted by `n`.
RowsOrCounts = DataFrame | SizedFrame


def rows_and_weight(table: RowsOrCounts) -> tuple[DataFrame, Column]:
    """Return the underlying DataFrame and its row weight expression."""
    if isinstance(table, SizedFrame):
        return table.frame, F.col("n")
    return table, F.lit(1).cast("long")


def bound_aggregate_size(
    table: RowsOrCounts, agg_df: DataFrame, growth: int = 1
) -> SizedFrame:
    """Attach a size bound to an aggregate that is at most `growth` times as large as `table`."""
    return (
        table.summarize(agg_df, growth)
        if isinstance(table, SizedFrame)
        else measure(agg_df)
    )


def count_rows(table: RowsOrCounts, *columns: ColumnOrName) -> SizedFrame:
    """Count rows grouped by `columns`, including groups with missing values."""
    if any(isinstance(column, str) and column == "n" for column in columns):
        raise ValueError(
            "A count table keeps its counts in n; rename the column of that name"
        )
    df, weight = rows_and_weight(table)
    return bound_aggregate_size(
        table, df.groupBy(*columns).agg(F.sum(weight).alias("n"))
    )


def count_together(
    df: DataFrame, *column_sets: Sequence[str], **aggregates: Column
) -> list[SizedFrame]:
    """Build a count table per column set, with any additional `aggregates`, in a single scan."""
    columns = list(dict.fromkeys(name for names in column_sets for name in names))
    all_aggs = {"n": F.count("*"), **aggregates}
    agg_exprs = [expr.alias(name) for name, expr in all_aggs.items()]
    if len(column_sets) == 1:
        return [measure(df.groupBy(*columns).agg(*agg_exprs))]
    groups = df.groupingSets([list(names) for names in column_sets], *columns)
    counts = measure(groups.agg(F.grouping_id().alias("_set"), *agg_exprs))

    def extract_set(names: Sequence[str]) -> SizedFrame:
        set_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in names
        )
        set_counts = counts.frame.where(F.col("_set") == set_id)
        return counts.summarize(set_counts.select(*names, *all_aggs))

    return run_concurrently(
        df.sparkSession, *(partial(extract_set, names) for names in column_sets)
    )


def drop_incomplete_counts(counts: SizedFrame) -> SizedFrame:
    """Drop rows with any missing value from a count table."""
    return counts.derive(drop_missing(counts.frame, counts.frame.columns))


def count_feature_values(
    table: RowsOrCounts, features: Sequence[str], *by: str, **subsets: Column
) -> SizedFrame:
    """Count `(feature, feature_value, *by)` for any number of features in one scan.

    Values are cast to string, and missing values are dropped. Each of the `subsets` adds a column
    that counts only the rows that meet its condition.
    """
    df, weight = rows_and_weight(table)
    weights = {
        "n": weight,
        **{k: F.when(cond, weight).otherwise(0) for k, cond in subsets.items()},
    }
    values = F.array(*(missing_to_null(df, name).cast("string") for name in features))
    melted = df.select(
        F.posexplode(values.cast("array<string>")).alias("feature", "feature_value"),
        *by,
        *(value.alias(name) for name, value in weights.items()),
    )
    groups = melted.where(F.col("feature_value").isNotNull()).groupBy(
        "feature", "feature_value", *by
    )
    counts = groups.agg(*(F.sum(name).alias(name) for name in weights))
    names = array_literal(features, "string")
    return bound_aggregate_size(
        table, counts.withColumn("feature", F.get(names, "feature")), len(features)
    )


def class_sizes(table: RowsOrCounts, label: str) -> dict[Any, int]:
    """Return the row count of each non-null class, in ascending class order."""
    df, weight = rows_and_weight(table)
    sizes = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.sum(weight))
    return dict(sorted(tuple(row) for row in sizes.collect()))
