"""Ranks, running totals and group totals that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure
from tillmine.runtime.workspace import checkpoint


def with_running_totals(
    table: DataFrame | SizedFrame,
    totals: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> SizedFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `totals`.

    A plain window would sort a whole group in one task. Instead, the table is range-partitioned,
    and each partition's cumulative sums are offset by the totals of the preceding partitions. A
    table that fits in one task uses a single partition. `order_by` must be unique within a group.
    """
    table = measure(table)
    exprs = {name: as_column(expr) for name, expr in totals.items()}
    if table.fits_one_task:
        ranges_df = table.frame.coalesce(1).withColumn("_range", F.spark_partition_id())
        return table.widen(
            _sum_within_ranges(ranges_df, exprs, order_by, group_by).drop("_range")
        )

    # Range boundaries are sampled, so checkpoint to give both join sides the same partitions.
    partitioned_df = table.frame.repartitionByRange(*group_by, *order_by)
    ranges_df = checkpoint(partitioned_df.withColumn("_range", F.spark_partition_id()))
    join_key = F.struct(*group_by, "_range").alias("_range_key")
    sums_df = _sum_within_ranges(ranges_df, exprs, order_by, group_by).select(
        "*", join_key
    )
    offsets_df = _range_offsets(ranges_df, exprs, group_by).select(join_key, "_offset")
    totals_df = sums_df.join(measure(offsets_df).join_side, "_range_key").withColumns(
        {name: F.col(name) + F.col("_offset")[name] for name in exprs}
    )
    return table.widen(totals_df.drop("_range", "_range_key", "_offset"))


def _sum_within_ranges(
    ranges_df: DataFrame,
    exprs: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges_df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in exprs.items()}
    )


def _range_offsets(
    ranges_df: DataFrame, exprs: Mapping[str, Column], group_by: Sequence[str]
) -> DataFrame:
    """Return each group's totals over the preceding ranges, with one row per group and range."""
    sums_df = ranges_df.groupBy(*group_by, "_range").agg(
        *(F.sum(e).alias(n) for n, e in exprs.items())
    )
    preceding_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        F.zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in exprs
    ]
    return sums_df.withColumn("_offset", F.struct(*offsets))


def with_rank(
    table: DataFrame | SizedFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    start: int = 1,
) -> SizedFrame:
    """Add consecutive row numbers within each group in the given order."""
    ranked = with_running_totals(table, {name: F.lit(1)}, order_by, group_by)
    return ranked.derive(
        ranked.frame.withColumn(name, (F.col(name) + (start - 1)).cast("int"))
    )


def with_group_aggregates(
    table: DataFrame | SizedFrame,
    aggregates: Mapping[str, Column],
    group_by: Sequence[str],
) -> SizedFrame:
    """Add a column for each entry in `aggregates`, computed over the row's whole group.

    A window is used only if the table fits in one task. Larger tables are aggregated and joined
    back, so a skewed group stays distributed across tasks.
    """
    table = measure(table)
    if table.fits_one_task:
        window = Window.partitionBy(*group_by or [F.spark_partition_id()])
        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return table.widen(table.frame.coalesce(1).withColumns(window_exprs))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not group_by:
        overall = table.frame.agg(F.struct(*agg_exprs)).scalar()
        return table.widen(
            table.frame.withColumns({name: overall[name] for name in aggregates})
        )
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = table.frame.withColumn("_group", F.struct(*group_by))
    groups_df = keyed_df.groupBy("_group").agg(*agg_exprs)
    return table.widen(
        lookup_join(keyed_df, groups_df, ["_group"], "inner").drop("_group")
    )


def with_group_totals(
    table: DataFrame | SizedFrame,
    totals: Mapping[str, ColumnOrName],
    group_by: Sequence[str],
) -> SizedFrame:
    """Add a column for each entry in `totals`, summed over the row's whole group."""
    sums = {name: F.sum(expr) for name, expr in totals.items()}
    return with_group_aggregates(table, sums, group_by)


def top_k(
    df: DataFrame,
    k: int,
    name: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in column `name`.

    Spark keeps at most `k` rows per group in every input partition before it shuffles.
    """
    if k < 0:
        raise ValueError(f"The number of rows to keep cannot be negative, but is {k}")
    if not group_by:
        df = df.orderBy(*order_by).limit(k).coalesce(1)
    window = Window.partitionBy(*group_by or [F.spark_partition_id()])
    rank = F.row_number().over(window.orderBy(*order_by))
    return df.withColumn(name, rank).where(F.col(name) <= k)


def max_by_score(score: ColumnOrName, key: ColumnOrName) -> Column:
    """Aggregate to the `(score, key)` with the highest non-null score; break ties by lowest key."""
    return F.min_by(
        _score_key_struct(score, key), _score_key_struct(-as_column(score), key)
    )


def lowest(score: ColumnOrName, key: ColumnOrName) -> Column:
    """Aggregate to the `(score, key)` with the lowest non-null score; break ties by lowest key."""
    return F.min(_score_key_struct(score, key))


def _score_key_struct(score: ColumnOrName, key: ColumnOrName) -> Column:
    value = as_column(score)
    return F.when(
        value.isNotNull(), F.struct(value.alias("score"), as_column(key).alias("key"))
    )
