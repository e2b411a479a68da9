"""Group purchase or receipt lines into baskets of distinct items per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.operators.columns import (
    MissingColumnsError,
    drop_missing,
    require_columns,
)
from tillmine.operators.encoding import Codebook

# Candidate basket key columns, in order of precedence.
BASKET_KEYS = ("customer_id", "transaction_id")


def basket_key(df: DataFrame) -> str:
    """Return the basket key column: `customer_id` if present, otherwise `transaction_id`."""
    for key in BASKET_KEYS:
        if key in df.columns:
            return key
    raise MissingColumnsError(
        f"Basket mining needs one of the missing columns {' or '.join(BASKET_KEYS)}; "
        f"the input has {', '.join(df.columns) or 'none'}"
    )


def basket_lines(
    df: DataFrame,
    key_column: str | None = None,
    item_column: str = "item",
    by: str | None = None,
) -> DataFrame:
    """Select `([by,] basket, item)`, the input of every miner, dropping incomplete rows."""
    key_column = key_column or basket_key(df)
    group_columns = [by] if by else []
    require_columns(df, [*group_columns, key_column, item_column], "basket analysis")
    valid_df = drop_missing(df, [*group_columns, key_column, item_column])
    return valid_df.select(
        *group_columns,
        F.col(key_column).alias("basket"),
        F.col(item_column).cast("string").alias("item"),
    )


def collect_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate lines into `(basket, basket_items, n_items, n_rows)` with sorted, distinct items.

    A first shuffle deduplicates by basket and item, which spreads a skewed basket across all
    tasks. The task that aggregates the basket then receives each item only once.
    """
    item_counts = lines.groupBy("basket", "item").agg(F.count("*").alias("n"))
    return (
        item_counts.repartition("basket")
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list("item")).alias("basket_items"),
            F.count("*").cast("int").alias("n_items"),
            F.sum("n").alias("n_rows"),
        )
    )


def one_hot(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """One-hot encode baskets as a sparse matrix of `(basket, n_columns, true_columns)`.

    `codebook` maps items to column indices. Items missing from it are dropped.
    """
    encoded = drop_missing(codebook.encode(lines), ["item"])
    return collect_baskets(encoded).select(
        "basket",
        F.lit(codebook.table.n_rows).cast("int").alias("n_columns"),
        F.col("basket_items").alias("true_columns"),
    )


def one_hot_columns(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """One-hot encode every basket in dense form, with one boolean column per item in `items`."""
    indicators = (F.bool_or(F.col("item") == item).alias(item) for item in items)
    return lines.groupBy("basket").agg(*indicators)
