"""Derive the features and rule-based labels used to train the decision tree analyses."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions import retail
from tillmine.functions.dates import calendar_month, season_of_month
from tillmine.functions.lookups import Bands
from tillmine.functions.numbers import finite_or_null
from tillmine.operators.columns import require_columns
from tillmine.operators.counting import RowsOrCounts, drop_incomplete_counts, count_rows
from tillmine.operators.quantiles import quantile_values
from tillmine.runtime.sizing import SizedFrame, local_table, lookup_join, measure

# The percentiles of item popularity that separate Low, Medium and High sales volume.
VOLUME_PERCENTILES = (33, 67)

# An `(item, category)` lookup table with unique items, or None for the built-in one.
Categories = DataFrame | SizedFrame | None


def repair_amounts(purchases: DataFrame) -> DataFrame:
    """Take the price from `amount_stray` where `amount` has none; other columns are unchanged.

    Adds `amount_origin` (`amount`, `stray` or `missing`) and `conflict`, true where both columns
    hold a price and disagree.
    """
    require_columns(purchases, ["amount"], "amount repair")
    primary = finite_or_null("amount")
    fallback = (
        finite_or_null("amount_stray")
        if "amount_stray" in purchases.columns
        else F.lit(None)
    )
    origin = (
        F.when(primary.isNotNull(), "amount")
        .when(fallback.isNotNull(), "stray")
        .otherwise("missing")
    )
    return purchases.withColumns(
        {
            "amount": F.coalesce(primary, fallback),
            "amount_origin": origin,
            "conflict": F.coalesce(primary != fallback, F.lit(False)),
        }
    )


def get_category_table(
    spark: SparkSession, categories: Categories = None
) -> SizedFrame:
    """Return the category lookup table, defaulting to the built-in categories."""
    if categories is not None:
        return measure(categories.select("item", "category"))
    pairs = [
        (item, category)
        for category, items in retail.ITEMS_BY_CATEGORY.items()
        for item in items
    ]
    return local_table(spark, pairs, "item string, category string")


def with_category(
    purchases: DataFrame, output_col: str, categories: Categories = None
) -> DataFrame:
    """Add each item's category, using the default category for unmatched or null items."""
    category_table = get_category_table(purchases.sparkSession, categories)
    lookup = category_table.select("item", F.col("category").alias("_category"))
    category = F.coalesce("_category", F.lit(retail.DEFAULT_CATEGORY))
    return (
        lookup_join(purchases, lookup, ["item"])
        .withColumn(output_col, category)
        .drop("_category")
    )


def with_season(
    purchases: DataFrame,
    output_col: str,
    seasons: Sequence[str],
    month: Column | None = None,
) -> DataFrame:
    """Add `purchase_month` and its season; pass `month` if the dates are already parsed.

    A null date maps to the last of `seasons`, and an unparseable date has no season. Without a
    date column the season is Unknown.
    """
    if "purchase_date" not in purchases.columns:
        return purchases.withColumns(
            {
                "purchase_month": F.lit(None).cast("int"),
                output_col: F.lit(retail.UNKNOWN),
            }
        )
    month = calendar_month(purchases, "purchase_date") if month is None else month
    with_month = purchases.withColumn("purchase_month", month)
    null_date_season = F.when(F.col("purchase_date").isNull(), seasons[-1])
    return with_month.withColumn(
        output_col,
        null_date_season.otherwise(season_of_month("purchase_month", seasons)),
    )


def unreadable_dates(purchases: DataFrame) -> DataFrame:
    """Return the purchases whose date is non-null but cannot be parsed."""
    if "purchase_date" not in purchases.columns:
        return purchases.limit(0)
    month = calendar_month(purchases, "purchase_date")
    return purchases.where(F.col("purchase_date").isNotNull() & month.isNull())


def item_volumes(purchases: RowsOrCounts) -> SizedFrame:
    """Return `(item, item_rows, sales_volume)`, with about a third of the rows in each level."""
    counts = drop_incomplete_counts(count_rows(purchases, "item")).with_columns(
        item_rows=F.col("n")
    )
    bin_edges = quantile_values(counts, "item_rows", VOLUME_PERCENTILES) or (0, 0)
    volume = Bands((0, *bin_edges, math.inf), retail.LEVELS).of("item_rows")
    return counts.select("item", "item_rows", volume.alias("sales_volume"))


def with_restock_conditions(purchases: DataFrame) -> DataFrame:
    """Add the row-level restock features, which need no aggregation or lookup."""
    levels = {
        "profit_margin": retail.PROFIT_MARGIN.of("amount"),
        "customer_demand": retail.demand_tier(),
    }
    return with_season(purchases.withColumns(levels), "seasonality", retail.SEASONS)


def with_restock_label(features_df: DataFrame, volumes: SizedFrame) -> DataFrame:
    """Add the item's sales volume and the `restock` label."""
    label = retail.should_restock("sales_volume", "profit_margin", "customer_demand")
    return lookup_join(features_df, volumes, ["item"]).withColumn("restock", label)


def with_restock_features(
    purchases: DataFrame, volumes: SizedFrame | None = None
) -> DataFrame:
    """Add all restock features and the label; pass `volumes` to use another table's volumes."""
    volumes = volumes or item_volumes(purchases)
    return with_restock_label(with_restock_conditions(purchases), volumes)


def purchase_features(purchases: DataFrame, categories: Categories = None) -> DataFrame:
    """Add item type, price range, payment preference, customer type and the `will_buy` label."""
    return with_category(purchases, "item_type", categories).withColumns(
        {
            "price_range": retail.PRICE_RANGE.of("amount"),
            "payment_preference": F.col("payment_method"),
            "customer_type": retail.customer_type(),
            "will_buy": retail.will_buy(),
        }
    )


def seasonal_features(purchases: DataFrame, categories: Categories = None) -> DataFrame:
    """Add category, price level, customer segment, time period and the `seasonal_trend` label."""
    return with_seasonal_trend(with_category(purchases, "product_category", categories))


def with_seasonal_trend(purchases: DataFrame, month: Column | None = None) -> DataFrame:
    """Add the row-level seasonal features and label, which need no aggregation or lookup."""
    features_df = purchases.withColumns(
        {
            "price_level": retail.PRICE_LEVEL.of("amount"),
            "customer_segment": retail.customer_segment(),
        }
    )
    with_period = with_season(features_df, "time_period", retail.TIME_PERIODS, month)
    return with_period.withColumn("seasonal_trend", retail.seasonal_trend())
