"""Data profiling and feature preparation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.operators import profiling, quantiles, splitting
from tillmine.operators.columns import select_columns
from tillmine.operators.encoding import Codebook
from tillmine.operators.moments import standardize
from tillmine.sources.purchase_csv import HEADER_BY_COLUMN
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

# The median and the two tertile boundaries.
TIER_PERCENTILES = (33, 50, 67)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and distinct values in each purchase column."""
    purchases = select_columns(
        read_table(spark, data_dir, "purchases"), list(HEADER_BY_COLUMN)
    )
    return profiling.column_profile(purchases, purchases.columns)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each item, payment method and return label."""
    purchases = read_table(spark, data_dir, "purchases")
    return profiling.value_counts(purchases, ["item", "payment_method", "will_return"])


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tier boundaries of amount and rating."""
    purchases = read_table(spark, data_dir, "purchases")
    return quantiles.exact_quantiles(purchases, ["amount", "rating"], TIER_PERCENTILES)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's median amount and tier boundaries with a quantile sketch."""
    purchases = read_table(spark, data_dir, "purchases")
    return quantiles.approximate_quantiles(
        purchases, "item", "amount", TIER_PERCENTILES
    )


def approx_item_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct customer count for each item."""
    purchases = read_table(spark, data_dir, "purchases")
    estimates = profiling.approximate_distinct(purchases, "item", "customer_id")
    return estimates.withColumnRenamed("n_distinct", "n_customers")


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each purchase's amount and rating to z-scores."""
    purchases = read_table(spark, data_dir, "purchases")
    standardized = standardize(purchases, ["amount", "rating"], suffix="_z")
    return standardized.select("row_id", "amount_z", "rating_z")


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode each purchase's item and payment method, and store the codebook for reuse."""
    purchases = read_table(spark, data_dir, "purchases")
    output_columns = {"item": "item_code", "payment_method": "payment_code"}
    codebook = Codebook.fit(purchases, list(output_columns))
    Store.for_run(spark, "codes", output).commit({"codes": codebook.table.frame})
    return codebook.encode(purchases, output_columns).select(
        "row_id", *output_columns.values()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of the shop visits to the test set, stratified by outcome."""
    visits = read_table(spark, data_dir, "shop_visits").select("visit_id", "outcome")
    return splitting.stratified_split(visits, "outcome", "visit_id")
