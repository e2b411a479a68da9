"""Market basket queries: frequent itemsets, association rules, recommendations and shelf groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses.baskets import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    analyse_baskets,
    top_rules_by,
)
from tillmine.analyses.features import with_season
from tillmine.analyses.segments import customer_means, with_segment_type
from tillmine.functions.retail import SEASONS
from tillmine.operators import cooccurrence, rules
from tillmine.operators.baskets import basket_lines, collect_baskets, one_hot
from tillmine.operators.encoding import Codebook
from tillmine.operators.itemsets import mine_itemsets
from tillmine.runtime.sizing import lookup_join
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

# Thresholds available to analysts, as percentages, and the minimum of each as a fraction.
SUPPORT_PCTS = (1, 2, 5, 10, 20)
CONFIDENCE_PCTS = (20, 40, 60, 80)
SUPPORT_FLOOR = 0.01
CONFIDENCE_FLOOR = 0.2


def _load_basket_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return basket_lines(read_table(spark, data_dir, table))


def _mine_customer_rules(lines: DataFrame) -> DataFrame:
    return rules.association_rules(mine_itemsets(lines, MIN_SUPPORT), MIN_CONFIDENCE)


def basket_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the basket analysis of customer purchase histories and return the top five rules."""
    report = analyse_baskets(read_table(spark, data_dir, "purchases"))
    return (
        Store.for_run(spark, "basket", output)
        .commit(report.tables)
        .read("rules")
        .drop("advice")
    )


def transaction_basket_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the basket analysis of transactions and return the top ten rules."""
    report = analyse_baskets(read_table(spark, data_dir, "basket_lines"), top_k=10)
    return (
        Store.for_run(spark, "basket", output)
        .commit(report.tables)
        .read("rules")
        .drop("advice")
    )


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items in each customer's purchase history."""
    baskets = collect_baskets(_load_basket_lines(spark, data_dir, "purchases"))
    return baskets.withColumnRenamed("basket", "customer_id")


def basket_one_hot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the sparse transaction-by-item matrix and save its column-to-item mapping."""
    lines = _load_basket_lines(spark, data_dir, "basket_lines")
    codebook = Codebook.fit(lines, ["item"])
    column_mapping = codebook.table.frame.select("code", "feature_value").toDF(
        "column_no", "item"
    )
    Store.for_run(spark, "one-hot", output).commit({"columns": column_mapping})
    return one_hot(lines, codebook).withColumnRenamed("basket", "transaction_id")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets bought by at least 1% of customers."""
    return mine_itemsets(
        _load_basket_lines(spark, data_dir, "purchases"), SUPPORT_FLOOR
    ).with_support()


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets in at least 1% of transactions. Counts are exact: sampling is no faster."""
    itemsets = mine_itemsets(
        _load_basket_lines(spark, data_dir, "basket_lines"), SUPPORT_FLOOR
    )
    return itemsets.with_support().drop("n_baskets")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction-level rules with at least 1% support and 20% confidence."""
    itemsets = mine_itemsets(
        _load_basket_lines(spark, data_dir, "basket_lines"), SUPPORT_FLOOR
    )
    mined_rules = rules.association_rules(itemsets, CONFIDENCE_FLOOR)
    return mined_rules.select(
        *rules.RULE_SIDES, "n_baskets", "support", "confidence", "lift"
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction-level itemsets and rules at each support and confidence threshold."""
    itemsets = mine_itemsets(
        _load_basket_lines(spark, data_dir, "basket_lines"), SUPPORT_FLOOR
    )
    return rules.threshold_sweep(itemsets, SUPPORT_PCTS, CONFIDENCE_PCTS)


def item_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased items to shelve beside each item, even low-support ones."""
    return cooccurrence.item_companions(
        _load_basket_lines(spark, data_dir, "basket_lines")
    )


def shelf_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into the connected components formed by strong co-purchase links."""
    return cooccurrence.item_groups(_load_basket_lines(spark, data_dir, "basket_lines"))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend up to five items each customer has not yet bought."""
    lines = _load_basket_lines(spark, data_dir, "purchases")
    return rules.recommend(lines, _mine_customer_rules(lines)).withColumnRenamed(
        "basket", "customer_id"
    )


def rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rules mined from historical purchases against baskets from the purchase feed."""
    historical_rules = _mine_customer_rules(
        _load_basket_lines(spark, data_dir, "purchases")
    )
    return rules.validate_rules(
        historical_rules.select(*rules.RULE_SIDES, "support", "confidence", "lift"),
        _load_basket_lines(spark, data_dir, "purchase_feed"),
        MIN_CONFIDENCE,
    )


def seasonal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules per season, using one basket per customer and season."""
    purchases = read_table(spark, data_dir, "purchases")
    return top_rules_by(with_season(purchases, "season", SEASONS), "season")


def customer_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules per customer segment, segmenting by spend and satisfaction."""
    purchases = read_table(spark, data_dir, "purchases")
    segments = with_segment_type(customer_means(purchases)).select(
        "customer_id", "segment_type"
    )
    # Deduplicate to limit join skew: the walk-in account keeps at most one row per item.
    customer_items = purchases.select("customer_id", "item").distinct()
    segmented_items = lookup_join(customer_items, segments, ["customer_id"], "inner")
    return top_rules_by(segmented_items, "segment_type").drop("support")
