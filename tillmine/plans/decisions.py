"""Features, split metrics, trees and scores for the restock, will-buy and seasonal-trend tasks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.analyses import decisions, features
from tillmine.analyses.decisions import (
    DECISIONS,
    PURCHASE,
    RESTOCK,
    SEASONAL,
    DecisionTask,
    DecisionStats,
    RestockCounts,
)
from tillmine.analyses.runner import run_analyses
from tillmine.analyses.tree_audit import audit_trees
from tillmine.functions.numbers import percent
from tillmine.operators import profiling
from tillmine.operators.columns import union_all
from tillmine.operators.counting import count_feature_values
from tillmine.operators.tree_reports import tree_rules
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, measure
from tillmine.runtime.workspace import new_run_folder, scratch_table
from tillmine.sources.feed import deduplicate_messages, get_latest_messages
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table


def _load_inputs(spark: SparkSession, data_dir: str) -> list:
    """Load the purchases and the category lookup table (as a `SizedFrame`) concurrently."""
    return run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "purchases"),
        lambda: measure(read_table(spark, data_dir, "item_categories")),
    )


def _compute_decision_counts(
    spark: SparkSession, data_dir: str
) -> Mapping[DecisionTask, SizedFrame]:
    purchases, categories = _load_inputs(spark, data_dir)
    return DecisionStats.of(purchases, DECISIONS.values(), categories).counts


def _score_messages(
    decision: DecisionTask, counts: SizedFrame, messages: DataFrame
) -> DataFrame:
    scored = decision.tree(counts).score(messages, decision.positive)
    return deduplicate_messages(
        scored.select(
            "message_id", "node_id", "prediction", "positive_pct", "confidence_pct"
        )
    )


def restock_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the restock analysis and return its summary and verdict."""
    report = decisions.analyse_restock(read_table(spark, data_dir, "purchases"))
    return Store.for_run(spark, "restock", output).commit(report.tables).read("summary")


def purchase_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the will-buy analysis and return its summary and verdict."""
    report = decisions.analyse_purchases(*_load_inputs(spark, data_dir))
    return (
        Store.for_run(spark, "purchase", output).commit(report.tables).read("summary")
    )


def seasonal_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the seasonal-trend analysis and return its summary and verdict."""
    report = decisions.analyse_seasons(*_load_inputs(spark, data_dir))
    return (
        Store.for_run(spark, "seasonal", output).commit(report.tables).read("summary")
    )


def restock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's sales volume, margin, demand, season and restock label."""
    features_df = features.with_restock_features(
        read_table(spark, data_dir, "purchases")
    )
    *other_columns, season_column = RESTOCK.features
    return features_df.select(
        "row_id",
        "item_rows",
        *other_columns,
        "purchase_month",
        season_column,
        RESTOCK.label,
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's item type, price range, payment, customer type and `will_buy`."""
    features_df = features.purchase_features(*_load_inputs(spark, data_dir))
    return features_df.select("row_id", *PURCHASE.features, PURCHASE.label)


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's category, price level, customer segment, period and trend label."""
    features_df = features.seasonal_features(*_load_inputs(spark, data_dir))
    *other_columns, period_column = SEASONAL.features
    return features_df.select(
        "row_id", *other_columns, "purchase_month", period_column, SEASONAL.label
    )


def restock_gini_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the restock features by Gini gain."""
    gains = RESTOCK.gains(
        decisions.restock_counts(read_table(spark, data_dir, "purchases"))
    )
    gain = F.col("gini_gain").alias("gain")
    return gains.select("feature", "total_gini", "weighted_gini", gain, "feature_rank")


def purchase_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the will-buy features by information gain."""
    gains = PURCHASE.gains(decisions.purchase_counts(*_load_inputs(spark, data_dir)))
    gain = F.col("information_gain").alias("gain")
    return gains.select(
        "feature", "total_entropy", "weighted_entropy", gain, "feature_rank"
    )


def seasonal_gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seasonal-trend features by gain ratio."""
    gains = SEASONAL.gains(decisions.seasonal_counts(*_load_inputs(spark, data_dir)))
    gain = F.col("information_gain").alias("gain")
    return gains.select(
        "feature", gain, "split_information", "gain_ratio", "feature_rank"
    )


def outcome_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases with positive and negative labels for each decision task."""
    return union_all(
        profiling.outcome_overview(counts, decision.is_positive).select(
            F.lit(decision.name).alias("analysis"), "*"
        )
        for decision, counts in _compute_decision_counts(spark, data_dir).items()
    )


def outcome_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of positive labels per feature value for each decision task."""
    outcome_dfs = []
    for decision, counts in _compute_decision_counts(spark, data_dir).items():
        value_counts = count_feature_values(
            counts, decision.features, positives=decision.is_positive
        )
        outcome_dfs.append(
            value_counts.frame.select(F.lit(decision.name).alias("analysis"), "*")
        )
    return union_all(outcome_dfs).withColumn("positive_pct", percent("positives", "n"))


def item_restock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items for reordering by the percentage of purchases with a positive restock label."""
    return RestockCounts.of(read_table(spark, data_dir, "purchases")).item_ranking()


def restock_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the restock tree using Gini impurity and return its nodes."""
    counts = decisions.restock_counts(read_table(spark, data_dir, "purchases"))
    return RESTOCK.nodes(RESTOCK.tree(counts))


def purchase_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the will-buy tree using entropy and return its nodes."""
    return PURCHASE.nodes(
        PURCHASE.tree(decisions.purchase_counts(*_load_inputs(spark, data_dir)))
    )


def seasonal_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seasonal-trend tree using entropy and return its nodes."""
    return SEASONAL.nodes(
        SEASONAL.tree(decisions.seasonal_counts(*_load_inputs(spark, data_dir)))
    )


def restock_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rule per leaf of the restock tree, with its feature values and prediction."""
    tree = RESTOCK.tree(
        decisions.restock_counts(read_table(spark, data_dir, "purchases"))
    )
    output_columns = (
        "sales_volumes",
        "profit_margins",
        "customer_demands",
        "seasonalities",
    )
    return tree_rules(tree).withColumnsRenamed(
        dict(zip(RESTOCK.features, output_columns))
    )


def purchase_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rule per leaf of the will-buy tree, with its feature values and prediction."""
    tree = PURCHASE.tree(decisions.purchase_counts(*_load_inputs(spark, data_dir)))
    output_columns = (
        "item_types",
        "price_ranges",
        "payment_preferences",
        "customer_types",
    )
    return tree_rules(tree).withColumnsRenamed(
        dict(zip(PURCHASE.features, output_columns))
    )


def seasonal_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rule per leaf of the seasonal tree, with its feature values and prediction."""
    tree = SEASONAL.tree(decisions.seasonal_counts(*_load_inputs(spark, data_dir)))
    output_columns = (
        "product_categories",
        "price_levels",
        "customer_segments",
        "time_periods",
    )
    return tree_rules(tree).withColumnsRenamed(
        dict(zip(SEASONAL.features, output_columns))
    )


def restock_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed message with the restock tree, using its item's historical sales volume."""
    counts = RestockCounts.of(read_table(spark, data_dir, "purchases"))
    feed = read_table(spark, data_dir, "purchase_feed")
    return _score_messages(
        RESTOCK, counts.overall(), features.with_restock_features(feed, counts.volumes)
    )


def purchase_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed message with the will-buy tree."""
    purchases, categories = _load_inputs(spark, data_dir)
    messages = features.purchase_features(
        read_table(spark, data_dir, "purchase_feed"), categories
    )
    return _score_messages(
        PURCHASE, decisions.purchase_counts(purchases, categories), messages
    )


def seasonal_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed message with the seasonal tree."""
    purchases, categories = _load_inputs(spark, data_dir)
    messages = features.seasonal_features(
        read_table(spark, data_dir, "purchase_feed"), categories
    )
    return _score_messages(
        SEASONAL, decisions.seasonal_counts(purchases, categories), messages
    )


def stored_tree_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each rule of the three stored trees on new purchases from the feed."""
    output_dir = output or new_run_folder(spark, "tree-audit")
    purchases, categories = _load_inputs(spark, data_dir)
    missing_models = [
        name
        for name in DECISIONS
        if not Store(spark, f"{output_dir}/{name}").has("model")
    ]
    if missing_models:
        run_analyses(purchases, output_dir, missing_models, categories=categories)
    stores = {
        decision: Store(spark, f"{output_dir}/{name}")
        for name, decision in DECISIONS.items()
    }
    messages = get_latest_messages(read_table(spark, data_dir, "purchase_feed"))
    new_purchases = scratch_table(
        messages.join(purchases.select("row_id"), "row_id", "anti")
    )
    return (
        Store(spark, f"{output_dir}/audit")
        .commit(audit_trees(stores, new_purchases))
        .read("report")
    )
