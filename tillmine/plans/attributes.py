"""Feature selection and decision tree queries over shop visits and daily store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.operators import gains, selection
from tillmine.operators.columns import (
    drop_missing,
    missing_to_null,
    numeric_columns,
    select_columns,
)
from tillmine.operators.counting import count_feature_values, count_rows
from tillmine.operators.tree_reports import validate_depths
from tillmine.operators.trees import fit_tree
from tillmine.runtime.sizing import measure
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

OUTCOME = "outcome"
REVENUE = "high_revenue"
N_SELECTED_ATTRIBUTES = 5


def _load_visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the shop visits that have no missing values, along with the feature column names."""
    visits = read_table(spark, data_dir, "shop_visits")
    features = [name for name in visits.columns if name not in ("visit_id", OUTCOME)]
    return drop_missing(visits, [*features, OUTCOME]), features


def impurity_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visit outcomes, entropy and Gini impurity for each feature value."""
    visits, features = _load_visits(spark, data_dir)
    contingency = count_feature_values(visits, features, OUTCOME)
    return gains.impurity_details(contingency, features, OUTCOME)


def decision_table_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the visit features by information gain, Gini gain and gain ratio."""
    visits, features = _load_visits(spark, data_dir)
    scores = gains.feature_gains(
        count_feature_values(visits, features, OUTCOME), OUTCOME
    ).select(
        "feature",
        "n_values",
        "information_gain",
        "gini_gain",
        "split_information",
        "gain_ratio",
    )
    ranks = {
        "gain_rank": "information_gain",
        "gini_rank": "gini_gain",
        "ratio_rank": "gain_ratio",
    }
    return gains.rank_features(scores, features, ranks)


def decision_table_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gini tree of maximum depth 4 to predict visit outcomes and return its nodes."""
    visits, features = _load_visits(spark, data_dir)
    tree = fit_tree(count_rows(visits, *features, OUTCOME), features, OUTCOME)
    return tree.node_table().frame.select(
        "node_id",
        "depth",
        "feature",
        "threshold",
        "n",
        "impurity",
        "prediction",
        "n_correct",
    )


def tree_depth_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test accuracy for tree depths 1 to 6, holding out every fifth visit ID."""
    return validate_depths(
        *_load_visits(spark, data_dir), OUTCOME, is_test=F.col("visit_id") % 5 == 0
    )


def core_attribute_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five non-redundant visit features by joint information with the outcome."""
    return selection.select_core_attributes(*_load_visits(spark, data_dir), OUTCOME)


def correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily reports' numeric attributes by absolute correlation with high revenue."""
    reports = read_table(spark, data_dir, "store_days")
    ranked = selection.correlation_rank(reports, REVENUE, exclude=["report_id"])
    return ranked.withColumnsRenamed(
        {"feature": "attribute", "feature_rank": "attribute_rank"}
    )


def reduce_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each daily report onto the five attributes most correlated with high revenue."""
    reports = read_table(spark, data_dir, "store_days")
    selected_cols = selection.reduce_attributes(reports, REVENUE, exclude=["report_id"])
    values = (missing_to_null(reports, name).cast("double") for name in selected_cols)
    return reports.select(
        "report_id",
        REVENUE,
        F.lit(selected_cols).alias("attribute_names"),
        F.array(*values).alias("attribute_values"),
    )


def informative_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the daily reports' numeric columns by mutual information and store the top five."""
    reports = read_table(spark, data_dir, "store_days")
    numeric_cols = numeric_columns(reports, ["report_id", REVENUE])
    ranked = measure(selection.information_rank(reports, REVENUE, numeric_cols)).frame
    ranking = ranked.withColumnsRenamed(
        {"feature": "attribute", "feature_rank": "attribute_rank"}
    )
    ranking = ranking.withColumn(
        "kept", F.col("attribute_rank") <= N_SELECTED_ATTRIBUTES
    )
    selected_cols = [
        row.attribute
        for row in ranking.where("kept").orderBy("attribute_rank").collect()
    ]
    tables = {
        "ranking": ranking,
        "reports": select_columns(reports, ["report_id", REVENUE, *selected_cols]),
    }
    return Store.for_run(spark, "attributes", output).commit(tables).read("ranking")
