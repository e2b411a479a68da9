"""Score new purchases with stored decision trees and report each rule's accuracy on them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import features
from tillmine.analyses.decisions import PURCHASE, RESTOCK, DecisionTask
from tillmine.operators.columns import union_all
from tillmine.operators.trees import DecisionTree
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import measure
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.store import Store


def score_with_stored_tree(
    task: DecisionTask, store: Store, purchases: DataFrame
) -> DataFrame:
    """Add the features, label and tree prediction, using only the analysis's stored tables."""
    if task is RESTOCK:
        features_df = features.with_restock_features(
            purchases, measure(store.read("item_volumes"))
        )
    else:
        feature_fn = (
            features.purchase_features
            if task is PURCHASE
            else features.seasonal_features
        )
        features_df = feature_fn(purchases, store.read("item_categories"))
    tree = DecisionTree.load(store.read("model"), store.read("model_codes"))
    return tree.score(features_df, task.positive)


def audit_trees(
    stores: Mapping[DecisionTask, Store], purchases: DataFrame
) -> dict[str, DataFrame]:
    """Return `scores` for new purchases, the `unrouted` purchases and a per-rule `report`.

    A purchase reaches no leaf if it has a missing feature or a value not seen during training.
    """

    def normalise_predictions(task: DecisionTask, df: DataFrame) -> DataFrame:
        prediction_str = F.col("prediction").cast("string")
        return df.withColumns(
            {"analysis": F.lit(task.name), "prediction": prediction_str}
        )

    def score_task(task: DecisionTask) -> DataFrame:
        df = normalise_predictions(
            task, score_with_stored_tree(task, stores[task], purchases)
        )
        actual = F.col(task.label).cast("string").alias("actual")
        return df.select(
            "analysis", "row_id", "node_id", "prediction", "confidence_pct", actual
        )

    score_dfs = run_concurrently(
        purchases.sparkSession, *(partial(score_task, task) for task in stores)
    )
    scores = scratch_table(union_all(score_dfs))
    is_correct = (F.col("prediction") == F.col("actual")).cast("int")
    leaf_metrics = scores.groupBy("analysis", "node_id").agg(
        F.count("*").alias("n_new"), F.avg(is_correct).alias("new_accuracy")
    )
    rules = union_all(
        normalise_predictions(task, store.read("rules"))
        for task, store in stores.items()
    )
    report = rules.join(leaf_metrics, ["analysis", "node_id"], "left").select(
        "analysis",
        "node_id",
        "conditions",
        "prediction",
        F.col("n").alias("n_train"),
        (F.col("n_correct") / F.col("n")).alias("train_accuracy"),
        F.zeroifnull("n_new").alias("n_new"),
        "new_accuracy",
    )
    has_leaf = F.col("node_id").isNotNull()
    unrouted = (
        scores.where(~has_leaf).select("analysis", "row_id").join(purchases, "row_id")
    )
    return {"scores": scores.where(has_leaf), "unrouted": unrouted, "report": report}
