"""Explain and validate decision trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmine.functions.impurity import CRITERIA
from tillmine.operators.columns import drop_missing
from tillmine.operators.counting import count_rows
from tillmine.operators.encoding import Codebook
from tillmine.operators.trees import ROOT, DecisionTree, Node, fit_trees
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import local_table, lookup_join


def tree_rules(tree: DecisionTree) -> DataFrame:
    """Return one row per leaf with its prediction and a column of matching values per feature."""
    return _aggregate_by_leaf(
        tree,
        [_collect_feature_values(name).alias(name) for name in tree.codebook.features],
    )


def tree_conditions(tree: DecisionTree) -> DataFrame:
    """Return each leaf's rule as a sorted `feature=value` list for the features on its path."""
    is_tested = (F.col("above") > -math.inf) | (F.col("up_to") < math.inf)
    condition = F.when(is_tested, F.concat_ws("=", "feature", "feature_value"))
    conditions = F.sort_array(F.collect_list(condition)).alias("conditions")
    return _aggregate_by_leaf(tree, [conditions], "n_correct")


def _aggregate_by_leaf(
    tree: DecisionTree, aggregates: Sequence[Column], *extra_cols: str
) -> DataFrame:
    """Aggregate the feature values matching each leaf and join columns from the node table."""
    ranges = local_table(
        tree.codebook.table.frame.sparkSession,
        [
            (leaf.node_id, feature, *_code_range(tree, leaf, feature))
            for leaf in tree.leaves
            for feature in tree.codebook.features
        ],
        "node_id int, feature string, above double, up_to double",
    )
    leaf_values = lookup_join(
        tree.codebook.table.frame, ranges, ["feature"], "inner"
    ).where((F.col("code") > F.col("above")) & (F.col("code") <= F.col("up_to")))
    predictions = tree.node_table().select(
        "node_id", "n", "prediction", "confidence_pct", *extra_cols
    )
    return lookup_join(
        leaf_values.groupBy("node_id").agg(*aggregates), predictions, ["node_id"]
    )


def _collect_feature_values(feature: str) -> Column:
    return F.sort_array(
        F.collect_list(F.when(F.col("feature") == feature, F.col("feature_value")))
    )


def _code_range(tree: DecisionTree, leaf: Node, feature: str) -> tuple[float, float]:
    """Return the interval `(lower, upper]` of a feature's codes that can reach the leaf."""
    lower, upper = -math.inf, math.inf
    node_id = leaf.node_id
    while node_id != ROOT:
        node_id, is_right_child = divmod(node_id, 2)
        parent = tree.nodes[node_id]
        if parent.feature == feature and is_right_child:
            lower = max(lower, parent.threshold)
        elif parent.feature == feature:
            upper = min(upper, parent.threshold)
    return lower, upper


def validate_depths(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    is_test: Column,
    max_depth: int = 6,
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """Compute train and test accuracy for each criterion at depths 1 through `max_depth`.

    Shallower trees are truncations of the deepest one, so each criterion needs only one fitted
    tree and one pass over the test set.
    """
    spark = df.sparkSession
    complete_rows = drop_missing(df, [*features, label])
    counts = count_rows(complete_rows, *features, label, is_test.alias("_is_test"))
    train = counts.where("NOT _is_test")
    test = counts.frame.where("_is_test")
    codebook = Codebook.fit(counts, features)
    fitted = fit_trees(train, features, label, criteria, max_depth, codebook=codebook)
    trees = [tree for tree in fitted if tree.nodes]
    outcomes = run_concurrently(
        spark, *(partial(_leaf_outcomes, tree, test, label) for tree in trees)
    )
    scores = [
        (tree.criterion, depth, *_compute_accuracies(tree.cut_at(depth), test_counts))
        for tree, test_counts in zip(trees, outcomes)
        for depth in range(1, max_depth + 1)
    ]
    schema = (
        "criterion string, max_depth int, n_train bigint, n_test bigint, n_leaves int, "
        "train_accuracy double, test_accuracy double"
    )
    return local_table(spark, scores, schema).frame


def _leaf_outcomes(tree: DecisionTree, counts: DataFrame, label: str) -> list[Row]:
    """Collect test counts as `(leaf, class, n)`, mapping classes unseen in training to null."""
    known_label = F.when(F.col(label).isin(*tree.classes), F.col(label))
    return tree.route(counts).groupBy("node_id", known_label).sum("n").collect()


def _compute_accuracies(tree: DecisionTree, test_counts: Sequence[Row]) -> tuple:
    """Return `(n_train, n_test, n_leaves, train_accuracy, test_accuracy)` for a tree.

    `test_counts` may come from a deeper version of the tree and are rolled up to its leaves.
    """
    n_test = n_correct = 0
    for node_id, actual, n in test_counts:
        while node_id not in tree.nodes:
            node_id //= 2
        n_test += n
        n_correct += n if tree.classes[tree.nodes[node_id].majority] == actual else 0
    test_accuracy = n_correct / n_test if n_test else None
    return tree.n_train, n_test, len(tree.leaves), tree.train_accuracy, test_accuracy
