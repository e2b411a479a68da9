"""Tests for feature gains, decision trees and the three decision analyses."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tillmine.analyses import decisions, features
from tillmine.analyses.tree_audit import score_with_stored_tree
from tillmine.operators.counting import count_feature_values, count_rows, count_together
from tillmine.operators.gains import feature_gains
from tillmine.operators.selection import select_core_attributes
from tillmine.operators.tree_reports import tree_rules
from tillmine.operators.trees import fit_tree
from tillmine.plans.common_sql import day
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table


def fit_tree_on_rows(spark, rows, **options):
    df = spark.createDataFrame(rows, "first string, second string, label int")
    return fit_tree(
        count_rows(df, *df.columns), ["first", "second"], "label", **options
    )


def get_splits(tree):
    return {
        n: (node.feature, node.threshold)
        for n, node in tree.nodes.items()
        if not node.is_leaf
    }


def test_gains_match_classic_weather_example(spark):
    """Check the gains for the outlook attribute from Quinlan (1986)."""
    counts = {"sunny": (2, 3), "overcast": (4, 0), "rain": (3, 2)}
    rows = [
        (value, label)
        for value, (yes, no) in counts.items()
        for label in [1] * yes + [0] * no
    ]
    df = spark.createDataFrame(rows, "outlook string, label int")
    gains = feature_gains(
        count_feature_values(df, ["outlook"], "label"), "label"
    ).first()
    expected = {
        "total_entropy": 0.940286,
        "information_gain": 0.246750,
        "split_information": 1.577406,
        "gain_ratio": 0.156428,
        "total_gini": 0.459184,
        "gini_gain": 0.116327,
        "mutual_information": 0.171034,
    }
    assert {name: gains[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_leaves_with_same_prediction_are_not_merged(spark):
    rows = (
        [("a", "x", 0)] * 9
        + [("a", "x", 1)]
        + [("b", "x", 0)] * 6
        + [("b", "x", 1)] * 4
    )
    tree = fit_tree_on_rows(spark, rows)
    assert get_splits(tree) == {1: ("first", 0.5)}
    assert tree.train_accuracy == 0.75
    assert_same_rows(
        tree_rules(tree),
        [(2, ["a"], ["x"], 10, 0, 90.0), (3, ["b"], ["x"], 10, 0, 60.0)],
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_zero_gain_split_uses_first_feature(any_scale_spark, criterion):
    rows = [("a", "x", 0), ("a", "y", 1), ("b", "x", 1), ("b", "y", 0)]
    tree = fit_tree_on_rows(any_scale_spark, rows, criterion=criterion)
    assert get_splits(tree) == {
        1: ("first", 0.5),
        2: ("second", 0.5),
        3: ("second", 0.5),
    }
    assert (tree.train_accuracy, tree.cut_at(1).train_accuracy) == (1, 0.5)


def test_split_threshold_is_midpoint_of_codes_in_node(any_scale_spark):
    rows = [("a", value, 2) for value in "vwxyz"] * 3 + [("b", "v", 0), ("b", "z", 1)]
    tree = fit_tree_on_rows(any_scale_spark, rows)
    assert get_splits(tree) == {1: ("first", 0.5), 3: ("second", 2.0)}
    inputs = [("b", "x"), ("b", "y"), ("a", "new"), ("a", None)]
    scored = tree.score(
        any_scale_spark.createDataFrame(inputs, "first string, second string"), 1
    )
    expected_scores = [
        (6, 0, 0.0),
        (7, 1, 100.0),
        (None, None, None),
        (None, None, None),
    ]
    assert_same_rows(
        scored.select("first", "second", "node_id", "prediction", "positive_pct"),
        [(*row, *score) for row, score in zip(inputs, expected_scores)],
    )


def test_deep_tree_routing_matches_training_leaf_sizes(spark):
    rng = random.Random(0)
    rows = [
        (str(rng.randrange(40)), str(rng.randrange(9)), rng.randrange(3))
        for _ in range(900)
    ]
    tree = fit_tree_on_rows(spark, rows, max_depth=10)
    routed = tree.route(
        spark.createDataFrame(rows, "first string, second string, label int")
    )
    assert max(leaf.depth for leaf in tree.leaves) == 10
    leaf_sizes = [(leaf.node_id, leaf.n) for leaf in tree.leaves]
    assert_same_rows(routed.groupBy("node_id").count(), leaf_sizes)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_supports_label_with_over_1000_classes(spark, criterion):
    rows = [("ab"[label % 2], f"{label:04d}", label) for label in range(1001)]
    tree = fit_tree_on_rows(
        spark, rows + [("c", "0500", 7)] * 900, criterion=criterion, max_depth=1
    )
    assert get_splits(tree) == {1: ("first", 1.5)}
    assert [(leaf.n, leaf.n_correct) for leaf in tree.leaves] == [(1001, 1), (900, 900)]
    df = spark.createDataFrame(rows, "first string, second string, label int")
    core_attributes = select_core_attributes(df, ["first", "second"], "label")
    assert_same_rows(core_attributes, [(1, "second", math.log(1001), 1001)])


def test_stored_tree_scores_and_audit_match_reference(spark, awkward_dir, tmp_path):
    report = QUERIES["stored_tree_audit"](spark, awkward_dir, str(tmp_path)).collect()
    feed = read_table(spark, awkward_dir, "purchase_feed")
    latest_messages_sql = """
        SELECT arg_max(message_id, (received_at, message_id)) FROM purchase_feed
        ANTI JOIN purchases USING (row_id) GROUP BY row_id"""
    new_ids = {
        message_id for (message_id,) in run_sql(awkward_dir, latest_messages_sql)[1]
    }
    for name, task in decisions.DECISIONS.items():
        scored = score_with_stored_tree(
            task, Store(spark, tmp_path / name), feed
        ).distinct()
        columns, expected = run_sql(awkward_dir, REFERENCE_SQL[f"{name}_tree_scores"])
        rows = scored.select(*dict(columns), task.label).collect()
        assert_same_rows([row[:-1] for row in rows], expected)

        nodes = {
            node[0]: node
            for node in run_sql(awkward_dir, REFERENCE_SQL[f"{name}_tree"])[1]
        }
        expected_audit = []
        _, rules = run_sql(awkward_dir, REFERENCE_SQL[f"{name}_tree_rules"])
        for leaf, *values, n, prediction, _ in rules:
            path_features = {
                nodes[leaf >> shift][2] for shift in range(1, leaf.bit_length())
            }
            allowed = zip(task.features, values)
            conditions = sorted(
                f"{f}={v}" for f, vals in allowed if f in path_features for v in vals
            )
            hits = [
                r[-1] == prediction
                for r in rows
                if r.node_id == leaf and r[0] in new_ids
            ]
            accuracy = max(nodes[leaf][5], n - nodes[leaf][5]) / n
            new_stats = (len(hits), sum(hits) / len(hits) if hits else None)
            expected_audit.append(
                (name, leaf, conditions, str(prediction), n, accuracy, *new_stats)
            )
        assert_same_rows(
            [row for row in report if row.analysis == name], expected_audit
        )

    audit = Store(spark, tmp_path / "audit")
    assert audit.read("scores").count() + audit.read("unrouted").count() == 3 * len(
        new_ids
    )
    assert_same_rows(
        QUERIES["stored_tree_audit"](spark, awkward_dir, str(tmp_path)), report
    )
    assert (
        Store(spark, tmp_path / "restock").version == 1
    ), "the second run fits nothing"


def test_stopping_criteria_and_parameter_validation(spark):
    rows = [("a", "x", 1), ("b", "x", 0)]
    assert not get_splits(fit_tree_on_rows(spark, rows, max_depth=0))
    assert not get_splits(fit_tree_on_rows(spark, rows, min_rows_to_split=3))
    with pytest.raises(ValueError, match="criterion"):
        fit_tree_on_rows(spark, rows, criterion="variance")
    with pytest.raises(ValueError, match="max_depth"):
        fit_tree_on_rows(spark, rows, max_depth=99)


def test_equally_popular_items_all_have_low_volume(spark):
    volumes = features.item_volumes(
        spark.createDataFrame([("Hat",), ("Cap",), (None,)], "item string")
    )
    assert_same_rows(volumes.frame, [("Hat", 1, "Low"), ("Cap", 1, "Low")])


def test_built_in_categories(spark):
    items = spark.createDataFrame(
        zip(["Tunic", "Loafers", "Poncho", "tunic", None]), "item string"
    )
    categories = [row.kind for row in features.with_category(items, "kind").collect()]
    assert categories == [
        "Clothing",
        "Footwear",
        "Accessories",
        "Accessories",
        "Accessories",
    ]


@pytest.mark.parametrize(
    ("analyse", "feature", "july"),
    [
        (decisions.analyse_restock, "seasonality", "Summer"),
        (decisions.analyse_seasons, "time_period", "Summer_Season"),
    ],
)
def test_handles_date_typed_or_missing_purchase_date(spark, analyse, feature, july):
    dated_df = spark.createDataFrame(
        [("Hat", 1500.0, 4.5, 1, date(2025, 7, 1))],
        "item string, amount double, rating double, will_return int, purchase_date date",
    )
    for purchases, season in (
        (dated_df, july),
        (dated_df.drop("purchase_date"), "Unknown"),
    ):
        tables = analyse(purchases).tables
        values = tables["feature_values"].where(F.col("feature") == feature)
        assert [row.feature_value for row in values.collect()] == [season]
        assert tables["unreadable_dates"].isEmpty()


def test_positive_majority_class_changes_verdict(spark):
    rows = [("Hat", 150.0, rating, "Cash", 1) for rating in (5.0, 4.0, 1.0)]
    schema = "item string, amount double, rating double, payment_method string, will_return int"
    summary = decisions.analyse_purchases(spark.createDataFrame(rows, schema)).tables[
        "summary"
    ]
    assert_same_rows(summary, [(3, 2, 66.7, "item_type", 0.0, 2 / 3, "keep_service")])


@pytest.mark.parametrize("name", ["restock", "purchase", "seasonal"])
def test_stored_tables_match_standalone_queries(spark, awkward_dir, tmp_path, name):
    summary = QUERIES[f"{name}_analysis"](spark, awkward_dir, str(tmp_path)).first()
    store = Store(spark, tmp_path)
    assert_same_rows(
        store.read("tree"), run_sql(awkward_dir, REFERENCE_SQL[f"{name}_tree"])[1]
    )
    _, outcomes = run_sql(awkward_dir, REFERENCE_SQL["outcome_by_feature"])
    rates = store.read("feature_values").drop("gini", "entropy")
    assert_same_rows(rates, [row[1:] for row in outcomes if row[0] == name])
    assert (
        store.read("gains").orderBy("feature_rank").first().feature
        == summary.top_feature
    )
    if name != "purchase":
        invalid_date_filter = (
            f"purchase_date IS NOT NULL AND {day('purchase_date')} IS NULL"
        )
        _, invalid_rows = run_sql(
            awkward_dir, f"FROM purchases WHERE {invalid_date_filter}"
        )
        assert_same_rows(store.read("unreadable_dates"), invalid_rows)


def test_shared_scan_parses_dates_and_joins_categories_once(
    spark, awkward_dir, monkeypatch
):
    purchases = read_table(spark, awkward_dir, "purchases")
    scans = []

    def count_together_spy(df, *column_sets):
        plan = get_physical_plan(df)
        scans.append(
            (plan.count("RLIKE"), plan.count("BroadcastHashJoin"), len(column_sets))
        )
        return count_together(df, *column_sets)

    monkeypatch.setattr(decisions, "count_together", count_together_spy)
    counts = decisions.DecisionStats.of(purchases, decisions.DECISIONS.values()).counts
    assert scans == [(1, 1, 2)]
    count_fns = (
        decisions.restock_counts,
        decisions.purchase_counts,
        decisions.seasonal_counts,
    )
    for shared_counts, count_fn in zip(counts.values(), count_fns, strict=True):
        assert_same_rows(shared_counts.frame, count_fn(purchases).frame.collect())
