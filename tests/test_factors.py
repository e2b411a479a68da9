"""Tests for mutual information, correlation, and the review analysis."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import REFERENCE_SQL, assert_same_rows, run_sql
from tillmine.analyses.reviews import GENERAL_TIPS, analyse_reviews
from tillmine.operators import neighbours
from tillmine.operators.counting import class_sizes, count_rows
from tillmine.operators.selection import (
    correlation_rank,
    reduce_attributes,
    select_core_attributes,
)
from tillmine.plans import attributes, reviews
from tillmine.sources.store import Store

REVIEWS = [
    ("Hat", "Cash", 10.0, 5.0),
    ("Cap", "Cash", 30.0, 2.0),
    (None, None, None, 4.0),
]
SCHEMA = "item string, payment_method string, amount double, rating double"


def estimates(spark, features, labels):
    rows = [
        (name, float(x), int(y))
        for name, xs in features.items()
        for x, y in zip(xs, labels)
    ]
    df = spark.createDataFrame(rows, "feature string, value double, label int")
    class_counts = class_sizes(
        df.where(F.col("feature") == next(iter(features))), "label"
    )
    scores_df = neighbours.neighbour_information(
        count_rows(df, *df.columns), "label", class_counts
    )
    return {row.feature: row.mutual_information for row in scores_df.collect()}


def test_knn_estimate_matches_brute_force_without_ties(any_scale_spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 7)
    labels = np.repeat([0, 1, 2, 3], [120, 70, 3, 2])
    values = np.random.default_rng(3).normal(labels, 0.7) * 1000
    actual = estimates(any_scale_spark, {"x": [*values, 0.5]}, [*labels, 9])
    assert actual["x"] == pytest.approx(
        brute_force.knn_mutual_information(values, labels, 1), abs=1e-7
    )


def test_knn_estimate_with_ties_matches_mean_of_jittered_runs(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=300)
    values = rng.normal(labels, 0.8)
    features = {
        "few values": np.rint(values),
        "many ties": np.rint(values * 12),
        "few ties": np.rint(values * 60),
        "one hot value": np.where(rng.random(300) < 0.4, 0.5, values),
    }
    expected = {
        name: brute_force.knn_mutual_information(x, labels, 300)
        for name, x in features.items()
    }
    assert estimates(spark, features, labels) == pytest.approx(expected, abs=0.005)


def test_knn_query_ranks_imputed_and_encoded_factors(spark, awkward_dir):
    _, rows = run_sql(awkward_dir, REFERENCE_SQL["review_rows_imputed"])
    _, items, payments, amounts, _, labels = zip(*rows)
    codes = [
        np.unique(categories, return_inverse=True)[1]
        for categories in (items, payments)
    ]
    factors = dict(zip(("item", "payment_method", "amount"), (*codes, amounts)))
    actual = (
        reviews.review_mutual_information_knn(spark, awkward_dir)
        .orderBy("factor_rank")
        .collect()
    )
    scores = [row.mutual_information for row in actual]
    assert len(actual) == 3 and scores == sorted(scores, reverse=True)
    for factor, n, mutual_info, _ in actual:
        mean = brute_force.knn_mutual_information(factors[factor], labels, 100)
        assert (n, mutual_info) == (len(rows), pytest.approx(max(mean, 0), abs=0.006))


def test_correlation_is_invariant_to_large_offsets(spark):
    base_df = spark.range(50).select(
        (F.col("id") % 7).alias("x"), (F.col("id") % 7 > 2).cast("int").alias("y")
    )
    shifted_df = base_df.withColumns(
        {"up": F.col("x") + 9 * 10**18, "down": F.col("x") - 9 * 10**18}
    )
    actual = correlation_rank(shifted_df, "y").orderBy("feature_rank").collect()
    expected = np.corrcoef(np.array(base_df.collect()).T)[0, 1]
    assert [row.feature for row in actual] == ["x", "up", "down"]
    assert [row.correlation for row in actual] == pytest.approx(
        [expected] * 3, rel=1e-12
    )


def test_continuous_noise_ranks_last(spark):
    df = spark.range(2000).selectExpr(
        "xxhash64(id) / 1e18 AS noise",
        "if(id % 20 = 0, 1, id % 2) AS telling",
        "cast(id % 2 = 0 AND id % 3 = 0 AS string) AS hint",
        "id % 2 AS y",
    )
    assert reduce_attributes(df, "y", method="information") == [
        "telling",
        "hint",
        "noise",
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_informative_attributes_match_brute_force(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    actual = attributes.informative_attributes(spark, data_dir, str(tmp_path)).collect()
    actual.sort(key=lambda row: row.attribute_rank)
    for name, fill_value, n_bins, mutual_info, rank, is_selected in actual:
        sql = f"SELECT {name}::DOUBLE, high_revenue FROM store_days WHERE high_revenue IS NOT NULL"
        values, labels = np.array(run_sql(data_dir, sql)[1], float).T
        finite_values = values[np.isfinite(values)]
        assert fill_value == pytest.approx(
            np.median(finite_values) if len(finite_values) else 0
        )
        imputed = np.where(np.isfinite(values), values, fill_value)
        bin_edges = np.sort(imputed)[(len(imputed) - 1) * np.arange(1, 10) // 10]
        bins = np.searchsorted(bin_edges, imputed)
        probabilities = [
            (
                np.mean((bins == b) & (labels == c)),
                np.mean(bins == b) * np.mean(labels == c),
            )
            for b, c in set(zip(bins, labels))
        ]
        expected = sum(
            joint * math.log(joint / independent)
            for joint, independent in probabilities
        )
        assert (n_bins, mutual_info, is_selected) == (
            len(set(bins)),
            pytest.approx(expected),
            rank <= 5,
        )
    top_columns = ", ".join(row.attribute for row in actual[:5])
    _, expected_rows = run_sql(
        data_dir, f"SELECT report_id, high_revenue, {top_columns} FROM store_days"
    )
    assert_same_rows(Store(spark, tmp_path).read("reports"), expected_rows)


def test_attribute_reduction_methods(spark):
    rows = [("same", "ab"[n % 2], n % 3, 5 - n % 2, n % 2) for n in range(12)]
    df = spark.createDataFrame(
        rows, "flat string, telling string, noise int, mirror int, y int"
    )
    assert reduce_attributes(df, "y", 1) == ["mirror"]
    assert reduce_attributes(df, "y", 2, method="information") == ["telling", "mirror"]
    assert reduce_attributes(df, "y", 1, exclude=["noise", "mirror"]) == ["flat"]
    with pytest.raises(ValueError, match="Unknown method"):
        reduce_attributes(df, "y", method="guess")


def test_core_attribute_selection_skips_redundant_columns_and_stops_at_zero_gain(spark):
    rows = [
        (str(a), str(-a), str(b), "same", 2 * a + b) for a in range(3) for b in range(2)
    ]
    df = spark.createDataFrame(
        rows, "a string, copy string, b string, flat string, y int"
    )
    steps = select_core_attributes(df, ["flat", "a", "copy", "b"], "y")
    assert_same_rows(steps, [(1, "a", math.log(3), 3), (2, "b", math.log(6), 6)])


@pytest.mark.parametrize("present", [["item"], ["amount"], []])
def test_missing_factor_columns_are_skipped(spark, present):
    report = analyse_reviews(
        spark.createDataFrame(REVIEWS, SCHEMA).select("rating", *present)
    )
    advice = [
        row.advice for row in report.tables["advice"].orderBy("advice_no").collect()
    ]
    expected = {"item": "promote_item", "amount": "review_order_value"}
    assert advice == [*(expected[name] for name in present), *GENERAL_TIPS]
    assert report.tables["summary"].first()[:4] == (3, 2, 0.667, 3.67)
    assert report.rows_used == 3


def test_equal_amounts_have_no_positive_impact(spark):
    rows = [("Hat", "Cash", 0.1, 5.0)] * 3 + [("Hat", "Cash", 0.1, 1.0)] * 7
    summary = (
        analyse_reviews(spark.createDataFrame(rows, SCHEMA)).tables["summary"].first()
    )
    assert (summary.mean_difference, summary.impact) == (0.0, "negative")


def test_stored_review_tables_match_standalone_queries(spark, awkward_dir, tmp_path):
    reviews.review_analysis(spark, awkward_dir, str(tmp_path))
    query_by_table = {
        "summary": "summary",
        "category_rates": "category_factors",
        "advice": "advice",
    }
    for table, query in query_by_table.items():
        _, expected = run_sql(awkward_dir, REFERENCE_SQL[f"review_{query}"])
        assert_same_rows(Store(spark, tmp_path).read(table), expected)
