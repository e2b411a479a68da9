"""Tests for column selection, imputation, scaling, encoding, train/test splits and profiling."""

from __future__ import annotations

import math
from collections import Counter
from itertools import zip_longest
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tillmine.operators import columns, imputation
from tillmine.operators.counting import class_sizes
from tillmine.operators.encoding import MAX_INLINE_VALUES, Codebook
from tillmine.operators.moments import grouped_moments, pool_moments, standardize
from tillmine.operators.quantiles import exact_quantiles, quantile_values
from tillmine.operators.splitting import stratified_split
from tillmine.plans import preparation


@pytest.fixture
def gappy(spark):
    rows = [("a", 1.0, 1), (None, 2.0, 1), ("", 4.0, 0), ("b", 10.0, None)]
    rows += [("c", None, 0), ("d", nan, 0), ("e", -inf, 0)]
    return spark.createDataFrame(rows, "text string, x double, flag int")


def test_column_selection(gappy):
    assert columns.select_columns(gappy, []).columns == gappy.columns
    assert columns.select_columns(gappy, ["x"]).columns == ["x"]
    assert columns.numeric_columns(gappy, exclude=["flag"]) == ["x"]
    with pytest.raises(columns.MissingColumnsError, match="colour"):
        columns.select_columns(gappy, ["colour"])


def test_drop_missing_treats_non_finite_values_as_missing(gappy):
    assert_same_rows(
        columns.drop_missing(gappy, gappy.columns), [("a", 1.0, 1), ("", 4.0, 0)]
    )


def test_imputes_missing_values(gappy):
    imputed_df = imputation.fill_constants(
        imputation.fill_median(gappy, "x"), {"text": "?", "other": 0}
    )
    assert [row.x for row in imputed_df.collect()] == [1, 2, 4, 10, 3, 3, 3]
    assert [row.text for row in imputed_df.collect()][:3] == ["a", "?", ""]
    assert imputation.median_or_zero(gappy.where("text >= 'c'"), "x") == 0
    with pytest.raises(Exception, match="flag still has missing values"):
        imputation.assert_filled(imputed_df, ["x", "flag"]).collect()


NUMBER_STRATEGY = st.sampled_from([-0.0, 0.0, 1.5, 7.0, None, nan, inf]) | st.floats(
    -1e6, 1e6
)


@settings(max_examples=2)
@given(st.lists(st.lists(NUMBER_STRATEGY, max_size=30), min_size=12, max_size=12))
def test_quantile_interpolation_matches_numpy(any_scale_spark, samples):
    names = [f"x{index}" for index in range(len(samples))]
    percentiles = [0, 33, 50, 67, 100]
    schema = ", ".join(f"{name} double" for name in names)
    df = any_scale_spark.createDataFrame(list(zip_longest(*samples)), schema)
    expected = []
    for name, sample in zip(names, samples):
        finite_values = [
            value for value in sample if value is not None and math.isfinite(value)
        ]
        values = (
            np.percentile(finite_values, percentiles).tolist()
            if finite_values
            else [None] * len(percentiles)
        )
        expected += [
            (name, pct, len(finite_values), value)
            for pct, value in zip(percentiles, values)
        ]
    assert_same_rows(exact_quantiles(df, names, percentiles), expected)


@pytest.mark.parametrize(
    ("center", "spread"), [(0, 1), (1e9, 1e-3), (0, 1e-320), (0, 1e300)]
)
def test_percentiles_are_exact_at_extreme_scales(spark, center, spread):
    values = np.sort(
        center + spread * np.random.default_rng(1).normal(size=2001)
    ).tolist()
    df = spark.createDataFrame(zip(values), "x double")
    assert quantile_values(df, "x", range(101)) == values[::20]


def test_pooled_moments_match_global_moments(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=90)
    df = spark.createDataFrame(
        [(n % 4, float(x)) for n, x in enumerate(values)], "g int, x double"
    )
    pooled = pool_moments(grouped_moments(df, ["x"], ["g"]).values(), ["x"])["x"]
    assert (pooled.n, pooled.mean) == (90, pytest.approx(values.mean(), rel=1e-15))
    assert pooled.variance == pytest.approx(values.var(), rel=1e-6)


def test_standardize_uses_training_statistics_and_zeroes_constant_columns(spark):
    train_df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1)] * 21, "x double, c double"
    )
    test_df = spark.createDataFrame([(5.0, 0.1), (nan, None)], train_df.schema)
    assert standardize(test_df, ["x", "c"], fitted_on=train_df).collect() == [
        (3.0, 0.0),
        (None, None),
    ]
    assert standardize(test_df, []) is test_df


@pytest.mark.parametrize("n_values", [MAX_INLINE_VALUES, MAX_INLINE_VALUES + 1])
def test_encoding_uses_code_point_order_and_maps_unseen_values_to_null(spark, n_values):
    values = sorted(["", "Z", "\uff28", "\U0001f9e3", *map(str, range(n_values - 4))])
    codebook = Codebook.fit(
        spark.createDataFrame(zip(values[::-1] * 2), "v string"), ["v"]
    )
    input_df = spark.createDataFrame(zip([*values, "new", None]), "v string")
    expected = [*zip(values, range(n_values)), ("new", None), (None, None)]
    assert_same_rows(codebook.encode(input_df, {"v": "code"}), expected)


def test_class_sizes_supports_high_cardinality_labels(spark):
    assert class_sizes(spark.range(5000), "id") == dict.fromkeys(range(5000), 1)


def count_test_labels(spark, labels, **options):
    df = spark.createDataFrame(list(enumerate(labels)), "id long, label string")
    rows = stratified_split(df, "label", "id", **options).collect()
    assert sorted(row.id for row in rows) == [
        n for n, label in enumerate(labels) if label
    ]
    return Counter(row.label for row in rows if row.is_test)


def test_split_sizes_use_largest_remainder_method(any_scale_spark):
    assert count_test_labels(any_scale_spark, ["a"] * 10 + ["b"] * 8 + [None]) == {
        "a": 2,
        "b": 2,
    }
    assert count_test_labels(
        any_scale_spark, ["a"] * 3001 + ["b"] * 997 + ["c"] * 2
    ) == {"a": 600, "b": 200}


def test_split_with_singleton_class_preserves_total_test_size(any_scale_spark):
    assert count_test_labels(any_scale_spark, ["a"] * 40 + ["b"]).total() == 9


def test_split_fraction_is_exact(spark):
    assert count_test_labels(spark, ["a"] * 100, test_share=0.07) == {"a": 7}
    with pytest.raises(ValueError, match="between 0 and 1"):
        count_test_labels(spark, ["a"], test_share=1)


def test_split_depends_only_on_keys_and_seed(spark):
    df = spark.range(4000).withColumn("label", F.col("id") % 3)

    def get_test_ids(input_df, seed):
        split_df = stratified_split(input_df, "label", "id", seed=seed)
        return {row.id for row in split_df.where("is_test").collect()}

    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.orderBy(F.desc("id")).repartition(5), 42)
    assert len(test_ids & get_test_ids(df, 43)) < len(test_ids) / 3
    assert np.mean(list(test_ids)) == pytest.approx(2000, abs=150)


def test_split_query_preserves_class_proportions_without_shuffling_visits(
    spark, sample_dir
):
    split_df = preparation.stratified_split(spark, sample_dir)
    rows = split_df.collect()
    class_counts = Counter(r.outcome for r in rows)
    test_counts = Counter(r.outcome for r in rows if r.is_test)
    assert test_counts.total() == math.ceil(len(rows) / 5)
    assert all(
        abs(test_counts[c] - test_counts.total() * n / len(rows)) < 1
        for c, n in class_counts.items()
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(split_df)


def test_approx_quantiles_have_rank_error_within_one_percent(spark, sample_dir):
    _, prices = run_sql(
        sample_dir,
        """SELECT item, list(amount ORDER BY amount) FROM purchases
        WHERE item IS NOT NULL AND isfinite(amount) GROUP BY item""",
    )
    prices = dict(prices)
    estimates = preparation.approx_amount_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 3 * len(prices)
    for item, pct, n, estimate in estimates:
        min_rank = (n - 1) * (pct - 1) // 100
        max_rank = math.ceil((n - 1) * (pct + 1) / 100)
        assert n == len(prices[item])
        assert prices[item][min_rank] <= estimate <= prices[item][max_rank]


def test_approx_distinct_customer_counts_are_within_tolerance(spark, sample_dir):
    _, exact_counts = run_sql(
        sample_dir,
        """SELECT item, [count(*), count(DISTINCT customer_id)] FROM purchases
        WHERE item IS NOT NULL AND customer_id IS NOT NULL GROUP BY item""",
    )
    actual = {
        item: counts
        for item, *counts in preparation.approx_item_customers(
            spark, sample_dir
        ).collect()
    }
    assert actual == {
        item: [n, pytest.approx(d, rel=0.05, abs=2)] for item, (n, d) in exact_counts
    }


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(preparation.approx_amount_quantiles(spark, sample_dir))
    assert "GreaterThan(amount,-Infinity)" in plan
    assert "ReadSchema: struct<item:string,amount:double>" in plan
