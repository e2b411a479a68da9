"""Tests for Naive Bayes, classification metrics, and the return analysis."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import REFERENCE_SQL, assert_same_rows, run_sql
from tillmine.analyses.return_models import (
    ReturnModel,
    fit_probability_tables,
    get_training_rows,
    with_return_label,
)
from tillmine.analyses.returns import analyse_returns
from tillmine.operators.bayes import GaussianBayes, cross_validate
from tillmine.operators.counting import count_rows
from tillmine.operators.metrics import classification_metrics, confusion_matrix
from tillmine.operators.moments import standardize
from tillmine.plans import returns
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

SCHEMA = (
    "item string, payment_method string, rating double, amount double, will_return int"
)


def load_encoded_rows(data_dir, table, label_expr):
    """Return the row IDs, labels and four encoded features of a table's valid rows."""
    _, rows = run_sql(
        data_dir,
        f"""SELECT row_id, label, rating, amount, dense_rank() OVER (ORDER BY item),
            dense_rank() OVER (ORDER BY payment_method)
        FROM (SELECT *, {label_expr} AS label FROM {table} WHERE isfinite(rating) AND isfinite(amount))
        WHERE item IS NOT NULL AND payment_method IS NOT NULL AND label IN (0, 1)
        ORDER BY row_id""",
    )
    matrix = np.array(rows)
    return matrix[:, 0], matrix[:, 1], matrix[:, 2:]


def test_metrics_score_unpredicted_class_as_zero(spark):
    df = spark.createDataFrame([(0, 0)] * 3 + [(1, 0)], "actual int, predicted int")
    counts_df = count_rows(df, "actual", "predicted")
    assert_same_rows(
        confusion_matrix(counts_df), [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    )
    assert_same_rows(
        classification_metrics(counts_df), [(4, 0.75, 0.5625, 0.75, 9 / 14)]
    )


def test_gaussian_bayes_matches_mllib(spark, small_dir):
    features = ["rating", "amount"]
    df = standardize(
        get_training_rows(read_table(spark, small_dir, "purchases")), features
    )
    vectors_df = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    mllib = NaiveBayes(
        modelType="gaussian", labelCol="will_return", probabilityCol="posteriors"
    )
    scored_df = GaussianBayes.fit(df, features, "will_return").score(
        vectors_df, positive=1
    )
    for row in mllib.fit(vectors_df).transform(scored_df).collect():
        assert row.predicted == row.prediction
        assert row.probability == pytest.approx(row.posteriors[1], abs=1e-9)


def test_gaussian_bayes_handles_ties_and_single_class(spark):
    tied_df = spark.createDataFrame(
        [(1.0, "b"), (3.0, "b"), (1.0, "a"), (3.0, "a")], "x double, y string"
    )
    for train_df, expected in (
        (tied_df, ("a", 0.5)),
        (tied_df.where("y = 'a'"), ("a", 0.0)),
    ):
        scored_df = GaussianBayes.fit(train_df, ["x"], "y").score(tied_df, positive="b")
        assert set(scored_df.select("predicted", "probability").collect()) == {expected}


def test_cross_validation_excludes_test_fold_from_training(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 0), (0, 2.0, 0), (1, 9.0, 1)], "f int, x double, y int"
    )
    folds_df = cross_validate(df, ["x"], "y", F.col("f")).select(
        "fold", "n_train", "accuracy"
    )
    assert_same_rows(folds_df, [(0, 1, 0.0), (1, 2, 0.0)])
    assert cross_validate(df, ["x"], "y", F.lit(0)).isEmpty()


def test_probability_tables_distinguish_zero_count_unseen_and_null_values(spark):
    train_rows = [
        ("Hat", "Cash", 4.0, 9.0, 1),
        ("Hat", "Cash", 4.0, 9.0, 1),
        ("Cap", "Cash", 2.0, 5.0, 0),
    ]
    test_rows = [(item, "Cash", 1.0, 1.0, None) for item in ("Hat", "Scarf", None)]
    model = fit_probability_tables(spark.createDataFrame(train_rows, SCHEMA))
    scores_df = model.score(spark.createDataFrame(test_rows, SCHEMA), (0, 1))
    assert_same_rows(
        scores_df.select("item", "score_0", "score_1"),
        [("Hat", 0.0, 2 / 3), ("Scarf", 0.01 / 3, 0.02 / 3), (None, 1 / 3, 2 / 3)],
    )


def test_with_return_label_preserves_existing_label(spark):
    df = spark.createDataFrame([("Hat", "Cash", 5.0, 9.0, 0)], SCHEMA)
    assert with_return_label(df).first().will_return == 0
    assert with_return_label(df.drop("will_return")).first().will_return == 1


def test_loaded_model_scores_match_fitted_model(spark, awkward_dir, tmp_path):
    df = read_table(spark, awkward_dir, "purchases")
    fitted = ReturnModel.fit(df)
    Store(spark, tmp_path).commit(fitted.tables())
    loaded = ReturnModel.load(Store(spark, tmp_path))
    assert_same_rows(loaded.score(df, "row_id"), fitted.score(df, "row_id").collect())


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_holdout_predictions_and_report_match_reference(request, spark, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    rows = sorted(returns.return_analysis(spark, data_dir, str(tmp_path)).collect())
    ids, labels, features = load_encoded_rows(data_dir, "purchases", "will_return")
    is_test = np.array([row.is_test for row in rows])
    assert [(row.row_id, row.actual) for row in rows] == list(zip(ids, labels))
    assert is_test.sum() == math.ceil(len(rows) / 5)
    assert abs(labels[is_test].sum() - is_test.sum() * labels.mean()) < 1
    expected = brute_force.predict_gaussian_nb(
        features[~is_test], labels[~is_test], features[is_test]
    )
    assert [row.predicted for row in rows if row.is_test] == expected.tolist()
    assert {row.predicted for row in rows if not row.is_test} == {None}

    store = Store(spark, tmp_path)
    counts = Counter(zip(labels[is_test], expected))
    expected_matrix = [
        (actual, predicted, counts[actual, predicted])
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert_same_rows(store.read("confusion_matrix"), expected_matrix)
    assert store.read("summary").first().accuracy == pytest.approx(
        (labels[is_test] == expected).mean()
    )
    assert dict(store.read("priors").select("will_return", "n").collect()) == Counter(
        labels
    )
    for table, query_name in {
        "category_probabilities": "return_category_probabilities",
        "class_moments": "return_class_moments",
        "return_rates": "return_insights",
        "advice": "return_advice",
    }.items():
        assert_same_rows(
            store.read(table), run_sql(data_dir, REFERENCE_SQL[query_name])[1]
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_unlabelled_analysis_derives_label(request, spark, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    (summary,) = returns.return_analysis_unlabelled(
        spark, data_dir, str(tmp_path)
    ).collect()
    label_expr = "(rating >= 4 AND amount >= 0.8 * avg(amount) OVER ())::INT"
    _, labels, features = load_encoded_rows(data_dir, "outlet_purchases", label_expr)
    predictions = sorted(Store(spark, tmp_path).read("predictions").collect())
    is_test = np.array([row.is_test for row in predictions])
    expected = brute_force.predict_gaussian_nb(
        features[~is_test], labels[~is_test], features[is_test]
    )
    counts = Counter(zip(labels[is_test], expected))
    assert (summary.n, summary.n_positive) == (len(labels), labels.sum())
    assert summary.n_test == math.ceil(len(labels) / 5)
    assert summary[4:8] == (counts[0, 0], counts[0, 1], counts[1, 0], counts[1, 1])


def test_analysis_supports_custom_label_and_features_without_row_ids(spark):
    rows = [("Hat", "Cash", 4.0, 10.0 * (n % 2) + n / 100, n % 2) for n in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed(
        "will_return", "came_back"
    )
    tables = analyse_returns(
        df, label="came_back", features=["amount"], test_share=0.5
    ).tables
    assert tables["summary"].select("n_test", "accuracy").collect() == [(20, 1.0)]
    assert {row.feature for row in tables["model"].collect()} == {"amount"}
    assert tables["category_probabilities"].isEmpty()


def test_single_row_input_produces_empty_summary(spark):
    report = analyse_returns(
        spark.createDataFrame([("Hat", "Cash", 5.0, 9.0, 1)], SCHEMA)
    )
    assert report.tables["predictions"].select("is_test", "predicted").collect() == [
        (True, None)
    ]
    assert report.tables["summary"].isEmpty()
