"""Tests for counts, sketches, adaptive rules and the classifier. Low-quality text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
    table,
)
from tillmine.llm import quality_model
from tillmine.llm.quality_model import classify_quality, train_quality_model
from tillmine.llm.quality_rules import RuleSet, apply_quality_rules
from tillmine.llm.queries import quality_rules
from tillmine.llm.queries_sql import TEXT_COUNTS_SQL
from tillmine.llm.signals import RATIOS, TextCounts, text_counts
from tillmine.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tillmine.llm.weak_labels import fit_label_model
from tillmine.runtime.sizing import BROADCAST_SETTING, SINGLE_TASK_SETTING, local_table
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.tables import read_table


def make_pipe_separated_text(seed):
    return generate_text(seed).replace(" ", " | ", 60)


def test_text_counts_match_hand_computed_values(spark):
    docs = create_docs_df(spark, ["a b c\n \n \na b c\né\u00a0😀 #X1!\n"])
    assert docs.select(text_counts("text")).first()[0] == TextCounts(
        8, 13, 1, 1, 6, 3, 5, 1, 3, 1
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1800), np.zeros(200))
    rows = local_table(
        spark, [(n % 7, v) for n, v in enumerate(values)], "day int, value double"
    )
    merged = merge_sketches(build_sketches(rows.frame, ["day"], "value"), [])
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    actual = tuple(sketch_quantiles(merged, [], probabilities).first())
    assert actual == pytest.approx((2000, *exact), rel=RELATIVE_ERROR)


def test_thresholds_adapt_per_group_and_small_groups_inherit_from_parent(
    any_scale_spark,
):
    rows = [
        *((n, generate_text(n), "en", "news") for n in range(90)),
        *((n, make_pipe_separated_text(n), "de", "tables") for n in range(100, 120)),
        (200, make_pipe_separated_text(200), "en", "news"),
        (201, make_pipe_separated_text(201), "de", "rare"),
        (202, make_pipe_separated_text(202), "fr", "rare"),
        (203, generate_text(203).upper(), "de", "tables"),
    ]
    report = apply_quality_rules(table(any_scale_spark, rows))
    rejected = dict(
        report.verdicts.where("NOT kept").select("doc_id", "failed_rules").collect()
    )
    assert rejected.keys() == {200, 202, 203} and rejected[203] == ["capitals"]
    assert "symbols" in rejected[200] and "symbols" in rejected[202]


def test_thresholds_change_smoothly_with_group_size(spark):
    rows = [(0, generate_text(n, 60), "en", "short") for n in range(1500)]
    for size in (99, 100, 1200):
        rows += [
            (0, generate_text(n, 200 + n % 50), "en", str(size)) for n in range(size)
        ]
    thresholds = (
        apply_quality_rules(table(spark, rows))
        .thresholds.where("rule = 'symbols'")
        .collect()
    )
    upper_bounds = {row.group[1]: row.high for row in thresholds}
    assert upper_bounds["99"] == pytest.approx(upper_bounds["100"], rel=0.02)
    assert upper_bounds["1200"] < 0.5 * upper_bounds["short"]


def test_thresholds_and_decisions_match_exact_quantile_reference(spark, sample_dir):
    report = apply_quality_rules(read_table(spark, sample_dir, "documents"))
    docs = report.verdicts.where("NOT base_failed").toPandas()
    groups = np.stack(docs.group)
    passed = np.ones(len(docs), bool)

    def compute_quantiles(values, group):
        blended = values
        for depth in (1, 2):
            prior = np.sort(blended)[-(-len(blended) * np.arange(1, 200, 2) // 200) - 1]
            blended = np.append(
                values[(groups[:, :depth] == group[:depth]).all(axis=1)], prior
            )
        return np.quantile(blended, [0.25, 0.75, 0.9], method="inverted_cdf")

    thresholds = report.thresholds.collect()
    for group, rule, low, high in thresholds:
        numer, denom = (docs[name].to_numpy() for name in RATIOS[rule])
        q1, q3, _ = compute_quantiles(numer / denom, group)
        *_, step = compute_quantiles(
            (3 if rule == "repeated_words" else 1) / docs.n_words.values, group
        )
        margin = 10 * max(q3 - q1, step)
        tolerance = 21 * RELATIVE_ERROR * max(q3, step)
        exact = (q1 - margin if rule == "word_length" else 0, q3 + margin)
        assert (low, high) == pytest.approx(exact, abs=tolerance)
        passed &= (groups != group).any(axis=1) | (
            (low <= numer / denom) & (numer / denom <= high)
        )
    assert (docs.kept == passed).all() and not passed.all()
    for rule in RuleSet().rules:
        assert len({row.high for row in thresholds if row.rule == rule.ratio}) > 3


def test_rules_handle_edge_case_rows_and_base_threshold_boundary(spark):
    at_min = (8, generate_text(8, 50), None, None)
    below_min = (9, generate_text(9, 49), None, None)
    report = apply_quality_rules(table(spark, [*EDGE_CASE_ROWS, at_min, below_min]))
    valid_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()] + [at_min]
    assert_same_rows(
        report.kept_documents(), [(*row, *CONFLICTING_COLUMNS) for row in valid_rows]
    )
    assert report.verdicts.count() == len(EDGE_CASE_ROWS) + 2
    assert apply_quality_rules(table(spark, [])).verdicts.isEmpty()


def test_text_is_not_shuffled_when_rejected_rows_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 20_000)
    low_quality = [(n, "too short", "en", "a") for n in range(100, 1100)] + [
        (99, make_pipe_separated_text(99), "en", "a")
    ]
    docs = scratch_table(table(session, [*EDGE_CASE_ROWS, *low_quality]))
    valid_df = apply_quality_rules(docs).kept_documents()
    assert "ArrowEvalPython" in get_physical_plan(
        valid_df
    ) and "hashpartitioning" not in get_physical_plan(valid_df)
    assert_same_rows(
        valid_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if (row[1] or "").strip()
        ],
    )


def test_rules_match_sql_reference_and_labels_on_sample_corpus(spark, sample_dir):
    result = quality_rules(spark, sample_dir)
    columns, expected = run_sql(sample_dir, TEXT_COUNTS_SQL)
    rows = result.collect()
    assert result.dtypes[:7] == columns
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) >= 0.99


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.6
    votes_df = local_table(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    ).frame
    labellers = {name: F.nullifzero(name) for name in votes_df.columns}
    model = fit_label_model(votes_df, labellers)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    conflicting_df = votes_df.where("a = -1 AND b = 0 AND c = 1 AND d = 1 AND e = 1")
    assert conflicting_df.select(model.posterior(labellers)).first()[0] < 0.5


@pytest.mark.parametrize("single_task_bytes", [-1, 1 << 30])
def test_label_model_matches_reference_em_with_twenty_labellers(
    spark, single_task_bytes
):
    rng = np.random.default_rng(1)
    y_true = np.where(rng.random(500) < 0.6, 1, -1)[:, None]
    votes = np.where(
        rng.random((500, 20)) < np.linspace(0.6, 0.95, 20), y_true, -y_true
    )
    votes *= rng.random(votes.shape) < 0.8
    prior, accuracies = 0.5, np.full(20, 0.7)
    for _ in range(100):
        pos_likelihood, neg_likelihood = (
            np.where(
                votes == 0, 1, np.where(votes == label, accuracies, 1 - accuracies)
            ).prod(1)
            for label in (1, -1)
        )
        posterior = (
            prior
            * pos_likelihood
            / (prior * pos_likelihood + (1 - prior) * neg_likelihood)
        )[:, None]
        p_correct = (votes == 1) * posterior + (votes == -1) * (1 - posterior)
        prior = (posterior.sum() + 1) / 502
        accuracies = (p_correct.sum(axis=0) + 7) / (abs(votes).sum(axis=0) + 10)

    session = spark.newSession()
    session.conf.set(SINGLE_TASK_SETTING, single_task_bytes)
    votes_df = local_table(
        session, votes.tolist(), ",".join(f"v{n} int" for n in range(20))
    ).frame
    model = fit_label_model(
        votes_df, {name: F.nullifzero(name) for name in votes_df.columns}
    )
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [prior, *accuracies]
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Train a quality model on unlabelled documents so that all labelled ones are held out."""
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs.join(labels, "doc_id", "anti"))


def test_classifier_agrees_with_held_out_labels(spark, sample_dir, model):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = classify_quality(docs, model).join(labels, "doc_id")
    pass_rates = dict(
        scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_scores_match_logistic_regression_formula(spark, model):
    texts = [generate_text(1), make_pipe_separated_text(2), "one"]
    expected = []
    for indices, values in map(quality_model._extract_features, texts):
        log_odds = model.intercept + sum(
            model.weights[i] * v for i, v in zip(indices, values)
        )
        expected.append(1 / (1 + np.exp(-log_odds)))
    scores = classify_quality(create_docs_df(spark, texts), model).drop("kept")
    assert_same_rows(scores, enumerate(expected))


def test_classifier_handles_edge_case_rows(spark, model):
    docs = table(spark, EDGE_CASE_ROWS)
    scored = classify_quality(docs, train_quality_model(docs)).select("doc_id", "kept")
    assert_same_rows(
        scored, [(row[0], bool((row[1] or "").strip())) for row in EDGE_CASE_ROWS]
    )
    untrained_model = train_quality_model(docs.limit(0))
    assert {row.score for row in classify_quality(docs, untrained_model).collect()} == {
        0,
        0.5,
    }
    assert classify_quality(docs.limit(0), model).isEmpty()
