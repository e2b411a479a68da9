"""Tests for whitening against NumPy on the full dataset. Vectors other than the samples are synthetic."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_sorted_by_id,
    read_sample_rows,
    table,
)
from tillmine.llm.queries import audit_whitening
from tillmine.llm.vectors import quantize
from tillmine.llm.whitening import Whitener, whiten
from tillmine.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<double>"


def embeddings(spark, vectors):
    return table(spark, enumerate(np.asarray(vectors).tolist()), SCHEMA)


def reference_whitening(vectors, train_vectors, k):
    """Return whitened coordinates and explained variance ratios for the top k components.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    axes = (
        axes[:k] * np.sign(axes[np.arange(k), np.abs(axes[:k]).argmax(axis=1)])[:, None]
    )
    coordinates = (vectors - train_vectors.mean(axis=0)) @ axes.T / singular_values[:k]
    return coordinates * np.sqrt(len(train_vectors)), singular_values[:k] ** 2 / np.sum(
        singular_values**2
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_weight_of_duplicate_vectors(
    any_scale_spark, count_copies
):
    rng = np.random.default_rng(0)
    distinct = 1e6 + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors = distinct[[*range(300), *[7] * 1500, *range(40)]]
    whitening = whiten(
        embeddings(any_scale_spark, vectors), 4, count_copies=count_copies
    )
    expected, variance_ratios = reference_whitening(
        vectors, vectors if count_copies else distinct, 4
    )
    actual = np.array(
        [row.whitened for row in collect_sorted_by_id(whitening.rows("vec_id"))]
    )
    assert actual == pytest.approx(expected, abs=1e-7)
    assert (actual[300:1800] == actual[7]).all()
    assert whitening.model.explained == pytest.approx(variance_ratios)
    assert whitening.model.moments.weight == (1840 if count_copies else 300)
    assert whitening.identity_error < 1e-9


def test_saved_model_whitens_new_vectors_with_fitted_components(spark, tmp_path):
    rng = np.random.default_rng(1)
    train_vectors, new_vectors = np.split(
        50 + rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)), [50]
    )
    whiten(embeddings(spark, train_vectors), 2).model.save(spark, str(tmp_path))
    model = Whitener.load(spark, str(tmp_path))
    invalid_vectors = [None, [], [1.0, None, 1.0], [nan, 1.0, 1.0], [1.0, 2.0]]
    df = table(
        spark,
        enumerate([*invalid_vectors, *new_vectors.tolist(), *invalid_vectors]),
        SCHEMA,
    ).coalesce(1)
    actual = [
        vector
        for _, vector in collect_sorted_by_id(
            df.select("vec_id", model.apply("embedding"))
        )
    ]
    assert actual[:5] == actual[-5:] == [None] * 5
    assert np.array(actual[5:-5]) == pytest.approx(
        reference_whitening(new_vectors, train_vectors, 2)[0]
    )
    assert df.where("vec_id = 0").select(model.apply("embedding")).collect() == [
        (None,)
    ]
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_audit_of_sample_embeddings_matches_reference(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    audit_df = audit_whitening(
        embeddings_df.withColumn("embedding", quantize("embedding", 1000, 10**7))
    )
    sample_rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    x = (
        np.floor(1000 * np.array([row["embedding"] for row in sample_rows])).astype(int)
        + 10**7
    )
    expected, variance_ratios = reference_whitening(x, x, 8)
    actual = audit_df.toPandas().sort_values(["vec_id", "component"])
    assert actual.component.tolist() == list(range(1, 9)) * len(x)
    assert actual.whitened.tolist() == pytest.approx(expected.ravel(), abs=1e-7)
    assert actual.explained.tolist() == pytest.approx(np.tile(variance_ratios, len(x)))
    assert (
        actual.deviation == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1).repeat(8)
    ).all()
    assert set(actual.n) == {len(x)} and actual.identity_error.max() < 1e-12


def test_handles_edge_cases_and_conflicting_column_names(spark):
    valid_rows = [
        (1, [0.0, 1.0]),
        (1, [-0.0, 1.0]),
        (None, [2.0, 5.0]),
        (2, [3.0, 0.0]),
    ]
    invalid_vectors = (
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -1e300],
        [1.0],
        [0.5] * 50_000,
    )
    df = table(
        spark, [*valid_rows, *((9, vector) for vector in invalid_vectors)], SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "digest", "copies", "weight"], F.lit("other"))
    )
    actual = (
        whiten(df)
        .rows("vec_id", "embedding", "vector", CONFLICTING_COLUMNS[1])
        .collect()
    )
    assert sorted(str(row.vec_id) for row in actual) == ["1", "1", "2", "None"]
    assert {row[2:4] for row in actual} == {("other", CONFLICTING_COLUMNS[1])}
    vectors = np.array([row.embedding for row in actual])
    expected, _ = reference_whitening(vectors, vectors, 2)
    assert np.array([row.whitened for row in actual]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[0.1, 0.7, 0.3]] * 3, 0),
        ([[n, 2.0 * n, 5.0] for n in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "one vector", "a line", "tied variances"],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    whitening = whiten(embeddings(spark, vectors), 8)
    actual = whitening.rows("vec_id").collect()
    assert [len(row.whitened) for row in actual] == [n_components] * len(vectors)
    assert whitening.identity_error < 1e-12


def test_audit_handles_empty_input_and_overflow(spark):
    def run_audit(vectors):
        df = embeddings(spark, vectors).withColumn(
            "embedding", quantize("embedding", 4, 9)
        )
        return collect_sorted_by_id(audit_whitening(df))

    assert run_audit([]) == []
    rows = run_audit([[-1e12], [0.0], [1e12], [1e19]])
    assert [(row.n, row.deviation) for row in rows] == [(3, None), (3, 0), (3, None)]
    with pytest.raises(ValueError, match="at least 1"):
        whiten(embeddings(spark, []), 0)
