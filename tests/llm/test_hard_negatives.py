"""Tests for hard negative mining and the columnar scan against brute force on synthetic vectors."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import read_sample_rows, table
from tests.metrics import measure_job
from tillmine.llm.bond import ColumnarBlock
from tillmine.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tillmine.llm.queries import build_training_triplets
from tillmine.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def reference_hard_negatives(rows, is_anchor, config=MiningConfig()):
    triplets = []
    for index, (anchor_id, anchor, anchor_label) in enumerate(rows):
        others = rows[:index] + rows[index + 1 :] if is_anchor(anchor_id) else []
        scored = [
            (np.dot(anchor, v).item(), vec_id, label) for vec_id, v, label in others
        ]
        scored.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
        positives = [row for row in scored if row[2] == anchor_label][
            : config.n_positives
        ]
        for score, positive_id, _ in positives:
            low, high = config.low_percent * score, config.high_percent * score
            negatives = [
                r for r in scored if r[2] != anchor_label and low <= 100 * r[0] <= high
            ]
            for rank, (neg_score, negative_id, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, score, neg_score)
                )
    return triplets


@pytest.mark.parametrize("block_values", [600, 1 << 21])
def test_matches_reference_across_block_sizes_with_ties_and_skew(
    any_scale_spark, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 9)).astype(float)
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot", "hot", "b", "c", "d"], 400).tolist()
    rows = list(zip(rng.permutation(400).tolist(), vectors.tolist(), labels))
    config = MiningConfig(3, 4, 25, 80, block_values)
    actual = mine_hard_negatives(
        table(any_scale_spark, rows, SCHEMA), F.expr("vec_id < 30"), config
    )
    assert_same_rows(
        actual, reference_hard_negatives(rows, lambda vec_id: vec_id < 30, config)
    )


def test_positive_search_does_not_replicate_rows_across_labels(spark):
    """Anchors with unique labels have no positives, so only corpus rows enter the second search."""
    df = table(spark, [(n, [1.0, float(n)], str(n)) for n in range(600)], SCHEMA)
    config = MiningConfig(1, 1, block_values=360)
    metrics = measure_job(
        spark, lambda: mine_hard_negatives(df, F.lit(True), config).collect()
    )
    n_anchor_blocks = 10
    assert metrics.shuffled < 1.5 * 600 * n_anchor_blocks


def test_triplets_match_reference_on_sample_data(spark, sample_dir):
    rows = [
        (
            row["vec_id"],
            np.floor(256 * np.array(row["embedding"])).astype(int),
            row["label"],
        )
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    actual = build_training_triplets(read_table(spark, sample_dir, "embeddings"))
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert_same_rows(
        actual, reference_hard_negatives(rows, lambda vec_id: vec_id % 100 == 0)
    )


def test_handles_edge_case_rows(spark):
    valid = [
        *[(1, [10.0, 0.0], "a")] * 2,
        (2, [-4.0, 1.0], "a"),
        (3, [0.0, 0.0], "a"),
        (4, [3.0, 7.0], "b"),
        (None, [9.0, 1.0], "b"),
        (5, [9.0, 2.0], ""),
        (6, [9.5, 0.0], "b"),
        (7, [0.0, 5.0], "alone"),
    ]
    invalid = (None, [], [5.0, None], [nan, 1.0], [inf, 1.0], [5.0], [0.5] * 50_000)
    df = table(
        spark, [*valid, (8, [5.0, 0.0], None), *((9, v, "b") for v in invalid)], SCHEMA
    )
    conflicts = dict.fromkeys(
        ["id", "vector", "cell", "row_no", "is_anchor", "windows"], F.lit(0)
    )
    actual = mine_hard_negatives(
        df.withColumns(conflicts), F.col("vec_id") > 0
    ).collect()
    assert_same_rows(
        actual, reference_hard_negatives(valid, lambda vec_id: vec_id is not None)
    )
    dup_negatives = sorted(row[2:4] for row in actual if row[:2] == (1, 1))
    assert (
        dup_negatives == [(1, 5)] * 2 + [(2, None)] * 2 + [(3, 4)] * 2
    ), "both edges are inside"


def test_string_ids_empty_input_no_anchors_and_invalid_config(spark):
    rows = [("b", [2.0], 1), ("a", [2.0], 1), ("é", [1.0], 2), ("z", [1.0], 2)]
    df = table(spark, rows, "name string, v array<double>, class int")
    columns = {"id_column": "name", "vector_column": "v", "label_column": "class"}
    actual = mine_hard_negatives(df, F.col("name") == "b", **columns)
    assert sorted(actual.collect()) == [
        ("b", "a", 1, "z", 4, 2),
        ("b", "a", 2, "é", 4, 2),
    ]
    assert mine_hard_negatives(df, F.lit(False), **columns).isEmpty()
    assert mine_hard_negatives(df.limit(0), F.lit(True), **columns).isEmpty()
    for invalid_kwargs in ({"n_negatives": 0}, {"low_percent": 95}):
        with pytest.raises(ValueError):
            MiningConfig(**invalid_kwargs)


@pytest.mark.parametrize("dimension", [1, 7, 64])
def test_scan_returns_top_k_per_score_window(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.integers(-20, 21, (3000, dimension)).astype(float)
    block = ColumnarBlock(vectors)
    for anchor, selectivity in zip(vectors[:60], [1, 0.5, 0.05, 0] * 15):
        candidates, scores = rng.random(3000) < selectivity, vectors @ anchor
        windows = np.array([(-inf, inf), (1, 0), *np.sort(rng.choice(scores, (3, 2)))])
        results = block.search(anchor, candidates, windows, 6)
        for (low, high), (rows, actual_scores) in zip(windows, results, strict=True):
            in_window = np.flatnonzero(candidates & (scores >= low) & (scores <= high))
            assert rows.tolist() == sorted(in_window, key=lambda row: -scores[row])[:6]
            assert (actual_scores == scores[rows]).all()


def test_scan_skips_most_values_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1, 1, (20_000, 64))
    anchor = rng.permutation(0.6 ** np.arange(64)) * rng.choice([-1, 1], 64)
    block = ColumnarBlock(vectors)
    [(rows, _)] = block.search(
        anchor, np.ones(20_000, bool), np.array([(0.5, 1.5)]), 10
    )
    scores = np.where(vectors @ anchor <= 1.5, vectors @ anchor, -inf)
    assert rows.tolist() == np.argsort(-scores)[:10].tolist()
    assert block.values_read < 0.15 * vectors.size


@pytest.mark.parametrize(
    ("row_unit", "anchor_unit"),
    [(1, 1), (4099, 4099), (1, 0.25), (0.25, 1), (2**24 + 1, 1)],
)
def test_scores_are_exact_within_and_beyond_float32_precision(row_unit, anchor_unit):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-99, 100, (2000, 24)) * float(row_unit)
    block = ColumnarBlock(vectors)
    for anchor in rng.integers(-99, 100, (20, 24)) * float(anchor_unit):
        scores = vectors @ anchor
        cutoff = np.sort(scores)[-50]
        windows = np.array([(0, cutoff), (0, np.nextafter(cutoff, 0)), (-1e300, 1e300)])
        results = block.search(anchor, np.ones(2000, bool), windows, 5)
        for (_, high), (rows, actual_scores) in zip(windows, results, strict=True):
            top_k = np.argsort(-np.where(scores <= high, scores, -inf), kind="stable")[
                :5
            ]
            assert (
                rows.tolist() == top_k.tolist()
                and (actual_scores == scores[top_k]).all()
            )


def test_scan_skips_values_for_isotropic_unit_vectors():
    vectors = np.random.default_rng(3).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = ColumnarBlock(vectors)
    for anchor in vectors[:10]:
        [(rows, _)] = block.search(
            anchor, np.ones(20_000, bool), np.array([(-inf, inf)]), 5
        )
        assert rows.tolist() == np.argsort(-(vectors @ anchor))[:5].tolist()
    assert block.values_read < 0.72 * 10 * vectors.size
