"""Tests for signature trees and the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    jaccard_groups,
    generate_text,
    table,
    words,
)
from tests.metrics import measure_job
from tillmine.llm import signature_tree
from tillmine.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tillmine.llm.queries import near_duplicate_groups
from tillmine.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from tillmine.llm.signature_tree import build_tree, find_similar_leaves


def apply_random_edits(rng, base, n_edits):
    edited = list(base)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = words(
            rng.randrange(30), rng.randint(1, 2)
        )
    return edited


def make_edge_case_rows():
    """Build near-threshold groups, a chain, a shared passage and short, small-vocabulary texts."""
    rng = random.Random(1)
    chain, passage = words(1, 150), words(2, 60)
    texts = [
        *(apply_random_edits(rng, words(3, 100), rng.randrange(5)) for _ in range(120)),
        *(
            apply_random_edits(rng, words(n, n), rng.randrange(3))
            for n in range(40, 160, 6)
            for _ in "abc"
        ),
        *(chain[start : start + 50] for start in range(0, 100, 5)),
        *(passage + words(1000 + n, n) for n in range(0, 60, 2)),
        *(rng.choices("ab", k=rng.randint(1, 14)) for _ in range(80)),
    ]
    ids = rng.sample(range(100, 5000), len(texts))
    return [(doc_id, " ".join(text), "en", "a") for doc_id, text in zip(ids, texts)]


@pytest.mark.parametrize("n_left", [1, 7, 64])
def test_tree_traversal_matches_brute_force(n_left):
    rng = np.random.default_rng(n_left)
    bits = (rng.random((5, 128)) < 0.4)[rng.integers(5, size=120)]
    bits ^= rng.random(bits.shape) < 0.04
    sizes = bits.sum(axis=1) + rng.integers(3, size=120)
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    overlap = bits @ bits.T.astype(int)
    similar = 100 * overlap >= 80 * (sizes[:, None] + sizes - overlap)
    slices = (slice(None), slice(n_left), slice(n_left, None))
    full, left, right = (build_tree(bitmaps[part], sizes[part], 4) for part in slices)
    cases = [
        (full, full, np.triu(similar, 1)),
        (left, right, similar[:n_left, n_left:]),
    ]
    for tree_a, tree_b, expected in cases:
        actual = [
            list(pair)
            for a, b in find_similar_leaves(tree_a, tree_b, 80)
            for pair in zip(a, b)
        ]
        assert sorted(actual) == np.argwhere(expected).tolist()


def test_unrelated_branches_are_pruned(monkeypatch):
    comparison_counts = []
    original_filter = signature_tree._may_be_similar

    def count_comparisons(left, right, a, b, percent):
        comparison_counts.append(len(a))
        return original_filter(left, right, a, b, percent)

    monkeypatch.setattr(signature_tree, "_may_be_similar", count_comparisons)
    tree = build_tree(
        np.eye(512, dtype=np.uint64).repeat(2, axis=0) * 255, np.full(1024, 8), 5
    )
    assert sum(len(a) for a, _ in find_similar_leaves(tree, tree, 80)) == 512
    assert sum(comparison_counts) < 3 * 1024, "there are half a million pairs"


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(tile_size=8000), SimilarityConfig(3, 55)], ids=str
)
def test_every_similar_pair_is_counted_exactly_once(spark, similarity):
    rows = make_edge_case_rows()
    expected = jaccard_groups(rows, similarity.width, similarity.percent)
    assert_same_rows(
        jaccard_join(table(spark, rows), similarity, count_links=True), expected
    )


def test_shuffle_scales_roughly_linearly_with_near_duplicate_group_size(spark):
    def measure_shuffle(n):
        rows = [(i, " ".join([*words(0, 30), f"copy{i}"]), "en", "a") for i in range(n)]
        docs, actual = table(spark, rows), []
        config = SimilarityConfig(tile_size=10_000)
        metrics = measure_job(
            spark, lambda: actual.extend(jaccard_join(docs, config).collect())
        )
        assert_same_rows(actual, [(i, 27, 0) for i in range(n)])
        return metrics.shuffled

    assert measure_shuffle(4000) < 5 * measure_shuffle(1000)


def test_handles_edge_case_rows_and_threshold_boundary(large_scale_spark):
    tokens = words(8, 14)
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(7, 60_000)[50:], None, None),
        (11, generate_text(3).upper().replace(" ", "\n\t"), None, None),
        (12, " ".join(tokens), None, None),
        (13, " ".join(tokens[:12]), None, None),
        (14, " ".join(tokens[3:]), None, None),
        *[(15, "É b", None, None), (16, "é b", None, None), (17, "É B", None, None)],
    ]
    expected = jaccard_groups(rows)
    assert {(13, 8, 12, 1), (14, 7, 14, 0), (16, 1, 16, 0), (17, 1, 15, 1)} <= set(
        expected
    )
    assert_same_rows(
        jaccard_join(table(large_scale_spark, rows), count_links=True), expected
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = make_edge_case_rows()
    canonical = [
        row
        for row, group_row in zip(rows, jaccard_groups(rows))
        if row[0] == group_row[2]
    ]
    deduped_df = drop_near_duplicates(
        table(spark, rows + EDGE_CASE_ROWS), SimilarityConfig(tile_size=4000)
    )
    assert_same_rows(
        deduped_df,
        [(*row, *CONFLICTING_COLUMNS) for row in canonical + EDGE_CASE_ROWS[1:]],
    )


def test_tie_break_for_equal_id_and_text_is_order_independent(spark):
    docs = table(
        spark, [(1, generate_text(1), lang, "a") for lang in ("en", None, "de", "fr")]
    )
    inputs = (
        docs.coalesce(1).sortWithinPartitions("lang", ascending=asc)
        for asc in (True, False)
    )
    asc_rows, desc_rows = (
        drop_near_duplicates(sorted_df).collect() for sorted_df in inputs
    )
    assert asc_rows == desc_rows and len(asc_rows) == 1


def test_empty_input_and_invalid_config(spark):
    assert jaccard_join(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)


def test_matches_sql_reference_on_sample_corpus(spark, sample_dir):
    result = near_duplicate_groups(spark, sample_dir)
    columns, expected = run_sql(sample_dir, NEAR_DUPLICATE_GROUPS_SQL)
    assert result.dtypes == columns
    assert_same_rows(result, expected)
