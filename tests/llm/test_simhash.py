"""Tests for SimHash grouping and pigeonhole search against brute force, on synthetic data."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
    table,
)
from tests.metrics import measure_job
from tillmine.llm import pigeonhole
from tillmine.llm.hamming_join import hamming_components
from tillmine.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_correlated_bits,
)
from tillmine.llm.queries import simhash_duplicates
from tillmine.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tillmine.runtime.sizing import local_table


def reference_fingerprint(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + shingle_size]), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots, prev_roots = np.arange(len(values)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(adjacency, roots[roots], len(roots)).min(axis=1)
    return roots.tolist()


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_components(fingerprints)
    member_ids = [
        [row[0] for row, row_root in zip(rows, roots) if row_root == root]
        for root in roots
    ]
    return [
        (row[0], fp, min(set(ids) - {None}, default=None), len(ids))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    ]


def make_fingerprint_cluster(rng, size, n_variable_bits, flip_prob):
    """Generate fingerprints by randomly flipping bits of one base value within a fixed bit subset."""
    bit_masks = np.int64(1) << rng.permutation(64)[:n_variable_bits]
    is_flipped = rng.random((size, n_variable_bits)) < flip_prob
    return rng.integers(-(2**63), 2**63) ^ is_flipped @ bit_masks


def components(spark, fingerprints, max_distance, tile_size):
    nodes = local_table(spark, zip(fingerprints.tolist()), "node bigint")
    return hamming_components(nodes, max_distance, tile_size).frame


def test_fingerprint_matches_reference():
    texts = [
        "",
        " \t\x0b",
        "One",
        "a B c",
        "a b c d e",
        "É\u00a0x\x1cy Z " * 3,
        generate_text(1, 70_000),
    ]
    for text, shingle_size in product(texts, (1, 4)):
        assert fingerprint(text, shingle_size) % 2**64 == reference_fingerprint(
            text, shingle_size
        )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", *group) for doc_id, fp, *group in reference_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)


def test_handles_edge_cases_and_empty_input(any_scale_spark):
    rows = [*EDGE_CASE_ROWS, (None, generate_text(7, 60_000) + " more", None, None)]
    actual = simhash_groups(table(any_scale_spark, rows)).collect()
    assert_same_rows(
        [(row[0], row[1] % 2**64, *row[2:]) for row in actual], reference_groups(rows)
    )
    assert simhash_groups(table(any_scale_spark, [])).isEmpty()
    with pytest.raises(ValueError, match="0 to 12 bits"):
        SimHashConfig(max_distance=-1)


def test_dedup_keeps_one_full_row_per_component(any_scale_spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(7, 60_000) + " more", None, None),
        (9, generate_text(6), "fr", "c"),
    ]
    docs_df = table(any_scale_spark, rows)
    deduped_df = drop_near_duplicates(docs_df).documents
    assert deduped_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 4, 7, 8, 9)]
    assert_same_rows([row[:4] for row in deduped_df.collect()], expected)


def test_incremental_dedup_drops_docs_connected_to_seen_fingerprints(spark):
    """The seen fingerprints are at Hamming distance 4 from the first text and 5 from the second."""
    texts = [
        generate_text(1),
        generate_text(2),
        generate_text(3),
        generate_text(1).upper(),
        generate_text(2),
    ]
    first, second, third = map(fingerprint, texts[:3])
    seen_fingerprints = [first ^ 0b1111, second ^ 0b11111, third, third, None]
    seen_df = table(spark, zip(seen_fingerprints), "fingerprint bigint")
    result = drop_near_duplicates(create_docs_df(spark, texts), seen=seen_df)
    assert [row.doc_id for row in result.documents.collect()] == [1]
    assert_same_rows(result.fingerprints, [(first,), (second,), (third,)])
    assert drop_near_duplicates(table(spark, []), seen=seen_df).documents.isEmpty()


@pytest.mark.parametrize(
    ("n_parts", "max_distance", "tile_size"),
    [(4, 4, 1 << 16), (3, 4, 200), (2, 3, 400), (2, 0, 999)],
)
def test_hamming_components_match_brute_force(
    spark, monkeypatch, n_parts, max_distance, tile_size
):
    monkeypatch.setattr(pigeonhole, "count_partitions", lambda *_: n_parts)
    rng = np.random.default_rng(n_parts)
    pairs = [make_fingerprint_cluster(rng, 2, 64, 0.035) for _ in range(400)]
    sparse = make_fingerprint_cluster(rng, 1200, 26, 0.3)
    dense = make_fingerprint_cluster(rng, 1000, 12, 0.4)
    fingerprints = np.unique(np.concatenate([*pairs, sparse, dense, [0, -1, -(2**63)]]))
    roots = fingerprints[reference_components(fingerprints.tolist(), max_distance)]
    expected = [
        pair
        for pair in zip(fingerprints.tolist(), roots.tolist())
        if pair[0] != pair[1]
    ]
    assert_same_rows(components(spark, fingerprints, max_distance, tile_size), expected)


def test_shuffle_scales_near_linearly_for_dense_cluster(spark):
    def count_shuffled_rows(size):
        fingerprints = np.unique(
            make_fingerprint_cluster(np.random.default_rng(0), 2 * size, 17, 0.5)
        )[:size]
        rows = []
        metrics = measure_job(
            spark,
            lambda: rows.extend(components(spark, fingerprints, 4, 512).collect()),
        )
        assert len(rows) == size - 1 and len({row.root for row in rows}) == 1
        return metrics.shuffled

    assert count_shuffled_rows(16_000) < 5.5 * count_shuffled_rows(4_000)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2))
    allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for row, actual in enumerate(allocate_thresholds(costs).T.tolist()):
        expected = min(
            allocations,
            key=lambda alloc: sum(cost[row, t + 1] for cost, t in zip(costs, alloc)),
        )
        assert tuple(actual) == expected


def test_allocation_skips_partition_where_fingerprint_has_hot_key():
    def make_partition(bits, *heavy_hitters):
        values, counts = np.array(heavy_hitters, np.int64).reshape(-1, 2).T
        return BitPartition(bits[:12], bits[12:], values, counts, density=0.5)

    skewed = make_partition(range(16), (5, 10**6))
    partitions = [
        skewed,
        *(make_partition(range(start, start + 16)) for start in (16, 32, 48)),
    ]
    thresholds = allocate_thresholds(
        [part.costs(np.array([5, 4, 1000]), 4) for part in partitions]
    )
    assert thresholds.T.tolist() == [[-1, 1, 1, 0], [0, 1, 0, 0], [1, 0, 0, 0]]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    labels = rng.permutation(64) % 4
    bits = rng.integers(0, 2, (2000, 4))[:, labels] ^ (rng.random((2000, 64)) < 0.2)
    groups = group_correlated_bits(np.cov(bits.T), 4)
    assert sorted(labels[group].tolist() for group in groups) == [
        [label] * 16 for label in range(4)
    ]
    assert sorted(sum(group_correlated_bits(np.zeros((64, 64)), 3), [])) == list(
        range(64)
    )
