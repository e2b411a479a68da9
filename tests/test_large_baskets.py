"""Tests for item co-occurrence and grouping in large baskets, with distinct basket sets per item."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows
from tests.metrics import measure_job
from tillmine.operators import cooccurrence, expansion
from tillmine.operators.cooccurrence import (
    count_cooccurrence,
    item_companions,
    item_groups,
)
from tillmine.operators.mask_search import SearchCell
from tillmine.runtime.sizing import local_table


def generate_baskets(n_baskets, items, density, seed=0):
    membership = np.random.default_rng(seed).random((n_baskets, len(items))) < density
    return [{f"i{items[index]}" for index in np.flatnonzero(row)} for row in membership]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return local_table(spark, rows, "basket int, item string").frame.repartition(3)


def make_cell(n_items, density, threshold_pct):
    """Build a search cell with the same items on both sides, each in a random subset of 24 baskets."""
    membership = np.random.default_rng(0).random((n_items, 24)) < density
    basket_counts = membership.sum(axis=1)
    items = pa.table(
        {
            "item": [f"i{index}" for index in range(n_items)],
            "n_item": basket_counts,
            "n_twins": np.ones(n_items, int),
            "needed": np.maximum(2, -(-basket_counts * threshold_pct // 100)),
            "bits": [np.flatnonzero(row) for row in membership],
            "earlier_blocks": pa.array([[]] * n_items, pa.list_(pa.int32())),
        }
    ).filter(basket_counts >= 2)
    sides = [
        items.append_column("is_left", [[is_left] * len(items)])
        for is_left in (True, False)
    ]
    return SearchCell(pa.concat_tables(sides))


@pytest.mark.parametrize(
    ("session", "limits"),
    [
        ("spark", {}),
        ("large_scale_spark", {"CELL_ITEMS": 90}),
        ("spark", {"MASK_BITS": 40}),
        ("large_scale_spark", {"MASK_BITS": 2}),
    ],
    ids=["whole blocks", "small cells", "too few bits", "hardly any bits"],
)
def test_results_match_brute_force(request, monkeypatch, session, limits):
    for name, value in {"LARGE_ITEMS": 12, "TILE_ITEMS": 12, **limits}.items():
        monkeypatch.setattr(cooccurrence, name, value)
    baskets = [
        *generate_baskets(12, range(200), 0.3),
        *generate_baskets(90, range(180, 330), 0.2, seed=1),
        *generate_baskets(4, range(320, 450), 0.9, seed=2),
        *generate_baskets(200, range(450), 0.006, seed=3),
    ]
    basket_items_df = create_basket_items_df(request.getfixturevalue(session), baskets)
    actual_df = item_companions(basket_items_df, k=3).drop("confidence", "lift")
    assert_same_rows(actual_df, brute_force.top_cooccurring_items(baskets, 3))
    assert_same_rows(item_groups(basket_items_df, 0.6), brute_force.groups(baskets, 60))


@pytest.mark.parametrize("query", [item_companions, item_groups])
def test_shuffle_scales_with_input_rows_not_item_pairs(spark, query):
    def count_shuffled_rows(n_items):
        basket_items_df = create_basket_items_df(
            spark, generate_baskets(24, range(n_items), 0.5)
        )
        return measure_job(spark, lambda: query(basket_items_df).collect()).shuffled

    small = count_shuffled_rows(1000)
    large = count_shuffled_rows(4000)
    assert large < 4.5 * small and large < 60 * 4000


def test_infrequent_pairs_in_expanded_baskets_are_not_shuffled(spark, monkeypatch):
    """Each item is in three of 400 baskets, so doubling the items quadruples the pairs."""
    monkeypatch.setattr(cooccurrence, "MASK_BITS", 0)

    def count_shuffled_rows(n_items):
        basket_ids = F.array(
            *(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(400)) for salt in range(3))
        )
        item = F.col("id").cast("string").alias("item")
        basket_items_df = spark.range(n_items).select(
            F.explode(basket_ids).alias("basket"), item
        )
        return measure_job(
            spark, lambda: count_cooccurrence(basket_items_df, 3).pairs.count()
        ).shuffled

    small = count_shuffled_rows(20_000)
    large = count_shuffled_rows(40_000)
    total_pairs = 400 * 300**2 / 2
    assert large < 2.2 * small and large < 0.04 * total_pairs


def test_items_resolved_by_regular_baskets_are_pruned_from_large_baskets(
    spark, monkeypatch
):
    """Only (`a`, `b`), which needs both regular and large baskets, and (`c`, `d`) can be linked."""
    monkeypatch.setattr(cooccurrence, "MASK_BITS", 1)
    assign_tiles = expansion._deal_into_tiles
    expanded_items = []

    def spy_assign_tiles(lines, items):
        expanded_items.append({row.item for row in items.frame.collect()})
        return assign_tiles(lines, items)

    monkeypatch.setattr(expansion, "_deal_into_tiles", spy_assign_tiles)
    frequent_items = {f"i{index}" for index in range(100)}
    baskets = [
        *[frequent_items | set("abcd")] * 3,
        *generate_baskets(1500, range(100), 0.03),
        set("ab"),
        *[{"a"}, {"b"}] * 6,
        {"c"},
    ]
    groups = item_groups(create_basket_items_df(spark, baskets)).collect()
    assert_same_rows(groups, brute_force.groups(baskets, 40))
    assert (
        {row.item for row in groups if row.n_links} == expanded_items[-1] == set("abcd")
    )


def test_signature_filter_has_no_false_negatives_across_item_frequencies(spark):
    """Items occur in 2 to 1,200 baskets, so their signatures are sparse, dense or absent."""
    membership = np.random.default_rng(4).random((1500, 40)) < np.geomspace(
        0.0015, 0.8, 40
    )
    baskets = [{f"i{index:02}" for index in np.flatnonzero(row)} for row in membership]
    pair_counts = membership.T.astype(int) @ membership
    frequent_pairs = np.argwhere(np.triu(pair_counts, 1) >= 2)
    expected = [(f"i{i:02}", f"i{j:02}", pair_counts[i, j]) for i, j in frequent_pairs]
    pairs_df = count_cooccurrence(create_basket_items_df(spark, baskets)).pairs
    assert sorted(pairs_df.select("item", "other", "n_baskets").collect()) == expected


def test_bounds_prune_most_top_k_comparisons():
    cells = [make_cell(n_items, 0.5, 0) for n_items in (2000, 4000, 8000)]
    for cell in cells:
        cell.best_pairs(5)
    small, medium, large = (cell.n_compared for cell in cells)
    assert medium < 3.2 * small and large < 3.2 * medium
    assert large < 0.3 * 8000**2


def test_bounds_prune_most_unlinked_item_comparisons():
    cells = [make_cell(n_items, 0.2, 80) for n_items in (2000, 4000, 8000)]
    for cell in cells:
        cell.links()
    small, medium, large = (cell.n_compared for cell in cells)
    assert medium < 3.5 * small and large < 3.5 * medium
    assert large < 0.1 * 8000**2


def test_fully_connected_items_are_counted_without_pairwise_comparisons(spark):
    """Three baskets contain every item; one extra basket per item makes its basket set unique."""
    items_df = spark.range(60_000).select(
        "id", F.format_string("%05d", "id").alias("item")
    )
    basket_col = F.explode(F.array(*map(F.lit, (-1, -2, -3)), "id")).alias("basket")
    groups_df = item_groups(items_df.select(basket_col, "item"))
    assert groups_df.drop("item").distinct().collect() == [(59_999, "00000", 60_000)]
    cell = make_cell(5000, 1, 40)
    assert set(cell.links()["n_links"].to_pylist()) == {4999} and cell.n_compared == 0
