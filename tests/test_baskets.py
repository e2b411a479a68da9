"""Tests for frequent itemsets, association rules, co-occurrence counts and item groups."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from tillmine.analyses.baskets import analyse_baskets
from tillmine.operators import cooccurrence, itemsets
from tillmine.operators.baskets import basket_key, basket_lines, one_hot_columns
from tillmine.operators.columns import MissingColumnsError
from tillmine.operators.components import connected_components
from tillmine.operators.itemsets import adaptive_support, mine_itemsets
from tillmine.operators.rules import association_rules
from tillmine.plans import baskets, baskets_sql
from tillmine.runtime.sizing import local_table

BASKET_COUNTS = {
    ("Jeans", "Shirt"): 12,
    ("Jacket", "Shoes"): 12,
    ("Jeans", "Shirt", "Shoes"): 11,
    ("Shoes", "Wallet"): 10,
    ("Dress", "Handbag"): 10,
    ("Handbag", "Wallet"): 9,
    ("Dress", "Handbag", "Shoes"): 9,
    ("Dress",): 8,
    ("Shoes",): 6,
    ("Jeans",): 6,
    ("Jacket",): 4,
    ("Shirt",): 3,
    ("Wallet",): 2,
    ("Handbag",): 2,
    **{(f"Oddment {i}",): 1 for i in range(7)},
}


def create_receipts_df(spark, item_lists):
    rows = [
        (transaction_id, item)
        for transaction_id, items in enumerate(item_lists)
        for item in items
    ]
    return spark.createDataFrame(rows, "transaction_id long, item string")


def collect_itemset_counts(result):
    return {tuple(row.itemset): row.n_baskets for row in result.table.frame.collect()}


def random_baskets(n_baskets, n_items, max_size, seed=0):
    rng = random.Random(seed)
    items = [f"i{n}" for n in range(n_items)]
    weights = [1 / (n + 3) for n in range(n_items)]
    return [
        set(rng.choices(items, weights, k=rng.randint(1, max_size)))
        for _ in range(n_baskets)
    ]


def test_analysis_finds_rules_with_multiple_consequents(spark):
    report = analyse_baskets(
        create_receipts_df(
            spark, [items for items, n in BASKET_COUNTS.items() for _ in range(n)]
        )
    )
    assert report.rows_used == 204
    assert report.tables["overview"].collect() == [(204, 111, 14)]
    assert report.tables["itemsets"].count() == 18
    assert_same_rows(
        report.tables["rules"].drop("support_used", "advice"),
        [
            (1, "Jeans, Shoes", "Shirt", 11 / 111, 1.0, 111 / 26),
            (2, "Shirt", "Jeans, Shoes", 11 / 111, 11 / 26, 111 / 26),
            (3, "Handbag, Shoes", "Dress", 9 / 111, 1.0, 111 / 27),
            (4, "Shirt, Shoes", "Jeans", 11 / 111, 1.0, 111 / 29),
            (5, "Dress, Shoes", "Handbag", 9 / 111, 1.0, 111 / 30),
        ],
    )


def test_empty_results_preserve_schema(spark):
    populated_tables = analyse_baskets(
        create_receipts_df(spark, [["a", "b"]] * 3)
    ).tables
    for item_lists in ([], [[str(i)] for i in range(100)]):
        tables = analyse_baskets(create_receipts_df(spark, item_lists)).tables
        for name in ("itemsets", "rules"):
            assert tables[name].dtypes == populated_tables[name].dtypes
            assert tables[name].isEmpty()


def test_basket_key_prefers_customer_id_over_transaction_id(spark):
    df = spark.createDataFrame([], "transaction_id long, customer_id long, item string")
    assert basket_key(df) == "customer_id"
    assert basket_key(df.drop("customer_id")) == "transaction_id"
    with pytest.raises(MissingColumnsError, match="customer_id or transaction_id"):
        analyse_baskets(df.select("item"))
    with pytest.raises(MissingColumnsError, match="item"):
        analyse_baskets(df.drop("item"))


def test_one_hot_encodes_selected_items(spark):
    one_hot_df = one_hot_columns(
        basket_lines(create_receipts_df(spark, ["aab", "c"])), ["a", "z"]
    )
    assert one_hot_df.columns == ["basket", "a", "z"]
    assert_same_rows(one_hot_df, [(0, True, False), (1, False, False)])


@pytest.mark.parametrize(
    ("requested", "n_baskets", "used"),
    [
        (0.05, 111, 5),
        (0.2, 50, 20),
        (0.2, 49, 6),
        (0.05, 49, 2),
        (0.2, 2, 2),
        (0.9, 100, 2),
    ],
)
def test_adaptive_support(spark, requested, n_baskets, used):
    assert adaptive_support(requested, n_baskets) == Fraction(used, 100)
    support_col = itemsets.adaptive_support_column(requested, F.lit(n_baskets))
    assert spark.range(1).select(support_col).first()[0] == used / 100


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"LOOKAHEAD_CANDIDATES": 0},
        {"MAX_ITEMS": 3},
        {"LOOKAHEAD_CANDIDATES": 0, "MAX_CANDIDATES": 99},
    ],
    ids=["counting", "level by level", "too many items", "too many candidates"],
)
def test_all_mining_strategies_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(itemsets, name, value)
    transactions = random_baskets(393, 150, 9) + [{"on the threshold"}] * 7
    result = mine_itemsets(
        basket_lines(create_receipts_df(spark, transactions)), 0.0175
    )
    expected = brute_force.itemsets(transactions, 0.0175)
    assert ("on the threshold",) in expected
    assert collect_itemset_counts(result) == expected


@pytest.mark.parametrize("max_items", [itemsets.MAX_ITEMS, 0])
def test_support_threshold_is_applied_per_group(spark, monkeypatch, max_items):
    monkeypatch.setattr(itemsets, "MAX_ITEMS", max_items)
    groups = {
        "big": random_baskets(200, 12, 5),
        "small": random_baskets(15, 12, 5, seed=1),
        "scattered": [{str(i)} for i in range(30)],
    }
    rows = [
        (g, n, item)
        for g, transactions in groups.items()
        for n, b in enumerate(transactions)
        for item in b
    ]
    result = mine_itemsets(
        spark.createDataFrame(rows, "g string, basket int, item string"), 0.1, "g"
    )
    expected = [
        (group, list(itemset), n, len(transactions))
        for group, transactions in groups.items()
        for itemset, n in brute_force.itemsets(transactions, 0.1).items()
    ]
    assert_same_rows(result.table.frame, expected)


def test_overestimated_basket_count_does_not_drop_itemsets(spark, monkeypatch):
    monkeypatch.setattr(F, "approx_count_distinct", lambda column: F.count(column) * 5)
    transactions = random_baskets(100, 10, 4)
    result = mine_itemsets(basket_lines(create_receipts_df(spark, transactions)), 0.05)
    assert collect_itemset_counts(result) == brute_force.itemsets(transactions, 0.05)


def test_three_items_yield_twelve_rules_with_symmetric_lift(spark):
    lines_df = basket_lines(
        create_receipts_df(spark, ["abc", "abc", "ab", "a", "c", "c", "cc"])
    )
    rules = association_rules(mine_itemsets(lines_df, 0.1), 0).collect()
    lifts = {
        (tuple(rule.antecedents), tuple(rule.consequents)): rule.lift for rule in rules
    }
    assert len(lifts) == 12
    assert all(lift == lifts[rule_key[::-1]] for rule_key, lift in lifts.items())


def test_approx_itemsets_match_exact_sql_on_sample_receipts(spark, sample_dir):
    _, expected = run_sql(sample_dir, baskets_sql.RECEIPT_ITEMSETS_SQL)
    assert_same_rows(baskets.approx_frequent_itemsets(spark, sample_dir), expected)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_tiles_and_bitmasks_count_every_pair_once(spark, monkeypatch, min_shared):
    monkeypatch.setattr(cooccurrence, "LARGE_ITEMS", 4)
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    monkeypatch.setattr(cooccurrence, "MASK_BITS", 5)
    transactions = random_baskets(40, 60, 5) + random_baskets(12, 60, 70, seed=1)
    counts = cooccurrence.count_cooccurrence(
        basket_lines(create_receipts_df(spark, transactions)), min_shared
    )
    actual = [
        (*sorted((row.item, row.other)), row.n_baskets)
        for row in counts.pairs.collect()
    ]
    expected = brute_force.pair_counts(transactions, min_shared)
    assert counts.all_baskets == len(transactions)
    assert_same_rows(actual, [(*pair, n) for pair, n in expected.items()])


@pytest.mark.parametrize("max_items", [cooccurrence.MAX_ITEMS, 5])
def test_counts_selected_item_pairs_with_or_without_bitmasks(
    spark, monkeypatch, max_items
):
    monkeypatch.setattr(cooccurrence, "MAX_ITEMS", max_items)
    transactions = random_baskets(150, 90, 12)
    selected_items = {f"i{n}" for n in range(70)}
    items_table = local_table(spark, zip(selected_items), "item string")
    actual = cooccurrence.count_pairs_among(
        basket_lines(create_receipts_df(spark, transactions)), items_table
    )
    expected = brute_force.pair_counts(
        [basket & selected_items for basket in transactions], 1
    )
    assert_same_rows(
        actual,
        [
            (*ordered_pair, n)
            for pair, n in expected.items()
            for ordered_pair in (pair, pair[::-1])
        ],
    )


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    """Exploding a 60,000-item basket would produce 1.8 billion pairs."""
    items_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("item")
    )
    lines_df = items_df.select(
        F.explode(F.array(F.lit(-1), F.floor(F.col("id") / 2))).alias("basket"), "item"
    )
    companions_df = cooccurrence.item_companions(lines_df)
    is_expected_pair = F.col("item").cast("long").bitwiseXOR(1) == F.col(
        "companion"
    ).cast("long")
    assert companions_df.groupBy(is_expected_pair, "n_baskets").count().collect() == [
        (True, 2, 60_000)
    ]


def test_companions_and_groups_with_three_full_catalogue_baskets(spark):
    items_df = spark.range(60_000).select(F.format_string("%05d", "id").alias("item"))
    lines_df = items_df.select(
        F.explode(F.array(*map(F.lit, range(3)))).alias("basket"), "item"
    )
    actual = cooccurrence.item_companions(lines_df).toArrow().to_pylist()
    assert {
        (row["item"], row["companion_rank"], row["companion"]) for row in actual
    } == {
        (f"{item:05d}", rank, f"{companion:05d}")
        for item in range(60_000)
        for rank, companion in enumerate([n for n in range(6) if n != item][:5], 1)
    }
    assert len(actual) == 300_000 and {row["n_baskets"] for row in actual} == {3}
    groups_df = (
        cooccurrence.item_groups(lines_df)
        .groupBy("n_links", "group_name", "group_size")
        .count()
    )
    assert groups_df.collect() == [(59_999, "00000", 60_000, 60_000)]


def test_prefix_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "LARGE_ITEMS", 4)
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    transactions = random_baskets(40, 60, 5) + random_baskets(12, 60, 70, seed=1)
    counts = cooccurrence.count_cooccurrence(
        basket_lines(create_receipts_df(spark, transactions)), 2, 0.4
    )
    actual = [
        (*sorted((row.item, row.other)), row.n_baskets)
        for row in counts.pairs.collect()
    ]
    expected = [
        (*pair, n)
        for pair, n in brute_force.pair_counts(transactions, 2).items()
        if all(
            5 * n >= 2 * sum(item in basket for basket in transactions) for item in pair
        )
    ]
    assert_same_rows(actual, expected)


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=25, max_size=45
    )
)
def test_connected_components_of_random_graphs(spark, edges):
    actual = connected_components(spark.createDataFrame(edges, "a int, b int"))
    roots = brute_force.component_roots(edges)
    assert_same_rows(
        actual.frame, [(node, root) for node, root in roots.items() if node != root]
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert_same_rows(
        connected_components(edges_df).frame, [(node, 0) for node in range(1, 301)]
    )
