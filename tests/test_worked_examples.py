"""Check ties and boundary cases on small synthetic tables against hand-computed results."""

from __future__ import annotations

import math

import pytest

from tests.helpers import QUERIES, assert_same_rows
from tillmine.runtime.sizing import local_table

PURCHASE_COLUMN_TYPES = {
    "customer_id": "bigint",
    "item": "string",
    "amount": "double",
    "purchase_date": "string",
    "rating": "double",
    "payment_method": "string",
    "will_return": "int",
    "amount_stray": "double",
}
COLUMN_TYPES = PURCHASE_COLUMN_TYPES | dict.fromkeys(
    ["transaction_id", "upload_id", "visit_id"], "bigint"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes `(column names, rows)` tables and runs a query on them."""

    def run_query(name, **tables):
        for table, (columns, rows) in tables.items():
            schema = ", ".join(
                f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in columns.split()
            )
            local_table(spark, rows, schema).frame.write.parquet(
                f"{tmp_path}/{table}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def baskets(key, *contents):
    """Build `(column names, rows)` with one basket per string and one item per character."""
    return f"{key} item", [
        (i, item) for i, items in enumerate(contents) for item in items
    ]


def test_recommendations_at_min_confidence_break_ties_by_name(run):
    """a -> b and a -> c have confidence 2/5 and lift 2; b -> c and c -> b have 1/2 and 2.5."""
    purchases = baskets("customer_id", "abc", "ab", "ac", "a", "aa", *"ddddd")
    expected = [(1, 1, "c", 0.5, 2.5), (2, 1, "b", 0.5, 2.5)]
    expected += [
        (n, rank, item, 0.4, 2.0) for n in (3, 4) for rank, item in enumerate("bc", 1)
    ]
    assert_same_rows(run("basket_recommendations", purchases=purchases), expected)


def test_rule_holds_at_min_confidence_but_not_at_lift_one(run):
    purchases = baskets("customer_id", "ab", "cd", "ef")
    feed = baskets("customer_id", "abcd", "abd", "ad", "ad", "ad", "d")
    expected = [
        ("a", "b", 2 / 6, 0.4, 1.2, True),
        ("b", "a", 2 / 6, 1.0, 1.2, True),
        ("c", "d", 1 / 6, 1.0, 1.0, False),
        ("d", "c", 1 / 6, 1 / 6, 1.0, False),
        ("e", "f", 0.0, None, None, False),
        ("f", "e", 0.0, None, None, False),
    ]
    actual = run("rule_stability", purchases=purchases, purchase_feed=feed)
    assert_same_rows(
        actual, [([a], [c], 1 / 3, 1.0, 3.0, *rest) for a, c, *rest in expected]
    )


def test_sweep_thresholds_are_inclusive(run):
    """Of 20 receipts, 5 contain a and 2 contain b and ab: a -> b has support 10%, confidence 40%."""
    lines = baskets("transaction_id", "ab", "ab", *"aaa", *"c" * 15)
    expected = [(20, confidence, 2, 0, None) for confidence in (20, 40, 60, 80)]
    for support in (1, 2, 5, 10):
        expected += [
            (support, c, 4, n, 4.0) for c, n in ((20, 2), (40, 2), (60, 1), (80, 1))
        ]
    assert_same_rows(run("rule_threshold_sweep", basket_lines=lines), expected)


def test_return_rules_at_band_boundaries_and_min_confidence(run):
    rows = [("Hat", None, 50.0, 0.0, label) for label in (1, 1, 0, 0, 0)]
    rows += [
        (None, None, 1000.5, 4.0, 1),
        ("Cap", None, 0.0, 5.0, 0),
        ("Hat", None, 5.0, 4.0, 2),
    ]
    actual = run(
        "return_rules",
        purchases=("item payment_method amount rating will_return", rows),
    )
    hat_conditions = (["item=Hat"], ["spend_band=Low"], ["item=Hat", "spend_band=Low"])
    expected = [
        (conditions, 5, 2, 2 / 7, 0.4, 14 / 15) for conditions in hat_conditions
    ]
    assert_same_rows(
        actual, [*expected, (["rating_band=Medium"], 1, 1, 1 / 7, 1.0, 7 / 3)]
    )


def test_empty_upload_status_takes_precedence_over_missing_columns(run):
    csv_texts = [
        "Review Rating\n\n",
        '\ufeffitem,transaction_id,review rating\r\n"a\nb",1\r\n',
    ]
    actual = run(
        "upload_readiness", csv_uploads=("upload_id csv_text", enumerate(csv_texts))
    )
    expected = [
        (0, "basket", 0, ["customer_id", "item"], "empty"),
        (0, "review", 0, [], "empty"),
        (1, "basket", 1, [], "ready"),
        (1, "review", 1, ["rating"], "missing_columns"),
    ]
    assert_same_rows(actual.where("analysis IN ('basket', 'review')"), expected)


def test_integers_infer_as_float_with_nulls_and_as_text_with_whitespace(run):
    csv_texts = ['a,b,c,"d,"\n+1,1, 1,NA\n-2,"null",2\n1,2,3,4,5\n', "only"]
    expected = [
        (0, 1, "a", "integer", 2, 0),
        (0, 2, "b", "float", 1, 1),
        (0, 3, "c", "text", 2, 0),
        (0, 4, "d,", "float", 0, 2),
        (1, 1, "only", "text", 0, 0),
    ]
    actual = run(
        "upload_schema_inference",
        csv_uploads=("upload_id csv_text", enumerate(csv_texts)),
    )
    assert_same_rows(actual, expected)


def test_upload_support_changes_at_three_and_at_fifty_baskets(run):
    supports = {0: None, 2: 0.02, 3: 0.06, 49: 0.06, 50: 0.2}
    uploads = [
        (
            n,
            "transaction_id,item\nNA,Cap\n"
            + "".join(f"{'0' * k}7,Hat\n" for k in range(n)),
        )
        for n in supports
    ]
    expected = [
        (n, "transaction_id", n, min(n, 1), support) for n, support in supports.items()
    ]
    actual = run("upload_basket_settings", csv_uploads=("upload_id csv_text", uploads))
    assert_same_rows(actual, expected)


def test_xor_requires_depth_two_and_tied_leaf_predicts_first_class(run):
    rows = [
        (1, "a", "x", "no"),
        (2, "a", "y", "yes"),
        (3, "b", "x", "yes"),
        (4, "b", "y", "no"),
    ]
    rows += [(5, "a", "x", "no"), (10, "a", "y", "yes"), (15, "b", "y", "new")]
    rows += [(20, "a", None, "no")]
    actual = run(
        "tree_depth_validation", shop_visits=("visit_id one two outcome", rows)
    )
    expected = [
        (criterion, depth, 4, 3, *((2, 0.5, 1 / 3) if depth == 1 else (4, 1.0, 2 / 3)))
        for criterion in ("gini", "entropy")
        for depth in range(1, 7)
    ]
    assert_same_rows(actual, expected)


def test_restock_ranking_breaks_ties_by_count_then_name(run):
    """Computed over all 20 rows, both percentiles of the per-item row count equal 4."""
    counts = dict(
        zip("ABCDEFG", [(2, 2), (1, 1), (1, 1), (4, 4), (2, 4), (3, 6), (0, 2)])
    )
    rows = [
        (item, 1000.5 if i < n_expensive else 1000.0, 3.0)
        for item, (n_expensive, n) in counts.items()
        for i in range(n)
    ]
    expected = [("F", "High", 6, 3, 50.0, 1)]
    expected += [
        (item, "Low", counts[item][1], 0, 0.0, n) for n, item in enumerate("DEAGBC", 2)
    ]
    assert_same_rows(
        run("item_restock_ranking", purchases=("item amount rating", rows)), expected
    )


def test_value_counts_break_ties_lexicographically(run):
    rows = [("b", "Cash", 10), ("B", "Cash", 2), ("", None, None), ("b", None, None)]
    expected = [
        ("item", "b", 2, 0.5, 1),
        ("item", "", 1, 0.25, 2),
        ("item", "B", 1, 0.25, 3),
        ("payment_method", "Cash", 2, 1.0, 1),
        ("will_return", "10", 1, 0.5, 1),
        ("will_return", "2", 1, 0.5, 2),
    ]
    actual = run("value_counts", purchases=("item payment_method will_return", rows))
    assert_same_rows(actual, expected)


def test_profile_treats_signed_zeros_as_equal_and_blank_strings_as_non_null(run):
    rows = [
        (1, "", 0.0, "1-1-2025", math.nan, "Cash", 1, None),
        (1, " ", -0.0, "01-01-2025", math.inf, "cash", None, None),
    ]
    counts = [(0, 1), (0, 2), (0, 1), (0, 2), (2, 0), (0, 2), (1, 1), (2, 0)]
    expected = [
        (name, PURCHASE_COLUMN_TYPES[name] != "string", 2, *n)
        for name, n in zip(PURCHASE_COLUMN_TYPES, counts)
    ]
    assert_same_rows(
        run("column_profile", purchases=(" ".join(PURCHASE_COLUMN_TYPES), rows)),
        expected,
    )
