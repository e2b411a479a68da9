"""Tests for the customer action list, using a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from tillmine.analyses.actions import REQUIRED_COLUMNS, write_action_list
from tillmine.operators.columns import MissingColumnsError
from tillmine.runtime.sizing import local_table
from tillmine.sources.store import Store

PURCHASE_SCHEMA = (
    "row_id long, customer_id long, item string, amount double, amount_stray double, "
    "rating double, payment_method string, will_return int"
)


@pytest.fixture
def tables(spark):
    purchases = [
        (1, 1, "Hat", 100.0, None, 5.0, "Cash", 1),
        (2, 1, "Scarf", 120.0, None, 4.0, "Card", 1),
        (3, 2, "Hat", 10.0, None, 1.0, "Card", 0),
        (4, 2, "Scarf", 30.0, None, 2.0, "Cash", 0),
        (5, 3, "Scarf", 5.0, None, 1.0, "Cash", None),
        (6, 4, None, None, None, None, None, None),
        (7, None, "Hat", 20.0, None, 1.5, "Cash", 0),
    ]
    # The latest message updates purchase 5 to a hat, with its price in amount_stray
    # (the column for the misspelt header).
    correction = (2, 20, 5, 3, "Hat", None, 110.0, 4.5, "Cash", None)
    feed = [correction, (3, 10, 5, 3, "Belt", 1.0, None, 1.0, "Cash", None), correction]
    return (
        local_table(spark, purchases, PURCHASE_SCHEMA).frame,
        local_table(
            spark, feed, f"message_id long, received_at long, {PURCHASE_SCHEMA}"
        ).frame,
    )


def test_correction_updates_segment_probability_and_offers(spark, tables, tmp_path):
    for _ in range(2):
        first, second, corrected, incomplete = sorted(
            write_action_list(*tables, Store(spark, tmp_path)).collect()
        )
    assert (first.n_purchases, first.segment_type, first.offer_items) == (2, "vip", [])
    assert (second.segment_type, second.return_probability) == ("needs_attention", 0)
    assert (corrected.n_purchases, corrected.segment_type, corrected.n_scored) == (
        1,
        "vip",
        1,
    )
    assert corrected.return_probability > 0.99 and corrected.offer_items == ["Scarf"]
    assert incomplete == (4, 1, None, None, 0, None, [])


@pytest.mark.parametrize("column", ["row_id", "received_at", *REQUIRED_COLUMNS])
def test_missing_column_raises_before_writing(spark, tables, tmp_path, column):
    with pytest.raises(MissingColumnsError, match=column):
        write_action_list(*(df.drop(column) for df in tables), Store(spark, tmp_path))
    assert not list(tmp_path.iterdir())
