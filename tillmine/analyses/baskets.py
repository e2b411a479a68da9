"""Market basket analysis: find items frequently bought together to guide shelf placement."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import Report
from tillmine.operators.baskets import basket_key, basket_lines
from tillmine.operators.itemsets import adaptive_support, mine_itemsets
from tillmine.operators.rules import (
    RULE_SIDES,
    association_rules,
    format_rule_sides,
    top_rules,
)
from tillmine.runtime.workspace import scratch_table

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.4


def analyse_baskets(
    purchases: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top_k: int = 5,
    adaptive: bool = True,
    key: str | None = None,
) -> Report:
    """Return a basket `overview`, all frequent `itemsets`, and the top `rules` with advice.

    Baskets are grouped by customer, or by transaction if there is no customer column; pass `key`
    to group by another column. If `adaptive` is set, `adaptive_support` adjusts the minimum
    support, and the results report the effective value.
    """
    support = partial(adaptive_support, min_support) if adaptive else min_support
    itemsets = mine_itemsets(basket_lines(purchases, key), support)
    (stats,) = itemsets.sizes or [None]
    rules = top_rules(
        format_rule_sides(association_rules(itemsets, min_confidence)), top_k
    ).select(
        "rule_rank",
        *RULE_SIDES,
        "support",
        "confidence",
        "lift",
        F.lit(stats and stats.support_used).cast("double").alias("support_used"),
        F.lit("shelve_together").alias("advice"),
    )
    tables = {
        "overview": itemsets.overview(),
        "itemsets": itemsets.with_support(),
        "rules": rules,
    }
    return Report(stats.n_rows if stats else 0, tables)


def top_rules_by(
    purchases: DataFrame,
    group_col: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top_k: int = 5,
) -> DataFrame:
    """Return the top rules per `group_col` value; `n_baskets` is the group's basket count."""
    # Materialize first: mining scans its input three times, and a derived group column can be
    # expensive to recompute.
    lines = scratch_table(purchases.select(group_col, basket_key(purchases), "item"))
    itemsets = mine_itemsets(
        basket_lines(lines, by=group_col), min_support, by=group_col
    )
    return top_rules(
        association_rules(itemsets, min_confidence), top_k, [group_col]
    ).select(
        group_col,
        "rule_rank",
        *RULE_SIDES,
        F.col("all_baskets").alias("n_baskets"),
        "support",
        "confidence",
        "lift",
    )
