"""DuckDB SQL for the market basket queries."""

from __future__ import annotations

from tillmine.plans.common_sql import (
    CUSTOMER_MEANS,
    SEGMENT_TYPE,
    with_purchase_month,
    season,
    build_query,
)


def _basket_lines_cte(
    table: str, basket_key: str, group_expr: str = "0", name: str = "lines"
) -> str:
    """Build a CTE of distinct `(grp, basket, item)` rows; `total` is the group's basket count."""
    return f"""{name} AS (
        SELECT *, count(DISTINCT basket) OVER (PARTITION BY grp) AS total
        FROM (SELECT DISTINCT {group_expr} AS grp, {basket_key} AS basket, item FROM {table})
        WHERE grp IS NOT NULL AND basket IS NOT NULL AND item IS NOT NULL)"""


def _itemset_ctes(support_pct: str) -> str:
    """Build CTEs that mine frequent `itemsets` from `lines`, adding one basket item per step."""
    return f"""
        held AS (
            SELECT grp, basket, total, [item] AS itemset FROM lines
            QUALIFY 100 * count(*) OVER (PARTITION BY grp, item) >= {support_pct} * total
            UNION ALL
            SELECT grp, basket, total, list_append(itemset, item)
            FROM held JOIN lines USING (grp, basket, total) WHERE item > itemset[-1]
            QUALIFY 100 * count(*) OVER (PARTITION BY grp, itemset, item) >= {support_pct} * total),
        itemsets AS (SELECT grp, total, itemset, count(*) AS n FROM held GROUP BY ALL)"""


def _rules(support_pct: str, confidence_pct: int) -> str:
    return f"""{_itemset_ctes(support_pct)},
        splits AS (
            SELECT grp, total, a.itemset AS antecedents, a.n AS n_antecedents, whole.n AS n_both,
                [x FOR x IN whole.itemset IF NOT list_contains(a.itemset, x)] AS consequents
            FROM itemsets whole JOIN itemsets a USING (grp, total)
            WHERE list_has_all(whole.itemset, a.itemset)),
        rules AS (
            SELECT splits.*, n_both / total AS support, n_both / n_antecedents AS confidence,
                (n_both * total) / (n_antecedents * n) AS lift
            FROM splits JOIN itemsets USING (grp, total)
            WHERE itemset = consequents AND 100 * n_both >= {confidence_pct} * n_antecedents)"""


CUSTOMER_LINES = _basket_lines_cte("purchases", "customer_id")
RECEIPT_LINES = _basket_lines_cte("basket_lines", "transaction_id")

# Counts, confidence and lift for every ordered pair of co-occurring items in `lines`.
PAIRS = """
    items AS (SELECT item, count(*) AS n FROM lines GROUP BY item),
    shared AS (
        SELECT a.item, b.item AS other, total, count(*) AS n_baskets
        FROM lines a JOIN lines b USING (basket, total) WHERE a.item <> b.item GROUP BY ALL),
    pairs AS (
        SELECT shared.*, a.n AS n_item, b.n AS n_other, n_baskets / a.n AS confidence,
            (n_baskets * total) / (a.n * b.n) AS lift
        FROM shared JOIN items a USING (item) JOIN items b ON b.item = other)"""

_RULE_RANK = """(row_number() OVER (
    PARTITION BY grp ORDER BY lift DESC, confidence DESC, antecedents, consequents))::INT"""


def _top_rules_sql(lines_cte: str, top_k: int) -> str:
    return build_query(
        lines_cte,
        _rules("if(total < 50, 2, 5)", 40),
        """written AS (
            SELECT * REPLACE (array_to_string(antecedents, ', ') AS antecedents,
                array_to_string(consequents, ', ') AS consequents)
            FROM rules)""",
        f"""SELECT {_RULE_RANK} AS rule_rank, antecedents, consequents, support, confidence, lift,
            if(total < 50, 0.02, 0.05)::DOUBLE AS support_used
        FROM written QUALIFY rule_rank <= {top_k}""",
    )


BASKET_ANALYSIS_SQL = _top_rules_sql(CUSTOMER_LINES, 5)
TRANSACTION_BASKET_ANALYSIS_SQL = _top_rules_sql(RECEIPT_LINES, 10)

CUSTOMER_BASKETS_SQL = """
    SELECT customer_id, list_sort(list(DISTINCT item)) AS basket_items,
        count(DISTINCT item)::INT AS n_items, count(*) AS n_rows
    FROM purchases WHERE customer_id IS NOT NULL AND item IS NOT NULL GROUP BY customer_id"""

BASKET_ONE_HOT_SQL = build_query(
    RECEIPT_LINES,
    "cells AS (SELECT basket, (dense_rank() OVER (ORDER BY item) - 1)::INT AS place FROM lines)",
    """SELECT basket AS transaction_id, (SELECT max(place) + 1 FROM cells) AS n_columns,
        list(place ORDER BY place) AS true_columns
    FROM cells GROUP BY basket""",
)

FREQUENT_ITEMSETS_SQL = build_query(
    CUSTOMER_LINES,
    _itemset_ctes("1"),
    """SELECT itemset, len(itemset)::INT AS n_items, n AS n_baskets, n / total AS support
    FROM itemsets""",
)

RECEIPT_ITEMSETS_SQL = build_query(
    RECEIPT_LINES,
    _itemset_ctes("1"),
    "SELECT itemset, len(itemset)::INT AS n_items, n / total AS support FROM itemsets",
)

ASSOCIATION_RULES_SQL = build_query(
    RECEIPT_LINES,
    _rules("1", 20),
    "SELECT antecedents, consequents, n_both AS n_baskets, support, confidence, lift FROM rules",
)

RULE_THRESHOLD_SWEEP_SQL = build_query(
    RECEIPT_LINES,
    _rules("1", 20),
    """settings AS (
        FROM unnest([1, 2, 5, 10, 20]) s(support_pct),
            unnest([20, 40, 60, 80]) c(confidence_pct))""",
    """SELECT support_pct, confidence_pct,
        (SELECT count(*) FROM itemsets i WHERE 100 * n >= support_pct * i.total) AS n_itemsets,
        count(lift) AS n_rules, max(lift) AS max_lift
    FROM settings LEFT JOIN rules
        ON 100 * n_both >= support_pct * total AND 100 * n_both >= confidence_pct * n_antecedents
    GROUP BY support_pct, confidence_pct""",
)

ITEM_COMPANIONS_SQL = build_query(
    RECEIPT_LINES,
    PAIRS,
    """SELECT item,
        (row_number() OVER (PARTITION BY item ORDER BY lift DESC, confidence DESC, other))::INT
            AS companion_rank,
        other AS companion, n_baskets, confidence, lift
    FROM pairs WHERE n_baskets >= 2 QUALIFY companion_rank <= 5""",
)

SHELF_GROUPS_SQL = build_query(
    RECEIPT_LINES,
    PAIRS,
    """links AS (
        FROM pairs WHERE n_baskets >= 2 AND 5 * n_baskets >= 2 * greatest(n_item, n_other))""",
    """reach AS (
        SELECT item AS start, item FROM items
        UNION SELECT start, other FROM reach JOIN links USING (item))""",
    """SELECT start AS item, (SELECT count(*) FROM links WHERE links.item = start) AS n_links,
        min(reach.item) AS group_name, count(*) AS group_size
    FROM reach GROUP BY start""",
)

BASKET_RECOMMENDATIONS_SQL = build_query(
    CUSTOMER_LINES,
    _rules("5", 40),
    "baskets AS (SELECT basket, list(item) AS bought FROM lines GROUP BY basket)",
    """offers AS (
        SELECT basket, item, confidence, lift
        FROM baskets, (SELECT *, unnest(consequents) AS item FROM rules)
        WHERE list_has_all(bought, antecedents) AND NOT list_contains(bought, item)
        QUALIFY row_number() OVER (
            PARTITION BY basket, item ORDER BY lift DESC, confidence DESC) = 1)""",
    """SELECT basket AS customer_id,
        (row_number() OVER (PARTITION BY basket ORDER BY lift DESC, confidence DESC, item))::INT
            AS item_rank,
        item, confidence, lift
    FROM offers QUALIFY item_rank <= 5""",
)

RULE_STABILITY_SQL = build_query(
    CUSTOMER_LINES,
    _basket_lines_cte("purchase_feed", "customer_id", name="new_lines"),
    _rules("5", 40),
    "baskets AS (SELECT basket, list(item) AS bought FROM new_lines GROUP BY basket)",
    """recounted AS (
        SELECT antecedents, consequents, support, confidence, lift, count(basket) AS n,
            count(*) FILTER (list_has_all(bought, antecedents)) AS a,
            count(*) FILTER (list_has_all(bought, consequents)) AS c,
            count(*) FILTER (list_has_all(bought, antecedents || consequents)) AS ac
        FROM rules LEFT JOIN baskets ON true GROUP BY ALL)""",
    """SELECT antecedents, consequents, support, confidence, lift, ac / nullif(n, 0) AS new_support,
        ac / nullif(a, 0) AS new_confidence, ac * n / nullif(a * c, 0) AS new_lift,
        5 * ac >= 2 * a AND ac * n > a * c AS still_holds
    FROM recounted""",
)

SEASONAL_RULES_SQL = build_query(
    _basket_lines_cte(
        with_purchase_month("purchases"),
        "customer_id",
        season("Winter", "Spring", "Summer", "Fall"),
    ),
    _rules("5", 40),
    f"""SELECT grp AS season, {_RULE_RANK} AS rule_rank, antecedents, consequents,
        total AS n_baskets, support, confidence, lift
    FROM rules QUALIFY rule_rank <= 5""",
)

CUSTOMER_TYPE_RULES_SQL = build_query(
    CUSTOMER_MEANS,
    _basket_lines_cte(
        "purchases JOIN customer_means USING (customer_id)", "customer_id", SEGMENT_TYPE
    ),
    _rules("5", 40),
    f"""SELECT grp AS segment_type, {_RULE_RANK} AS rule_rank, antecedents, consequents,
        total AS n_baskets, confidence, lift
    FROM rules QUALIFY rule_rank <= 5""",
)
