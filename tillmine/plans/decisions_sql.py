"""DuckDB SQL for the restock, will-buy and seasonal-trend queries."""

from __future__ import annotations

from dataclasses import dataclass

from tillmine.plans.common_sql import (
    GAINS,
    DEDUPLICATED_MESSAGES,
    with_purchase_month,
    unpivot_features,
    rank_by,
    rounded_ratio,
    season,
    build_query,
    tree,
)

_VOLUMES = """(
    SELECT DISTINCT item, item_rows,
        CASE WHEN item_rows <= quantile_cont(item_rows, 0.33) OVER () + 1e-9 THEN 'Low'
            WHEN item_rows <= quantile_cont(item_rows, 0.67) OVER () + 1e-9 THEN 'Medium'
            ELSE 'High' END AS sales_volume
    FROM (SELECT item, count(*) OVER (PARTITION BY item) AS item_rows
        FROM purchases WHERE item IS NOT NULL))"""


@dataclass(frozen=True)
class _DecisionQueries:
    """SQL builder for one decision task. `columns` and `lookup` derive its features and label."""

    name: str
    columns: str
    lookup: str
    features: list[str]
    label: str
    positive: str
    criterion: str
    score: str
    verdicts: tuple[str, str]

    def derived(self, table: str = "purchases", key: str = "row_id") -> str:
        return f"""SELECT {key}, {self.columns}
            FROM {with_purchase_month(table)} LEFT JOIN {self.lookup} USING (item)"""

    def cells(
        self, name: str = "cells", table: str = "purchases", key: str = "row_id"
    ) -> str:
        return unpivot_features(
            name, f"({self.derived(table, key)})", key, self.features, self.label
        )

    def gains(self, columns: str) -> str:
        select = f"SELECT feature, {columns}, {rank_by(self.score)} AS feature_rank FROM gains"
        return build_query(self.cells(), GAINS, select)

    def with_tree(self, *parts: str) -> str:
        positive_count = f"coalesce(class_counts[{self.positive}], 0)"
        node_stats_cte = f"""described AS (
            SELECT *, {positive_count} AS positives,
                {rounded_ratio("100 * positives", "n", 1)} AS positive_pct,
                {rounded_ratio("100 * n_correct", "n", 1)} AS confidence_pct
            FROM nodes)"""
        return build_query(
            self.cells(), tree(self.criterion, 4), node_stats_cte, *parts
        )

    def nodes(self) -> str:
        return self.with_tree(
            """SELECT node_id, depth, feature, threshold, n, positives, impurity, prediction
            FROM described"""
        )

    def summary(self) -> str:
        positive_verdict, negative_verdict = self.verdicts
        return self.with_tree(
            GAINS,
            f"best AS (FROM gains QUALIFY {rank_by(self.score)} = 1)",
            f"""SELECT root.n, positives, positive_pct, best.feature AS top_feature,
                {self.score} AS top_score,
                (SELECT sum(n_correct) / sum(n) FROM nodes WHERE feature IS NULL) AS train_accuracy,
                if(positive_pct > 50, '{positive_verdict}', '{negative_verdict}') AS verdict
            FROM described root, best WHERE node_id = 1""",
        )

    def rules(self, output_columns: list[str]) -> str:
        value_lists_sql = ", ".join(
            f"list(value ORDER BY value) FILTER (admitted.feature = '{feature}') AS {alias}"
            for feature, alias in zip(self.features, output_columns)
        )
        return self.with_tree(
            """admitted AS (
                SELECT 1 AS node_id, feature, value, code FROM codes
                UNION ALL
                SELECT 2 * node_id + side, admitted.feature, value, code
                FROM admitted JOIN splits USING (node_id), unnest([0, 1]) sides(side)
                WHERE admitted.feature <> splits.feature OR side = (code > threshold)::INT)""",
            f"""SELECT node_id, {value_lists_sql}, n, prediction, confidence_pct
            FROM admitted JOIN described USING (node_id) WHERE described.feature IS NULL
            GROUP BY ALL""",
        )

    def scores(self) -> str:
        return self.with_tree(
            self.cells("asked", DEDUPLICATED_MESSAGES, "message_id"),
            "known AS (FROM asked JOIN codes USING (feature, value))",
            """walk AS (
                SELECT id, 1 AS node_id FROM known GROUP BY id HAVING count(*) = 4
                UNION ALL
                SELECT id, 2 * node_id + (code > threshold)::INT
                FROM walk JOIN splits USING (node_id) JOIN known USING (id, feature))""",
            "leaves AS (FROM walk JOIN described USING (node_id) WHERE feature IS NULL)",
            f"""SELECT message_id, node_id, prediction, positive_pct, confidence_pct
            FROM {DEDUPLICATED_MESSAGES} LEFT JOIN leaves ON id = message_id""",
        )


_RESTOCK = _DecisionQueries(
    name="restock",
    columns=f"""item_rows, sales_volume,
        CASE WHEN amount > 3000 THEN 'High' WHEN amount > 1000 THEN 'Medium'
            WHEN amount > 0 THEN 'Low' END AS profit_margin,
        CASE WHEN rating >= 4 THEN 'High' WHEN rating >= 3 THEN 'Medium'
            ELSE 'Low' END AS customer_demand,
        purchase_month, {season("Winter", "Spring", "Summer", "Fall")} AS seasonality,
        if(sales_volume <> 'Low' AND amount > 1000 AND rating >= 3, 'Yes', 'No') AS restock""",
    lookup=_VOLUMES,
    features=["sales_volume", "profit_margin", "customer_demand", "seasonality"],
    label="restock",
    positive="'Yes'",
    criterion="gini",
    score="gini_gain",
    verdicts=("expand_stock", "improve_products"),
)
PURCHASE_DECISION = _DecisionQueries(
    name="purchase",
    columns="""coalesce(category, 'Accessories') AS item_type,
        CASE WHEN amount > 2000 THEN 'High' WHEN amount > 500 THEN 'Medium'
            WHEN amount > 0 THEN 'Low' END AS price_range,
        payment_method AS payment_preference,
        CASE will_return WHEN 1 THEN 'Returning' WHEN 0 THEN 'New' END AS customer_type,
        if(rating >= 3.5 AND amount >= 100, 1, 0) AS will_buy""",
    lookup="item_categories",
    features=["item_type", "price_range", "payment_preference", "customer_type"],
    label="will_buy",
    positive="1",
    criterion="entropy",
    score="information_gain",
    verdicts=("keep_service", "improve_service"),
)
_PERIOD = season("Holiday_Season", "Spring_Season", "Summer_Season", "Fall_Season")
_SEASONAL = _DecisionQueries(
    name="seasonal",
    columns=f"""coalesce(category, 'Accessories') AS product_category,
        CASE WHEN amount > 3000 THEN 'Premium' WHEN amount > 1000 THEN 'Mid-Range'
            WHEN amount > 0 THEN 'Budget' END AS price_level,
        if(rating >= 4, if(will_return = 1, 'Loyal', 'Satisfied'),
            if(will_return = 1, 'Returning', 'New')) AS customer_segment,
        purchase_month, {_PERIOD} AS time_period,
        if(rating >= 4 AND amount > 1000 AND purchase_month IN (12, 1, 2, 6, 7, 8), 'High', 'Low')
            AS seasonal_trend""",
    lookup="item_categories",
    features=["product_category", "price_level", "customer_segment", "time_period"],
    label="seasonal_trend",
    positive="'High'",
    criterion="entropy",
    score="gain_ratio",
    verdicts=("develop_seasonal_lines", "rethink_seasonal_lines"),
)
_ALL = (_RESTOCK, PURCHASE_DECISION, _SEASONAL)

RESTOCK_FEATURES_SQL = _RESTOCK.derived()
PURCHASE_FEATURES_SQL = PURCHASE_DECISION.derived()
SEASONAL_FEATURES_SQL = _SEASONAL.derived()

RESTOCK_GINI_GAIN_SQL = _RESTOCK.gains("total_gini, weighted_gini, gini_gain AS gain")
PURCHASE_INFORMATION_GAIN_SQL = PURCHASE_DECISION.gains(
    "total_entropy, weighted_entropy, information_gain AS gain"
)
SEASONAL_GAIN_RATIO_SQL = _SEASONAL.gains(
    "information_gain AS gain, split_information, gain_ratio"
)

RESTOCK_TREE_SQL = _RESTOCK.nodes()
PURCHASE_TREE_SQL = PURCHASE_DECISION.nodes()
SEASONAL_TREE_SQL = _SEASONAL.nodes()

RESTOCK_TREE_RULES_SQL = _RESTOCK.rules(
    ["sales_volumes", "profit_margins", "customer_demands", "seasonalities"]
)
PURCHASE_TREE_RULES_SQL = PURCHASE_DECISION.rules(
    ["item_types", "price_ranges", "payment_preferences", "customer_types"]
)
SEASONAL_TREE_RULES_SQL = _SEASONAL.rules(
    ["product_categories", "price_levels", "customer_segments", "time_periods"]
)

RESTOCK_TREE_SCORES_SQL = _RESTOCK.scores()
PURCHASE_TREE_SCORES_SQL = PURCHASE_DECISION.scores()
SEASONAL_TREE_SCORES_SQL = _SEASONAL.scores()

RESTOCK_ANALYSIS_SQL = _RESTOCK.summary()
PURCHASE_ANALYSIS_SQL = PURCHASE_DECISION.summary()
SEASONAL_ANALYSIS_SQL = _SEASONAL.summary()

ITEM_RESTOCK_RANKING_SQL = f"""
    SELECT item, sales_volume, count(*) AS n, count(*) FILTER (restock = 'Yes') AS positives,
        {rounded_ratio("100 * positives", "n", 1)} AS positive_pct,
        (row_number() OVER (ORDER BY positives / n DESC, n DESC, item))::INT AS item_rank
    FROM ({_RESTOCK.derived(key="item")})
    WHERE item IS NOT NULL AND profit_margin IS NOT NULL AND seasonality IS NOT NULL
    GROUP BY item, sales_volume"""

_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{decision.name}' AS analysis, position, feature, value,
        label = {decision.positive} AS is_positive FROM {decision.name}_cells"""
    for decision in _ALL
)
_ALL_CELLS = [decision.cells(f"{decision.name}_cells") for decision in _ALL]

OUTCOME_OVERVIEW_SQL = build_query(
    *_ALL_CELLS,
    f"""SELECT analysis, count(*) AS n, count(*) FILTER (is_positive) AS positives,
        n - positives AS negatives, {rounded_ratio("100 * positives", "n", 1)} AS positive_pct
    FROM ({_OUTCOMES}) WHERE position = 0 GROUP BY analysis""",
)

OUTCOME_BY_FEATURE_SQL = build_query(
    *_ALL_CELLS,
    f"""SELECT analysis, feature, value AS feature_value, count(*) AS n,
        count(*) FILTER (is_positive) AS positives,
        {rounded_ratio("100 * positives", "n", 1)} AS positive_pct
    FROM ({_OUTCOMES}) GROUP BY analysis, feature, value""",
)
