"""DuckDB SQL for the queries on shop visits and daily store reports."""

from __future__ import annotations

from tillmine.plans.common_sql import (
    GAINS,
    finite_or_null,
    unpivot_features,
    rank_by,
    build_query,
    tree,
)

_FEATURES = [
    "channel",
    "time_of_day",
    "weather",
    "companion",
    "promotion",
    "loyalty_tier",
    "fitting_room",
    "card_colour",
    "store_code",
    "currency",
]
_ATTRIBUTES = [
    "footfall",
    "staff_hours",
    "promo_spend",
    "discount_pct",
    "stock_gaps",
    "mean_rating",
    "floor_area",
    "rain_mm",
    "meter_reading",
    "tax_rate",
    "legacy_score",
]
_VISIT_CELLS = unpivot_features(
    "cells", "shop_visits", "visit_id", _FEATURES, "outcome"
)

IMPURITY_DETAILS_SQL = build_query(
    _VISIT_CELLS,
    """counts AS (
        SELECT feature, value, label, count(*) AS k FROM cells GROUP BY ALL
        UNION ALL SELECT '*', '*', label, count(*) FROM cells WHERE position = 0 GROUP BY label)""",
    """SELECT feature, value AS feature_value, sum(k)::BIGINT AS n,
        list(label ORDER BY label) AS classes, list(k ORDER BY label) AS class_counts,
        abs(sum(p * log2(p))) AS entropy, 1 - sum(p * p) AS gini
    FROM (SELECT *, k / sum(k) OVER (PARTITION BY feature, value) AS p FROM counts)
    GROUP BY feature, value""",
)

DECISION_TABLE_GAINS_SQL = build_query(
    _VISIT_CELLS,
    GAINS,
    f"""SELECT feature, n_values, information_gain, gini_gain, split_information, gain_ratio,
        {rank_by("information_gain")} AS gain_rank, {rank_by("gini_gain")} AS gini_rank,
        {rank_by("gain_ratio")} AS ratio_rank
    FROM gains""",
)

DECISION_TABLE_TREE_SQL = build_query(
    _VISIT_CELLS,
    tree("gini", 4),
    "SELECT node_id, depth, feature, threshold, n, impurity, prediction, n_correct FROM nodes",
)


def _depth_validation_sql(criterion: str) -> str:
    return build_query(
        _VISIT_CELLS,
        tree(criterion, 6, trains="id % 5 <> 0"),
        f"""SELECT '{criterion}' AS criterion, max_depth::INT AS max_depth,
            count(*) FILTER (id % 5 <> 0) AS n_train, count(*) FILTER (id % 5 = 0) AS n_test,
            count(DISTINCT node_id)::INT AS n_leaves,
            avg((label = prediction)::INT) FILTER (id % 5 <> 0) AS train_accuracy,
            avg((label = prediction)::INT) FILTER (id % 5 = 0) AS test_accuracy
        FROM visits JOIN nodes USING (node_id, depth) JOIN range(1, 7) limits(max_depth)
            ON depth = max_depth OR (depth < max_depth AND feature IS NULL)
        GROUP BY max_depth""",
    )


TREE_DEPTH_VALIDATION_SQL = (
    f"({_depth_validation_sql('gini')}) UNION ALL ({_depth_validation_sql('entropy')})"
)


def _selection_step_ctes(step: int) -> str:
    """Build `pick_<step>` (the next feature) and `so_far_<step>` (selected values per row)."""
    return f"""
        joint_{step} AS (
            SELECT position, feature, list_append(picked, value) AS combination, label,
                count(*) AS k, any_value(known) AS known
            FROM so_far_{step - 1} JOIN cells USING (id) GROUP BY ALL),
        pick_{step} AS (
            SELECT {step} AS step_no, feature, sum(term) AS joint_information,
                count(DISTINCT combination) AS n_combinations
            FROM (
                SELECT *, sum(k) OVER (PARTITION BY feature) AS n, k / n * ln(k * n / (
                    sum(k) OVER (PARTITION BY feature, combination)
                    * sum(k) OVER (PARTITION BY feature, label))) AS term
                FROM joint_{step})
            GROUP BY position, feature HAVING joint_information - any_value(known) >= 1e-12
            ORDER BY round(joint_information, 12) DESC, position LIMIT 1),
        so_far_{step} AS (
            SELECT id, list_append(picked, value) AS picked, joint_information AS known
            FROM so_far_{step - 1} JOIN cells USING (id) JOIN pick_{step} USING (feature))"""


CORE_ATTRIBUTE_SELECTION_SQL = build_query(
    _VISIT_CELLS,
    "so_far_0 AS (SELECT DISTINCT id, []::VARCHAR[] AS picked, 0.0::DOUBLE AS known FROM cells)",
    *map(_selection_step_ctes, range(1, 6)),
    " UNION ALL ".join(f"SELECT * FROM pick_{step}" for step in range(1, 6)),
)

_CORRELATIONS = f"""
    readings AS (
        SELECT report_id, high_revenue, unnest(range({len(_ATTRIBUTES)})) AS position,
            unnest({_ATTRIBUTES}) AS attribute,
            unnest([{", ".join(finite_or_null(f"{name}::DOUBLE") for name in _ATTRIBUTES)}]) AS x
        FROM store_days),
    correlations AS (
        SELECT attribute, count(*) AS n_pairs,
            if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
        FROM (
            SELECT attribute, x - min(x) OVER (PARTITION BY attribute) AS x, high_revenue AS y
            FROM readings WHERE x IS NOT NULL AND high_revenue IS NOT NULL)
        GROUP BY attribute),
    ranked AS (
        SELECT attribute, coalesce(n_pairs, 0) AS n_pairs, correlation, (row_number() OVER (
            ORDER BY round(abs(correlation), 9) DESC NULLS LAST,
                list_position({_ATTRIBUTES}, attribute)))::INT AS attribute_rank
        FROM unnest({_ATTRIBUTES}) attributes(attribute)
        LEFT JOIN correlations USING (attribute))"""

CORRELATION_RANK_SQL = build_query(_CORRELATIONS, "SELECT * FROM ranked")

REDUCE_ATTRIBUTES_SQL = build_query(
    _CORRELATIONS,
    """SELECT report_id, high_revenue, list(attribute ORDER BY attribute_rank) AS attribute_names,
        list(x ORDER BY attribute_rank) AS attribute_values
    FROM readings JOIN ranked USING (attribute) WHERE attribute_rank <= 5 GROUP BY ALL""",
)
