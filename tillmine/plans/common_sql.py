"""Shared SQL fragments for the DuckDB reference queries.

The queries implement each result's definition as directly as SQL allows and are not tuned for
performance. They share no logic or constants with the Spark code they validate.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with NULL."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build an expression for the exact ratio of two counts, rounded half to even."""
    dividend = f"(({numerator})::HUGEINT * {10**decimals})"
    divisor = f"({denominator})::HUGEINT"
    twice_remainder = f"2 * ({dividend} % {divisor})"
    round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {dividend} // {divisor} % 2 = 1)"
    return f"(({dividend} // {divisor} + ({round_up})::INT) / {10**decimals})"


def day(expr: str) -> str:
    """Build an expression that parses a day-month-year string to a date, or NULL if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        AND {expr} NOT LIKE '%-0000' THEN try_strptime({expr}, '%d-%m-%Y')::DATE END)"""


def season(winter: str, spring: str, summer: str, fall: str) -> str:
    """Build an expression mapping `purchase_month` to a season; a NULL `purchase_date` is fall."""
    return f"""CASE WHEN purchase_month IN (12, 1, 2) THEN '{winter}'
        WHEN purchase_month IN (3, 4, 5) THEN '{spring}'
        WHEN purchase_month IN (6, 7, 8) THEN '{summer}'
        WHEN purchase_month IN (9, 10, 11) OR purchase_date IS NULL THEN '{fall}' END"""


def cleaned_table(table: str) -> str:
    """Build a subquery that replaces non-finite purchase amounts and ratings with NULL."""
    return f"""(SELECT * REPLACE ({finite_or_null("amount")} AS amount, {finite_or_null("rating")} AS rating)
        FROM {table})"""


def with_purchase_month(table: str) -> str:
    """Build a subquery that cleans a purchase table and adds `purchase_month`."""
    return f"(SELECT *, month({day('purchase_date')})::INT AS purchase_month FROM {cleaned_table(table)})"


DEDUPLICATED_MESSAGES = "(SELECT DISTINCT * FROM purchase_feed)"
LATEST_MESSAGES = """(SELECT * FROM purchase_feed
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY received_at DESC, message_id DESC) = 1)"""

SEGMENT_TYPE = """CASE WHEN round(avg_amount, 9) >= 80 AND round(avg_rating, 9) >= 4 THEN 'vip'
    WHEN round(avg_amount, 9) >= 80 THEN 'high_spend_unsatisfied'
    WHEN round(avg_rating, 9) >= 4 THEN 'loyal' ELSE 'needs_attention' END"""
CUSTOMER_MEANS = """customer_means AS (
    SELECT customer_id, count(*) AS n, avg(amount) AS avg_amount, avg(rating) AS avg_rating
    FROM purchases WHERE customer_id IS NOT NULL AND isfinite(amount) AND isfinite(rating)
    GROUP BY customer_id)"""


def unpivot_features(
    name: str, table: str, key: str, features: list[str], label: str
) -> str:
    """Build the long-format CTE `name(id, position, feature, value, label)`.

    Rows with a NULL feature or label are excluded.
    """
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in [*features, label]
    )
    return f"""{name} AS (
        SELECT {key} AS id, unnest(range({len(features)})) AS position,
            unnest({features}) AS feature, unnest([{", ".join(features)}]) AS value,
            {label} AS label
        FROM {table} WHERE {not_null_filter})"""


# All split metrics for each feature, computed from the long-format table `cells`.
GAINS = """
    shares AS (
        SELECT position, feature, value, label, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY feature, value) AS p
        FROM cells GROUP BY position, feature, value, label),
    by_value AS (
        SELECT position, feature, value, sum(n) AS n, -sum(p * log2(p)) AS entropy,
            1 - sum(p * p) AS gini, sum(n) / sum(sum(n)) OVER (PARTITION BY feature) AS w
        FROM shares GROUP BY position, feature, value),
    overall AS (
        SELECT -sum(p * log2(p)) AS total_entropy, 1 - sum(p * p) AS total_gini
        FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM cells GROUP BY label)),
    weighted AS (
        SELECT position, feature, sum(n)::BIGINT AS n, count(*) AS n_values,
            sum(w * entropy) AS weighted_entropy, sum(w * gini) AS weighted_gini,
            abs(sum(w * log2(w))) AS split_information
        FROM by_value GROUP BY position, feature),
    gains AS (
        SELECT *,
            if(total_entropy - weighted_entropy < 1e-12, 0, total_entropy - weighted_entropy)
                AS information_gain,
            if(total_gini - weighted_gini < 1e-12, 0, total_gini - weighted_gini) AS gini_gain,
            if(split_information = 0, 0, information_gain / split_information) AS gain_ratio
        FROM weighted, overall)"""


def rank_by(score_column: str) -> str:
    """Build an expression that ranks features by a column of `gains`, highest first."""
    return (
        f"(row_number() OVER (ORDER BY round({score_column}, 12) DESC, position))::INT"
    )


def tree(criterion: str, max_depth: int, trains: str = "true") -> str:
    """Build CTEs that fit a decision tree on the long-format table `cells`.

    `trains` is a SQL predicate on `id` that selects the training rows. Defines `codes`, `splits`,
    `visits` (every node on each row's decision path) and `nodes`.
    """
    impurity = {"gini": "1 - sum(p * p)", "entropy": "abs(sum(p * log2(p)))"}[criterion]
    level_ctes = [
        f"""
        tally_{depth} AS (
            SELECT node_id, position, feature, code, coded.label, count(*) AS n
            FROM at_{depth} JOIN coded USING (id) WHERE {trains} GROUP BY ALL),
        cuts_{depth} AS (
            SELECT node_id, position, feature,
                (code + lead(code) OVER (PARTITION BY node_id, feature ORDER BY code)) / 2
                    AS threshold
            FROM (SELECT DISTINCT node_id, position, feature, code FROM tally_{depth})
            WHERE node_id IN (
                SELECT node_id FROM tally_{depth} GROUP BY ALL HAVING count(DISTINCT label) > 1)
            QUALIFY threshold IS NOT NULL),
        sides_{depth} AS (
            SELECT node_id, position, feature, threshold, sum(n) AS n, {impurity} AS impurity
            FROM (
                SELECT *, n / sum(n) OVER (PARTITION BY node_id, feature, threshold, side) AS p
                FROM (
                    SELECT node_id, position, feature, threshold, code > threshold AS side, label,
                        sum(n) AS n
                    FROM cuts_{depth} JOIN tally_{depth} USING (node_id, position, feature)
                    GROUP BY ALL))
            GROUP BY node_id, position, feature, threshold, side),
        split_{depth} AS (
            SELECT node_id, feature, threshold FROM sides_{depth}
            GROUP BY node_id, position, feature, threshold
            QUALIFY row_number() OVER (
                PARTITION BY node_id
                ORDER BY round(sum(n * impurity) / sum(n), 12), position, threshold) = 1),
        at_{depth + 1} AS (
            SELECT id, coded.label, 2 * node_id + (code > threshold)::INT AS node_id
            FROM at_{depth} JOIN split_{depth} USING (node_id) JOIN coded USING (id, feature))"""
        for depth in range(max_depth)
    ]
    splits_sql = " UNION ALL ".join(f"FROM split_{depth}" for depth in range(max_depth))
    visits_sql = " UNION ALL ".join(
        f"SELECT *, {depth} AS depth FROM at_{depth}" for depth in range(max_depth + 1)
    )
    return f"""
        codes AS (
            SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
            FROM (SELECT DISTINCT feature, value FROM cells)),
        coded AS (FROM cells JOIN codes USING (feature, value)),
        at_0 AS (SELECT DISTINCT id, label, 1 AS node_id FROM cells),
        {",".join(level_ctes)},
        splits AS ({splits_sql}),
        visits AS ({visits_sql}),
        node_classes AS (
            SELECT node_id, depth, label, count(*) AS k,
                count(*) / sum(count(*)) OVER (PARTITION BY node_id) AS p
            FROM visits WHERE {trains} GROUP BY node_id, depth, label),
        nodes AS (
            FROM (
                SELECT node_id, depth, sum(k)::BIGINT AS n, {impurity} AS impurity,
                    first(label ORDER BY k DESC, label) AS prediction, max(k) AS n_correct,
                    map(list(label), list(k)) AS class_counts
                FROM node_classes GROUP BY node_id, depth)
            LEFT JOIN splits USING (node_id))"""
