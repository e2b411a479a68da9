"""DuckDB statements for the review queries."""

from __future__ import annotations

from tillmine.plans.common_sql import (
    GAINS,
    cleaned_table,
    unpivot_features,
    rank_by,
    rounded_ratio,
    build_query,
)

_REVIEWS = f"""reviews AS (
    SELECT row_id, coalesce(item, 'Unknown') AS item,
        coalesce(payment_method, 'Unknown') AS payment_method,
        coalesce(amount, median(amount) OVER (), 0) AS amount, rating,
        (rating >= 4)::INT AS high_rating
    FROM {cleaned_table("purchases")} WHERE rating IS NOT NULL)"""


def _round_to_cents(expr: str) -> str:
    return f"round_even(round(({expr}) * 100, 7), 0) / 100"


_SUMMARY = f"""
    means AS (
        SELECT count(*) AS n_reviews, sum(high_rating)::BIGINT AS n_high, avg(rating) AS rating,
            avg(amount) FILTER (high_rating = 1) AS high,
            avg(amount) FILTER (high_rating = 0) AS low
        FROM reviews HAVING n_reviews > 0),
    summary AS (
        SELECT n_reviews, n_high, {rounded_ratio("n_high", "n_reviews", 3)} AS high_rate,
            {_round_to_cents("rating")} AS avg_rating, {_round_to_cents("high")} AS high_avg_amount,
            {_round_to_cents("low")} AS low_avg_amount, {_round_to_cents("high - low")} AS mean_difference,
            if(high - low > 1e-9, 'positive', 'negative') AS impact
        FROM means)"""

_CATEGORIES = f"""categories AS (
    SELECT factor, factor_value, count(*) AS n_reviews,
        {rounded_ratio("sum(high_rating)", "n_reviews", 3)} AS high_rate,
        row_number() OVER (PARTITION BY factor ORDER BY high_rate DESC, factor_value) = 1 AS is_best
    FROM reviews UNPIVOT (factor_value FOR factor IN (item, payment_method))
    GROUP BY factor, factor_value)"""

_FACTORS = f"""{_REVIEWS}, {_SUMMARY}, {_CATEGORIES},
    deciles AS (
        SELECT quantile_cont(amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
        FROM reviews),
    binned AS (
        SELECT * REPLACE (len([cut FOR cut IN cuts IF amount > cut + 1e-9])::VARCHAR AS amount)
        FROM reviews, deciles),
    {unpivot_features("cells", "binned", "row_id", ["item", "payment_method", "amount"], "high_rating")},
    {GAINS},
    informations AS (
        SELECT feature AS factor, information_gain * ln(2) AS mutual_information,
            {rank_by("mutual_information")} AS factor_rank
        FROM gains),
    factors AS (
        SELECT factor, factor_rank, mutual_information, factor_value AS best_value,
            best.high_rate AS best_rate, mean_difference,
            CASE WHEN factor = 'item' THEN 'promote_item'
                WHEN factor = 'payment_method' THEN 'prefer_payment'
                WHEN impact = 'positive' THEN 'raise_order_value'
                ELSE 'review_order_value' END AS advice
        FROM informations LEFT JOIN (FROM categories WHERE is_best) best USING (factor)
        LEFT JOIN summary ON factor = 'amount')"""

REVIEW_ROWS_IMPUTED_SQL = build_query(_REVIEWS, "SELECT * FROM reviews")
REVIEW_SUMMARY_SQL = build_query(_REVIEWS, _SUMMARY, "SELECT * FROM summary")
REVIEW_CATEGORY_FACTORS_SQL = build_query(
    _REVIEWS, _CATEGORIES, "SELECT * FROM categories"
)
REVIEW_ANALYSIS_SQL = build_query(_FACTORS, "SELECT * FROM factors")

REVIEW_ADVICE_SQL = build_query(
    _FACTORS,
    """SELECT factor_rank AS advice_no, advice, factor, best_value AS subject,
        coalesce(best_rate, mean_difference) AS value
    FROM factors
    UNION ALL
    SELECT ((SELECT count(*) FROM factors) + place)::INT, tip, NULL, NULL, NULL
    FROM (VALUES (1, 'monitor'), (2, 'focus_marketing'), (3, 'measure')) tips(place, tip)""",
)
