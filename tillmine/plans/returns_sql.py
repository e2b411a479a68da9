"""DuckDB statements for the returning-customer queries that do not depend on a random split."""

from __future__ import annotations

from tillmine.plans.common_sql import (
    DEDUPLICATED_MESSAGES,
    cleaned_table,
    rounded_ratio,
    build_query,
)

_LABELLED = """labelled AS (
    SELECT *,
        CASE WHEN amount <= 0 THEN NULL WHEN amount <= 50 THEN 'Low'
            WHEN amount <= 100 THEN 'Medium' WHEN amount <= 200 THEN 'High'
            WHEN amount <= 1000 THEN 'Very high' END AS spend_band,
        CASE WHEN rating <= 0 THEN NULL WHEN rating <= 3 THEN 'Low' WHEN rating <= 4 THEN 'Medium'
            WHEN rating <= 5 THEN 'High' END AS rating_band
    FROM purchases WHERE isfinite(rating) AND isfinite(amount) AND will_return IN (0, 1))"""

_TRAINING = f"""{_LABELLED},
    training AS (FROM labelled WHERE item IS NOT NULL AND payment_method IS NOT NULL),
    item_codes AS (
        SELECT item, row_number() OVER (ORDER BY item) - 1 AS item_code
        FROM training GROUP BY item),
    payment_codes AS (
        SELECT payment_method, row_number() OVER (ORDER BY payment_method) - 1 AS payment_code
        FROM training GROUP BY payment_method)"""


def _encode_features(table: str, columns: str) -> str:
    """Build SQL that encodes and unpivots the features of `table` into `(feature, x)` rows."""
    return f"""
        SELECT {columns}, unnest(['rating', 'amount', 'item', 'payment_method']) AS feature,
            unnest([rating, amount, item_code, payment_code]) AS x
        FROM {table} LEFT JOIN item_codes USING (item)
            LEFT JOIN payment_codes USING (payment_method)"""


# Fit one Gaussian naive Bayes model per fold of `taught(fold, will_return, feature, x)`.
_MODEL = """
    scaling AS (
        SELECT fold, feature, count(*) AS total, if(min(x) < max(x), avg(x), min(x)) AS scale_mean,
            if(min(x) < max(x), stddev_pop(x), 1) AS scale_deviation
        FROM taught GROUP BY ALL),
    model AS (
        SELECT fold, will_return, feature, scale_mean, scale_deviation, count(*) AS n,
            count(*) / any_value(total) AS prior_share,
            avg((x - scale_mean) / scale_deviation) AS class_mean,
            var_pop((x - scale_mean) / scale_deviation) + 1e-9 AS class_variance
        FROM taught JOIN scaling USING (fold, feature) GROUP BY ALL)"""

# Score each id in `asked(fold, id, feature, x)` with its fold's model.
# Ids with missing features are skipped.
_PREDICTIONS = """
    log_scores AS (
        SELECT id, will_return, ln(any_value(prior_share)) - 0.5 * sum(
            ln(2 * pi() * class_variance)
            + pow((x - scale_mean) / scale_deviation - class_mean, 2) / class_variance
            ORDER BY feature) AS score
        FROM asked JOIN model USING (fold, feature) GROUP BY ALL HAVING count(x) = 4),
    verdicts AS (
        SELECT id, first(will_return ORDER BY score DESC, will_return) AS predicted,
            sum(will_return * exp(score - best)) / sum(exp(score - best)) AS posterior
        FROM (SELECT *, max(score) OVER (PARTITION BY id) AS best FROM log_scores) GROUP BY id)"""

_FULL_MODEL = f"{_TRAINING}, taught AS ({_encode_features('training', '0 AS fold, will_return')}), {_MODEL}"

# Accuracy and weighted precision, recall and F1 per fold of `outcomes(fold, actual, predicted)`.
_METRICS = """
    class_scores AS (
        SELECT fold, count(*) FILTER (actual = class) AS size,
            count(*) FILTER (actual = class AND predicted = class) AS hits,
            coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
            coalesce(hits / nullif(size, 0), 0) AS r
        FROM outcomes, unnest([0, 1]) classes(class) GROUP BY fold, class),
    metrics AS (
        SELECT fold, sum(size)::BIGINT AS n, sum(hits) / n AS accuracy,
            sum(size * p) / n AS weighted_precision, sum(size * r) / n AS weighted_recall,
            sum(size * coalesce(2 * p * r / nullif(p + r, 0), 0)) / n AS weighted_f1
        FROM class_scores GROUP BY fold)"""

_RULE_OUTCOMES = f"""{_LABELLED},
    outcomes AS (
        SELECT 0 AS fold, will_return AS actual,
            (rating >= 4 AND amount >= 0.8 * avg(amount) OVER ())::INT AS predicted
        FROM labelled)"""

_PROBABILITY_TABLES = f"""{_TRAINING},
    classes AS (
        SELECT will_return, count(*) AS size, size / sum(size) OVER () AS prior_share
        FROM training GROUP BY will_return),
    texts AS (
        SELECT feature, feature_value, will_return, count(*) AS k
        FROM training UNPIVOT (feature_value FOR feature IN (item, payment_method)) GROUP BY ALL),
    probabilities AS (
        SELECT feature, feature_value, will_return, coalesce(k, 0) AS n, n / size AS probability
        FROM (SELECT DISTINCT feature, feature_value FROM texts) CROSS JOIN classes
        LEFT JOIN texts USING (feature, feature_value, will_return)),
    moments AS (
        SELECT feature, will_return, size AS n, prior_share, avg(x) AS class_mean,
            if(size > 1 AND min(x) = max(x), 0, stddev_samp(x)) AS class_deviation
        FROM (FROM training UNPIVOT (x FOR feature IN (rating, amount)))
        JOIN classes USING (will_return) GROUP BY feature, will_return, size, prior_share)"""

_RATES = f"""{_LABELLED},
    rates AS (
        SELECT dimension, dimension_value, count(*) AS n, sum(will_return)::BIGINT AS positives,
            {rounded_ratio("positives", "n", 3)} AS return_rate
        FROM labelled UNPIVOT (
            dimension_value FOR dimension IN (item, payment_method, spend_band, rating_band))
        GROUP BY dimension, dimension_value)"""


def gaussian_scores_sql(table: str, key: str) -> str:
    """Build SQL that scores `table` with the model trained on all labelled purchases."""
    return build_query(
        _FULL_MODEL,
        f"asked AS ({_encode_features(cleaned_table(table), f'0 AS fold, {key} AS id')})",
        _PREDICTIONS,
        f"""SELECT {key}, predicted, if(posterior < 1e-12, 0, posterior) AS return_probability
        FROM {table} LEFT JOIN verdicts ON id = {key}""",
    )


RETURN_LABEL_FALLBACK_SQL = f"""
    SELECT row_id, coalesce(rating >= 4 AND amount >= amount_threshold, false)::INT AS will_return,
        amount_threshold
    FROM (SELECT *, 0.8 * avg(amount) OVER () AS amount_threshold
        FROM {cleaned_table("outlet_purchases")})"""

CONFUSION_MATRIX_SQL = build_query(
    _RULE_OUTCOMES,
    "seen AS (SELECT actual AS label FROM outcomes UNION SELECT predicted FROM outcomes)",
    """SELECT a.label AS actual, p.label AS predicted,
        (SELECT count(*) FROM outcomes o WHERE o.actual = a.label AND o.predicted = p.label) AS n
    FROM seen a, seen p""",
)

CLASSIFICATION_METRICS_SQL = build_query(
    _RULE_OUTCOMES, _METRICS, "SELECT * EXCLUDE (fold) FROM metrics"
)

GAUSSIAN_NB_MODEL_SQL = build_query(_FULL_MODEL, "SELECT * EXCLUDE (fold) FROM model")

GAUSSIAN_NB_SCORES_SQL = gaussian_scores_sql("outlet_purchases", "row_id")

RETURN_CROSS_VALIDATION_SQL = build_query(
    _TRAINING,
    "folded AS (SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold FROM training)",
    f"asked AS ({_encode_features('folded', 'fold, row_id AS id, will_return AS actual')})",
    """taught AS (
        SELECT other::INT AS fold, actual AS will_return, feature, x
        FROM asked JOIN range(5) folds(other) ON other <> fold)""",
    _MODEL,
    _PREDICTIONS,
    """outcomes AS (
        SELECT fold, will_return AS actual, predicted FROM folded JOIN verdicts ON id = row_id)""",
    _METRICS,
    """SELECT fold, (SELECT count(*) FROM training) - n AS n_train, n AS n_test,
        * EXCLUDE (fold, n)
    FROM metrics""",
)

RETURN_CATEGORY_PROBABILITIES_SQL = build_query(
    _PROBABILITY_TABLES, "SELECT * FROM probabilities"
)

RETURN_CLASS_MOMENTS_SQL = build_query(_PROBABILITY_TABLES, "SELECT * FROM moments")

MIXED_NB_SCORES_SQL = build_query(
    _PROBABILITY_TABLES,
    f"messages AS (SELECT * EXCLUDE (will_return) FROM {cleaned_table(DEDUPLICATED_MESSAGES)})",
    """factors AS (
        SELECT message_id, will_return, prior_share AS factor FROM messages, classes
        UNION ALL
        SELECT message_id, will_return, coalesce(probability, 0.01)
        FROM (FROM messages UNPIVOT (feature_value FOR feature IN (item, payment_method)))
        CROSS JOIN classes LEFT JOIN probabilities USING (feature, feature_value, will_return)
        UNION ALL
        SELECT message_id, will_return, exp(-0.5 * pow((x - class_mean) / class_deviation, 2))
            / (class_deviation * sqrt(2 * pi()))
        FROM (FROM messages UNPIVOT (x FOR feature IN (rating, amount)))
        JOIN moments USING (feature) WHERE class_deviation > 0)""",
    """scores AS (
        SELECT message_id, will_return, product(factor) AS score
        FROM factors GROUP BY ALL HAVING score >= 1e-300)""",
    """SELECT message_id, coalesce(max(score) FILTER (will_return = 0), 0) AS score_0,
        coalesce(max(score) FILTER (will_return = 1), 0) AS score_1,
        (score_1 > score_0)::INT AS predicted
    FROM messages LEFT JOIN scores USING (message_id) GROUP BY message_id""",
)

RETURN_INSIGHTS_SQL = build_query(
    _RATES,
    """SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY
        if(dimension LIKE '%band',
            list_position(['Low', 'Medium', 'High', 'Very high'], dimension_value), 0),
        return_rate DESC, dimension_value))::INT AS value_rank
    FROM rates""",
)

RETURN_ADVICE_SQL = build_query(
    _RATES,
    """wanted(finding, dimension, direction) AS (VALUES
        ('best_item', 'item', -1), ('worst_item', 'item', 1),
        ('best_payment', 'payment_method', -1), ('strategy', 'item', -1))""",
    """(SELECT finding,
        if(finding = 'strategy', if(return_rate > 0.7, 'grow', 'improve'), dimension_value)
            AS subject,
        return_rate
    FROM wanted JOIN rates USING (dimension)
    QUALIFY row_number() OVER (
        PARTITION BY finding ORDER BY direction * return_rate, dimension_value) = 1)
    UNION ALL
    SELECT 'rating_target', 'High', coalesce(max(return_rate), 0)
    FROM rates WHERE dimension = 'rating_band' AND dimension_value = 'High'""",
)

RETURN_RULES_SQL = build_query(
    _LABELLED,
    """matches AS (
        SELECT will_return, list_where(
            ['item=' || item, 'payment_method=' || payment_method,
                'spend_band=' || spend_band, 'rating_band=' || rating_band],
            [mask & bit > 0 FOR bit IN [1, 2, 4, 8]]) AS conditions
        FROM labelled, range(1, 16) masks(mask))""",
    "totals AS (SELECT count(*) AS all_rows, sum(will_return) AS all_positives FROM labelled)",
    """SELECT conditions, count(*) AS n, sum(will_return)::BIGINT AS positives,
        positives / all_rows AS support, positives / n AS confidence,
        confidence / (all_positives / all_rows) AS lift
    FROM matches, totals WHERE list_count(conditions) = len(conditions)
    GROUP BY conditions, all_rows, all_positives
    HAVING 100 * positives >= all_rows AND 5 * positives >= 2 * n""",
)
