"""DuckDB queries for each streaming job's expected result after all input is processed."""

from __future__ import annotations

from tillmine.plans.baskets_sql import PAIRS, RECEIPT_LINES
from tillmine.plans.common_sql import (
    DEDUPLICATED_MESSAGES,
    LATEST_MESSAGES,
    cleaned_table,
    day,
    rounded_ratio,
    build_query,
)
from tillmine.plans.decisions_sql import PURCHASE_DECISION
from tillmine.plans.loading_sql import CHECKED_RECORDS, PARSED_UPLOADS
from tillmine.plans.returns_sql import gaussian_scores_sql
from tillmine.plans.segments_sql import SEGMENT_SPACE, with_nearest_cluster

STREAM_UPLOAD_LOAD_SQL = build_query(
    PARSED_UPLOADS,
    CHECKED_RECORDS,
    """SELECT upload_id, upload_id IN (SELECT upload_id FROM recognised) AS recognised,
        count(record_no) - count(reason) AS n_accepted,
        count(*) FILTER (reason = 'too_long') AS n_too_long,
        count(*) FILTER (reason = 'bad_number') AS n_bad_number,
        count(*) FILTER (reason = 'bad_date') AS n_bad_date
    FROM files LEFT JOIN checked USING (upload_id) GROUP BY upload_id""",
)

STREAM_CUSTOMER_BASKETS_SQL = """
    SELECT customer_id, list_sort(list(DISTINCT item)) AS basket_items,
        count(DISTINCT item)::INT AS n_items,
        (n_items - count(DISTINCT item) FILTER (is_old))::INT AS n_added
    FROM (
        SELECT customer_id, item, true AS is_old FROM purchases
        UNION ALL SELECT customer_id, item, false FROM purchase_feed)
    WHERE customer_id IS NOT NULL AND item IS NOT NULL GROUP BY customer_id"""

STREAM_PAIR_RULES_SQL = build_query(
    RECEIPT_LINES,
    PAIRS,
    """SELECT item AS antecedent, other AS consequent, n_baskets, n_baskets / total AS support,
        confidence, lift
    FROM pairs WHERE 100 * n_baskets >= total AND 5 * n_baskets >= n_item""",
)

STREAM_RETURN_RATES_SQL = f"""
    SELECT dimension, dimension_value, count(*) AS n, sum(will_return)::BIGINT AS positives,
        {rounded_ratio("positives", "n", 3)} AS return_rate
    FROM {LATEST_MESSAGES} UNPIVOT (dimension_value FOR dimension IN (item, payment_method))
    WHERE isfinite(rating) AND isfinite(amount) AND will_return IN (0, 1)
    GROUP BY dimension, dimension_value"""

STREAM_RETURN_SCORES_SQL = gaussian_scores_sql(DEDUPLICATED_MESSAGES, "message_id")

STREAM_MONTHLY_REVIEWS_SQL = f"""
    SELECT date_trunc('month', {day("purchase_date")})::DATE AS month_start,
        coalesce(category, 'Accessories') AS category, count(*) AS n_reviews,
        count(*) FILTER (rating >= 4) AS n_high, {rounded_ratio("n_high", "n_reviews", 3)} AS high_rate,
        avg(rating) AS avg_rating
    FROM {LATEST_MESSAGES} LEFT JOIN item_categories USING (item)
    WHERE isfinite(rating) AND month_start IS NOT NULL GROUP BY 1, 2"""

STREAM_INFORMATION_GAIN_SQL = PURCHASE_DECISION.gains("n, information_gain AS gain")

STREAM_SEGMENT_MIX_SQL = build_query(
    SEGMENT_SPACE,
    f"""days AS (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, cluster_id,
            count(*) AS n, sum(squared_distance) AS inertia
        FROM {with_nearest_cluster(cleaned_table(DEDUPLICATED_MESSAGES))} WHERE cluster_id IS NOT NULL GROUP BY ALL)""",
    f"""SELECT received_day, cluster_id, n,
        {rounded_ratio("100 * n", "sum(n) OVER (PARTITION BY received_day)", 1)} AS share_pct, inertia
    FROM days""",
)
