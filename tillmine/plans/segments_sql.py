"""DuckDB statements for the segment queries that do not depend on random initialisation."""

from __future__ import annotations

from tillmine.plans.common_sql import (
    CUSTOMER_MEANS,
    SEGMENT_TYPE,
    cleaned_table,
    build_query,
)

# Purchases with finite features, the features' standard deviations, and the current centroids.
SEGMENT_SPACE = """
    points AS (SELECT amount, rating FROM purchases WHERE isfinite(amount) AND isfinite(rating)),
    space AS (
        SELECT if(min(amount) < max(amount), stddev_pop(amount), 1) AS amount_scale,
            if(min(rating) < max(rating), stddev_pop(rating), 1) AS rating_scale,
            [[20, 2], [60, 4.7], [900, 2.3], [1500, 4.4]]::DOUBLE[][] AS centers
        FROM points)"""

_DISTANCES = """[pow((amount - c[1]) / amount_scale, 2) + pow((rating - c[2]) / rating_scale, 2)
    FOR c IN centers]"""


def with_nearest_cluster(table: str, centers: str = "space") -> str:
    """Build a subquery that adds the nearest centroid's `cluster_id` and `squared_distance`."""
    return f"""(
        SELECT *, list_min(distances) AS squared_distance,
            if(squared_distance IS NULL, NULL, list_position(distances, squared_distance) - 1)
                AS cluster_id
        FROM (SELECT *, {_DISTANCES} AS distances FROM {table}, {centers}))"""


SEGMENT_ASSIGN_CENTERS_SQL = build_query(
    SEGMENT_SPACE,
    f"SELECT row_id, cluster_id, squared_distance FROM {with_nearest_cluster(cleaned_table('outlet_purchases'))}",
)

SEGMENT_REFINE_SQL = build_query(
    SEGMENT_SPACE,
    """constants AS (
        SELECT if(min(amount) = max(amount), min(amount), NULL) AS one_amount,
            if(min(rating) = max(rating), min(rating), NULL) AS one_rating
        FROM points)""",
    f"""steps AS (
        SELECT 1 AS step, amount_scale, rating_scale,
            [[coalesce(one_amount, c[1]), coalesce(one_rating, c[2])] FOR c IN centers] AS centers
        FROM space, constants
        UNION ALL
        SELECT step + 1, amount_scale, rating_scale,
            [coalesce(means[i], centers[i + 1]) FOR i IN [0, 1, 2, 3]] AS moved
        FROM (
            SELECT step, amount_scale, rating_scale, centers,
                map(list(cluster_id), list(mean)) AS means
            FROM (
                SELECT step, amount_scale, rating_scale, centers, cluster_id,
                    [avg(amount ORDER BY amount), avg(rating ORDER BY rating)] AS mean
                FROM {with_nearest_cluster("points", "steps")} GROUP BY ALL)
            GROUP BY ALL)
        WHERE moved <> centers AND step < 300)""",
    f"""clusters AS (
        SELECT cluster_id, count(*) AS n, avg(amount) AS avg_amount, avg(rating) AS avg_rating,
            n * (var_pop(amount / amount_scale) + var_pop(rating / rating_scale)) AS inertia
        FROM {with_nearest_cluster("points", "(FROM steps ORDER BY step DESC LIMIT 1)")} GROUP BY cluster_id)""",
    f"SELECT *, {SEGMENT_TYPE} AS segment_type FROM clusters",
)

CUSTOMER_TYPES_SQL = build_query(
    CUSTOMER_MEANS,
    f"""SELECT *, {SEGMENT_TYPE} AS segment_type,
        CASE segment_type WHEN 'vip' THEN 'premium_service' WHEN 'loyal' THEN 'retain'
            WHEN 'high_spend_unsatisfied' THEN 'improve_service' ELSE 'engage' END AS strategy
    FROM customer_means""",
)
