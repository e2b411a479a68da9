"""DuckDB statements for the loading queries."""

from __future__ import annotations

from tillmine.plans.baskets_sql import BASKET_RECOMMENDATIONS_SQL
from tillmine.plans.common_sql import (
    LATEST_MESSAGES,
    with_purchase_month,
    day,
    finite_or_null,
    build_query,
)
from tillmine.plans.returns_sql import GAUSSIAN_NB_SCORES_SQL
from tillmine.plans.segments_sql import CUSTOMER_TYPES_SQL

_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_QUOTED = '"(?:[^"]|"")*"'
# A field is quoted, unquoted or empty; any character except a quote may follow a closing quote.
_FIELD = rf'(?:{_QUOTED})?(?:[^",\r\n][^,\r\n]*)?'

# Parse each file into a `header` and `records` (lists of fields, with NULL for missing values).
PARSED_UPLOADS = rf"""
    files AS (
        SELECT upload_id, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body,
            NOT regexp_full_match(body, '{_FIELD}(?:[,\r\n]{_FIELD})*') AS is_broken,
            [line FOR line IN regexp_extract_all(body, '{_FIELD}(?:,{_FIELD})*')
                IF line <> '' AND NOT is_broken] AS lines
        FROM csv_uploads),
    lines AS (
        SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM files),
    parsed AS (
        SELECT upload_id, record_no, line, [
            replace(regexp_extract(f, '^{_QUOTED}')[2:-2], '""', '"')
                || regexp_replace(f, '^{_QUOTED}', '')
            FOR f IN regexp_extract_all(',' || line, ',({_FIELD})', 1)] AS fields
        FROM lines),
    headers AS (SELECT upload_id, fields AS header FROM parsed WHERE record_no = 0),
    records AS (
        SELECT upload_id, record_no, line, header, len(fields) > len(header) AS too_long,
            [if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f) FOR f IN fields] AS cells
        FROM parsed JOIN headers USING (upload_id) WHERE record_no > 0),
    known_headers(name, title) AS (VALUES
        ('customer_id', 'Customer Reference ID'), ('item', 'Item Purchased'),
        ('amount', 'Purchase Amount (USD)'), ('purchase_date', 'Date Purchase'),
        ('rating', 'Review Rating'), ('payment_method', 'Payment Method'),
        ('will_return', 'Will_Return'), ('amount_stray', 'Purchase Amount (USD')),
    recognised AS (
        SELECT upload_id, list(name) AS names
        FROM headers JOIN known_headers ON list_contains(header, title) GROUP BY upload_id)"""

CHECKED_RECORDS = f"""
    texts AS (
        SELECT upload_id, record_no, line, too_long,
            cells[list_position(header, 'Customer Reference ID')] AS customer_id,
            cells[list_position(header, 'Item Purchased')] AS item,
            cells[list_position(header, 'Purchase Amount (USD)')] AS amount,
            cells[list_position(header, 'Date Purchase')] AS purchase_date,
            cells[list_position(header, 'Review Rating')] AS rating,
            cells[list_position(header, 'Payment Method')] AS payment_method,
            cells[list_position(header, 'Will_Return')] AS will_return,
            cells[list_position(header, 'Purchase Amount (USD')] AS amount_stray
        FROM records SEMI JOIN recognised USING (upload_id)),
    checked AS (
        SELECT *, CASE WHEN too_long THEN 'too_long'
            WHEN NOT regexp_full_match(customer_id, {_INTEGER})
                OR NOT regexp_full_match(will_return, {_INTEGER})
                OR (customer_id IS NOT NULL AND try_cast(customer_id AS BIGINT) IS NULL)
                OR (will_return IS NOT NULL AND try_cast(will_return AS INT) IS NULL)
                OR NOT regexp_full_match(amount, {_DECIMAL})
                OR NOT regexp_full_match(amount_stray, {_DECIMAL})
                OR NOT regexp_full_match(rating, {_DECIMAL}) THEN 'bad_number'
            WHEN purchase_date IS NOT NULL AND {day("purchase_date")} IS NULL THEN 'bad_date'
            END AS reason
        FROM texts)"""

CSV_UPLOAD_LOAD_SQL = build_query(
    PARSED_UPLOADS,
    CHECKED_RECORDS,
    f"""SELECT upload_id, try_cast(customer_id AS BIGINT) AS customer_id, item,
        try_cast(amount AS DOUBLE) AS amount, {day("purchase_date")} AS purchase_date,
        try_cast(rating AS DOUBLE) AS rating, payment_method,
        try_cast(will_return AS INT) AS will_return,
        try_cast(amount_stray AS DOUBLE) AS amount_stray
    FROM checked WHERE reason IS NULL""",
)

CSV_UPLOAD_REJECTS_SQL = build_query(
    PARSED_UPLOADS,
    CHECKED_RECORDS,
    """SELECT upload_id, record_no, line AS record, reason
    FROM checked WHERE reason IS NOT NULL
    UNION ALL SELECT upload_id, NULL, NULL, 'broken' FROM files WHERE is_broken""",
)

UPLOAD_READINESS_SQL = build_query(
    PARSED_UPLOADS,
    """needs(analysis, needed) AS (VALUES
        ('basket', ['customer_id', 'item']), ('segment', ['amount', 'rating']),
        ('return', ['amount', 'item', 'payment_method', 'rating']),
        ('restock', ['amount', 'item', 'rating']),
        ('purchase', ['amount', 'item', 'payment_method', 'rating', 'will_return']),
        ('seasonal', ['amount', 'item', 'rating', 'will_return']), ('review', ['rating']))""",
    """SELECT upload_id, analysis, greatest(len(lines) - 1, 0) AS n_records,
        if(analysis = 'basket' AND list_has_all(header, ['transaction_id', 'item']), [],
            [name FOR name IN needed IF NOT list_contains(coalesce(names, []), name)])
            AS missing_columns,
        CASE WHEN n_records = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_columns'
            ELSE 'ready' END AS status
    FROM files LEFT JOIN headers USING (upload_id) LEFT JOIN recognised USING (upload_id), needs""",
)

UPLOAD_SCHEMA_INFERENCE_SQL = build_query(
    PARSED_UPLOADS,
    """titles AS (
        SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS title
        FROM headers)""",
    """column_cells AS (
        SELECT upload_id, column_no, title, record_no, cells[column_no] AS cell
        FROM titles LEFT JOIN (FROM records WHERE NOT too_long) USING (upload_id))""",
    f"""SELECT upload_id, column_no, title AS header,
        CASE WHEN count(record_no) = 0 THEN 'text'
            WHEN bool_and(coalesce(regexp_full_match(cell, {_INTEGER}), false)) THEN 'integer'
            WHEN bool_and(coalesce(regexp_full_match(cell, {_DECIMAL}), true)) THEN 'float'
            ELSE 'text' END AS inferred_type,
        count(cell) AS n_values, count(record_no) - count(cell) AS n_missing
    FROM column_cells GROUP BY upload_id, column_no, title""",
)

UPLOAD_BASKET_SETTINGS_SQL = build_query(
    PARSED_UPLOADS,
    """layouts(key_column, key_title, item_title) AS (VALUES
        ('customer_id', 'Customer Reference ID', 'Item Purchased'),
        ('transaction_id', 'transaction_id', 'item'))""",
    """chosen AS (
        SELECT upload_id, key_column, key_title, item_title
        FROM headers JOIN layouts ON list_has_all(header, [key_title, item_title])
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY key_column) = 1)""",
    """pairs AS (
        SELECT upload_id, cells[list_position(header, key_title)] AS basket,
            cells[list_position(header, item_title)] AS item
        FROM records JOIN chosen USING (upload_id)
        WHERE NOT too_long AND basket IS NOT NULL AND item IS NOT NULL)""",
    """SELECT upload_id, key_column, count(DISTINCT basket) AS n_baskets,
        count(DISTINCT item) AS n_items,
        CASE WHEN n_baskets >= 50 THEN 0.2 WHEN n_baskets >= 3 THEN 0.06
            WHEN n_baskets >= 1 THEN 0.02 END::DOUBLE AS support_used
    FROM chosen LEFT JOIN pairs USING (upload_id) GROUP BY upload_id, key_column""",
)

AMOUNT_REPAIR_SQL = build_query(
    f"""prices AS (
        SELECT row_id, {finite_or_null("amount")} AS own, {finite_or_null("amount_stray")} AS stray
        FROM purchases)""",
    """SELECT row_id, coalesce(own, stray) AS amount,
        CASE WHEN own IS NOT NULL THEN 'amount' WHEN stray IS NOT NULL THEN 'stray'
            ELSE 'missing' END AS amount_origin,
        coalesce(own <> stray, false) AS conflict
    FROM prices""",
)

PURCHASE_FEED_MERGE_SQL = f"""
    SELECT *, 'kept' AS change_kind FROM purchases ANTI JOIN purchase_feed USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (message_id, received_at),
        if(row_id IN (SELECT row_id FROM purchases), 'updated', 'inserted')
    FROM {LATEST_MESSAGES}"""

RUN_ANALYSES_SQL = build_query(
    f"""usable AS (
        SELECT *, purchase_date IS NULL OR purchase_month IS NOT NULL AS dated,
            amount IS NOT NULL AND rating IS NOT NULL AS rated,
            payment_method IS NOT NULL AND will_return IN (0, 1) AS labelled
        FROM {with_purchase_month("purchases")})""",
    """totals AS (
        SELECT count(*) AS rows_in,
            count(*) FILTER (customer_id IS NOT NULL AND item IS NOT NULL) AS basket,
            count(*) FILTER (rated) AS segment,
            count(*) FILTER (rated AND labelled AND item IS NOT NULL) AS "return",
            count(*) FILTER (item IS NOT NULL AND amount > 0 AND dated) AS restock,
            count(*) FILTER (amount > 0 AND labelled) AS purchase,
            count(*) FILTER (amount > 0 AND dated) AS seasonal,
            count(rating) AS review
        FROM usable)""",
    """SELECT analysis, rows_in, rows_used, if(rows_used = 0, 'no_rows', 'done') AS status
    FROM totals UNPIVOT (rows_used FOR analysis IN (COLUMNS(* EXCLUDE (rows_in))))""",
)

# Shadow the source tables of three reused statements with CTEs over the merged purchases.
CUSTOMER_ACTION_LIST_SQL = f"""
    WITH merged AS (
        SELECT * REPLACE (coalesce({finite_or_null("amount")}, {finite_or_null("amount_stray")}) AS amount)
        FROM ({PURCHASE_FEED_MERGE_SQL}))
    FROM (
        WITH purchases AS (FROM merged), outlet_purchases AS (FROM merged),
        customers AS (
            SELECT customer_id, count(*) AS n_purchases, count(return_probability) AS n_scored,
                avg(return_probability) AS return_probability
            FROM merged JOIN ({GAUSSIAN_NB_SCORES_SQL}) USING (row_id)
            WHERE customer_id IS NOT NULL GROUP BY customer_id),
        offers AS (
            SELECT customer_id, list(item ORDER BY item_rank) AS items
            FROM ({BASKET_RECOMMENDATIONS_SQL}) GROUP BY customer_id)
        SELECT customer_id, n_purchases, segment_type, strategy, n_scored, return_probability,
            coalesce(items, []) AS offer_items
        FROM customers LEFT JOIN ({CUSTOMER_TYPES_SQL}) USING (customer_id)
            LEFT JOIN offers USING (customer_id))"""
