"""DuckDB statements for the preparation queries."""

from __future__ import annotations

from tillmine.plans.common_sql import cleaned_table, finite_or_null, build_query

_PROFILED_COLUMNS = {
    "customer_id": ("customer_id", True),
    "item": ("item", False),
    "amount": (finite_or_null("amount"), True),
    "purchase_date": ("purchase_date", False),
    "rating": (finite_or_null("rating"), True),
    "payment_method": ("payment_method", False),
    "will_return": ("will_return", True),
    "amount_stray": (finite_or_null("amount_stray"), True),
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {is_numeric} AS is_numeric, count(*) AS n_rows,
        count(*) - count({expr}) AS n_missing, count(DISTINCT {expr}) AS n_distinct
    FROM purchases""" for name, (expr, is_numeric) in _PROFILED_COLUMNS.items()
)

VALUE_COUNTS_SQL = build_query(
    """counts AS (
        SELECT column_name, column_value, count(*) AS n
        FROM (SELECT item, payment_method, will_return::VARCHAR AS will_return FROM purchases)
        UNPIVOT (column_value FOR column_name IN (item, payment_method, will_return))
        GROUP BY ALL)""",
    """SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS row_share,
        (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, column_value))::INT
            AS value_rank
    FROM counts""",
)

EXACT_QUANTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {pct} AS pct, count(*) AS n,
        quantile_cont({name}, {pct / 100}) AS quantile_value
    FROM purchases WHERE isfinite({name})"""
    for name in ("amount", "rating")
    for pct in (33, 50, 67)
)


def _z_score(name: str) -> str:
    return f"""if(min({name}) OVER () = max({name}) OVER (), {name} - {name},
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}_z"""


STANDARDIZE_NUMERIC_SQL = f"SELECT row_id, {_z_score('amount')}, {_z_score('rating')} FROM {cleaned_table('purchases')}"

LABEL_ENCODE_SQL = """
    SELECT row_id,
        if(item IS NULL, NULL, dense_rank() OVER (ORDER BY item NULLS LAST) - 1)::INT AS item_code,
        if(payment_method IS NULL, NULL,
            dense_rank() OVER (ORDER BY payment_method NULLS LAST) - 1)::INT AS payment_code
    FROM purchases"""
