"""Expected headline findings for a purchases dataset, computed from each query's reference SQL."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import REFERENCE_SQL, run_sql

# Analysis name -> (query name, finding and score expressions, clause that selects the row).
HEADLINE_QUERIES = {
    "basket": (
        "basket_analysis",
        "antecedents||' => '||consequents, lift",
        "ORDER BY rule_rank",
    ),
    "segment": (
        "segment_refine",
        "segment_type, n / sum(n) OVER ()",
        "ORDER BY -n, cluster_id",
    ),
    "return": ("return_advice", "subject, return_rate", "WHERE finding = 'best_item'"),
    "restock": ("restock_analysis", "top_feature, top_score", ""),
    "purchase": ("purchase_analysis", "top_feature, top_score", ""),
    "seasonal": ("seasonal_analysis", "top_feature, top_score", ""),
    "review": ("review_analysis", "factor, mutual_information", "ORDER BY factor_rank"),
}
RATED_FILTER = "isfinite(amount) AND isfinite(rating)"
VALID_ROW_FILTERS = {
    "basket": "customer_id IS NOT NULL AND item IS NOT NULL",
    "segment": RATED_FILTER,
    "return": f"{RATED_FILTER} AND item || payment_method IS NOT NULL AND will_return IN (0, 1)",
    "review": "isfinite(rating)",
}


def query_headline(data_dir: str, analysis: str) -> tuple:
    """Return `(finding, score)` for an analysis, or `(None, None)` if it has no finding."""
    query, columns, row_clause = HEADLINE_QUERIES[analysis]
    _, rows = run_sql(
        data_dir, f"SELECT {columns} FROM ({REFERENCE_SQL[query]}) {row_clause} LIMIT 1"
    )
    return rows[0] if rows else (None, None)


def rows_used(data_dir: str, analysis: str) -> int:
    """Count the purchases that are valid input for an analysis."""
    if analysis in VALID_ROW_FILTERS:
        sql = f"SELECT count(*) FROM purchases WHERE {VALID_ROW_FILTERS[analysis]}"
    else:
        sql = f"SELECT coalesce(max(n), 0) FROM ({REFERENCE_SQL[HEADLINE_QUERIES[analysis][0]]})"
    return run_sql(data_dir, sql)[1][0][0]


def create_data_dir(data_dir: str, output_dir: Path, purchases: list[dict]) -> str:
    """Create a data directory with the given purchases and the item categories of `data_dir`."""
    output_dir.mkdir()
    shutil.copy(Path(data_dir, "item_categories.parquet"), output_dir)
    schema = pq.read_schema(Path(data_dir, "purchases.parquet"))
    pq.write_table(
        pa.Table.from_pylist(purchases, schema), output_dir / "purchases.parquet"
    )
    return str(output_dir)


def create_repaired_data_dir(
    data_dir: str, output_dir: Path, purchases_sql: str
) -> str:
    """Create a data directory from a query, using `amount_stray` for null or non-finite amounts."""
    amount_expr = (
        "CASE WHEN isfinite(amount) THEN amount ELSE amount_stray END AS amount"
    )
    columns, rows = run_sql(
        data_dir, f"SELECT * REPLACE ({amount_expr}) FROM ({purchases_sql})"
    )
    return create_data_dir(
        data_dir, output_dir, [dict(zip(dict(columns), row)) for row in rows]
    )


def expected_combined_findings(data_dir: str, tmp_dir: Path) -> list[tuple]:
    """Return the expected rows of `combined_upload_analysis`."""
    dedup_condition = (
        "csv_text IS NULL OR upload_id = min(upload_id) OVER (PARTITION BY csv_text)"
    )
    is_first = (
        f"upload_id IN (SELECT upload_id FROM csv_uploads QUALIFY {dedup_condition})"
    )
    accepted_sql = f"FROM ({REFERENCE_SQL['csv_upload_load']}) WHERE {is_first}"
    malformed_sql = f"FROM ({REFERENCE_SQL['csv_upload_rejects']}) WHERE {is_first} AND reason = 'broken'"
    from_clauses = (
        f"FROM csv_uploads WHERE NOT {is_first}",
        malformed_sql,
        accepted_sql,
    )
    counts = [
        run_sql(data_dir, f"SELECT count(*) {clause}")[1][0][0]
        for clause in from_clauses
    ]
    projection = "* REPLACE (strftime(purchase_date, '%d-%m-%Y') AS purchase_date)"
    purchases_sql = (
        f"SELECT row_number() OVER () AS row_id, {projection} {accepted_sql}"
    )
    combined_dir = create_repaired_data_dir(
        data_dir, tmp_dir / "combined", purchases_sql
    )
    return [
        (
            name,
            *counts,
            rows_used(combined_dir, name),
            *query_headline(combined_dir, name),
        )
        for name in HEADLINE_QUERIES
    ]


def expected_refresh_findings(data_dir: str, tmp_dir: Path) -> list[tuple]:
    """Return the expected rows of `analysis_refresh`."""
    merged_dir = create_repaired_data_dir(
        data_dir, tmp_dir / "new", REFERENCE_SQL["purchase_feed_merge"]
    )
    data_dirs = (data_dir, merged_dir)
    expected = []
    for analysis in HEADLINE_QUERIES:
        findings, scores = zip(*(query_headline(path, analysis) for path in data_dirs))
        row_counts = [rows_used(path, analysis) for path in data_dirs]
        expected.append(
            (analysis, *row_counts, *findings, *scores, findings[0] != findings[1])
        )
    return expected
