"""Check which analyses an uploaded file supports before running any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.runner import ANALYSES
from tillmine.functions.csv_text import present, split_records
from tillmine.functions.numbers import Share
from tillmine.operators.itemsets import adaptive_support_column
from tillmine.sources.purchase_csv import HEADER_BY_COLUMN, RECEIPT_COLUMNS
from tillmine.sources.uploads import explode_records, place_of, with_header

CUSTOMER_HEADERS = (HEADER_BY_COLUMN["customer_id"], HEADER_BY_COLUMN["item"])
RECEIPT_HEADERS = tuple(column.header for column in RECEIPT_COLUMNS)


def _has_headers(headers: tuple[str, ...]) -> Column:
    return F.size(F.array_except(F.lit(list(headers)), "header")) == 0


def upload_readiness(uploads: DataFrame) -> DataFrame:
    """Return the record count, missing columns and status for each upload and analysis."""
    columns = F.array(
        *(
            F.when(F.array_contains("header", header), name)
            for name, header in HEADER_BY_COLUMN.items()
        )
    )
    files = with_header(uploads).select(
        "upload_id",
        F.greatest(F.size(split_records("csv_text")) - 1, F.lit(0))
        .cast("long")
        .alias("n_records"),
        columns.alias("columns"),
        _has_headers(RECEIPT_HEADERS).alias("has_receipts"),
    )

    def find_missing_columns(name: str) -> Column:
        missing = F.array_except(F.lit(sorted(ANALYSES[name].needs)), "columns")
        if name == "basket":
            missing = F.when(F.col("has_receipts"), F.array()).otherwise(missing)
        return F.struct(F.lit(name).alias("analysis"), missing.alias("missing_columns"))

    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .otherwise("ready")
    )
    checks = files.select(
        "upload_id",
        "n_records",
        F.inline(F.array(*map(find_missing_columns, ANALYSES))),
    )
    return checks.select(
        "upload_id", "analysis", "n_records", "missing_columns", status.alias("status")
    )


def upload_basket_settings(
    uploads: DataFrame, requested_support: Share = 0.2
) -> DataFrame:
    """Return the key column, basket and item counts, and effective support per basket upload."""
    has_customer_headers = _has_headers(CUSTOMER_HEADERS)
    key_index, item_index = (
        F.when(has_customer_headers, place_of(preferred)).otherwise(place_of(fallback))
        for preferred, fallback in zip(CUSTOMER_HEADERS, RECEIPT_HEADERS)
    )
    records = explode_records(
        with_header(uploads).where(
            has_customer_headers | _has_headers(RECEIPT_HEADERS)
        ),
        F.when(has_customer_headers, "customer_id")
        .otherwise("transaction_id")
        .alias("key_column"),
        key_index.alias("key_place"),
        item_index.alias("item_place"),
    )
    key, item = (
        present(F.get("fields", index_col)) for index_col in ("key_place", "item_place")
    )
    is_valid = (
        (F.col("record_no") > 0)
        & ~F.col("too_long")
        & key.isNotNull()
        & item.isNotNull()
    )
    values = F.posexplode_outer(F.when(is_valid, F.array(key, item))).alias(
        "side", "value"
    )
    distinct_values = records.select("upload_id", "key_column", values).distinct()
    counts = distinct_values.groupBy("upload_id", "key_column").agg(
        F.count_if(F.col("side") == 0).alias("n_baskets"),
        F.count_if(F.col("side") == 1).alias("n_items"),
    )
    support = adaptive_support_column(requested_support, F.col("n_baskets"))
    return counts.withColumn("support_used", F.when(F.col("n_baskets") > 0, support))
