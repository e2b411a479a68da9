"""CSV schema and record validation for till exports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.csv_text import present, typed


class CsvColumn(NamedTuple):
    """Mapping from a CSV header to a column name and data type."""

    header: str
    name: str
    data_type: str


# Till export headers. Some tills omit the closing parenthesis in the amount header.
PURCHASE_COLUMNS = (
    CsvColumn("Customer Reference ID", "customer_id", "bigint"),
    CsvColumn("Item Purchased", "item", "string"),
    CsvColumn("Purchase Amount (USD)", "amount", "double"),
    CsvColumn("Date Purchase", "purchase_date", "date"),
    CsvColumn("Review Rating", "rating", "double"),
    CsvColumn("Payment Method", "payment_method", "string"),
    CsvColumn("Will_Return", "will_return", "int"),
    CsvColumn("Purchase Amount (USD", "amount_stray", "double"),
)
# Receipt line file headers.
RECEIPT_COLUMNS = (
    CsvColumn("transaction_id", "transaction_id", "string"),
    CsvColumn("item", "item", "string"),
)
HEADER_BY_COLUMN = {column.name: column.header for column in PURCHASE_COLUMNS}

# Exports from other programs may have string ids, arbitrary date formats and labels such as 1.0.
LENIENT_TYPES = {
    "customer_id": "string",
    "purchase_date": "string",
    "will_return": "double",
}

# Rejection reasons, in the order the checks are applied.
REJECT_REASONS = ("too_long", "bad_number", "bad_date")


def validate_records(
    records: DataFrame,
    fields: Mapping[CsvColumn, Column],
    too_long: Column,
    *passthrough_cols: str,
) -> DataFrame:
    """Cast `fields` to their declared types and add a rejection `reason` (null if valid)."""
    raw = records.select(
        *passthrough_cols,
        too_long.alias("_too_long"),
        *(present(text).alias(f"_{column.name}") for column, text in fields.items()),
    )
    parsed = raw.withColumns({c.name: typed(f"_{c.name}", c.data_type) for c in fields})
    reason = F.when(F.col("_too_long"), "too_long")
    for types, error_code in (
        (("int", "bigint", "double"), "bad_number"),
        (("date",), "bad_date"),
    ):
        for _, name, data_type in fields:
            if data_type in types:
                cast_failed = F.col(f"_{name}").isNotNull() & F.col(name).isNull()
                reason = reason.when(cast_failed, error_code)
    return parsed.select(
        *passthrough_cols, *(c.name for c in fields), reason.alias("reason")
    )


def as_written(column: CsvColumn) -> CsvColumn:
    """Return `column` with a lenient type that also accepts spreadsheet and other exports."""
    return column._replace(data_type=LENIENT_TYPES.get(column.name, column.data_type))


def with_integer_label(records: DataFrame) -> DataFrame:
    """Cast `will_return` labels such as 1.0 to integers; fractional values become null."""
    if "will_return" not in records.columns:
        return records
    int_label = F.col("will_return").try_cast("int")
    return records.withColumn(
        "will_return", F.when(int_label == F.col("will_return"), int_label)
    )
