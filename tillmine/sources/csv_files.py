"""Read CSV files of any size as one table, using the same chunking and parsing as uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions.csv_text import present, split_fields, typed
from tillmine.operators.columns import MissingColumnsError
from tillmine.operators.ordering import with_rank
from tillmine.runtime.sizing import SizedFrame, measure
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.csv_pieces import with_file_columns
from tillmine.sources.purchase_csv import (
    PURCHASE_COLUMNS,
    RECEIPT_COLUMNS,
    CsvColumn,
    as_written,
    with_integer_label,
)
from tillmine.sources.uploads import (
    validate_uploads,
    explode_records,
    place_of,
    read_upload_files,
    with_header,
)

# A row id holds the record number in this many low bits and the file number in the high bits.
RECORD_BITS = 38
NUMBER_TYPES = ("int", "bigint", "double")
MAX_FILES_IN_ERROR = 10


def read_purchase_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse each till export using its own header; return the accepted and rejected records.

    Accepted records have every known column found in any header, plus a deterministic `row_id`
    based on their position in the files. Dates remain strings, since each analysis decides how to
    handle unparseable ones. Customer ids remain strings unless all cast losslessly to integers.
    A file with an unclosed quoted field or no recognized header raises an error.
    """
    chunks, files = _read_validated_files(spark, path)
    columns = _known_columns(files)
    is_unrecognized = ~F.arrays_overlap(
        "header", F.lit([column.header for column in columns])
    )
    _raise_on_invalid_files(
        files, (F.size("header") > 0) & is_unrecognized, "There is no known header"
    )
    if not columns:
        raise MissingColumnsError(f"{path} holds no CSV file with a header")

    file_numbers = with_rank(files, "file_no", ["file_path"], start=0)
    file_info = file_numbers.select(
        "upload_id", F.struct("file_no", "file_name").alias("file")
    )
    by_file = with_file_columns(chunks, file_info, "upload_id").withColumn(
        "upload_id", F.col("file")
    )
    records = (
        validate_uploads(by_file, columns).where("is_data").select("*", "upload_id.*")
    )
    row_id = F.shiftleft(F.col("file_no").cast("long"), RECORD_BITS) + F.col(
        "record_no"
    )
    rejection = F.struct(
        "file_name", "record_no", split_fields("record").alias("fields"), "reason"
    )
    # Materialize so that the CSV text is parsed only once across all analyses.
    materialized = scratch_table(
        with_integer_label(records).select(
            row_id.alias("row_id"),
            *(column.name for column in columns),
            F.when(F.col("reason").isNotNull(), rejection).alias("fault"),
        )
    )
    accepted = _with_numeric_ids(materialized.where("fault IS NULL").drop("fault"))
    return accepted, materialized.where("fault IS NOT NULL").select("fault.*")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files using the first file's headers, inferring each column's narrowest type."""
    chunks, files = _read_validated_files(spark, path)
    header_row = (
        files.frame.where(F.size("header") > 0)
        .agg(F.min_by("header", "file_path"))
        .first()
    )
    headers = list(dict.fromkeys(header_row[0] or ()))
    if not headers:
        raise MissingColumnsError(f"{path} holds no CSV file with a header")
    field_indices = F.array(*map(place_of, headers)).alias("places")
    records = explode_records(with_header(chunks), field_indices).where("record_no > 0")
    raw_values = [
        present(F.get("fields", F.col("places")[i])) for i in range(len(headers))
    ]
    inferred_types = records.agg(*map(_narrowest_type, raw_values)).first()
    return records.select(*map(typed, raw_values, inferred_types)).toDF(*headers)


def _read_validated_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, SizedFrame]:
    """Return all chunks and one row per file with its `header`; raise on unclosed quotes."""
    chunks = read_upload_files(spark, path)
    file_cols = ("upload_id", "file_path", "file_name", "header", "is_broken")
    files = measure(
        with_header(chunks.where("records_before = 0")).select(*file_cols).distinct()
    )
    _raise_on_invalid_files(files, F.col("is_broken"), "A quoted field is never closed")
    return chunks, files


def _raise_on_invalid_files(
    files: SizedFrame, is_invalid: Column, message: str
) -> None:
    if (
        invalid_files := files.frame.where(is_invalid)
        .orderBy("file_path")
        .take(MAX_FILES_IN_ERROR)
    ):
        raise ValueError(
            f"{message} in {', '.join(file.file_path for file in invalid_files)}"
        )


def _known_columns(files: SizedFrame) -> list[CsvColumn]:
    """Return the known columns in the headers, preferring purchase headers to receipt headers."""
    known = (*PURCHASE_COLUMNS, *RECEIPT_COLUMNS)
    presence = files.frame.agg(
        *(F.bool_or(F.array_contains("header", c.header)) for c in known)
    )
    found: dict[str, CsvColumn] = {}
    for column, is_present in zip(known, presence.first()):
        if is_present:
            found.setdefault(column.name, as_written(column))
    return list(found.values())


def _narrowest_type(text: Column) -> Column:
    candidates = (
        F.when(F.count(typed(text, t)) == F.count(text), t) for t in NUMBER_TYPES
    )
    return F.when(F.count(text) == 0, "string").otherwise(
        F.coalesce(*candidates, F.lit("string"))
    )


def _with_numeric_ids(records: DataFrame) -> DataFrame:
    """Cast `customer_id` to bigint if the cast is lossless for every row."""
    if "customer_id" not in records.columns:
        return records
    numeric_id = F.col("customer_id").try_cast("bigint")
    lossy_rows = records.where(
        ~F.col("customer_id").eqNullSafe(numeric_id.cast("string"))
    )
    return (
        records.withColumn("customer_id", numeric_id)
        if lossy_rows.isEmpty()
        else records
    )
