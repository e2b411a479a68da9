"""Ingest uploaded CSV files, stored one per row as `(upload_id, csv_text)` with their own headers.

Files read from a directory are split into chunks, each with a header and a `records_before` offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER,
    first_record,
    has_unclosed_quote,
    present,
    split_fields,
    split_records,
)
from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import lookup_join
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.csv_pieces import split_into_chunks
from tillmine.sources.purchase_csv import (
    PURCHASE_COLUMNS,
    REJECT_REASONS,
    CsvColumn,
    validate_records,
)
from tillmine.sources.store import Append, Change, Store

RUN_RECORDS = 1_000
# File-level rejection reasons: a duplicate of an earlier upload, or an unclosed quote.
RESENT, BROKEN = "resent", "broken"


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files in chunks; `upload_id` is a hash of a file's path and records."""
    return split_into_chunks(spark.read.text(path, lineSep="\n")).select(
        F.xxhash64("file.file_path", "content").alias("upload_id"),
        "file.file_path",
        "file.file_name",
        F.col("file.file_modification_time").alias("uploaded_at"),
        "records_before",
        "csv_text",
    )


def find_invalid_uploads(uploads: DataFrame) -> DataFrame:
    """Return `(upload_id, reason)` for invalid whole files; `RESENT` has priority over `BROKEN`."""
    hashed_df = uploads.where(F.col("csv_text").isNotNull()).select(
        "upload_id",
        F.sha2("csv_text", 256).alias("digest"),
        has_unclosed_quote("csv_text").alias("cut"),
    )
    files = with_group_aggregates(
        hashed_df, {"first": F.min("upload_id")}, ["digest"]
    ).frame
    reason = F.when(F.col("upload_id") > F.col("first"), RESENT).when(
        F.col("cut"), BROKEN
    )
    return files.select("upload_id", reason.alias("reason")).dropna(subset="reason")


def with_header(uploads: DataFrame) -> DataFrame:
    """Add `header`, the fields of each file's first record (an empty array for an empty file).

    Files with an unclosed quote are flagged `is_broken` and have `csv_text` set to null.
    """
    # The generator makes Spark run the check once per file, however often the text is referenced.
    flagged_df = uploads.withColumn(
        "is_broken", F.explode(F.array(has_unclosed_quote("csv_text")))
    )
    files = flagged_df.withColumn(
        "csv_text", F.when(~F.col("is_broken"), F.col("csv_text"))
    )
    raw_header = F.col("header")
    fields = F.when(raw_header != "", split_fields(raw_header)).otherwise(F.array())
    return files.withColumn("header", first_record("csv_text")).withColumn(
        "header", fields
    )


def place_of(header: str) -> Column:
    """Return the zero-based index of `header` in the array from `with_header`, or -1 if absent."""
    return (F.array_position("header", header) - 1).cast("int")


def explode_records(files: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row `(upload_id, *extra_cols, record_no, record, fields, too_long)` per record.

    `files` comes from `with_header`, and `extra_cols` are evaluated once per file. The header is
    record 0, and an empty file yields one row of nulls, so no file is dropped. The reading task
    only splits a file into blocks of records. These are then repartitioned to spread the far more
    expensive field parsing of a large file across tasks. Chunked input is already small and skips
    the shuffle.
    """
    n_columns = F.size("header").alias("_width")
    all_records = split_records("csv_text").alias("_all")
    per_file_df = files.select("upload_id", *extra_cols, n_columns, all_records)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("_all"), F.lit(1)), F.lit(RUN_RECORDS)
    )
    blocks = F.transform(starts, lambda start: F.slice("_all", start, RUN_RECORDS))
    blocks_df = per_file_df.select(
        "*", F.posexplode(blocks).alias("_run_no", "_run")
    ).drop("_all")
    if "records_before" not in files.columns:
        blocks_df = blocks_df.repartition("upload_id", "_run_no", "_run")
    records = (
        blocks_df.select("*", F.posexplode_outer("_run").alias("record_no", "record"))
        .withColumn("record_no", F.col("_run_no") * RUN_RECORDS + F.col("record_no"))
        .withColumn("fields", split_fields("record"))
        .withColumn("too_long", F.size("fields") > F.col("_width"))
    )
    return records.drop("_width", "_run_no", "_run")


def validate_uploads(
    uploads: DataFrame, columns: Sequence[CsvColumn] = PURCHASE_COLUMNS
) -> DataFrame:
    """Return every record with its typed purchase columns, rejection `reason` and `is_data` flag.

    `is_data` is false for headers and for all records of a file that is not `recognised`, i.e. one
    with no purchase headers. `places` holds the header index (`place_of`) of each of `columns`.
    """
    column_indices = F.array(*(place_of(column.header) for column in columns))
    is_recognised = F.array_max("places") >= 0
    offset = (
        F.col("records_before") if "records_before" in uploads.columns else F.lit(0)
    )
    upload_cols = (
        "is_broken",
        column_indices.alias("places"),
        offset.cast("long").alias("before"),
    )
    records = (
        explode_records(with_header(uploads), *upload_cols)
        .withColumns(
            {
                "recognised": is_recognised,
                "is_data": is_recognised & (F.col("record_no") > 0),
            }
        )
        .withColumn("record_no", F.col("before") + F.col("record_no"))
    )
    fields = {
        column: F.get("fields", F.col("places")[index])
        for index, column in enumerate(columns)
    }
    extra_cols = (
        "upload_id",
        "is_broken",
        "places",
        "recognised",
        "is_data",
        "record_no",
        "record",
    )
    return validate_records(records, fields, F.col("too_long"), *extra_cols)


def build_upload_tables(uploads: DataFrame) -> dict[str, DataFrame]:
    """Build the accepted `purchases`, `rejected` records and per-file `load_report` tables.

    A malformed file yields no purchases and one rejected row with null `record_no` and `record`.
    """
    is_data = F.col("is_data")
    reason = F.col("reason")
    text_if_rejected = F.when(reason.isNotNull(), F.col("record"))
    records = validate_uploads(uploads).drop("places")
    validated_df = scratch_table(records.withColumn("record", text_if_rejected))
    accepted_df = validated_df.where(is_data & reason.isNull())
    reject_reason = F.when(F.col("is_broken"), BROKEN).when(is_data, reason)
    rejected_df = validated_df.withColumn("reason", reject_reason).dropna(
        subset="reason"
    )
    report_df = validated_df.groupBy("upload_id").agg(
        F.bool_or("recognised").alias("recognised"),
        F.count_if(is_data & reason.isNull()).alias("n_accepted"),
        *(
            F.count_if(is_data & (reason == name)).alias(f"n_{name}")
            for name in REJECT_REASONS
        ),
    )
    return {
        "purchases": accepted_df.select(
            "upload_id", *(c.name for c in PURCHASE_COLUMNS)
        ),
        "rejected": rejected_df.select("upload_id", "record_no", "record", "reason"),
        "load_report": report_df,
    }


def build_upload_changes(uploads: DataFrame, store: Store) -> dict[str, Change]:
    """Build the appends for a load, skipping uploads already in the store's load report."""
    if store.has("load_report"):
        loaded_ids = store.read("load_report").select("upload_id")
        uploads = lookup_join(uploads, loaded_ids, ["upload_id"], "anti")
    return {name: Append(df) for name, df in build_upload_tables(uploads).items()}


def load_uploads(uploads: DataFrame, store: Store) -> Store:
    """Load new uploads into the store, updating all tables in one commit."""
    return store.commit(build_upload_changes(uploads, store))


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return `(upload_id, column_no, header, inferred_type, n_values, n_missing)` per CSV column.

    A column is `integer` if all values are integers and none are missing, `float` if all
    non-missing values are numeric, and otherwise `text`. Records with more fields than the header
    are ignored.
    """
    records = explode_records(with_header(uploads), "header").where(~F.col("too_long"))
    header_fields = F.posexplode("header").alias("place", "header")
    cells = records.select("upload_id", "record_no", "fields", header_fields).select(
        "upload_id",
        (F.col("place") + 1).alias("column_no"),
        "header",
        (F.col("record_no") > 0).alias("is_data"),
        present(F.get("fields", "place")).alias("value"),
    )
    is_data, value = F.col("is_data"), F.col("value")
    counts = cells.groupBy("upload_id", "column_no", "header").agg(
        F.count_if(is_data).alias("n_records"),
        F.count_if(is_data & value.isNotNull()).alias("n_values"),
        F.count_if(is_data & value.rlike(INTEGER)).alias("n_integers"),
        F.count_if(is_data & value.rlike(DECIMAL_PATTERN)).alias("n_decimals"),
    )
    inferred_type = (
        F.when(F.col("n_records") == 0, "text")
        .when(F.col("n_integers") == F.col("n_records"), "integer")
        .when(F.col("n_decimals") == F.col("n_values"), "float")
        .otherwise("text")
    )
    return counts.select(
        "upload_id",
        "column_no",
        "header",
        inferred_type.alias("inferred_type"),
        "n_values",
        (F.col("n_records") - F.col("n_values")).alias("n_missing"),
    )
