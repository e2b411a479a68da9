"""Batch and streaming readers for named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_SETTING = "spark.tillmine.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of bounded size, each committed separately.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
