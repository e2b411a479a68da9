"""Ingest purchases from uploads and the feed, repair amounts, and run the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses import readiness, runner
from tillmine.analyses.actions import write_action_list
from tillmine.analyses.combined import analyse_combined
from tillmine.analyses.features import repair_amounts
from tillmine.analyses.refresh import refresh_analyses
from tillmine.analyses.upload_findings import analyse_uploads
from tillmine.runtime.workspace import new_run_folder
from tillmine.sources.feed import merge_feed
from tillmine.sources.inputs import Source
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table, table_path
from tillmine.sources.uploads import infer_column_types, load_uploads


def csv_upload_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load uploaded CSV files into one typed table, storing rejected records with a reason."""
    store = Store.for_run(spark, "uploads", output)
    return load_uploads(read_table(spark, data_dir, "csv_uploads"), store).read(
        "purchases"
    )


def csv_upload_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploads and return the rejected records with their position and reason."""
    store = Store.for_run(spark, "uploads", output)
    return load_uploads(read_table(spark, data_dir, "csv_uploads"), store).read(
        "rejected"
    )


def upload_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which analyses each upload supports and which required columns are missing."""
    return readiness.upload_readiness(read_table(spark, data_dir, "csv_uploads"))


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type (integer, float or text) of each column in each upload."""
    return infer_column_types(read_table(spark, data_dir, "csv_uploads"))


def upload_basket_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's basket count and effective minimum support when 20% is requested."""
    return readiness.upload_basket_settings(read_table(spark, data_dir, "csv_uploads"))


def upload_findings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Analyse each upload separately and return the drivers of its five outcomes."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    tables = analyse_uploads(uploads, read_table(spark, data_dir, "item_categories"))
    return (
        Store.for_run(spark, "upload-findings", output).commit(tables).read("findings")
    )


def amount_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair misplaced amounts, store the purchases, and return each amount with its origin."""
    repaired = repair_amounts(read_table(spark, data_dir, "purchases"))
    store = Store.for_run(spark, "amount-repair", output).commit(
        {"purchases": repaired}
    )
    return store.read("purchases").select(
        "row_id", "amount", "amount_origin", "conflict"
    )


def purchase_feed_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected rows into a stored copy of the purchases."""
    return merge_feed(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "purchase_feed"),
        Store.for_run(spark, "feed-merge", output),
    )


def run_analyses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all seven analyses, store their tables, and return the usable row count for each."""
    return runner.analyse_source(
        spark,
        Source(table_path(data_dir, "purchases")),
        output or new_run_folder(spark, "analyses"),
        categories=Source(table_path(data_dir, "item_categories")),
    )


def analysis_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed, repair amounts, rerun the seven analyses, and return the changes."""
    return refresh_analyses(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "purchase_feed"),
        output or new_run_folder(spark, "refresh"),
        read_table(spark, data_dir, "item_categories"),
    )


def combined_upload_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the uploads, skipping duplicate and malformed files; return all analyses' findings."""
    return analyse_combined(
        read_table(spark, data_dir, "csv_uploads"),
        output or new_run_folder(spark, "combined"),
        read_table(spark, data_dir, "item_categories"),
    )


def customer_action_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed and list each customer's type, strategy, return probability and offers."""
    return write_action_list(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "purchase_feed"),
        Store.for_run(spark, "actions", output),
    )
