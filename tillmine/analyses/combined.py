"""Combine all uploaded files and compute company-wide findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.features import Categories, repair_amounts
from tillmine.analyses.refresh import write_analyses
from tillmine.operators.columns import require_columns
from tillmine.runtime.sizing import local_table, lookup_join, measure_with_aggregates
from tillmine.sources.store import Store
from tillmine.sources.uploads import (
    BROKEN,
    RESENT,
    build_upload_tables,
    find_invalid_uploads,
)

FINDINGS_SCHEMA = (
    "analysis string, n_resent bigint, n_broken bigint, rows_in bigint, rows_used bigint, "
    "finding string, score double"
)


def analyse_combined(
    uploads: DataFrame, output: str, categories: Categories = None
) -> DataFrame:
    """Return each analysis's top finding over all accepted records, after repairing amounts.

    Duplicate (resent) and malformed files are skipped. The `combined` store under `output` lists
    them in `set_aside`, alongside the `purchases`, `rejected` and `load_report` tables. Each
    analysis writes to its own store, and `findings` is committed last. Every step overwrites its
    tables atomically, so an interrupted job is safe to rerun.
    """
    require_columns(uploads, ["upload_id", "csv_text"], "combined analysis")
    spark = uploads.sparkSession
    count_exprs = (F.count_if(F.col("reason") == reason) for reason in (RESENT, BROKEN))
    invalid_uploads, n_invalid = measure_with_aggregates(
        find_invalid_uploads(uploads), *count_exprs
    )
    tables = build_upload_tables(
        lookup_join(uploads, invalid_uploads, ["upload_id"], "anti")
    )
    tables.update(
        set_aside=invalid_uploads.frame, purchases=repair_amounts(tables["purchases"])
    )
    purchases = Store(spark, f"{output}/combined").commit(tables).read("purchases")

    rows_in, headlines = write_analyses(purchases, output, categories)
    rows = [
        (name, *n_invalid, rows_in, *headline) for name, headline in headlines.items()
    ]
    findings = local_table(spark, rows, FINDINGS_SCHEMA).frame
    return (
        Store(spark, f"{output}/findings")
        .commit({"findings": findings})
        .read("findings")
    )
