"""Compare batch analysis of uploads with analysing each separately, using synthetic CSV data."""

from __future__ import annotations

import csv
import io
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.findings import query_headline, create_data_dir
from tests.helpers import assert_same_rows
from tillmine.analyses.upload_findings import analyse_uploads
from tillmine.plans.loading import upload_findings
from tillmine.sources.purchase_csv import HEADER_BY_COLUMN


def as_csv(purchases):
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(HEADER_BY_COLUMN.values())
    for row in purchases:
        writer.writerow(
            row[name] if row[name] == row[name] else "NaN" for name in HEADER_BY_COLUMN
        )
    return buffer.getvalue()


def test_batch_findings_match_per_file_analysis(any_scale_spark, small_dir, tmp_path):
    purchases = pq.read_table(Path(small_dir, "purchases.parquet")).to_pylist()
    purchases = [
        row for row in purchases if "" not in (row["item"], row["payment_method"])
    ]
    files = [purchases[:12], purchases[12:90], purchases[90:1500]]
    uploads = pa.table({"upload_id": range(3), "csv_text": map(as_csv, files)})
    pq.write_table(uploads, tmp_path / "csv_uploads.parquet")
    shutil.copy(Path(small_dir, "item_categories.parquet"), tmp_path)

    expected = []
    for upload_id, rows in enumerate(files):
        upload_dir = create_data_dir(small_dir, tmp_path / str(upload_id), rows)
        for analysis in ("return", "restock", "purchase", "seasonal", "review"):
            expected.append(
                (upload_id, analysis, *query_headline(upload_dir, analysis))
            )
    actual = upload_findings(any_scale_spark, str(tmp_path))
    assert_same_rows(
        actual.select("upload_id", "analysis", "finding", "score"), expected
    )


def test_handles_type_coercion_missing_columns_and_unusable_files(spark):
    common_headers = "Item Purchased,Payment Method,Purchase Amount (USD),Review Rating"
    csv_texts = [
        f"Customer Reference ID,Will_Return,Date Purchase,{common_headers}\n"
        '7,1.0,soon,"A\nhat",Cash,10,5\n07,0.0,soon,Cap,Cash,10,5\n'
        "guest,0.5,soon,Cap,Cash,10,5\n7,yes,,Cap,Cash,10,5",
        f"{common_headers}\nHat,Cash,-10,4\nCap,Cash,-8,4\nBelt,Cash,-12,4",
        "Review Rating\n5\n1\nNA",
        "Payment Method,Review Rating\nCash,5",
        "Item Purchased\nHat",
        None,
    ]
    uploads = spark.createDataFrame(
        enumerate(csv_texts), "upload_id long, csv_text string"
    )
    tables = analyse_uploads(uploads)
    expected = [
        (0, "return", 2, 2, 1, "A\nhat", 1.0),
        (0, "purchase", 2, 2, 0, "item_type", 0.0),
        (0, "review", 3, 3, 3, "item", 0.0),
        (1, "return", 3, 0, 1, "Cap", 1.0),
        (1, "review", 3, 0, 3, "item", 0.0),
        (2, "review", 2, 0, 1, None, None),
        (3, "review", 1, 0, 1, "payment_method", 0.0),
    ]
    assert_same_rows(tables["findings"], expected)
    assert_same_rows(tables["rejected"], [(0, 4, "7,yes,,Cap,Cash,10,5", "bad_number")])
