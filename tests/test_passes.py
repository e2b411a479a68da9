"""Check how many times each analysis scans its input, using Spark's event log."""

from __future__ import annotations

import pytest

from tests.helpers import QUERIES
from tests.metrics import measure_job
from tillmine.sources.tables import read_table


@pytest.mark.parametrize(
    ("name", "most"), [("return_analysis", 4), ("run_analyses", 13)]
)
def test_purchases_scan_count_is_within_limit(spark, small_dir, name, most):
    n_rows = read_table(spark, small_dir, "purchases").count()
    rows_read_by_stage = measure_job(
        spark, lambda: QUERIES[name](spark, small_dir)
    ).read_by_stage
    assert 0 < sum(n >= n_rows for n in rows_read_by_stage) <= most
