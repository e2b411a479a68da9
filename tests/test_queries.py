"""Run every query on every input case, check its plans, and compare with any reference SQL."""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.findings import expected_combined_findings, expected_refresh_findings
from tests.helpers import (
    QUERIES,
    REFERENCE_SQL,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

# Maps each case to its Spark session fixture and data directory fixture.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "large_scale": ("large_scale_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
TRACKED_OPERATORS = (*FORBIDDEN_OPERATORS, "BroadcastExchange")
RUN_PROPERTY = "tests.run"
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def steps_seen(spark):
    """Record the `TRACKED_OPERATORS` in every executed plan, keyed by the job's run ID."""
    operators_by_run = defaultdict(set)

    def track_operators(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plan = get_physical_plan(df)
            run_id = spark.sparkContext.getLocalProperty(RUN_PROPERTY)
            operators_by_run[run_id].update(
                op for op in TRACKED_OPERATORS if op in plan
            )
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "toArrow", "checkpoint"):
            patch.setattr(df_class, name, track_operators(getattr(df_class, name)))
        patch.setattr(
            DataFrameWriter, "parquet", track_operators(DataFrameWriter.parquet)
        )
        yield operators_by_run
    assert not set(FORBIDDEN_OPERATORS) & operators_by_run[None]


def run_query(name, steps_seen, spark, data_dir):
    run_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty(RUN_PROPERTY, run_id)
    result_df = QUERIES[name](spark, data_dir)
    return result_df.dtypes, result_df.collect(), steps_seen[run_id]


@pytest.fixture(scope="module")
def runs(request, steps_seen):
    """Submit all selected query runs to a thread pool, since small inputs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    inputs_by_case = {
        params["case"]: [
            request.getfixturevalue(name) for name in CASES[params["case"]]
        ]
        for params in selected_params
    }
    pool = ThreadPoolExecutor(8)
    yield {
        (case, name): pool.submit(run_query, name, steps_seen, *inputs_by_case[case])
        for case, name in (
            (params["case"], params["name"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("case", CASES)
def test_query(request, runs, tmp_path, case, name):
    columns, rows, operators = runs[case, name].result()
    assert not set(FORBIDDEN_OPERATORS) & operators
    if case == "large_scale":
        assert "BroadcastExchange" not in operators
    data_dir = request.getfixturevalue(CASES[case][1])
    if name in REFERENCE_SQL:
        expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL[name])
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
    elif name == "analysis_refresh":
        assert_same_rows(rows, expected_refresh_findings(data_dir, tmp_path))
    elif name == "combined_upload_analysis":
        assert_same_rows(rows, expected_combined_findings(data_dir, tmp_path))
    else:
        assert bool(rows) == (case != "empty")


def test_every_query_is_documented():
    text = QUERY_DOCS_PATH.read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in text] == []
