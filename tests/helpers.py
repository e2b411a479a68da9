"""Helpers to discover queries, run their reference SQL, and compare results."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillmine import plans

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _get_reference_sql(query: Callable) -> str | None:
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


QUERIES = plans.catalog()
REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _get_reference_sql(query))
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [_to_spark_type(str(data_type)) for data_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return DUCKDB_TYPES.get(duckdb_type, duckdb_type.lower())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    diffs = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if not _same(row, other)
    ]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ, first {diffs[0][0]} instead of {diffs[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder distinct keys."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _same(value, other) -> bool:
    if isinstance(value, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(value) == len(other) and all(map(_same, value, other))
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other
