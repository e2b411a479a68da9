"""The seven built-in analyses. Each takes a purchases DataFrame and returns a `Report`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Report:
    """The result of an analysis: its usable input row count and output tables keyed by name."""

    rows_used: int
    tables: dict[str, DataFrame]
