"""Column expressions that use only built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, leaving expressions unchanged."""
    return F.col(column) if isinstance(column, str) else column
