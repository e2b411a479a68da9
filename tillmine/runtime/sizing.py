"""Measure table sizes and use them to choose join and partitioning strategies.

Nothing in this package is broadcast, collected or coalesced to one partition on the assumption
that it is small. Tables are measured first, and large ones use a distributed fallback.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillmine.runtime.jobs import run_with_timeout
from tillmine.runtime.workspace import TableMaterializer, checkpoint

BROADCAST_SETTING = "spark.tillmine.broadcastBytes"
SINGLE_TASK_SETTING = "spark.tillmine.singleTaskBytes"
DEFAULT_LIMITS = {BROADCAST_SETTING: 64 << 20, SINGLE_TASK_SETTING: 8 << 20}

# Byte budget for replicated lookup rows per shuffle partition in a salted join.
SALTED_PARTITION_BYTES = 16 << 20
MAX_SALTS = 16
# Join keys with more rows than this are treated as skewed and spread across tasks.
HOT_KEY_ROWS = 1000
METRICS_WAIT_SECONDS = 30
FIELD_BYTES = 8
LABEL_BYTES = 64
_TEXT_TYPES = (StringType, BinaryType)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with upper bounds on row count and uncompressed size.

    `n_rows` is exact when the instance comes directly from `measure`.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_one_task(self) -> bool:
        """Whether the table is small enough that a single task is faster than a shuffle."""
        return self._within(SINGLE_TASK_SETTING)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self._within(BROADCAST_SETTING)

    @property
    def join_side(self) -> DataFrame:
        """The table with a size-based join hint overriding Spark's estimate; assumes no skew."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def derive(self, frame: DataFrame) -> SizedFrame:
        """Reuse the size bounds for a filter or projection of this table, without running a job."""
        return replace(self, frame=frame)

    def where(self, condition: Column | str) -> SizedFrame:
        """Filter rows by `condition`, preserving the size bounds."""
        return self.derive(self.frame.where(condition))

    def select(self, *columns: Column | str) -> SizedFrame:
        """Project `columns`, which must not add rows; recompute the byte bound if fixed-width."""
        frame = self.frame.select(*columns)
        if all(_is_fixed_width(field.dataType) for field in frame.schema):
            return SizedFrame(
                frame, self.n_rows, self.n_rows * _fixed_row_bytes(frame.schema)
            )
        return self.derive(frame)

    def with_columns(self, **columns: Column) -> SizedFrame:
        """Add or replace narrow columns and update the size bounds."""
        return self.widen(self.frame.withColumns(columns))

    def widen(self, frame: DataFrame) -> SizedFrame:
        """Derive size bounds for the same rows with extra numeric or short label columns."""
        added = [
            field for field in frame.schema if field.name not in self.frame.columns
        ]
        width = sum(
            FIELD_BYTES if _is_fixed_width(f.dataType) else LABEL_BYTES for f in added
        )
        return SizedFrame(frame, self.n_rows, self.n_bytes + self.n_rows * width)

    def summarize(self, frame: DataFrame, growth: int = 1) -> SizedFrame:
        """Derive size bounds for an aggregate that is at most `growth` times this table's size.

        The aggregate is only measured if the derived bound exceeds the single-task threshold.
        """
        bounded = SizedFrame(frame, self.n_rows * growth, self.n_bytes * growth)
        return bounded if bounded.fits_one_task else measure(frame)

    def __add__(self, other: SizedFrame) -> SizedFrame:
        """Union both tables by column name and sum their size bounds."""
        rows = self.frame.unionByName(other.frame)
        return _coalesce_if_small(
            rows, self.n_rows + other.n_rows, self.n_bytes + other.n_bytes
        )

    def _within(self, setting: str) -> bool:
        limit = self.frame.sparkSession.conf.get(setting, str(DEFAULT_LIMITS[setting]))
        return self.n_bytes <= int(limit)


def _coalesce_if_small(frame: DataFrame, n_rows: int, n_bytes: int) -> SizedFrame:
    """Coalesce a small table to one partition so that aggregates and windows avoid a shuffle."""
    table = SizedFrame(frame, n_rows, n_bytes)
    return table.derive(frame.coalesce(1)) if table.fits_one_task else table


def measure(table: DataFrame | SizedFrame) -> SizedFrame:
    """Checkpoint a table and measure its size in the same job."""
    return table if isinstance(table, SizedFrame) else measure_with_aggregates(table)[0]


def measure_with_aggregates(
    table: DataFrame, *aggregates: Column, keep: TableMaterializer = checkpoint
) -> tuple[SizedFrame, list]:
    """Materialize a table with `keep`, computing its size and small aggregates in the same job."""
    metrics = [F.count("*"), F.sum(_row_bytes(table.schema, F.col)), *aggregates]
    observation = Observation()
    aliased_metrics = [metric.alias(str(i)) for i, metric in enumerate(metrics)]
    frame = keep(table.observe(observation, *aliased_metrics))
    # Observed metrics arrive as a listener event, which Spark may drop under load.
    observed = run_with_timeout(METRICS_WAIT_SECONDS, lambda: observation.get)
    observed = observed or frame.agg(*aliased_metrics).first()
    n_rows, n_bytes, *results = (observed[str(i)] for i in range(len(metrics)))
    return _coalesce_if_small(frame, n_rows, n_bytes or 0), results


def _fixed_row_bytes(schema: StructType) -> int:
    return FIELD_BYTES * (len(schema) + 1)


def _is_fixed_width(data_type: DataType) -> bool:
    return not isinstance(data_type, (*_TEXT_TYPES, ArrayType, MapType, StructType))


def _row_bytes(schema: StructType, get_field: Callable[[str], Column]) -> Column:
    """Estimate the byte size of a row or struct; `get_field` resolves its fields by name."""
    variable_fields = (field for field in schema if not _is_fixed_width(field.dataType))
    extra_bytes = (
        _variable_width_bytes(get_field(f.name), f.dataType) for f in variable_fields
    )
    return sum(extra_bytes, F.lit(_fixed_row_bytes(schema)).cast("long"))


def _variable_width_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's variable-width bytes, using the string form for arrays and maps."""
    if isinstance(data_type, _TEXT_TYPES):
        return F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return _row_bytes(data_type, value.getField)
    return F.zeroifnull(F.octet_length(value.cast("string"))).cast("long") * 3


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup table.

    A small lookup is broadcast to avoid shuffling `rows`. A larger one is replicated across salt
    values, and each input partition joins with one replica to distribute hot keys; AQE handles
    any remaining skew. `how` must be a join type that drops unmatched lookup rows: left, inner,
    semi or anti.
    """
    lookup = measure(lookup)
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.frame), list(on), how)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replica_budget = n_partitions * SALTED_PARTITION_BYTES // max(lookup.n_bytes, 1)
    n_salts = max(2, min(MAX_SALTS, n_partitions, replica_budget))
    replicas = lookup.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    return salted.join(replicas.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_with_key_counts(
    rows: DataFrame, key_counts: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join `rows` to a large table that holds the row count per key in `count_col`.

    Salting all of `key_counts` would be too expensive, so only hot keys go through `lookup_join`.
    Both tables are read twice and should be materialized.
    """
    is_hot = F.col(count_col) > HOT_KEY_ROWS
    hot_keys = measure(key_counts.where(is_hot))
    other_keys = key_counts.where(~is_hot).hint("merge")
    if not hot_keys.n_rows:
        return rows.join(other_keys, list(on))
    joined = lookup_join(rows, hot_keys, on, "anti").join(other_keys, list(on))
    return joined.unionByName(lookup_join(rows, hot_keys, on, "inner"))


def collect_up_to(frame: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows of `frame`, or None if there are more than `limit`."""
    rows = frame.take(limit + 1)
    return rows if len(rows) <= limit else None


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> SizedFrame:
    """Create a table from driver-side model parameters without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    n_bytes = arrow_table.nbytes + len(records) * _fixed_row_bytes(struct)
    return _coalesce_if_small(
        spark.createDataFrame(arrow_table, struct), len(records), n_bytes
    )
