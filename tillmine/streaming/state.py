"""Stateful streaming transformations backed by Spark's keyed state store.

Each micro-batch reads and writes only its own keys, so its cost does not grow with history.
The module is pickled by value, so executors need only pandas and PyArrow.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each page of 2 ** PAGE_BITS consecutive ids shares one state entry, and so one Python call. New
# rows arrive with consecutive ids, while a correction still touches only one small entry.
PAGE_BITS = 7


def batch_time() -> Column:
    """Return the micro-batch planning time in epoch milliseconds, stable across replays."""
    return F.unix_millis(F.current_timestamp())


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by `keys` across all micro-batches."""
    return _deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def latest_value_deltas(
    stream: DataFrame, key_col: str, version_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return deltas `n` to the number of keys whose latest row has each `value_col` struct.

    A key's latest row is the one with the highest version. Each new latest row adds 1 for its
    value and subtracts 1 for the previous value, so summing `n` gives exact counts regardless of
    arrival order. Null values are not counted, and rows with a null key or version are dropped.
    `key_col` must be an integer column, and `version_cols` must be integers or timestamps.
    """
    long_cols = [
        _cast_to_long(stream, name).alias(name) for name in (key_col, *version_cols)
    ]
    encoded_df = stream.select(
        *long_cols, F.to_json(value_col).alias(value_col)
    ).dropna(subset=[key_col, *version_cols])
    paged_df = _deduplicate_within_batches(
        encoded_df, [key_col], version_cols
    ).withColumn("_page", F.shiftright(key_col, PAGE_BITS))
    state_schema = StructType(
        [StructField(f.name, ArrayType(f.dataType)) for f in encoded_df.schema]
    )
    deltas_df = paged_df.groupBy("_page").applyInPandasWithState(
        _upsert_state_page,
        "value string, n bigint",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas_df.select(
        F.from_json("value", stream.schema[value_col].dataType).alias(value_col), "n"
    )


def _upsert_state_page(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert `(key, *version, value)` rows into a columnar state page and yield count deltas."""
    latest_by_key = {row[0]: row for row in zip(*state.getOption or ())}
    deltas: Counter[str | None] = Counter()
    for batch in batches:
        for *row, _ in batch.to_numpy(object).tolist():
            previous = latest_by_key.get(row[0])
            if previous is None or row[1:-1] > list(previous[1:-1]):
                latest_by_key[row[0]] = row
                deltas[row[-1]] += 1
                deltas[previous and previous[-1]] -= 1
    if deltas:
        state.update(tuple(map(list, zip(*latest_by_key.values()))))
    if nonzero_deltas := [(value, n) for value, n in deltas.items() if value and n]:
        yield pd.DataFrame(nonzero_deltas, columns=["value", "n"])


def _deduplicate_within_batches(
    stream: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key in each Arrow batch to avoid shuffling all rows of a hot key."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch.sort_by([(name, "ascending") for name in version_cols])
                if version_cols
                else batch
            )
            indexed_keys = pa.table(rows.select(keys)).append_column(
                "_place", [np.arange(len(rows))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "max")]
            )
            yield rows.take(last_indices["_place_max"].to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)


def _cast_to_long(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), name
        )
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    return F.col(name).cast("long")
