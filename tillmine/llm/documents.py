"""Column helpers for document DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tillmine.functions import ColumnOrName, as_column
from tillmine.llm.bloom import bloom_filter_join
from tillmine.operators.ordering import top_k
from tillmine.runtime.sizing import SizedFrame, measure

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast to string, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def row_key(id_column: ColumnOrName, *content_columns: ColumnOrName) -> Column:
    """Build a composite key `(no_id, id, content)` that sorts by id and handles null or duplicate ids.

    Rows share a key only if both id and content match. Joins on the key are null-safe.
    """
    identifier = as_column(id_column)
    return F.struct(
        identifier.isNull().alias("no_id"),
        identifier.alias("id"),
        F.xxhash64(*content_columns).alias("content"),
    )


def filter_by_key(
    docs: DataFrame, key: Column, keys: DataFrame | SizedFrame, how: str
) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join of `key` to `keys.key`, leaving rows unchanged."""
    keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return bloom_filter_join(keyed_docs, keys, "key", how).select("row.*")


def deduplicate_groups(docs: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Deduplicate the `(key, first)` groups in `members`, keeping one row whose key is `first`.

    Rows not in `members` are kept. Ties between rows with the same key break by a hash of all columns.
    """
    key_counts = members.groupBy("key", "first").count()
    duplicate_keys = measure(key_counts.where("NOT key <=> first OR count > 1"))
    retained_docs = filter_by_key(docs, key, duplicate_keys.select("key"), "anti")
    tied_keys = duplicate_keys.where(F.col("key") == F.col("first")).select("key")
    if tied_keys.frame.isEmpty():
        return retained_docs
    tied_docs = filter_by_key(docs, key, tied_keys, "semi")
    keyed_docs = tied_docs.select(F.struct("*").alias("row"), key.alias("key"))
    return retained_docs.union(
        top_k(keyed_docs, 1, "place", [F.md5(F.to_json("row"))], ["key"]).select(
            "row.*"
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even with repeated or nested references."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def apply_text_udf(
    func: Callable[[str], Any], result_type: str, text: ColumnOrName
) -> Column:
    """Apply a Python function to each full text in Arrow batches, passing nulls as empty strings."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return apply_batch_udf(process_batch, spark_type, text)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text: ColumnOrName,
) -> Column:
    """Apply a Python function to Arrow arrays of non-null strings."""
    # Mark the UDF nondeterministic so the optimiser cannot copy it into a filter and run it twice.
    return F.arrow_udf(func, result_type).asNondeterministic()(sanitize_text(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already set. Call before running a job.

    The executor and its Python worker hold several off-heap copies of each batch, and both are slow
    to release that memory. Spark's default is intended for rows much smaller than documents.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


class _PickleByValue:
    """Wrapper that unpickles to the model; a plain broadcast would pickle its class by reference."""

    def __init__(self, model: Any) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model so it is sent once per worker rather than with every task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def ceil_percent(count: Column, percent: int) -> Column:
    """Return `ceil(count * percent / 100)` using exact integer arithmetic."""
    return F.call_function("div", count.cast("long") * percent + 99, F.lit(100))


def validate_shingle_settings(width: int, percent: int) -> None:
    """Raise `ValueError` if the shingle width or similarity threshold is out of range."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"Need width >= 1 and percent in 1..100, but got {width} and {percent}"
        )
