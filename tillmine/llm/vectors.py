"""Column and Arrow helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column

# Larger entries count as infinite, so that no sum of their products can overflow.
MAX_ABS_VALUE = 1e100


def quantize(vector: ColumnOrName, scale: int, offset: int = 0) -> Column:
    """Each entry c as the long `floor(scale * c) + offset`; null where there is no such long."""

    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63 - 2 * abs(offset), F.floor(scaled) + offset
        )

    return F.transform(vector, whole)


def filter_finite_vectors(
    rows: DataFrame, vector: ColumnOrName, *columns: Column
) -> DataFrame:
    """`(*columns, vector)`, as doubles, for the vectors that have entries and only finite ones."""
    doubles = rows.select(
        *columns, as_column(vector).cast("array<double>").alias("vector")
    )
    # Behind a generator the vector is computed once, however often the filter looks at it.
    once = doubles.withColumn("vector", F.explode(F.array("vector")))
    return once.where(is_finite("vector"))


def is_finite(doubles: ColumnOrName) -> Column:
    """True if a vector has entries and only finite ones; else false or null."""
    # Looking for a NaN gives null if an entry is null, and so does the maximum of no entries.
    return (
        ~F.array_contains(doubles, float("nan"))
        & (F.array_max(doubles) <= MAX_ABS_VALUE)
        & (F.array_min(doubles) >= -MAX_ABS_VALUE)
    )


def most_common_dimension(vectors: DataFrame, *counts: Column) -> tuple[int, ...]:
    """The length that has the most by the first of the aggregates `counts`, and its counts.

    Of two equally common lengths the longer one wins. Without vectors all numbers are 0.
    """
    named = [count.alias(f"n_{number}") for number, count in enumerate(counts)]
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(*named)
    return tuple(
        lengths.orderBy(F.desc("n_0"), F.desc("length")).first()
        or [0] * (len(named) + 1)
    )


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
