"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee 2019).

A sketch counts non-negative values in buckets of geometrically growing width, so every quantile is
accurate to within `RELATIVE_ERROR`. It has at most a few thousand rows regardless of input size.
Merging sums the counts, so the result is independent of row order and partitioning, and sketches
stored on different days merge losslessly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to 1e-9 fall into the lowest bucket, which represents 0.
ZERO_BUCKET = math.ceil(math.log(1e-9, GROWTH))


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one `(*keys, bucket, n)` sketch per key from non-null values, combining map-side."""
    bucket = F.greatest(F.ceil(F.log(GROWTH, value_column)), F.lit(ZERO_BUCKET))
    non_null = df.where(F.col(value_column).isNotNull())
    return non_null.groupBy(*keys, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def scale_sketches(sketches: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Resample each sketch to `size` values at evenly spaced quantiles."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("n").over(window.orderBy("bucket"))
    total = F.sum("n").over(window)
    upper, lower = (
        F.floor(size * n / total + 0.5) for n in (cumulative, cumulative - F.col("n"))
    )
    return sketches.withColumn("n", upper - lower).where("n > 0")


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `(*keys, n, *quantiles)`, where quantile q is the smallest value with CDF >= q."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = 2 * F.pow(F.lit(GROWTH), "bucket") / (GROWTH + 1)
    value = F.when(F.col("bucket") > ZERO_BUCKET, bucket_value).otherwise(0.0)
    estimates = [
        F.min(F.when(F.col("_share") >= q, value)).alias(n)
        for n, q in quantiles.items()
    ]
    return (
        sketches.withColumn("_share", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *estimates)
    )
