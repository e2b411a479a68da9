"""k-nearest-neighbour mutual information between numeric features and a class label (Ross 2014).

For a row in a class of c rows, let k = min(neighbours, c - 1), and let m count the rows of any
class, itself included, that are strictly closer than its k-th nearest same-class neighbour. The
estimate is digamma(n) plus the mean of digamma(k) - digamma(c) - digamma(m).

Ties are usually broken with random jitter. This module computes the expectation over that jitter
instead, which is deterministic and needs only the count of each distinct value:

* If a of the g rows with a row's value are in its class and a > k, the mean of digamma(m) is
  exactly digamma(k) - digamma(a) + digamma(g). A hot value is therefore processed as a single row.
* Otherwise the k-th same-class neighbour has a different value, among the k preceding or following
  values in the class's sort order. Running totals count the rows that are closer and those at the
  same distance. Its rank among the latter is random and is modelled by its mean and variance.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmine.functions.lookups import array_literal, translate
from tillmine.functions.numbers import (
    SCORE_DECIMALS,
    sum_columns,
    digamma,
    integer_divide,
)
from tillmine.operators.ordering import with_running_totals
from tillmine.runtime.sizing import SizedFrame, measure

# Neighbours are looked up within blocks of this many distinct values of one class.
BLOCK_VALUES = 8_192


def neighbour_information(
    counts: SizedFrame, label: str, class_sizes: Mapping[Any, int], neighbours: int = 3
) -> DataFrame:
    """`(feature, n, mutual_information)` in nats from counts `(feature, value, <label>, n)`.

    Every feature must cover all rows of `class_sizes`. Classes of a single row are left out.
    """
    sizes = {value: n for value, n in class_sizes.items() if n > 1}
    k_by_class = {value: min(neighbours, n - 1) for value, n in sizes.items()}
    valid = counts.with_columns(k=translate(label, k_by_class).cast("long")).where(
        "k IS NOT NULL"
    )
    ranked = with_running_totals(
        valid, {"place": F.lit(1)}, ["value"], ["feature", label]
    )
    counts_df = measure(ranked.frame).frame
    terms_df = _tied_value_terms(counts_df).unionByName(
        _sparse_terms(counts_df, label, neighbours)
    )
    totals_df = terms_df.groupBy("feature").agg(F.sum("term").alias("terms"))

    n = F.lit(sum(sizes.values())).cast("long")
    size_array = array_literal(sizes.values(), "double")
    class_term = F.aggregate(
        size_array, F.lit(0.0), lambda acc, c: acc + c * digamma(c)
    )
    estimate = digamma(F.greatest(n, F.lit(1))) + F.try_divide(
        F.col("terms") - class_term, n
    )
    mutual_info = F.greatest(F.round(estimate, SCORE_DECIMALS), F.lit(0.0))
    return totals_df.select(
        "feature", n.alias("n"), mutual_info.alias("mutual_information")
    )


def _tied_value_terms(counts_df: DataFrame) -> DataFrame:
    """Sum digamma(k) - digamma(m) over rows tied with at least k same-class neighbours."""
    n = F.col("n")
    n_tied = F.when(n > F.col("k"), n)
    term = F.sum(n_tied * digamma(n)) - F.sum(n_tied) * digamma(F.sum(n))
    return counts_df.groupBy("feature", "value").agg(term.alias("term")).drop("value")


def _sparse_terms(counts_df: DataFrame, label: str, neighbours: int) -> DataFrame:
    """Sum digamma(k) - digamma(m) over rows tied with fewer than k same-class neighbours."""
    digamma_df = _with_mean_digamma(
        _count_rows_in_radius(
            _with_knn_radius(counts_df, label, neighbours), counts_df, label
        )
    )
    term = F.col("n") * (digamma("k") - F.col("digamma_m"))
    return digamma_df.select("feature", term.alias("term"))


def _with_knn_radius(counts_df: DataFrame, label: str, neighbours: int) -> DataFrame:
    """Find the distance to the k-th nearest same-class neighbour for values with n <= k.

    Adds the boundary values at that distance (`low`, `high`), the number of same-class rows on the
    boundary (`at_edge`), and the rank of the k-th neighbour among them (`wanted`).
    """
    rank = F.col("place")
    nearby_blocks = F.sequence(
        integer_divide(rank - neighbours, BLOCK_VALUES),
        integer_divide(rank + neighbours, BLOCK_VALUES),
    )
    block_window = Window.partitionBy("feature", label, "block").orderBy("place")
    offsets = [offset for offset in range(-neighbours, neighbours + 1) if offset]
    neighbour_cols = {}
    for i, offset in enumerate(offsets):
        neighbour_cols[f"value_{i}"] = F.lead("value", offset).over(block_window)
        neighbour_cols[f"n_{i}"] = F.lead("n", offset).over(block_window)
    sparse_df = (
        counts_df.withColumn("block", F.explode(nearby_blocks))
        .withColumns(neighbour_cols)
        .where(
            (F.col("block") == integer_divide(rank, BLOCK_VALUES))
            & (F.col("n") <= F.col("k"))
        )
    )

    value, radius = F.col("value"), F.col("radius")
    values = [F.col(f"value_{i}") for i in range(len(offsets))]
    sizes = [F.col(f"n_{i}") for i in range(len(offsets))]
    distances = [F.abs(other - value) for other in values]
    n_needed = F.col("k") - (F.col("n") - 1)

    def count_neighbours(*conditions: Column) -> Column:
        return sum_columns(
            F.when(cond, size).otherwise(0) for cond, size in zip(conditions, sizes)
        )

    def get_boundary(side: slice, fallback: Column) -> Column:
        """Use the exact value of a neighbour on the boundary, so rounding cannot exclude it."""
        candidates = (
            F.when(dist == radius, v) for dist, v in zip(distances[side], values[side])
        )
        return F.coalesce(*candidates, fallback)

    radii = (
        F.when(count_neighbours(*(d <= dist for d in distances)) >= n_needed, dist)
        for dist in distances
    )
    return sparse_df.withColumn("radius", F.least(*radii)).select(
        *counts_df.columns,
        get_boundary(slice(neighbours), value - radius).alias("low"),
        get_boundary(slice(neighbours, None), value + radius).alias("high"),
        count_neighbours(*(dist == radius for dist in distances)).alias("at_edge"),
        (n_needed - count_neighbours(*(dist < radius for dist in distances))).alias(
            "wanted"
        ),
    )


def _count_rows_in_radius(
    bounds_df: DataFrame, counts_df: DataFrame, label: str
) -> DataFrame:
    """Count rows of any class in each open (`inside`) and closed (`within`) interval.

    Each boundary becomes two zero-weight probes that sort just before and just after the rows with
    its value, so a single running total answers every range query.
    """
    group_cols = ["feature", label, "place", "n", "k", "at_edge", "wanted"]
    before, after = -1, 1

    def build_probe(bound: str, side: int, inside: int, within: int) -> Column:
        signs = {"side": side, "inside": inside, "within": within}
        return F.struct(
            F.col(bound).alias("value"), *(F.lit(v).alias(k) for k, v in signs.items())
        )

    probes = F.array(
        build_probe("low", before, inside=0, within=-1),
        build_probe("low", after, inside=-1, within=0),
        build_probe("high", before, inside=1, within=0),
        build_probe("high", after, inside=0, within=1),
    )
    probes_df = bounds_df.select(
        *group_cols, F.inline(probes), F.lit(0).alias("weight")
    )
    weights_df = counts_df.select(
        "feature", "value", F.lit(0).alias("side"), F.col("n").alias("weight")
    )
    combined_df = probes_df.unionByName(weights_df, allowMissingColumns=True)
    totals_df = with_running_totals(
        combined_df, {"upto": "weight"}, ["value", "side"], ["feature"]
    ).frame
    return (
        totals_df.where(F.col("side") != 0)
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(F.col(name) * F.col("upto")).alias(name)
                for name in ("inside", "within")
            )
        )
    )


def _with_mean_digamma(radius_counts_df: DataFrame) -> DataFrame:
    """Add the expected digamma(m) under random ordering of the rows on the boundary.

    The k-th same-class neighbour's rank among them is negative hypergeometric. It is approximated
    by a gamma distribution with the same mean and variance, which is exact when the rank is fixed.
    """
    target_rank = F.col("wanted")
    n_same_class = F.col("at_edge").cast("double")
    n_boundary = F.col("within") - F.col("inside")
    fraction = target_rank / (n_same_class + 1)
    moments_df = radius_counts_df.withColumns(
        {
            "mean": F.col("inside") - 1 + fraction * (n_boundary + 1),
            "variance": fraction
            * (1 - fraction)
            * (n_boundary + 1)
            * (n_boundary - n_same_class)
            / (n_same_class + 2),
        }
    )
    gamma_df = moments_df.withColumn(
        "shape", F.try_divide(F.pow(F.col("mean") - 0.5, 2), "variance")
    )
    correction = F.coalesce(digamma("shape") - F.log("shape"), F.lit(0.0))
    return gamma_df.withColumn("digamma_m", digamma("mean") + correction)
