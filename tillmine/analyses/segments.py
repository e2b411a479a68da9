"""Segment purchases and customers by spend and satisfaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.analyses import Report
from tillmine.functions import retail
from tillmine.functions.lookups import index_of
from tillmine.functions.numbers import (
    MEAN_DECIMALS,
    percent,
    rounded_mean,
    snap_to_zero,
)
from tillmine.operators.columns import drop_missing, require_columns
from tillmine.operators.kmeans import (
    MAX_ITERATIONS,
    Clustering,
    fit_kmeans,
    refine_kmeans,
)
from tillmine.runtime.sizing import local_table, measure

FEATURES = ("amount", "rating")
N_SEGMENTS = 4
ELBOW_MAX_K = 8
# The (amount, rating) centroids of the segments that marketing currently uses.
CURRENT_CENTERS = ((20, 2.0), (60, 4.7), (900, 2.3), (1500, 4.4))


def analyse_segments(
    purchases: DataFrame,
    k: int = N_SEGMENTS,
    max_k: int = ELBOW_MAX_K,
    n_starts: int = 10,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 42,
    high_spend: float = retail.HIGH_SPEND,
) -> Report:
    """Run k-means on valid purchases and report the `assignments`, `elbow` curve and `profiles`."""
    require_columns(purchases, FEATURES, "segment analysis")
    elbow_ks = range(1, max_k + 1)
    models = fit_kmeans(
        purchases, FEATURES, [k, *elbow_ks], n_starts, max_iterations, seed
    )
    spark = purchases.sparkSession
    tables = {
        "assignments": models[k].centers.assign(drop_missing(purchases, FEATURES)),
        "elbow": build_elbow_table(
            spark, {elbow_k: models[elbow_k] for elbow_k in elbow_ks}
        ),
        "profiles": build_segment_profiles(spark, models[k], high_spend),
    }
    return Report(models[k].n, tables)


def refine_segments(purchases: DataFrame) -> Report:
    """Refit the `segments` starting from the current centroids, preserving their cluster IDs."""
    require_columns(purchases, FEATURES, "segment analysis")
    clustering = refine_kmeans(purchases, FEATURES, CURRENT_CENTERS)
    segments = with_segment_type(clustering.table(purchases.sparkSession))
    columns = ("cluster_id", "n", "avg_amount", "avg_rating", "inertia", "segment_type")
    return Report(clustering.n, {"segments": segments.select(*columns)})


def with_segment_type(
    means: DataFrame, high_spend: float = retail.HIGH_SPEND
) -> DataFrame:
    """Add `segment_type` and `strategy` to rows with unrounded `avg_amount` and `avg_rating`."""
    segments = means.withColumn(
        "segment_type", retail.segment_type(high_spend=high_spend)
    )
    return segments.withColumn("strategy", retail.segment_strategy())


def build_segment_profiles(
    spark: SparkSession, clustering: Clustering, high_spend: float = retail.HIGH_SPEND
) -> DataFrame:
    """Return each cluster's centroid, size, rounded means, inertia, type, strategy and priority."""
    priority = index_of("segment_type", list(retail.SEGMENT_STRATEGIES)) + 1
    return with_segment_type(clustering.table(spark), high_spend).select(
        "cluster_id",
        "center_amount",
        "center_rating",
        "n",
        percent("n", F.lit(max(clustering.n, 1))).alias("share_pct"),
        rounded_mean("avg_amount").alias("avg_amount"),
        rounded_mean("avg_rating").alias("avg_rating"),
        "inertia",
        "segment_type",
        "strategy",
        priority.alias("priority"),
    )


def build_elbow_table(
    spark: SparkSession, models: Mapping[int, Clustering]
) -> DataFrame:
    """Return the inertia and centroids for each value of k."""
    rows = [
        (k, model.n, model.inertia, *map(list, zip(*model.centers.points)))
        for k, model in models.items()
        if model.n
    ]
    schema = (
        "k int, n bigint, inertia double, "
        "center_amounts array<double>, center_ratings array<double>"
    )
    return local_table(spark, rows, schema).frame


def customer_means(purchases: DataFrame) -> DataFrame:
    """Aggregate to `(customer_id, n, avg_amount, avg_rating)`.

    Purchases with a missing customer ID, amount or rating are excluded.
    """
    required_columns = ("customer_id", *FEATURES)
    require_columns(purchases, required_columns, "customer segmentation")
    mean_exprs = (
        snap_to_zero(F.avg(name), 10.0**-MEAN_DECIMALS).alias(f"avg_{name}")
        for name in FEATURES
    )
    by_customer = drop_missing(purchases, required_columns).groupBy("customer_id")
    return by_customer.agg(F.count("*").alias("n"), *mean_exprs)


def cluster_customers(
    purchases: DataFrame, k: int = N_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Return `customer_means` with a `cluster_id`, weighting all customers equally."""
    means = measure(customer_means(purchases)).frame
    clustering = fit_kmeans(
        means, [f"avg_{name}" for name in FEATURES], [k], seed=seed
    )[k]
    return clustering.centers.assign(means).drop("squared_distance")
