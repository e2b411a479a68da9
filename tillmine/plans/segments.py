"""Segment purchases and customers by spend and satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses import segments
from tillmine.analyses.segments import (
    CURRENT_CENTERS,
    ELBOW_MAX_K,
    FEATURES,
    N_SEGMENTS,
)
from tillmine.operators.columns import drop_missing
from tillmine.operators.kmeans import Centers, fit_kmeans
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table


def segment_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the segment analysis; return the profile, type and strategy of the four segments."""
    report = segments.analyse_segments(read_table(spark, data_dir, "purchases"))
    store = Store.for_run(spark, "segment", output).commit(report.tables)
    return store.read("profiles").drop("priority")


def segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase with an amount and a rating to one of four k-means clusters."""
    purchases = drop_missing(read_table(spark, data_dir, "purchases"), FEATURES)
    clustering = fit_kmeans(purchases, FEATURES, [N_SEGMENTS])[N_SEGMENTS]
    return clustering.centers.assign(
        purchases.select("row_id", "customer_id", *FEATURES)
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia and centroids for k = 1 to 8, for choosing k by the elbow method."""
    purchases = read_table(spark, data_dir, "purchases")
    return segments.build_elbow_table(
        spark, fit_kmeans(purchases, FEATURES, range(1, ELBOW_MAX_K + 1))
    )


def segment_assign_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign outlet purchases to the nearest current centroid, with scaling fit on `purchases`."""
    centers = Centers.scaled_by(
        read_table(spark, data_dir, "purchases"), FEATURES, CURRENT_CENTERS
    )
    assignments = centers.assign(read_table(spark, data_dir, "outlet_purchases"))
    return assignments.select("row_id", "cluster_id", "squared_distance")


def segment_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the segments starting from the current centroids, preserving cluster IDs."""
    return segments.refine_segments(read_table(spark, data_dir, "purchases")).tables[
        "segments"
    ]


def customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a segment type and strategy from their mean amount and rating."""
    purchases = read_table(spark, data_dir, "purchases")
    return segments.with_segment_type(segments.customer_means(purchases))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four clusters by their mean amount and rating."""
    return segments.cluster_customers(read_table(spark, data_dir, "purchases"))
