"""Run each streaming job over a table's available files and return its stored result.

Call a query again with the same `output` to process only the files that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses.segments import CURRENT_CENTERS, FEATURES
from tillmine.operators.kmeans import Centers
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table, stream_table
from tillmine.streaming.baskets import CustomerBaskets, PairRules
from tillmine.streaming.corrections import MonthlyReviews, ReturnRates
from tillmine.streaming.models import InformationGain, ReturnScores
from tillmine.streaming.segments import SegmentLearning, SegmentMix
from tillmine.streaming.uploads import UploadLoader


def stream_upload_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each uploaded file once as it arrives; return the load report."""
    job = UploadLoader(Store.for_run(spark, "upload-stream", output))
    return job.catch_up(stream_table(spark, data_dir, "csv_uploads")).read(
        "load_report"
    )


def stream_customer_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge items from the purchase feed into customer baskets."""
    store = Store.for_run(spark, "basket-stream", output)
    job = CustomerBaskets(store, stream_table(spark, data_dir, "purchases"))
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read("baskets")


def stream_pair_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update two-item association rules from receipt lines."""
    job = PairRules(Store.for_run(spark, "pair-rule-stream", output))
    return job.catch_up(stream_table(spark, data_dir, "basket_lines")).read("rules")


def stream_return_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update return rates by item and payment method, applying corrections."""
    job = ReturnRates(Store.for_run(spark, "return-rate-stream", output))
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read("rates")


def stream_return_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each feed message once with a return model trained on the purchases."""
    store = Store.for_run(spark, "return-score-stream", output)
    job = ReturnScores(store, read_table(spark, data_dir, "purchases"))
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read("scores")


def stream_monthly_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update review metrics by purchase month and category, applying corrections."""
    store = Store.for_run(spark, "monthly-review-stream", output)
    job = MonthlyReviews(store, read_table(spark, data_dir, "item_categories"))
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read("months")


def stream_information_gain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the information gain ranking of the will-buy features."""
    store = Store.for_run(spark, "gain-stream", output)
    job = InformationGain(store, read_table(spark, data_dir, "item_categories"))
    return job.catch_up(stream_table(spark, data_dir, "purchases")).read("ranking")


def stream_segment_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily distribution of feed messages across the current segments."""
    centers = Centers.scaled_by(
        read_table(spark, data_dir, "purchases"), FEATURES, CURRENT_CENTERS
    )
    job = SegmentMix(Store.for_run(spark, "segment-mix-stream", output), centers)
    return job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read("days")


def stream_segment_learning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the purchase segments from the feed and return their latest state."""
    store = Store.for_run(spark, "segment-learning-stream", output)
    job = SegmentLearning(store, read_table(spark, data_dir, "purchases"))
    segments = job.catch_up(stream_table(spark, data_dir, "purchase_feed")).read(
        "segments"
    )
    return segments.drop("pending_days", "first_center", "scales")
