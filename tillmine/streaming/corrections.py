"""Streaming rates over the purchase feed, where a correction retracts its row's previous version.

Each row's latest version and group are kept in state. A newer message decrements the old group and
increments the new one, and a streaming aggregation sums these deltas. Only integers are summed, so
retractions are exact and the result is independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.features import Categories, with_category
from tillmine.analyses.return_rates import LABEL
from tillmine.functions.dates import calendar_day
from tillmine.functions.numbers import binary_unit, rate
from tillmine.functions.retail import is_good_review
from tillmine.operators.columns import all_present, drop_missing
from tillmine.sources.feed import VERSION_COLUMNS
from tillmine.sources.store import Change, Store, Upsert
from tillmine.streaming.job import StreamJob
from tillmine.streaming.state import latest_value_deltas


def _compute_count_deltas(
    feed: DataFrame, is_valid: Column, *group_cols: str
) -> DataFrame:
    """Return `(*group_cols, n)`, where `n` is a change in the group's purchase count."""
    keyed_df = feed.withColumn("cell", F.when(is_valid, F.struct(*group_cols)))
    return latest_value_deltas(keyed_df, "row_id", VERSION_COLUMNS, "cell").select(
        "cell.*", "n"
    )


class ReturnRates(StreamJob):
    """Maintains the `rates` table: the return rate per item and per payment method.

    Each batch upserts only the changed rates and deletes those whose row count drops to zero.
    """

    output_mode = "update"
    dimensions = ("item", "payment_method")
    key = ("dimension", "dimension_value")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = all_present(stream_df, ["rating", "amount"]) & F.col(LABEL).isin(
            0, 1
        )
        deltas = _compute_count_deltas(stream_df, is_valid, *self.dimensions, LABEL)
        unpivoted_df = drop_missing(
            deltas.unpivot([LABEL, "n"], self.dimensions, *self.key), self.key
        )
        return unpivoted_df.groupBy(*self.key).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col(LABEL)).alias("positives")
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        rates = batch_df.withColumn(
            "return_rate", F.when(F.col("n") > 0, rate("positives", "n"))
        )
        return {"rates": Upsert(rates, self.key, delete_if="n = 0")}


class MonthlyReviews(StreamJob):
    """Maintains the `months` table: review statistics by category and purchase month.

    Ratings are summed as integer multiples of their `binary_unit`. This takes only a few rows per
    month and category, so every batch overwrites the whole table.
    """

    output_mode = "complete"
    key = ("month_start", "category")

    def __init__(self, store: Store, categories: Categories = None) -> None:
        super().__init__(store)
        self.categories = categories

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = F.trunc(calendar_day(stream_df, "purchase_date"), "month")
        feed = with_category(
            stream_df.withColumn("month_start", month), "category", self.categories
        )
        deltas = _compute_count_deltas(
            feed, all_present(feed, ["rating", "month_start"]), *self.key, "rating"
        )
        n, unit = F.col("n"), binary_unit("rating")
        n_units = (F.col("rating") / unit).cast("long").cast("decimal(19,0)")
        return deltas.groupBy(*self.key, unit.alias("unit")).agg(
            F.sum(n).alias("n"),
            F.sum(F.when(is_good_review(), n).otherwise(0)).alias("n_high"),
            F.sum(n * n_units).cast("double").alias("n_units"),
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        n_reviews, n_high = F.sum("n"), F.sum("n_high")
        monthly_groups = batch_df.where("n > 0").groupBy(*self.key)
        return {
            "months": monthly_groups.agg(
                n_reviews.alias("n_reviews"),
                n_high.alias("n_high"),
                rate(n_high, n_reviews).alias("high_rate"),
                (F.sum(F.col("n_units") * F.col("unit")) / n_reviews).alias(
                    "avg_rating"
                ),
            )
        }
