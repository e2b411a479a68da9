"""Streaming jobs that track spend and satisfaction segments as purchases arrive."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.segments import FEATURES, N_SEGMENTS, with_segment_type
from tillmine.functions.dates import calendar_day
from tillmine.functions.numbers import sum_columns, percent
from tillmine.operators.columns import drop_missing
from tillmine.operators.kmeans import Centers, fit_kmeans
from tillmine.operators.ordering import with_group_totals
from tillmine.runtime.sizing import measure
from tillmine.sources.store import Change, Store
from tillmine.streaming.job import StreamJob
from tillmine.streaming.state import deduplicate_stream

# Fraction and minimum number of messages treated as outliers at each end of a batch's date range.
OUTLIER_SHARE = 0.05
OUTLIER_MESSAGE_COUNT = 4


class _EventClock(NamedTuple):
    """The event-time clock before and after a batch, plus buffered dates not yet applied to it."""

    before: date | None
    after: date | None
    pending_days: list[date]


def _advance_clock(
    as_of: date | None, pending_days: list[date], messages: DataFrame
) -> _EventClock:
    day_counts = Counter(dict(messages.groupBy("received_day").count().collect()))
    day_counts.update(pending_days)
    day_counts.pop(None, None)
    n_outliers = max(OUTLIER_MESSAGE_COUNT, int(day_counts.total() * OUTLIER_SHARE))
    if day_counts.total() <= 2 * n_outliers:
        return _EventClock(as_of, as_of, list(day_counts.elements()))

    def find_first_inlier(sorted_days: list[date]) -> date:
        return sorted_days[
            bisect_right(list(accumulate(map(day_counts.get, sorted_days))), n_outliers)
        ]

    start_date = as_of or find_first_inlier(sorted(day_counts))
    return _EventClock(
        start_date,
        max(start_date, find_first_inlier(sorted(day_counts, reverse=True))),
        [],
    )


def _extract_dated_points(feed: DataFrame) -> DataFrame:
    """Return deduplicated messages that have both features, with their UTC received date."""
    day = calendar_day(feed, "received_at").alias("received_day")
    points = drop_missing(feed, FEATURES).select("message_id", day, *FEATURES)
    return deduplicate_stream(points, ["message_id"])


class SegmentMix(StreamJob):
    """Maintains the `days` table: the daily distribution of messages across fixed segments.

    Messages are counted under their received date, however late they arrive. The streaming
    aggregation has one row per day and segment.
    """

    output_mode = "complete"

    def __init__(self, store: Store, centers: Centers) -> None:
        super().__init__(store)
        self.centers = centers

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        groups = self.centers.assign(_extract_dated_points(stream_df)).groupBy(
            "received_day", "cluster_id"
        )
        return groups.agg(
            F.count("*").alias("n"), F.sum("squared_distance").alias("inertia")
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        daily_df = with_group_totals(batch_df, {"n_day": "n"}, ["received_day"]).frame
        share = percent("n", "n_day").alias("share_pct")
        return {
            "days": daily_df.select("received_day", "cluster_id", "n", share, "inertia")
        }


class SegmentLearning(StreamJob):
    """Maintains the `segments` table using streaming k-means with exponential decay.

    Segments are initially fitted to `purchases`, or to the first batch if that is empty. Each
    distinct message is then assigned to the nearest centroid, which is the weighted mean of all its
    points. Weights halve every `half_life_days` between the message date and the event-time clock
    `as_of`, so a late message has the same weight as if it had arrived on time. Cluster IDs and
    scaling are fixed; `drift` is the distance from the initial centroid, in standard deviations.

    To tolerate a few bad timestamps, the clock advances to a batch's latest date after trimming
    outliers. Batches too small to trim have their dates buffered until there are enough. Messages
    ahead of the clock have weight 1. The initial purchases decay from the earliest date, trimmed
    in the same way.
    """

    def __init__(
        self,
        store: Store,
        purchases: DataFrame,
        k: int = N_SEGMENTS,
        half_life_days: float = 30,
    ) -> None:
        super().__init__(store)
        if half_life_days <= 0:
            raise ValueError(f"The half-life must be positive, but is {half_life_days}")
        self.k = k
        self.half_life_days = half_life_days
        if not store.has("segments"):
            store.commit({"segments": self._first_segments(purchases)})

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _extract_dated_points(stream_df)

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        sized_batch = measure(batch_df)
        if not sized_batch.n_rows:
            return {}
        new_points = sized_batch.frame
        segments = self.store.read("segments")
        state = sorted(segments.collect())
        if not state:
            return {"segments": self._first_segments(new_points)}
        centroids = tuple(
            tuple(row[f"avg_{name}"] for name in FEATURES) for row in state
        )
        assignments = Centers(FEATURES, tuple(state[0].scales), centroids).assign(
            new_points
        )
        clock = _advance_clock(state[0].as_of, state[0].pending_days, new_points)
        return {"segments": self._moved(segments, assignments, clock)}

    def _moved(
        self, segments: DataFrame, assignments: DataFrame, clock: _EventClock
    ) -> DataFrame:
        """Decay segment weights to the new clock date and update centroids from `assignments`."""
        as_of = F.lit(clock.after).cast("date")

        def compute_decay(day: Column) -> Column:
            return F.pow(
                0.5, F.greatest(F.date_diff(as_of, day), F.lit(0)) / self.half_life_days
            )

        weight = compute_decay(F.col("received_day"))
        batch_stats = assignments.groupBy("cluster_id").agg(
            F.count("*").alias("n_new"),
            F.sum(weight).alias("new_weight"),
            *(F.sum(weight * F.col(name)).alias(f"new_{name}") for name in FEATURES),
        )
        decayed_weight = F.col("weight") * compute_decay(
            F.lit(clock.before).cast("date")
        )
        total_weight = decayed_weight + F.zeroifnull("new_weight")
        updates = {
            "weight": total_weight,
            "n_messages": F.col("n_messages") + F.zeroifnull("n_new"),
            "as_of": as_of,
            "pending_days": F.lit(clock.pending_days).cast("array<date>"),
        }
        for name in FEATURES:
            centroid = F.col(f"avg_{name}")
            new_centroid = F.try_divide(
                decayed_weight * centroid + F.col(f"new_{name}"), total_weight
            )
            updates[f"avg_{name}"] = F.coalesce(new_centroid, centroid)
        updated_df = segments.join(batch_stats, "cluster_id", "left").withColumns(
            updates
        )
        return _with_derived_columns(updated_df).select(*segments.columns)

    def _first_segments(self, purchases: DataFrame) -> DataFrame:
        clustering = fit_kmeans(purchases, FEATURES, [self.k])[self.k]
        mean_cols = [f"avg_{name}" for name in FEATURES]
        initial_segments = clustering.table(purchases.sparkSession).select(
            "cluster_id",
            *mean_cols,
            F.col("n").cast("double").alias("weight"),
            F.lit(0).cast("long").alias("n_messages"),
            F.lit(None).cast("date").alias("as_of"),
            F.array().cast("array<date>").alias("pending_days"),
            F.array(*mean_cols).alias("first_center"),
            F.lit(list(clustering.scales)).alias("scales"),
        )
        return _with_derived_columns(initial_segments)


def _with_derived_columns(segments: DataFrame) -> DataFrame:
    """Derive `drift`, `segment_type` and `strategy` from the centroids."""
    deltas = [
        (F.col(f"avg_{name}") - F.col("first_center")[axis]) / F.col("scales")[axis]
        for axis, name in enumerate(FEATURES)
    ]
    return with_segment_type(
        segments.withColumn("drift", F.sqrt(sum_columns(d * d for d in deltas)))
    )
