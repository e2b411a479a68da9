"""Incrementally maintain customer baskets and pairwise association rules."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import Share, to_fraction, ratio_at_least
from tillmine.operators.baskets import basket_lines
from tillmine.operators.cooccurrence import count_pairs_among
from tillmine.operators.rules import rule_measures
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import (
    SizedFrame,
    local_table,
    lookup_join,
    measure,
    measure_with_aggregates,
)
from tillmine.sources.store import Append, Change, Store, Upsert
from tillmine.streaming.job import StreamJob
from tillmine.streaming.state import batch_time, deduplicate_stream

LINE_COLUMNS = ("basket", "item")
TOTALS_SCHEMA = "all_baskets bigint, needed bigint, latest_time bigint"


class CustomerBaskets(StreamJob):
    """Maintains the `baskets` table, seeded from `purchases`, which must also be a stream.

    All baskets are kept in state. Each batch upserts only the baskets that received a line item;
    duplicate feed lines are dropped first. `n_added` counts the items that a customer does not
    have in `purchases`.
    """

    output_mode = "update"

    def __init__(self, store: Store, purchases: DataFrame) -> None:
        super().__init__(store)
        if not purchases.isStreaming:
            raise ValueError(
                "Read the purchases as a stream, so that they are loaded only once"
            )
        self.purchases = purchases

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        purchase_lines = basket_lines(self.purchases, "customer_id").withColumn(
            "bought", F.col("item")
        )
        feed_lines = deduplicate_stream(
            basket_lines(stream_df, "customer_id"), LINE_COLUMNS
        )
        lines = purchase_lines.unionByName(feed_lines, allowMissingColumns=True)
        items = F.collect_set("item")
        return lines.groupBy(F.col("basket").alias("customer_id")).agg(
            F.sort_array(items).alias("basket_items"),
            F.size(items).alias("n_items"),
            (F.size(items) - F.size(F.collect_set("bought"))).alias("n_added"),
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        return {"baskets": Upsert(batch_df, ["customer_id"])}


class PairRules(StreamJob):
    """Maintains pairwise association `rules` over receipts whose lines may arrive arbitrarily late.

    Each receipt's lines and each item's count are kept in state, and only updated entries are
    emitted. The cost of a batch is therefore independent of history and catalogue size.

    Pairs are counted among `tracked_items`, the items with at least half the minimum support when
    last selected. Items are reselected and the stored `lines` recounted only when an untracked item
    becomes frequent or the support threshold is lowered, which keeps the rules exact (based on
    Cheung et al. 1996). Recounts become rarer as history grows.

    New lines are identified by the batch timestamp. If it has not advanced, e.g. due to clock skew
    after a restart on another machine, they are identified by a lookup in the stored `lines`.
    """

    output_mode = "update"

    def __init__(
        self, store: Store, min_support: Share = 0.01, min_confidence: Share = 0.2
    ) -> None:
        super().__init__(store)
        self.min_support = to_fraction(min_support)
        self.min_confidence = min_confidence

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit `(basket, lines)` for each updated receipt and `(item, n)` for each updated item."""
        batch_ts = batch_time()
        line = F.struct("item", batch_ts.alias("since"))
        timestamped_df = deduplicate_stream(
            basket_lines(stream_df), LINE_COLUMNS
        ).withColumn("line", line)
        keyed_df = timestamped_df.selectExpr(
            "stack(2, basket, NULL, line, NULL, item, NULL) AS (basket, item, line)"
        )
        aggregated_df = keyed_df.groupBy(*LINE_COLUMNS).agg(
            F.collect_list("line").alias("lines"), F.count("*").alias("n")
        )
        return aggregated_df.withColumn("now", batch_ts)

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        spark = batch_df.sparkSession
        is_new_basket = F.array_distinct("lines.since") == F.array("now")
        updates, (n_new, batch_ts) = measure_with_aggregates(
            batch_df, F.count_if(is_new_basket), F.max("now")
        )
        prev_total, prev_min_count, latest_ts = self._totals()
        timestamped_df = updates.frame.select("basket", "now", F.inline("lines"))
        lines = timestamped_df.selectExpr(*LINE_COLUMNS, "since = now AS is_new")
        if updates.n_rows and batch_ts <= latest_ts:
            lines = self._looked_up(lines.select(*LINE_COLUMNS))
            baskets = lines.groupBy("basket").agg(F.every("is_new").alias("is_new"))
            n_new = baskets.where("is_new").count()
        new_lines = lines.where("is_new").select(*LINE_COLUMNS)
        counts = updates.where("basket IS NULL").select(
            "item", F.col("n").alias("n_item")
        )

        total_baskets = prev_total + n_new
        min_count = math.ceil(self.min_support * total_baskets)
        if prev_min_count <= min_count and self._are_tracked(
            counts.where(F.col("n_item") >= min_count)
        ):
            tracked = measure(self.store.read("tracked_items"))
            items = _get_latest_counts(
                tracked.frame.union(
                    lookup_join(counts.frame, tracked, ["item"], "semi")
                )
            )
            pairs = self._updated_pairs(lines, items)
        else:
            all_counts = self.with_stored("item_counts", counts.frame)
            items = _get_latest_counts(
                all_counts.where(2 * F.col("n_item") >= min_count)
            )
            pairs = count_pairs_among(
                self.with_stored("lines", new_lines), items.select("item")
            )
        pairs = measure(pairs).frame
        totals = total_baskets, min_count, max(latest_ts, batch_ts or 0)
        return {
            "lines": Append(new_lines),
            "item_counts": Upsert(counts.frame, ["item"]),
            "tracked_items": items.frame,
            "pair_counts": pairs,
            "totals": local_table(spark, [totals], TOTALS_SCHEMA).frame,
            "rules": self._rules(
                pairs.where(F.col("n_baskets") >= min_count), items, total_baskets
            ),
        }

    def _totals(self) -> tuple[int, float, int]:
        """Read the `TOTALS_SCHEMA` row; before the first batch the support threshold is infinite."""
        return (
            self.store.read("totals").first()
            if self.store.has("totals")
            else (0, math.inf, 0)
        )

    def _looked_up(self, lines: DataFrame) -> DataFrame:
        """Add `is_new`, which is true for lines not yet in the store."""
        existing_df = lookup_join(self.store.read("lines"), lines, LINE_COLUMNS, "semi")
        flagged_df = lookup_join(
            lines, existing_df.withColumn("is_new", F.lit(False)), LINE_COLUMNS
        )
        return measure(flagged_df.fillna({"is_new": True})).frame

    def _are_tracked(self, items: SizedFrame) -> bool:
        tracked_df = self.store.read("tracked_items").select("item")
        return items.frame.select("item").subtract(tracked_df).isEmpty()

    def _updated_pairs(self, lines: DataFrame, items: SizedFrame) -> DataFrame:
        """Return the stored pair counts plus the deltas from updated receipts."""
        item_names = items.select("item")
        new_counts, old_counts = run_concurrently(
            lines.sparkSession,
            lambda: count_pairs_among(lines.select(*LINE_COLUMNS), item_names),
            lambda: count_pairs_among(
                lines.where("NOT is_new").select(*LINE_COLUMNS), item_names
            ),
        )
        deltas = new_counts.union(
            old_counts.withColumn("n_baskets", -F.col("n_baskets"))
        )
        combined_df = self.with_stored("pair_counts", deltas)
        return combined_df.groupBy("item", "other").agg(
            F.sum("n_baskets").alias("n_baskets")
        )

    def _rules(
        self, pairs: DataFrame, items: SizedFrame, total_baskets: int
    ) -> DataFrame:
        rules = pairs.toDF("antecedent", "consequent", "n_baskets")
        for side in ("antecedent", "consequent"):
            counts = items.select(
                F.col("item").alias(side), F.col("n_item").alias(f"n_{side}s")
            )
            rules = lookup_join(rules, counts, [side], "inner")
        strong_rules = rules.where(
            ratio_at_least("n_baskets", "n_antecedents", self.min_confidence)
        )
        metric_cols = (value.alias(name) for name, value in rule_measures().items())
        rules_with_total = strong_rules.withColumn("all_baskets", F.lit(total_baskets))
        return rules_with_total.select(
            "antecedent", "consequent", "n_baskets", *metric_cols
        )


def _get_latest_counts(counts: DataFrame) -> SizedFrame:
    """Return each item's latest count, which is its maximum because lines are never retracted."""
    return measure(counts.groupBy("item").agg(F.max("n_item").alias("n_item")))
