"""Find each tree node's best split in a histogram `(node_id, feature, feature_value, <label>, n)`.

A split (`Cut`) sends feature values at or below a threshold to the left child. The best split
minimises row-weighted impurity; ties are broken by feature order, then by lowest threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.impurity import rowwise_impurity
from tillmine.functions.lookups import index_of
from tillmine.functions.numbers import SCORE_DECIMALS
from tillmine.operators.counting import count_rows
from tillmine.operators.ordering import with_group_totals, with_running_totals
from tillmine.runtime.sizing import FIELD_BYTES, SizedFrame, lookup_join

NODE_FEATURE_KEYS = ("node_id", "feature")
FIXED_POINT_TYPE = "decimal(30,28)"


class Cut(NamedTuple):
    """A split between the adjacent values `low` and `high`. Better splits sort first."""

    impurity: float
    feature_no: int
    low: str
    high: str
    left_counts: tuple[int, ...]


@dataclass(frozen=True)
class CutSearch:
    """Split search for a single decision tree."""

    features: Sequence[str]
    label: str
    classes: Sequence[Any]
    criterion: str

    def best_cuts(self, histogram: SizedFrame) -> dict[int, Cut]:
        """Return the best split for every node that can be split.

        The histogram grows with feature cardinality rather than row count, so it is usually small
        enough to collect to the driver, even with a count for every class. Otherwise the search
        runs distributed in Spark.
        """
        dense = replace(
            histogram, n_bytes=histogram.n_rows * len(self.classes) * FIELD_BYTES
        )
        if not (histogram.fits_one_task and dense.fits_one_task):
            return self._search_in_spark(histogram)
        best: dict[int, Cut] = {}
        for node_id, split in self._best_of_each_feature(histogram):
            best[node_id] = min(split, best.get(node_id, split))
        return best

    def _best_of_each_feature(self, histogram: SizedFrame) -> Iterator[tuple[int, Cut]]:
        class_index = {value: i for i, value in enumerate(self.classes)}
        counts: dict = defaultdict(lambda: defaultdict(lambda: [0] * len(self.classes)))
        counts_df = histogram.frame.select(
            "node_id", "feature", "feature_value", self.label, "n"
        )
        for node_id, feature, value, label, n in counts_df.collect():
            counts[node_id, self.features.index(feature)][value][
                class_index[label]
            ] += n
        for (node_id, feature_no), by_value in counts.items():
            values = sorted(by_value)
            if len(values) < 2:
                continue
            cumulative = np.cumsum([by_value[value] for value in values], axis=0)
            sides = (cumulative[:-1], cumulative[-1] - cumulative[:-1])
            impurity = sum(
                side.sum(axis=1) * rowwise_impurity(side, self.criterion)
                for side in sides
            )
            scores = np.round(impurity / cumulative[-1].sum(), SCORE_DECIMALS)
            idx = int(scores.argmin())
            left_counts = tuple(cumulative[idx].tolist())
            yield node_id, Cut(
                scores[idx], feature_no, values[idx], values[idx + 1], left_counts
            )

    def _search_in_spark(self, histogram: SizedFrame) -> dict[int, Cut]:
        counts = count_rows(histogram, *NODE_FEATURE_KEYS, "feature_value", self.label)
        split = F.struct(
            F.round("impurity", SCORE_DECIMALS).alias("impurity"),
            index_of("feature", self.features).alias("feature_no"),
            F.col("feature_value").alias("low"),
            "feature",
        )
        best = self._all_cuts(counts).groupBy("node_id").agg(F.min(split).alias("cut"))
        best_splits = best.select("node_id", "cut.*")
        is_left = F.col("feature_value") <= F.col("low")
        side_counts = (
            lookup_join(counts.frame, best_splits, NODE_FEATURE_KEYS, "inner")
            .groupBy(
                "node_id",
                "impurity",
                "feature_no",
                "low",
                F.when(is_left, F.col(self.label)),
            )
            .agg(F.sum("n"), F.min("feature_value"))
            .collect()
        )
        # Labelled rows hold the left child's class counts; the null-label row is the right child.
        left_counts = {(node_id, label): n for node_id, *_, label, n, _ in side_counts}
        return {
            node_id: Cut(
                *fields,
                high,
                tuple(left_counts.get((node_id, c), 0) for c in self.classes),
            )
            for node_id, *fields, label, _, high in side_counts
            if label is None
        }

    def _all_cuts(self, counts: SizedFrame) -> DataFrame:
        """Compute the `impurity` of the split after each value, for any number of classes.

        Classes are kept as rows. A child's impurity is derived from a sum of one term per class.
        Moving the threshold past a value changes only the terms of the classes with that value,
        so the sums are running totals of those deltas.
        """
        class_keys = [*NODE_FEATURE_KEYS, self.label]
        totals = with_group_totals(counts, {"n_node": "n"}, NODE_FEATURE_KEYS)
        totals = with_group_totals(totals, {"n_class": "n"}, class_keys)
        totals = with_running_totals(
            totals, {"upto": "n"}, ["feature_value"], class_keys
        )

        def sum_term_deltas(before: Column, after: Column) -> Column:
            # Use fixed point so the deltas cancel exactly, regardless of summation order.
            old, new = (
                self._term(n / F.col("n_node")).cast(FIXED_POINT_TYPE)
                for n in (before, after)
            )
            return F.sum(new - old)

        n = F.col("n")
        cumulative = F.col("upto")
        remaining = F.col("n_class") - F.col("upto")
        deltas = totals.frame.groupBy(
            *NODE_FEATURE_KEYS, "feature_value", "n_node"
        ).agg(
            F.sum(n).alias("n"),
            sum_term_deltas(cumulative - n, cumulative).alias("gained"),
            sum_term_deltas(remaining + n, remaining).alias("lost"),
        )
        running_cols = {"n_left": "n", "left": "gained", "all_lost": "lost"}
        deltas = with_group_totals(deltas, {"whole": "gained"}, NODE_FEATURE_KEYS)
        deltas = with_running_totals(
            deltas, running_cols, ["feature_value"], NODE_FEATURE_KEYS
        )
        n_left = F.col("n_left")
        n_right = F.col("n_node") - F.col("n_left")
        impurity = self._weighted_impurity(n_left, F.col("left"))
        impurity += self._weighted_impurity(n_right, F.col("whole") + F.col("all_lost"))
        return deltas.frame.where(n_right > 0).withColumn("impurity", impurity)

    def _term(self, share: Column) -> Column:
        return (
            share * share
            if self.criterion == "gini"
            else F.zeroifnull(share * F.log2(share))
        )

    def _weighted_impurity(self, n_child: Column, term_sum: Column) -> Column:
        """Return a child's impurity times its share of the node, given its summed class terms."""
        share = n_child / F.col("n_node")
        total = term_sum.cast("double")
        return (
            share - total / share
            if self.criterion == "gini"
            else self._term(share) - total
        )
