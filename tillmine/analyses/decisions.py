"""Decision tree analyses for restocking, purchase prediction and seasonal trends.

A single scan of the purchases builds a count table for each analysis, grouped by its four features
and label. The gains, tree, rates and verdict are all derived from that table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import Report, features
from tillmine.analyses.features import Categories
from tillmine.functions.numbers import fraction_sort_key, percent
from tillmine.operators.columns import require_columns
from tillmine.operators.counting import (
    drop_incomplete_counts,
    count_feature_values,
    count_rows,
    count_together,
)
from tillmine.operators.gains import feature_gains, rank_features, value_impurities
from tillmine.operators.ordering import with_rank
from tillmine.operators.tree_reports import tree_conditions
from tillmine.operators.trees import DecisionTree, fit_tree
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, measure
from tillmine.runtime.workspace import scratch_table

MAX_DEPTH = 4
# Columns from which the restock features and label are derived.
ITEM_CONDITIONS = ("item", "profit_margin", "customer_demand", "seasonality")


@dataclass(frozen=True)
class DecisionTask:
    """A binary classification task on purchases, with its training and reporting settings.

    `criterion` is the tree's split criterion, and `score` names the `feature_gains` column used to
    rank features. The first entry of `verdicts` applies if most rows have the `positive` label.
    """

    name: str
    needs: tuple[str, ...]
    features: tuple[str, ...]
    label: str
    positive: str | int
    criterion: str
    score: str
    verdicts: tuple[str, str]

    @property
    def is_positive(self) -> Column:
        """Whether a row has the positive label."""
        return F.col(self.label) == self.positive

    def contingency(self, counts: SizedFrame) -> SizedFrame:
        """Build the contingency table of feature values and labels."""
        return count_feature_values(counts, self.features, self.label)

    def gains(self, counts: SizedFrame) -> DataFrame:
        """Return `feature_gains` with a `feature_rank` column based on this task's score."""
        scores = feature_gains(self.contingency(counts), self.label)
        return rank_features(scores, self.features, {"feature_rank": self.score})

    def tree(self, counts: SizedFrame, max_depth: int = MAX_DEPTH) -> DecisionTree:
        """Fit a decision tree on the count table."""
        return fit_tree(counts, self.features, self.label, self.criterion, max_depth)

    def nodes(self, tree: DecisionTree) -> DataFrame:
        """Return one row per tree node, including its count of positive rows."""
        positives = tree.count_of(self.positive).alias("positives")
        return tree.node_table().frame.select(
            "node_id",
            "depth",
            "feature",
            "threshold",
            "n",
            positives,
            "impurity",
            "prediction",
        )


RESTOCK = DecisionTask(
    name="restock",
    needs=("amount", "item", "rating"),
    features=("sales_volume", "profit_margin", "customer_demand", "seasonality"),
    label="restock",
    positive="Yes",
    criterion="gini",
    score="gini_gain",
    verdicts=("expand_stock", "improve_products"),
)
PURCHASE = DecisionTask(
    name="purchase",
    needs=("amount", "item", "payment_method", "rating", "will_return"),
    features=("item_type", "price_range", "payment_preference", "customer_type"),
    label="will_buy",
    positive=1,
    criterion="entropy",
    score="information_gain",
    verdicts=("keep_service", "improve_service"),
)
SEASONAL = DecisionTask(
    name="seasonal",
    needs=("amount", "item", "rating", "will_return"),
    features=("product_category", "price_level", "customer_segment", "time_period"),
    label="seasonal_trend",
    positive="High",
    criterion="entropy",
    score="gain_ratio",
    verdicts=("develop_seasonal_lines", "rethink_seasonal_lines"),
)
DECISIONS = {task.name: task for task in (RESTOCK, PURCHASE, SEASONAL)}


@dataclass(frozen=True)
class RestockCounts:
    """Per-item sales volumes, and counts of usable rows grouped by item, features and label."""

    volumes: SizedFrame
    by_item: SizedFrame

    @classmethod
    def of(cls, purchases: DataFrame) -> RestockCounts:
        """Build from purchases, aggregating before joining volumes to avoid a row-level join."""
        require_columns(purchases, RESTOCK.needs, "restock analysis")
        conditions = features.with_restock_conditions(purchases)
        return cls.of_counts(count_rows(conditions, *ITEM_CONDITIONS))

    @classmethod
    def of_counts(cls, counts: SizedFrame) -> RestockCounts:
        """Build from counts of all purchases grouped by `ITEM_CONDITIONS`."""
        volumes = features.item_volumes(counts)
        labelled = counts.derive(features.with_restock_label(counts.frame, volumes))
        return cls(volumes, drop_incomplete_counts(labelled))

    def overall(self) -> SizedFrame:
        """Roll up the per-item counts by features and label."""
        return measure(count_rows(self.by_item, *RESTOCK.features, RESTOCK.label).frame)

    def item_ranking(self) -> DataFrame:
        """Rank items by the share of their purchases with a positive restock label."""
        totals = self.by_item.frame.groupBy("item", "sales_volume").agg(
            F.sum("n").alias("n"),
            F.sum(F.when(RESTOCK.is_positive, F.col("n")).otherwise(0)).alias(
                "positives"
            ),
        )
        shares = totals.withColumns(
            {
                "positive_pct": percent("positives", "n"),
                "_share": fraction_sort_key("positives", "n"),
            }
        )
        order = [F.desc("_share"), F.desc("n"), "item"]
        return with_rank(self.by_item.summarize(shares), "item_rank", order).frame.drop(
            "_share"
        )


def restock_counts(purchases: DataFrame) -> SizedFrame:
    """Build the count table for the restock task."""
    return RestockCounts.of(purchases).overall()


def purchase_counts(purchases: DataFrame, categories: Categories = None) -> SizedFrame:
    """Build the count table for the purchase prediction task."""
    require_columns(purchases, PURCHASE.needs, "purchase analysis")
    features_df = features.purchase_features(purchases, categories)
    return drop_incomplete_counts(
        count_rows(features_df, *PURCHASE.features, PURCHASE.label)
    )


def seasonal_counts(purchases: DataFrame, categories: Categories = None) -> SizedFrame:
    """Build the count table for the seasonal trend task."""
    require_columns(purchases, SEASONAL.needs, "seasonal analysis")
    features_df = features.seasonal_features(purchases, categories)
    return drop_incomplete_counts(
        count_rows(features_df, *SEASONAL.features, SEASONAL.label)
    )


@dataclass(frozen=True)
class DecisionStats:
    """Purchase statistics computed once and shared across decision tasks.

    `lookups` maps each task to the named lookup tables required to score rows with its tree.
    """

    n_rows: int
    counts: Mapping[DecisionTask, SizedFrame]
    lookups: Mapping[DecisionTask, Mapping[str, DataFrame]]
    unreadable_dates: DataFrame

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        tasks: Collection[DecisionTask],
        categories: Categories = None,
    ) -> DecisionStats:
        """Derive the features for `tasks` and build their count tables in a single scan."""
        lookup = features.get_category_table(purchases.sparkSession, categories)
        rows = purchases
        for task in tasks:
            require_columns(purchases, task.needs, f"{task.name} analysis")
        if RESTOCK in tasks:
            rows = features.with_restock_conditions(rows)
        if PURCHASE in tasks:
            rows = features.purchase_features(rows, lookup)
        if SEASONAL in tasks:
            rows = _with_seasonal_features(rows, tasks, lookup)
        count_tables = _count_decisions(rows, tasks)
        (n_rows,) = count_tables[-1].frame.agg(F.sum("n")).first()

        counts, lookups = {}, {}
        for task, table in zip(tasks, count_tables):
            if task is RESTOCK:
                by_item = RestockCounts.of_counts(table)
                counts[task] = by_item.overall()
                lookups[task] = {"item_volumes": by_item.volumes.frame}
            else:
                counts[task] = drop_incomplete_counts(table)
                lookups[task] = {"item_categories": lookup.frame}
        return cls(n_rows or 0, counts, lookups, features.unreadable_dates(purchases))

    def for_all_reports(self) -> DecisionStats:
        """Return these stats, materializing `unreadable_dates` if two reports will write it."""
        if {RESTOCK, SEASONAL} <= self.counts.keys():
            return replace(self, unreadable_dates=scratch_table(self.unreadable_dates))
        return self


def _with_seasonal_features(
    rows: DataFrame, tasks: Collection[DecisionTask], lookup: SizedFrame
) -> DataFrame:
    """Add the `seasonal_features` columns, reusing any category and month derived for `tasks`."""
    if PURCHASE in tasks:
        rows = rows.withColumn("product_category", F.col("item_type"))
    else:
        rows = features.with_category(rows, "product_category", lookup)
    month = F.col("purchase_month") if RESTOCK in tasks else None
    return features.with_seasonal_trend(rows, month)


def _count_decisions(
    rows: DataFrame, tasks: Collection[DecisionTask]
) -> list[SizedFrame]:
    """Build each task's count table in a single scan.

    Each grouping set costs one hash table lookup per row. The purchase and seasonal tasks have low
    cardinality even when combined, so they share a grouping set and are rolled up from it.
    """
    columns = {
        t: ITEM_CONDITIONS if t is RESTOCK else (*t.features, t.label) for t in tasks
    }
    if not {PURCHASE, SEASONAL} <= columns.keys():
        return count_together(rows, *columns.values())
    by_item = [ITEM_CONDITIONS] if RESTOCK in columns else []
    *item_counts, joint_counts = count_together(
        rows, *by_item, columns[PURCHASE] + columns[SEASONAL]
    )

    def get_counts(task: DecisionTask) -> SizedFrame:
        if task is RESTOCK:
            return item_counts[0]
        return measure(count_rows(joint_counts, *columns[task]).frame)

    return run_concurrently(
        rows.sparkSession, *(partial(get_counts, task) for task in tasks)
    )


def analyse_restock(
    purchases: DataFrame, max_depth: int = MAX_DEPTH, scan: DecisionStats | None = None
) -> Report:
    """Run the restock analysis. See `build_decision_report` for the output tables."""
    return build_decision_report(
        RESTOCK, scan or DecisionStats.of(purchases, [RESTOCK]), max_depth
    )


def analyse_purchases(
    purchases: DataFrame,
    categories: Categories = None,
    max_depth: int = MAX_DEPTH,
    scan: DecisionStats | None = None,
) -> Report:
    """Run the purchase prediction analysis. See `build_decision_report` for the output tables."""
    scan = scan or DecisionStats.of(purchases, [PURCHASE], categories)
    return build_decision_report(PURCHASE, scan, max_depth)


def analyse_seasons(
    purchases: DataFrame,
    categories: Categories = None,
    max_depth: int = MAX_DEPTH,
    scan: DecisionStats | None = None,
) -> Report:
    """Run the seasonal trend analysis. See `build_decision_report` for the output tables."""
    scan = scan or DecisionStats.of(purchases, [SEASONAL], categories)
    return build_decision_report(SEASONAL, scan, max_depth)


def build_decision_report(
    task: DecisionTask, scan: DecisionStats, max_depth: int = MAX_DEPTH
) -> Report:
    """Build a report of ranked `gains`, `feature_values` rates, the `tree` and a one-row `summary`.

    The tree is also exported as human-readable `rules` and as the `model` and `model_codes` tables
    for `DecisionTree.load`, along with the lookup tables needed for scoring. Tasks that use seasons
    also include `unreadable_dates`, the purchases whose dates could not be parsed.
    """
    counts = scan.counts[task]
    tree, gains = run_concurrently(
        counts.frame.sparkSession,
        lambda: task.tree(counts, max_depth),
        lambda: measure(task.gains(counts)).frame,
    )
    tables = {
        "gains": gains,
        "feature_values": _feature_value_rates(task, counts),
        "tree": task.nodes(tree),
        "summary": _build_summary(task, tree, gains),
        "rules": tree_conditions(tree),
        "model": tree.model_table(),
        "model_codes": tree.codebook.table.frame,
    }
    if task is not PURCHASE:
        tables["unreadable_dates"] = scan.unreadable_dates
    return Report(tree.n_train, {**tables, **scan.lookups[task]})


def _feature_value_rates(task: DecisionTask, counts: SizedFrame) -> DataFrame:
    counts_by_class = F.map_from_arrays("classes", "class_counts")
    positives = F.zeroifnull(F.try_element_at(counts_by_class, F.lit(task.positive)))
    return value_impurities(task.contingency(counts), task.label).select(
        "feature",
        "feature_value",
        "n",
        positives.alias("positives"),
        percent(positives, "n").alias("positive_pct"),
        task.criterion,
    )


def _build_summary(
    task: DecisionTask, tree: DecisionTree, gains: DataFrame
) -> DataFrame:
    positives = F.lit(tree.class_sizes.get(task.positive, 0)).cast("long")
    positive_pct = percent(positives, "n")
    positive_verdict, negative_verdict = task.verdicts
    return gains.where(F.col("feature_rank") == 1).select(
        "n",
        positives.alias("positives"),
        positive_pct.alias("positive_pct"),
        F.col("feature").alias("top_feature"),
        F.col(task.score).alias("top_score"),
        F.lit(tree.train_accuracy).cast("double").alias("train_accuracy"),
        F.when(positive_pct > 50, positive_verdict)
        .otherwise(negative_verdict)
        .alias("verdict"),
    )
