"""Evaluate a classifier from a count table `(actual, predicted, n)`."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import ratio_or_zero
from tillmine.operators.columns import type_name
from tillmine.operators.counting import class_sizes
from tillmine.runtime.sizing import SizedFrame, local_table


def confusion_matrix(outcomes: SizedFrame) -> DataFrame:
    """Return `(actual, predicted, n)` for all pairs of labels in either column, including zeros."""
    labels_df = outcomes.frame.select(
        F.explode(F.array("actual", "predicted")).alias("label")
    )
    labels = list(class_sizes(labels_df, "label"))
    label_type = type_name(labels_df, "label")
    label_pairs = local_table(
        labels_df.sparkSession,
        product(labels, labels),
        f"actual {label_type}, predicted {label_type}",
    )
    counts_df = label_pairs.frame.join(
        outcomes.join_side, ["actual", "predicted"], "left"
    )
    return counts_df.select("actual", "predicted", F.zeroifnull("n").alias("n"))


def classification_metrics(outcomes: SizedFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    Returns one row per `by` group, or no rows for empty input. A per-class 0/0 is treated as 0.
    """
    n, zero = F.col("n"), F.lit(0).cast("long")
    true_positives = F.when(F.col("actual") == F.col("predicted"), n).otherwise(zero)

    def pack_counts(label: str, *counts: Column) -> Column:
        fields = (
            count.alias(name) for count, name in zip(counts, ("size", "called", "hits"))
        )
        return F.struct(F.col(label).alias("label"), *fields)

    count_structs = F.array(
        pack_counts("actual", n, zero, true_positives),
        pack_counts("predicted", zero, n, zero),
    )
    class_counts_df = (
        outcomes.frame.select(*by, F.inline(count_structs))
        .groupBy(*by, "label")
        .agg(*(F.sum(name).alias(name) for name in ("size", "called", "hits")))
    )

    def weighted_average(score: Column) -> Column:
        return F.sum(F.col("size") * score) / F.sum("size")

    accuracy = F.sum("hits") / F.sum("size")
    f1 = ratio_or_zero(2 * F.col("hits"), F.col("size") + F.col("called"))
    metrics_df = class_counts_df.groupBy(*by).agg(
        F.sum("size").alias("n"),
        accuracy.alias("accuracy"),
        weighted_average(ratio_or_zero("hits", "called")).alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        weighted_average(f1).alias("weighted_f1"),
    )
    return metrics_df.where(F.col("n") > 0)
