"""Score categorical features against a label using impurity, gain and mutual information.

All metrics are computed from a contingency table `(feature, feature_value, <label>, n)`, as
produced by `count_feature_values`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.functions.impurity import CRITERIA, impurity
from tillmine.functions.lookups import index_of
from tillmine.functions.numbers import (
    SCORE_DECIMALS,
    ratio_or_zero,
    stable_sum,
    snap_to_zero,
)
from tillmine.operators.ordering import top_k, with_group_totals
from tillmine.runtime.sizing import SizedFrame

WHOLE_TABLE = "*"


def _class_distribution(counts_df: DataFrame, label: str) -> DataFrame:
    """Compute class counts and impurities per feature value, given one row per value and class."""
    by_class = F.sort_array(F.collect_list(F.struct(label, "n")))
    class_dist = counts_df.groupBy("feature", "feature_value").agg(
        F.sum("n").alias("n"),
        by_class[label].alias("classes"),
        by_class["n"].alias("class_counts"),
    )
    return class_dist.withColumns(
        {name: impurity("class_counts", "n", name) for name in CRITERIA}
    )


def _with_feature_totals(contingency: SizedFrame, label: str) -> SizedFrame:
    """Compute class distributions per feature value, plus a null-valued total row per feature."""
    rollup_key = F.explode(F.array("feature_value", F.lit(None)))
    exploded_df = contingency.frame.withColumn("feature_value", rollup_key)
    counts_df = exploded_df.groupBy("feature", "feature_value", label).agg(
        F.sum("n").alias("n")
    )
    return contingency.summarize(_class_distribution(counts_df, label), growth=2)


def value_impurities(contingency: SizedFrame, label: str) -> DataFrame:
    """Return `(feature, feature_value, n, classes, class_counts, gini, entropy)` for each value."""
    return _class_distribution(contingency.frame, label)


def impurity_details(
    contingency: SizedFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return `value_impurities` plus a grand total row with `*` as its feature and value."""
    class_dist = _with_feature_totals(contingency, label).frame
    is_total = F.col("feature_value").isNull()
    return class_dist.where(~is_total | (F.col("feature") == features[0])).select(
        F.when(is_total, WHOLE_TABLE).otherwise(F.col("feature")).alias("feature"),
        F.coalesce("feature_value", F.lit(WHOLE_TABLE)).alias("feature_value"),
        "n",
        "classes",
        "class_counts",
        "entropy",
        "gini",
    )


def feature_gains(contingency: SizedFrame, label: str) -> DataFrame:
    """Return one row per feature with the metrics for a multiway split on its values.

    Entropies, `information_gain` and `split_information` are in bits; `mutual_information` is
    the information gain in nats. Sums are independent of row order, so features that produce
    the same split get identical scores.
    """
    is_total = F.col("feature_value").isNull()
    class_dist = with_group_totals(
        _with_feature_totals(contingency, label),
        {"total": F.when(is_total, F.col("n"))},
        ["feature"],
    )
    weight = F.when(~is_total, F.col("n") / F.col("total"))
    stats_df = class_dist.frame.groupBy("feature").agg(
        F.max("total").alias("n"),
        F.count("feature_value").alias("n_values"),
        *(
            F.max(F.when(is_total, F.col(name))).alias(f"total_{name}")
            for name in CRITERIA
        ),
        *(
            stable_sum(weight * F.col(name)).alias(f"weighted_{name}")
            for name in CRITERIA
        ),
        stable_sum(-weight * F.log2(weight)).alias("split_information"),
    )
    gain_bits = F.col("total_entropy") - F.col("weighted_entropy")
    return stats_df.withColumns(
        {
            "information_gain": snap_to_zero(gain_bits),
            "gini_gain": snap_to_zero(F.col("total_gini") - F.col("weighted_gini")),
            "gain_ratio": ratio_or_zero(snap_to_zero(gain_bits), "split_information"),
            "mutual_information": snap_to_zero(gain_bits * math.log(2)),
        }
    )


def rank_features(
    scores_df: DataFrame,
    features: Sequence[str],
    ranks: Mapping[str, str],
    decimals: int | None = SCORE_DECIMALS,
) -> DataFrame:
    """Add one-based ranks, by descending score, to a table with one row per feature.

    `ranks` maps each output column to the score column it ranks. Scores are compared after
    rounding to `decimals` places, nulls rank last, and ties follow the order of `features`.
    """
    tiebreaker = index_of("feature", features)
    for rank_col, score_col in ranks.items():
        score = F.col(score_col) if decimals is None else F.round(score_col, decimals)
        scores_df = top_k(
            scores_df, len(features), rank_col, [score.desc_nulls_last(), tiebreaker]
        )
    return scores_df
