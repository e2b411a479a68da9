"""Feature selection by correlation or mutual information with a target."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmine.functions.lookups import bin_index, translate
from tillmine.functions.numbers import SCORE_DECIMALS, stable_sum, snap_to_zero
from tillmine.operators.columns import (
    all_present,
    drop_missing,
    is_numeric,
    numeric_columns,
    require_columns,
)
from tillmine.operators.counting import count_feature_values, count_rows
from tillmine.operators.gains import feature_gains, rank_features
from tillmine.operators.imputation import assert_filled, fill_constants
from tillmine.operators.quantiles import DECILES, quantiles_by_column
from tillmine.runtime.sizing import local_table

CORRELATION_DECIMALS = 9


def correlation_rank(
    df: DataFrame, target: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rank numeric columns by their absolute Pearson correlation with the target.

    Returns `(feature, n_pairs, correlation, feature_rank)`. Each correlation uses the rows where
    both values are present, and is null if either is constant over those rows. A first pass
    computes the ranges so the second can center values in their original type, which avoids
    losing precision on large offsets.
    """
    require_columns(df, [target], "correlation ranking")
    features = numeric_columns(df, [target, *exclude])
    pairs = {
        name: [
            F.when(all_present(df, [name, target]), F.col(column))
            for column in (name, target)
        ]
        for name in features
    }
    ranges = _collect_aggregates(
        df,
        {
            name: F.struct(
                F.count(x).alias("n"), _range(x).alias("x"), _range(y).alias("y")
            )
            for name, (x, y) in pairs.items()
        },
    )
    correlations = _collect_aggregates(
        df,
        {
            name: F.corr(
                _center_and_scale(x, ranges[name].x),
                _center_and_scale(y, ranges[name].y),
            )
            for name, (x, y) in pairs.items()
            if _varies(ranges[name].x) and _varies(ranges[name].y)
        },
    )
    correlation_table = local_table(
        df.sparkSession,
        [(name, ranges[name].n, correlations.get(name)) for name in features],
        "feature string, n_pairs bigint, correlation double",
    )
    scored = correlation_table.frame.withColumns(
        {"correlation": snap_to_zero("correlation"), "strength": F.abs("correlation")}
    )
    ranked = rank_features(
        scored, features, {"feature_rank": "strength"}, CORRELATION_DECIMALS
    )
    return ranked.drop("strength")


def _collect_aggregates(df: DataFrame, aggregates: dict[str, Column]) -> dict:
    return (
        dict(zip(aggregates, df.agg(*aggregates.values()).first()))
        if aggregates
        else {}
    )


def _range(value: Column) -> Column:
    return F.struct(F.min(value).alias("low"), F.max(value).alias("high"))


def _varies(bounds: Row) -> bool:
    return bounds.low != bounds.high


def _center_and_scale(value: Column, bounds: Row) -> Column:
    """Center the value on the midpoint of `bounds` and scale it to approximately [-1, 1]."""
    low, high = bounds
    midpoint = (low + high + 1) // 2 if isinstance(low, int) else low / 2 + high / 2
    return (value - midpoint).cast("double") / float(
        max(high - midpoint, midpoint - low)
    )


def information_rank(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """`(feature, fill_value, n_bins, mutual_information, feature_rank)` over the labelled rows.

    A number's gaps are filled with its median, and it is then cut at its deciles. Taken value by
    value, any continuous column would seem to explain the whole target. Other features count as
    categories, over the rows that have them.
    """
    require_columns(df, [target, *features], "information ranking")
    labeled = drop_missing(df, [target])
    numeric_cols = [name for name in features if is_numeric(df, name)]
    medians = quantiles_by_column(labeled, numeric_cols, [50])
    fill_values = {
        name: quantiles[0] if quantiles else 0.0 for name, quantiles in medians.items()
    }
    imputed = assert_filled(fill_constants(labeled, fill_values), numeric_cols)
    deciles = quantiles_by_column(imputed, numeric_cols, DECILES)
    binned = imputed.withColumns(
        {name: bin_index(name, edges) for name, edges in deciles.items()}
    )
    scores = feature_gains(
        count_feature_values(binned, features, target), target
    ).select(
        "feature",
        translate("feature", fill_values).cast("double").alias("fill_value"),
        F.col("n_values").cast("int").alias("n_bins"),
        "mutual_information",
    )
    return rank_features(scores, features, {"feature_rank": "mutual_information"})


def reduce_attributes(
    df: DataFrame,
    target: str,
    max_features: int = 5,
    exclude: Sequence[str] = (),
    method: str = "correlation",
) -> list[str]:
    """Return the names of the attributes most related to the target, in rank order.

    `correlation` ranks the numeric attributes and falls back to column order if there are none.
    `information` ranks all attributes with `information_rank`.
    """
    if method not in ("correlation", "information"):
        raise ValueError(
            f"Unknown method {method!r}; choose correlation or information"
        )
    require_columns(df, [target], "attribute reduction")
    attributes = [name for name in df.columns if name != target and name not in exclude]
    if method == "information" and attributes:
        ranked = information_rank(df, target, attributes)
    elif method == "correlation" and numeric_columns(df, [target, *exclude]):
        ranked = correlation_rank(df, target, exclude)
    else:
        return attributes[:max_features]
    return [row.feature for row in ranked.orderBy("feature_rank").take(max_features)]


def select_core_attributes(
    df: DataFrame, features: Sequence[str], label: str, max_features: int = 5
) -> DataFrame:
    """Run greedy forward selection to maximize joint mutual information with the label.

    Returns `(step_no, feature, joint_information, n_combinations)`, with information in nats.
    Features that add no information are never selected. Each step evaluates all remaining
    features in a single aggregation of the count table.
    """
    counts = count_rows(drop_missing(df, [*features, label]), *features, label)
    class_counts = count_rows(counts, label).frame
    n_rows, label_entropy = class_counts.agg(
        F.sum("n"), _weighted_entropy(F.sum("n"))
    ).first()
    steps: list[_SelectionStep] = []
    while n_rows and len(steps) < min(max_features, len(features)):
        selected = [step.feature for step in steps]
        remaining = [name for name in features if name not in selected]
        candidates = _evaluate_candidates(
            counts.frame, selected, remaining, label, n_rows, label_entropy
        )
        best = max(
            candidates, key=lambda step: round(step.joint_information, SCORE_DECIMALS)
        )
        current_information = steps[-1].joint_information if steps else 0.0
        if best.joint_information - current_information < 10.0**-SCORE_DECIMALS:
            break
        steps.append(best)
    step_rows = [(step_no, *step) for step_no, step in enumerate(steps, 1)]
    schema = (
        "step_no int, feature string, joint_information double, n_combinations bigint"
    )
    return local_table(df.sparkSession, step_rows, schema).frame


class _SelectionStep(NamedTuple):
    """A feature and the joint mutual information with the label after adding it."""

    feature: str
    joint_information: float
    n_combinations: int


def _weighted_entropy(n_rows: Column | int) -> Column:
    """Aggregate a group's class counts into entropy in nats, weighted by its share of `n_rows`."""
    n = F.col("n")
    return (F.sum(n) * F.log(F.sum(n)) - F.sum(n * F.log(n))) / n_rows


def _evaluate_candidates(
    counts: DataFrame,
    selected: list[str],
    remaining: list[str],
    label: str,
    n_rows: int,
    label_entropy: float,
) -> list[_SelectionStep]:
    """Score each remaining feature as the next addition to the selected features."""
    n = F.col("n")
    candidate_values = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in remaining))
    )
    group_cols = ["_trial", "_value", *selected]
    entropies = (
        counts.select(candidate_values.alias("_trial", "_value"), *selected, label, n)
        .groupBy(*group_cols, label)
        .agg(F.sum(n).alias("n"))
        .groupBy(*group_cols)
        .agg(_weighted_entropy(n_rows).alias("entropy"))
        .groupBy("_trial")
        .agg(stable_sum(F.col("entropy")), F.count("*"))
    )
    return [
        _SelectionStep(
            remaining[index], label_entropy - conditional_entropy, n_combinations
        )
        for index, conditional_entropy, n_combinations in sorted(entropies.collect())
    ]
