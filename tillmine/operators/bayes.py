"""Naive Bayes. Both models are fitted by aggregation and score with plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions.lookups import translate
from tillmine.functions.numbers import sum_columns, finite_or_null, snap_to_zero
from tillmine.operators.columns import type_name
from tillmine.operators.counting import count_rows
from tillmine.operators.encoding import look_up_feature
from tillmine.operators.metrics import classification_metrics
from tillmine.operators.moments import (
    ColumnMoments,
    Moments,
    grouped_moments,
    pool_moments,
)
from tillmine.runtime.sizing import SizedFrame, local_table, lookup_join

VARIANCE_SMOOTHING = 1e-9
UNSEEN_VALUE_PROBABILITY = 0.01
MIN_SCORE = 1e-300


class Gaussian(NamedTuple):
    """Scaling and post-scaling normal distribution parameters for one class and feature."""

    label: Any
    feature: str
    scale_mean: float
    scale_deviation: float
    n: int
    prior_share: float
    class_mean: float
    class_variance: float


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes on standardised numeric features, including encoded categories."""

    label: str
    label_type: str
    parameters: tuple[Gaussian, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> GaussianBayes:
        """Fit the scaling and the model in one pass. `df` must have no missing values."""
        by_class = moments_by_class(grouped_moments(df, features, [label]), features)
        return cls.from_moments(by_class, features, label, type_name(df, label))

    @classmethod
    def from_moments(
        cls,
        by_class: Mapping[Any, ColumnMoments],
        features: Sequence[str],
        label: str,
        label_type: str,
    ) -> GaussianBayes:
        """Build the model from the unscaled per-class moments of the training data."""
        overall = pool_moments(by_class.values(), features)

        def fit_gaussian(value: Any, feature: str) -> Gaussian:
            moments = by_class[value][feature]
            scaling = overall[feature]
            return Gaussian(
                label=value,
                feature=feature,
                scale_mean=scaling.mean,
                scale_deviation=scaling.scale,
                n=moments.n,
                prior_share=moments.n / scaling.n,
                class_mean=(moments.mean - scaling.mean) / scaling.scale,
                class_variance=moments.variance / (scaling.variance or 1.0)
                + VARIANCE_SMOOTHING,
            )

        parameters = (
            fit_gaussian(value, name) for value in sorted(by_class) for name in features
        )
        return cls(label, label_type, tuple(parameters))

    @classmethod
    def load(cls, params_df: DataFrame) -> GaussianBayes:
        """Load a model from the output of `table`."""
        label = params_df.columns[0]
        parameters = tuple(Gaussian(*row) for row in sorted(params_df.collect()))
        return cls(label, type_name(params_df, label), parameters)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, one row per class and feature."""
        schema = (
            f"{self.label} {self.label_type}, feature string, scale_mean double, "
            "scale_deviation double, n bigint, prior_share double, class_mean double, "
            "class_variance double"
        )
        params_df = local_table(spark, self.parameters, schema).frame
        return params_df.withColumn("class_mean", snap_to_zero("class_mean"))

    @property
    def features(self) -> list[str]:
        """The feature names, in the order used by `coefficients`."""
        return list(dict.fromkeys(gaussian.feature for gaussian in self.parameters))

    def coefficients(self) -> dict[Any, list[float]]:
        """Return each class's `_log_score` coefficients, adjusted to apply to unscaled features."""
        by_class: dict[Any, list[float]] = {}
        for gaussian in self.parameters:
            terms = by_class.setdefault(
                gaussian.label, [math.log(gaussian.prior_share)]
            )
            terms[0] -= math.log(math.tau * gaussian.class_variance) / 2
            terms.append(
                gaussian.scale_mean + gaussian.class_mean * gaussian.scale_deviation
            )
            terms.append(
                gaussian.scale_deviation * math.sqrt(2 * gaussian.class_variance)
            )
        return by_class

    def _log_scores(self) -> dict[Any, Column]:
        by_class = self.coefficients().items()
        return {value: _log_score(self.features, terms) for value, terms in by_class}

    def prediction(self) -> Column:
        """Return the most likely class (the first on ties), or null if a feature is missing."""
        return _best_class(self._log_scores()).cast(self.label_type)

    def score(self, df: DataFrame, positive: Any) -> DataFrame:
        """Add `predicted` and the posterior `probability` of the class `positive`."""
        scores = self._log_scores()
        names = {value: f"_score_{i}" for i, value in enumerate(scores)}
        scored = df.withColumns(
            {names[value]: score for value, score in scores.items()}
        )
        columns = {value: F.col(name) for value, name in names.items()}
        predicted = _best_class(columns).cast(self.label_type)
        if positive in columns:
            normalizer = sum_columns(
                F.exp(other - columns[positive]) for other in columns.values()
            )
            probability = snap_to_zero(1 / normalizer)
        else:
            probability = F.when(predicted.isNotNull(), 0.0)
        result = scored.withColumns(
            {"predicted": predicted, "probability": probability}
        )
        return result.drop(*names.values())


def _log_score(features: Sequence[str], terms: Sequence[float] | Column) -> Column:
    """Return a class's log prior plus log densities, or null if a feature is missing.

    `terms` holds the maximum possible score, followed by a location and a scale per feature.
    """
    penalties = (
        F.pow((finite_or_null(name) - terms[2 * i + 1]) / terms[2 * i + 2], 2)
        for i, name in enumerate(features)
    )
    return terms[0] - sum_columns(penalties)


def _best_class(scores: Mapping[Any, Column]) -> Column:
    """Return the highest-scoring class (the smallest on ties), or null if the scores are null."""
    if not scores:
        return F.lit(None)
    candidates = [
        F.struct((-score).alias("loss"), F.lit(value).alias("class"))
        for value, score in scores.items()
    ]
    best = F.array_min(F.array(*candidates))
    return F.when(best["loss"].isNotNull(), best["class"])


def cross_validate(
    df: DataFrame, features: Sequence[str], label: str, fold: Column
) -> DataFrame:
    """Return held-out `GaussianBayes` metrics per fold, skipping folds with no training data.

    Moments are mergeable, so one pass fits the models for all folds. A second pass scores each row
    with the coefficients of the model trained on the other folds.
    """
    folds_df = df.withColumn("fold", fold)
    label_type = type_name(df, label)
    moments = grouped_moments(folds_df, features, ["fold", label])
    classes = sorted({value for _, value in moments})
    absent_class_terms = [-math.inf] + [1.0] * (2 * len(features))
    models = []
    for test_fold in sorted({fold_id for fold_id, _ in moments}):
        train_moments = {
            key: stats for key, stats in moments.items() if key[0] != test_fold
        }
        if train_moments:
            by_class = moments_by_class(train_moments, features)
            terms = GaussianBayes.from_moments(
                by_class, features, label, label_type
            ).coefficients()
            models.append(
                (test_fold, [terms.get(value, absent_class_terms) for value in classes])
            )
    schema = f"fold {type_name(folds_df, 'fold')}, _terms array<array<double>>"
    joined = lookup_join(
        folds_df, local_table(df.sparkSession, models, schema), ["fold"], "inner"
    )
    scores = {
        f"_score_{i}": _log_score(features, F.col("_terms")[i])
        for i in range(len(classes))
    }
    predicted = _best_class(dict(zip(classes, map(F.col, scores)))).cast(label_type)
    scored = joined.withColumns(scores).withColumns(
        {"actual": F.col(label), "predicted": predicted}
    )
    confusion_counts = count_rows(scored, "fold", "actual", "predicted")
    n_rows = pool_moments(moments.values(), features)[features[0]].n
    metrics = classification_metrics(confusion_counts, by=["fold"]).withColumnRenamed(
        "n", "n_test"
    )
    return metrics.select(
        "fold", (n_rows - F.col("n_test")).alias("n_train"), *metrics.columns[1:]
    )


def moments_by_class(
    groups: Mapping[tuple, ColumnMoments], features: Sequence[str]
) -> dict[Any, ColumnMoments]:
    """Pool grouped moments by class, which is the last element of each group key."""
    return {
        value: pool_moments(
            (stats for key, stats in groups.items() if key[-1] == value), features
        )
        for value in sorted({key[-1] for key in groups})
    }


def class_moments_table(
    spark: SparkSession,
    by_class: Mapping[Any, ColumnMoments],
    label: str,
    label_type: str,
) -> DataFrame:
    """Return the count, prior, mean and sample deviation per class and feature, unscaled."""
    rows = []
    for value, by_feature in by_class.items():
        for feature, moments in by_feature.items():
            prior = moments.n / sum(stats[feature].n for stats in by_class.values())
            rows.append(
                (
                    feature,
                    value,
                    moments.n,
                    prior,
                    moments.mean,
                    moments.sample_deviation,
                )
            )
    schema = (
        f"feature string, {label} {label_type}, n bigint, prior_share double, class_mean double, "
        "class_deviation double"
    )
    return local_table(spark, rows, schema).frame


@dataclass(frozen=True)
class CategoryFrequencies:
    """Unsmoothed per-class frequencies of categorical feature values.

    `counts` has `(feature, feature_value, class_counts)`, with `class_counts` in the order of
    `class_sizes`.
    """

    label: str
    label_type: str
    class_sizes: Mapping[Any, int]
    counts: SizedFrame

    @classmethod
    def of(
        cls, contingency: SizedFrame, label: str, class_sizes: Mapping[Any, int]
    ) -> CategoryFrequencies:
        """Pivot `(feature, feature_value, <label>, n)` by class, filling missing counts with 0."""
        totals = [
            F.sum(F.when(F.col(label) == c, F.col("n")).otherwise(0))
            for c in class_sizes
        ]
        counts = contingency.frame.groupBy("feature", "feature_value").agg(
            F.array(*totals).cast("array<bigint>").alias("class_counts")
        )
        label_type = type_name(contingency.frame, label)
        growth = math.ceil(len(class_sizes) / 2)
        return cls(
            label, label_type, class_sizes, contingency.summarize(counts, growth)
        )

    def table(self) -> DataFrame:
        """Return `(feature, feature_value, <label>, n, probability)` for every value and class."""
        exploded = self.counts.frame.select(
            "*", F.posexplode("class_counts").alias("class_no", "n")
        )
        class_value = translate("class_no", dict(enumerate(self.class_sizes)))
        class_size = translate("class_no", dict(enumerate(self.class_sizes.values())))
        return exploded.select(
            "feature",
            "feature_value",
            class_value.cast(self.label_type).alias(self.label),
            "n",
            (F.col("n") / class_size).alias("probability"),
        )


@dataclass(frozen=True)
class MixedBayes:
    """Naive Bayes scored from probability tables, allowing missing values and unseen categories.

    Missing features and numeric features with no variance within a class are skipped. A category
    not seen in training gets `UNSEEN_VALUE_PROBABILITY` in every class.
    """

    categorical: tuple[str, ...]
    shares: CategoryFrequencies
    moments: Mapping[Any, ColumnMoments]

    def score(self, df: DataFrame, classes: Sequence[Any]) -> DataFrame:
        """Add the unnormalised `score_<class>` of each class, and the best class as `predicted`."""
        joined = df
        for name in self.categorical:
            joined = look_up_feature(
                joined, self.shares.counts, name, "class_counts", f"_{name}"
            )
        scores = (self._score_of(value).alias(f"score_{value}") for value in classes)
        predicted = _best_class({value: F.col(f"score_{value}") for value in classes})
        return joined.select(*df.columns, *scores).withColumn("predicted", predicted)

    def _score_of(self, value: Any) -> Column:
        sizes = self.shares.class_sizes
        if value not in sizes:
            return F.lit(0.0)
        score = F.lit(sizes[value] / sum(sizes.values()))
        for feature in self.categorical:
            likelihood = F.col(f"_{feature}")[list(sizes).index(value)] / sizes[value]
            fallback = F.when(F.col(feature).isNull(), 1.0).otherwise(
                UNSEEN_VALUE_PROBABILITY
            )
            score *= F.coalesce(likelihood, fallback)
        for feature, moments in self.moments[value].items():
            if moments.sample_deviation:
                score *= F.coalesce(_normal_density(feature, moments), F.lit(1.0))
        return snap_to_zero(score, MIN_SCORE)


def _normal_density(feature: str, moments: Moments) -> Column:
    z = (finite_or_null(feature) - moments.mean) / moments.sample_deviation
    return F.exp(z * z / -2) / (moments.sample_deviation * math.sqrt(math.tau))
