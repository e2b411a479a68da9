"""Train and evaluate the returning-customer model, and report the associated factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import Report, return_rates
from tillmine.analyses.return_models import (
    FEATURES,
    NUMERIC_FEATURES,
    ReturnModel,
    mean_amount,
    spend_threshold,
)
from tillmine.functions.retail import likely_to_return
from tillmine.operators.bayes import (
    CategoryFrequencies,
    GaussianBayes,
    class_moments_table,
    moments_by_class,
)
from tillmine.operators.columns import (
    all_present,
    drop_missing,
    is_numeric,
    require_columns,
)
from tillmine.operators.counting import (
    class_sizes,
    count_feature_values,
    count_together,
)
from tillmine.operators.encoding import Codebook
from tillmine.operators.metrics import classification_metrics, confusion_matrix
from tillmine.operators.moments import grouped_moments
from tillmine.operators.splitting import split_bucket, stratified_split
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import (
    SizedFrame,
    local_table,
    measure,
    measure_with_aggregates,
)
from tillmine.runtime.workspace import scratch_table

# The summary column name for each (actual, predicted) pair.
CONFUSION_CELLS = {
    "true_neg": (0, 0),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_pos": (1, 1),
}


def analyse_returns(
    purchases: DataFrame,
    label: str = return_rates.LABEL,
    features: Sequence[str] = FEATURES,
    test_share: float = 0.2,
    seed: int = 42,
    key: str = "row_id",
) -> Report:
    """Train and evaluate Gaussian naive Bayes on a stratified train/test split of the purchases.

    The fallback rule derives the label only if the label column is absent. If the unique `key`
    column is absent, a surrogate key is generated first. Tables: `predictions`, a `summary` with
    the test set metrics, the `confusion_matrix`, the `model` and `model_codes`, the probability
    tables `priors`, `category_probabilities` and `class_moments`, `return_rates` and `advice`.
    """
    require_columns(purchases, {*FEATURES, *features}, "return analysis")
    spark = purchases.sparkSession
    rated = _prepare_labelled_rows(purchases, label, key)
    group_counts, histogram, mean = _compute_label_stats(
        rated, features, label, split_bucket(key, seed)
    )
    valid_df = drop_missing(rated, [*features, label])
    counts, split = run_concurrently(
        spark,
        lambda: _CategoryCounts.of(
            group_counts, _get_text_features(valid_df, features), label
        ),
        lambda: stratified_split(valid_df, label, key, test_share, seed, histogram),
    )

    # A single pass computes moments per split; merging them gives the moments of all rows.
    encoded = counts.codebook.encode(split)
    moments = grouped_moments(encoded, features, ["is_test", label])
    train_moments = {
        value: stats for (is_test, value), stats in moments.items() if not is_test
    }
    bayes = GaussianBayes.from_moments(train_moments, features, label, "int")
    numeric_moments = moments_by_class(
        moments, [name for name in features if is_numeric(valid_df, name)]
    )

    predicted = F.when(F.col("is_test"), bayes.prediction()).alias("predicted")
    scored = encoded.select(key, F.col(label).alias("actual"), "is_test", predicted)
    predictions, confusion_counts = _materialize_predictions(scored)
    tables = {
        "predictions": predictions,
        "summary": _build_summary(confusion_counts, mean, counts.class_sizes),
        "confusion_matrix": confusion_matrix(confusion_counts),
        "class_moments": class_moments_table(spark, numeric_moments, label, "int"),
        **ReturnModel(counts.codebook, bayes).tables(),
        **counts.tables(),
    }
    return Report(sum(counts.class_sizes.values()), tables)


def _prepare_labelled_rows(purchases: DataFrame, label: str, key: str) -> DataFrame:
    """Return purchases with a rating and an amount, each with a key and a label of 0, 1 or null."""
    rated = drop_missing(purchases, NUMERIC_FEATURES)
    if key not in rated.columns:
        rated = scratch_table(rated.withColumn(key, F.monotonically_increasing_id()))
    if label not in rated.columns:
        return rated.withColumn(
            label, likely_to_return(spend_threshold(mean_amount(rated)))
        )
    return rated.withColumn(
        label, F.when(F.col(label).isin(0, 1), F.col(label).cast("int"))
    )


def _get_text_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [name for name in features if not is_numeric(df, name)]


def _compute_label_stats(
    rated: DataFrame, features: Sequence[str], label: str, bucket: Column
) -> tuple[SizedFrame, SizedFrame, float | None]:
    """Compute labelled row counts by category, the split histogram and mean amount in one scan."""
    category_cols = dict.fromkeys(
        [*return_rates.DIMENSIONS, *_get_text_features(rated, features)]
    )
    has_features = all_present(rated, features).alias("_complete")
    group_counts, bucket_counts = count_together(
        return_rates.with_bands(rated).select("*", has_features, bucket),
        [*category_cols, label, "_complete"],
        ["_bucket", label, "_complete"],
        spent=F.sum("amount"),
    )
    (mean,) = bucket_counts.frame.agg(F.sum("spent") / F.sum("n")).first()
    has_label = F.col(label).isNotNull()
    histogram = bucket_counts.where(has_label & F.col("_complete")).select(
        label, "_bucket", "n"
    )
    return group_counts.where(has_label), histogram, mean


def _materialize_predictions(predictions: DataFrame) -> tuple[DataFrame, SizedFrame]:
    """Materialize predictions and count the test set's `(actual, predicted, n)` in the same job."""
    cells = CONFUSION_CELLS.values()
    count_exprs = (
        F.count_if((F.col("actual") == a) & (F.col("predicted") == p)) for a, p in cells
    )
    materialized, counts = measure_with_aggregates(
        predictions, *count_exprs, keep=scratch_table
    )
    confusion_counts = [(*cell, n) for cell, n in zip(cells, counts) if n]
    schema = "actual int, predicted int, n bigint"
    return materialized.frame, local_table(
        predictions.sparkSession, confusion_counts, schema
    )


@dataclass(frozen=True)
class _CategoryCounts:
    """Statistics and encodings derived from the category counts."""

    label: str
    class_sizes: dict[int, int]
    contingency: SizedFrame
    codebook: Codebook
    rates: DataFrame

    @classmethod
    def of(
        cls, group_counts: SizedFrame, text_cols: Sequence[str], label: str
    ) -> _CategoryCounts:
        complete = group_counts.where("_complete")
        contingency = count_feature_values(complete, text_cols, label)
        class_counts, codebook, rates = run_concurrently(
            group_counts.frame.sparkSession,
            lambda: class_sizes(complete, label),
            lambda: Codebook.of_contingency(contingency, text_cols),
            lambda: measure(return_rates.return_insights(group_counts, label)).frame,
        )
        return cls(label, class_counts, contingency, codebook, rates)

    def tables(self) -> dict[str, DataFrame]:
        total = sum(self.class_sizes.values())
        priors = local_table(
            self.rates.sparkSession,
            [(value, n, n / total) for value, n in self.class_sizes.items()],
            f"{self.label} int, n bigint, prior_share double",
        )
        probabilities = CategoryFrequencies.of(
            self.contingency, self.label, self.class_sizes
        )
        return {
            "priors": priors.frame,
            "category_probabilities": probabilities.table(),
            "return_rates": self.rates,
            "advice": return_rates.return_advice(self.rates),
        }


def _build_summary(
    confusion_counts: SizedFrame, mean: float | None, class_counts: dict[int, int]
) -> DataFrame:
    """Build one row of sample sizes, confusion counts and metrics; empty without predictions."""
    scored = confusion_counts.where(F.col("predicted").isNotNull())
    cells = {(actual, predicted): n for actual, predicted, n in scored.frame.collect()}
    counts = {
        "n": sum(class_counts.values()),
        "n_positive": class_counts.get(1, 0),
        "n_test": sum(cells.values()),
        **{name: cells.get(cell, 0) for name, cell in CONFUSION_CELLS.items()},
    }
    metrics = classification_metrics(scored).drop("n")
    return metrics.select(
        F.lit(mean).cast("double").alias("mean_amount"),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        "*",
    )
