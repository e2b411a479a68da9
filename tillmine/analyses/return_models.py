"""Predict whether a customer will return, using a fallback rule or two naive Bayes variants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.return_rates import LABEL, filter_labelled_rows
from tillmine.functions import retail
from tillmine.operators.bayes import (
    CategoryFrequencies,
    GaussianBayes,
    MixedBayes,
    moments_by_class,
)
from tillmine.operators.columns import drop_missing, require_columns
from tillmine.operators.counting import class_sizes, count_feature_values, count_rows
from tillmine.operators.encoding import Codebook
from tillmine.operators.moments import ColumnMoments, column_moments, grouped_moments
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame
from tillmine.sources.store import Store

NUMERIC_FEATURES = ("rating", "amount")
TEXT_FEATURES = ("item", "payment_method")
FEATURES = (*NUMERIC_FEATURES, *TEXT_FEATURES)
# Without a label, satisfied customers spending this fraction of the mean are assumed to return.
SPEND_FACTOR = 0.8


def mean_amount(purchases: DataFrame) -> float | None:
    """Return the mean of all finite amounts, or None if there are none."""
    moments = column_moments(purchases, ["amount"])["amount"]
    return moments.mean if moments.n else None


def spend_threshold(mean: float | None) -> Column:
    """Return the fallback rule's spend threshold for labelling a satisfied customer as returning."""
    return F.lit(mean).cast("double") * SPEND_FACTOR


def with_return_label(purchases: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the fallback rule's `amount_threshold`, and derive the label if its column is absent."""
    require_columns(purchases, NUMERIC_FEATURES, "return label")
    df = purchases.withColumn(
        "amount_threshold", spend_threshold(mean_amount(purchases))
    )
    if label in df.columns:
        return df
    return df.withColumn(label, retail.likely_to_return(F.col("amount_threshold")))


def fallback_confusion_counts(purchases: DataFrame) -> SizedFrame:
    """Count rows by recorded label (`actual`) and fallback rule prediction (`predicted`)."""
    labelled = filter_labelled_rows(purchases)
    predicted = retail.likely_to_return(spend_threshold(mean_amount(labelled)))
    return count_rows(
        labelled, F.col(LABEL).alias("actual"), predicted.alias("predicted")
    )


def get_training_rows(purchases: DataFrame) -> DataFrame:
    """Return the labelled purchases that have all four features."""
    require_columns(purchases, [*FEATURES, LABEL], "return model")
    return drop_missing(filter_labelled_rows(purchases), TEXT_FEATURES)


@dataclass(frozen=True)
class ReturnModel:
    """Gaussian naive Bayes model for returning customers, with its fitted categorical encoding."""

    codebook: Codebook
    bayes: GaussianBayes

    @classmethod
    def fit(cls, purchases: DataFrame) -> ReturnModel:
        """Train on all rows returned by `get_training_rows`."""
        train_df = get_training_rows(purchases)
        codebook = Codebook.fit(train_df, TEXT_FEATURES)
        return cls(
            codebook, GaussianBayes.fit(codebook.encode(train_df), FEATURES, LABEL)
        )

    @classmethod
    def load(cls, store: Store) -> ReturnModel:
        """Load the model from a store to which its `tables` were committed."""
        codebook = Codebook.load(store.read("model_codes"), TEXT_FEATURES)
        return cls(codebook, GaussianBayes.load(store.read("model")))

    def tables(self) -> dict[str, DataFrame]:
        """Return the parameters and scaling as `model`, and the encoding as `model_codes`."""
        codes = self.codebook.table.frame
        return {"model": self.bayes.table(codes.sparkSession), "model_codes": codes}

    def score(self, purchases: DataFrame, key: str) -> DataFrame:
        """Return `(key, predicted, return_probability)`.

        Both outputs are null for rows with a missing feature or an unseen category.
        """
        scored = self.bayes.score(self.codebook.encode(purchases), positive=1)
        return scored.select(
            key, "predicted", F.col("probability").alias("return_probability")
        )


def compute_category_probabilities(purchases: DataFrame) -> CategoryFrequencies:
    """Compute the probability table for the categorical features."""
    contingency = count_feature_values(
        get_training_rows(purchases), TEXT_FEATURES, LABEL
    )
    first_feature_counts = contingency.where(F.col("feature") == TEXT_FEATURES[0])
    return CategoryFrequencies.of(
        contingency, LABEL, class_sizes(first_feature_counts, LABEL)
    )


def compute_numeric_moments(purchases: DataFrame) -> dict[int, ColumnMoments]:
    """Compute the per-class moments of the numeric features."""
    moments = grouped_moments(get_training_rows(purchases), NUMERIC_FEATURES, [LABEL])
    return moments_by_class(moments, NUMERIC_FEATURES)


def fit_probability_tables(purchases: DataFrame) -> MixedBayes:
    """Fit the mixed naive Bayes probability tables on all rows from `get_training_rows`."""
    probabilities, moments = run_concurrently(
        purchases.sparkSession,
        lambda: compute_category_probabilities(purchases),
        lambda: compute_numeric_moments(purchases),
    )
    return MixedBayes(TEXT_FEATURES, probabilities, moments)
