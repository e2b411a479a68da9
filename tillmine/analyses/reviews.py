"""Rank item, payment method and amount by their mutual information with high ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import Report
from tillmine.functions import retail
from tillmine.functions.lookups import bin_index, translate
from tillmine.functions.numbers import MEAN_DECIMALS, finite_or_null, rate, rounded_mean
from tillmine.operators.columns import drop_missing, require_columns, union_all
from tillmine.operators.counting import class_sizes, count_feature_values, count_rows
from tillmine.operators.encoding import Codebook
from tillmine.operators.gains import feature_gains, rank_features
from tillmine.operators.imputation import (
    assert_filled,
    fill_constants,
    fill_median,
    median_or_zero,
)
from tillmine.operators.neighbours import neighbour_information
from tillmine.operators.ordering import max_by_score, with_group_aggregates
from tillmine.operators.quantiles import DECILES, quantile_values
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, local_table, lookup_join, measure

LABEL = "high_rating"
# Maps each categorical factor to the recommendation for its best value.
TEXT_FACTORS = {"item": "promote_item", "payment_method": "prefer_payment"}
FACTORS = (*TEXT_FACTORS, "amount")
AMOUNT_ADVICE = {"positive": "raise_order_value", "negative": "review_order_value"}
GENERAL_TIPS = ("monitor", "focus_marketing", "measure")


def _prepare_rated_purchases(purchases: DataFrame) -> DataFrame:
    """Filter to rated purchases, add the label and impute missing categorical factors."""
    require_columns(purchases, ["rating"], "review analysis")
    is_high = retail.flag(retail.is_good_review())
    rated = drop_missing(purchases, ["rating"]).withColumn(LABEL, is_high)
    text_cols = [name for name in TEXT_FACTORS if name in purchases.columns]
    return assert_filled(
        fill_constants(rated, dict.fromkeys(text_cols, retail.UNKNOWN)), text_cols
    )


def impute_reviews(purchases: DataFrame) -> DataFrame:
    """Return the rated purchases with `high_rating` added and missing factors imputed.

    Categorical factors are filled with Unknown, and amounts with the median.
    """
    rated = _prepare_rated_purchases(purchases)
    if "amount" not in rated.columns:
        return rated
    return assert_filled(fill_median(rated, "amount"), ["amount"])


def count_text_factors(purchases: DataFrame) -> SizedFrame:
    """Build the contingency table for the categorical factors present in `purchases`."""
    text_cols = [name for name in TEXT_FACTORS if name in purchases.columns]
    return count_feature_values(_prepare_rated_purchases(purchases), text_cols, LABEL)


def count_amounts(purchases: DataFrame) -> SizedFrame:
    """Return `(amount, high_rating, n, rating_total)`, imputed after aggregation to save a scan."""
    amount = finite_or_null("amount") if "amount" in purchases.columns else F.lit(None)
    grouped = _prepare_rated_purchases(purchases).groupBy(
        amount.cast("double").alias("amount"), LABEL
    )
    counts = measure(
        grouped.agg(F.count("*").alias("n"), F.sum("rating").alias("rating_total"))
    )
    imputed = fill_constants(counts.frame, {"amount": median_or_zero(counts, "amount")})
    return counts.derive(assert_filled(imputed, ["amount"]))


def summarise_reviews(amount_counts: SizedFrame) -> DataFrame:
    """Return one row of review statistics, including mean amounts for high and other ratings."""
    n, is_high = F.col("n"), F.col(LABEL) == 1
    high_mean, low_mean = (
        F.sum(F.when(condition, F.col("amount") * n)) / F.sum(F.when(condition, n))
        for condition in (is_high, ~is_high)
    )
    totals = amount_counts.frame.agg(
        F.sum(n).alias("n_reviews"),
        F.sum(n * F.col(LABEL)).alias("n_high"),
        (F.sum("rating_total") / F.sum(n)).alias("rating"),
        high_mean.alias("high"),
        low_mean.alias("low"),
    )
    difference = F.col("high") - F.col("low")
    impact = F.when(F.round(difference, MEAN_DECIMALS) > 0, "positive").otherwise(
        "negative"
    )
    return totals.where(F.col("n_reviews") > 0).select(
        "n_reviews",
        "n_high",
        rate("n_high", "n_reviews").alias("high_rate"),
        rounded_mean("rating").alias("avg_rating"),
        rounded_mean("high").alias("high_avg_amount"),
        rounded_mean("low").alias("low_avg_amount"),
        rounded_mean(difference).alias("mean_difference"),
        impact.alias("impact"),
    )


def category_factors(text_counts: SizedFrame) -> DataFrame:
    """Return `(factor, factor_value, n_reviews, high_rate, is_best)`, comparing rounded rates."""
    totals = text_counts.frame.groupBy(
        F.col("feature").alias("factor"), F.col("feature_value").alias("factor_value")
    ).agg(
        F.sum("n").alias("n_reviews"), F.sum(F.col("n") * F.col(LABEL)).alias("n_high")
    )
    rates = totals.withColumn("high_rate", rate("n_high", "n_reviews")).drop("n_high")
    aggregates = {"best": max_by_score("high_rate", "factor_value")}
    with_best = with_group_aggregates(
        text_counts.summarize(rates), aggregates, ["factor"]
    ).frame
    return with_best.withColumn(
        "is_best", F.col("factor_value") == F.col("best.key")
    ).drop("best")


@dataclass(frozen=True)
class ReviewCounts:
    """The aggregated purchase counts from which the review analysis is computed."""

    factors: tuple[str, ...]
    texts: SizedFrame
    amounts: SizedFrame

    @classmethod
    def of(cls, purchases: DataFrame) -> ReviewCounts:
        """Count the values of each factor, skipping factors whose column is absent."""
        text_counts, amount_counts = run_concurrently(
            purchases.sparkSession,
            lambda: count_text_factors(purchases),
            lambda: count_amounts(purchases),
        )
        return cls(
            tuple(name for name in FACTORS if name in purchases.columns),
            text_counts,
            amount_counts,
        )

    def ranking(self, method: str = "bins") -> DataFrame:
        """`(factor, n, mutual_information, factor_rank)`, in nats.

        `bins` uses observed shares, with the amount cut at its deciles. `neighbours` uses the
        nearest-neighbour estimate, with the text factors as their sorted codes.
        """
        estimators = {"bins": self._from_bins, "neighbours": self._from_neighbours}
        if method not in estimators:
            raise ValueError(
                f"Unknown method {method!r}; choose from {', '.join(estimators)}"
            )
        scores = estimators[method]().where(F.col("feature").isin(list(self.factors)))
        ranked = rank_features(
            scores, self.factors, {"factor_rank": "mutual_information"}
        )
        factor = F.col("feature").alias("factor")
        return ranked.select(factor, "n", "mutual_information", "factor_rank")

    def _from_bins(self) -> DataFrame:
        bin_edges = quantile_values(self.amounts, "amount", DECILES)
        binned = count_rows(
            self.amounts, bin_index("amount", bin_edges).alias("amount"), LABEL
        )
        return feature_gains(
            self.texts + count_feature_values(binned, ["amount"], LABEL), LABEL
        )

    def _from_neighbours(self) -> DataFrame:
        codebook = Codebook.of_contingency(self.texts, list(TEXT_FACTORS))
        encoded = lookup_join(
            self.texts.frame, codebook.table, ["feature", "feature_value"]
        )
        code = F.col("code").cast("double").alias("value")
        amount_cols = [F.lit("amount").alias("feature"), F.col("amount").alias("value")]
        counts = self.texts.derive(encoded.select("feature", code, LABEL, "n"))
        counts += count_rows(self.amounts, *amount_cols, LABEL)
        return neighbour_information(counts, LABEL, class_sizes(self.amounts, LABEL))


def analyse_reviews(purchases: DataFrame, method: str = "bins") -> Report:
    """Report the ranked `factors` with their profiles, `summary`, `category_rates` and `advice`."""
    spark = purchases.sparkSession
    counts = ReviewCounts.of(purchases)
    ranking, summary, category_rates = run_concurrently(
        spark,
        lambda: measure(counts.ranking(method)),
        lambda: measure(summarise_reviews(counts.amounts)).frame,
        lambda: measure(category_factors(counts.texts)).frame,
    )
    ranks = ranking.select("factor", "factor_rank", "mutual_information")
    factors = ranks.join_side.join(
        _build_factor_profiles(category_rates, summary), "factor"
    )
    if "amount" not in counts.factors:
        summary = summary.select("n_reviews", "n_high", "high_rate", "avg_rating")
    tables = {
        "factors": factors,
        "summary": summary,
        "category_rates": category_rates,
        "advice": _build_advice(factors, ranking.n_rows),
    }
    return Report(sum(row.n_reviews for row in summary.collect()), tables)


def _build_factor_profiles(category_rates: DataFrame, summary: DataFrame) -> DataFrame:
    """Build one row per factor with its best value or mean difference, and a recommendation."""
    best_values = category_rates.where("is_best").select(
        "factor",
        F.col("factor_value").alias("best_value"),
        F.col("high_rate").alias("best_rate"),
        translate("factor", TEXT_FACTORS).alias("advice"),
    )
    amount_profile = summary.select(
        F.lit("amount").alias("factor"),
        "mean_difference",
        translate("impact", AMOUNT_ADVICE).alias("advice"),
    )
    profiles = union_all([best_values, amount_profile])
    return profiles.select(
        "factor", "best_value", "best_rate", "mean_difference", "advice"
    )


def _build_advice(factors: DataFrame, n_factors: int) -> DataFrame:
    """Build `(advice_no, advice, factor, subject, value)`: factors by rank, then general tips."""
    factor_advice = factors.select(
        F.col("factor_rank").alias("advice_no"),
        "advice",
        "factor",
        F.col("best_value").alias("subject"),
        F.coalesce("best_rate", "mean_difference").alias("value"),
    )
    tips = enumerate(GENERAL_TIPS, n_factors + 1)
    general_advice = local_table(
        factors.sparkSession, tips, "advice_no int, advice string"
    )
    return union_all([factor_advice, general_advice.frame])
