"""Queries for the factors associated with high review ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses import reviews
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table


def review_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the review analysis; return the ranked factors with their profiles and advice."""
    report = reviews.analyse_reviews(read_table(spark, data_dir, "purchases"))
    return Store.for_run(spark, "review", output).commit(report.tables).read("factors")


def review_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered advice for improving reviews: strongest factor first, general tips last."""
    return reviews.analyse_reviews(read_table(spark, data_dir, "purchases")).tables[
        "advice"
    ]


def review_rows_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated purchases with missing values imputed and a high-rating label."""
    imputed = reviews.impute_reviews(read_table(spark, data_dir, "purchases"))
    return imputed.select("row_id", *reviews.FACTORS, "rating", reviews.LABEL)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-rating rate, mean rating and mean spend difference (high vs. low ratings)."""
    return reviews.summarise_reviews(
        reviews.count_amounts(read_table(spark, data_dir, "purchases"))
    )


def review_category_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-rating rate of each item and payment method, flagging the best of each."""
    return reviews.category_factors(
        reviews.count_text_factors(read_table(spark, data_dir, "purchases"))
    )


def review_mutual_information_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the review factors by a nearest-neighbour estimate of mutual information."""
    return reviews.ReviewCounts.of(read_table(spark, data_dir, "purchases")).ranking(
        "neighbours"
    )
