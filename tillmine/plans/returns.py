"""Returning-customer queries: labels, return rates, models and model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.analyses import return_models, return_rates, returns
from tillmine.analyses.return_models import FEATURES, TEXT_FEATURES, ReturnModel
from tillmine.analyses.return_rates import LABEL
from tillmine.operators import bayes, metrics
from tillmine.operators.encoding import Codebook
from tillmine.sources.feed import deduplicate_messages
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

N_FOLDS = 5


def _load_binned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    return return_rates.with_bands(return_rates.filter_labelled_rows(purchases))


def return_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the return analysis; return the train/test assignments and held-out predictions."""
    report = returns.analyse_returns(read_table(spark, data_dir, "purchases"))
    return (
        Store.for_run(spark, "return", output).commit(report.tables).read("predictions")
    )


def return_analysis_unlabelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the return analysis of outlet purchases, using derived labels; return its summary."""
    report = returns.analyse_returns(read_table(spark, data_dir, "outlet_purchases"))
    return Store.for_run(spark, "return", output).commit(report.tables).read("summary")


def return_label_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label outlet purchases by the fallback rule: high rating, amount near or above the mean."""
    labelled = return_models.with_return_label(
        read_table(spark, data_dir, "outlet_purchases")
    )
    return labelled.select("row_id", LABEL, "amount_threshold")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the fallback rule against the recorded labels."""
    counts = return_models.fallback_confusion_counts(
        read_table(spark, data_dir, "purchases")
    )
    return metrics.confusion_matrix(counts)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fallback rule's accuracy and weighted precision, recall and F1."""
    counts = return_models.fallback_confusion_counts(
        read_table(spark, data_dir, "purchases")
    )
    return metrics.classification_metrics(counts)


def gaussian_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the return model on all labelled purchases; return its scaling and class parameters."""
    return ReturnModel.fit(read_table(spark, data_dir, "purchases")).bayes.table(spark)


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label and return probability of each outlet purchase."""
    model = ReturnModel.fit(read_table(spark, data_dir, "purchases"))
    return model.score(read_table(spark, data_dir, "outlet_purchases"), "row_id")


def return_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the return model and report held-out metrics per fold."""
    training_rows = return_models.get_training_rows(
        read_table(spark, data_dir, "purchases")
    )
    encoded = Codebook.fit(training_rows, TEXT_FEATURES).encode(training_rows)
    return bayes.cross_validate(
        encoded, FEATURES, LABEL, F.pmod("row_id", N_FOLDS).cast("int")
    )


def return_category_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each item and payment method, conditional on the return label."""
    return return_models.compute_category_probabilities(
        read_table(spark, data_dir, "purchases")
    ).table()


def return_class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class priors and the per-class mean and standard deviation of rating and amount."""
    moments = return_models.compute_numeric_moments(
        read_table(spark, data_dir, "purchases")
    )
    return bayes.class_moments_table(spark, moments, LABEL, "int")


def mixed_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed messages with mixed naive Bayes, handling missing values and unseen categories."""
    model = return_models.fit_probability_tables(
        read_table(spark, data_dir, "purchases")
    )
    scored = model.score(read_table(spark, data_dir, "purchase_feed"), classes=(0, 1))
    return deduplicate_messages(
        scored.select("message_id", "score_0", "score_1", "predicted")
    )


def return_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked return rates by item, payment method, spend band and rating band."""
    return return_rates.return_insights(_load_binned_purchases(spark, data_dir))


def return_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best and worst item, the best payment method, a strategy and a rating target."""
    return return_rates.return_advice(
        return_rates.return_rates(_load_binned_purchases(spark, data_dir)).frame
    )


def return_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules linking item, payment method and bands to returning customers."""
    return return_rates.return_rules(read_table(spark, data_dir, "purchases"))
