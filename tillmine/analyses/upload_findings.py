"""Analyse each uploaded file on its own, all files in the same few jobs.

Every statistic that an analysis takes over the whole table, such as a median or an item's volume,
is here an aggregate by `upload_id` that is joined back. No file has to fit into a task for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import features, reviews
from tillmine.analyses.decisions import (
    DECISIONS,
    PURCHASE,
    RESTOCK,
    SEASONAL,
    DecisionTask,
)
from tillmine.analyses.features import Categories
from tillmine.analyses.return_models import SPEND_FACTOR
from tillmine.analyses.runner import ANALYSES
from tillmine.functions import ColumnOrName, retail
from tillmine.functions.lookups import array_literal, translate
from tillmine.functions.numbers import SCORE_DECIMALS, finite_or_null, rate
from tillmine.operators.columns import drop_missing, union_all
from tillmine.operators.counting import count_rows
from tillmine.operators.gains import feature_gains
from tillmine.operators.ordering import max_by_score, top_k
from tillmine.operators.quantiles import DECILES, grouped_quantiles
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import lookup_join
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.purchase_csv import (
    HEADER_BY_COLUMN,
    PURCHASE_COLUMNS,
    as_written,
    with_integer_label,
)
from tillmine.sources.uploads import validate_uploads

KEY_COLUMNS = ("upload_id", "analysis")
# Analysis: its features in order of precedence, and the measure that ranks them.
RANKINGS = {
    **{
        name: (decision.features, decision.score)
        for name, decision in DECISIONS.items()
    },
    "review": (reviews.FACTORS, "mutual_information"),
}


def analyse_uploads(
    uploads: DataFrame, categories: Categories = None
) -> dict[str, DataFrame]:
    """The `findings` of five analyses for each file, and the `rejected` records.

    Files are read leniently, with text ids, any dates and labels such as 1.0. A file gets a row for
    each analysis that it has the columns and a usable record for. The finding is the item with the
    best return rate, or the feature that ranks first, and `score` is its figure.
    """
    checked = with_integer_label(
        validate_uploads(uploads, list(map(as_written, PURCHASE_COLUMNS)))
    )
    is_good = F.col("reason").isNull()
    text_if_rejected = F.when(~is_good, F.col("record"))
    records = scratch_table(
        checked.where("is_data").withColumn("record", text_if_rejected)
    )
    lookup = features.get_category_table(uploads.sparkSession, categories)

    def ready(name: str) -> DataFrame:
        return records.where(
            is_good & F.array_min(F.array(*map(_has_header, ANALYSES[name].needs)))
        )

    parts = run_concurrently(
        uploads.sparkSession,
        lambda: _return_samples(ready("return")),
        lambda: _restock_samples(ready("restock")),
        lambda: _decision_samples(
            PURCHASE, features.purchase_features(ready("purchase"), lookup)
        ),
        lambda: _decision_samples(
            SEASONAL, features.seasonal_features(ready("seasonal"), lookup)
        ),
        lambda: _review_samples(ready("review")),
    )
    cases = scratch_table(union_all(parts))
    sizes = cases.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("label").alias("positives"),
    )
    is_ranked = F.col("analysis").isin(*RANKINGS)
    found = _best_features(cases.where(is_ranked)).union(
        _best_items(cases.where(~is_ranked))
    )
    return {
        "findings": sizes.join(found, list(KEY_COLUMNS), "left"),
        "rejected": records.where(~is_good).select(
            "upload_id", "record_no", "record", "reason"
        ),
    }


def _has_header(column: str) -> Column:
    """Whether a record's file has the header of a purchase column."""
    return F.col("places")[list(HEADER_BY_COLUMN).index(column)] >= 0


def _build_samples(
    rows: DataFrame, analysis: str, is_positive: Column, values: Sequence[ColumnOrName]
) -> DataFrame:
    """The records that an analysis uses, each with its label and its features' values as text."""
    return rows.select(
        "upload_id",
        F.lit(analysis).alias("analysis"),
        "customer_id",
        retail.flag(is_positive).alias("label"),
        F.array(*values).alias("values"),
    )


def _decision_samples(decision: DecisionTask, rows: DataFrame) -> DataFrame:
    complete = drop_missing(rows, decision.features)
    return _build_samples(
        complete, decision.name, decision.is_positive, decision.features
    )


def _return_samples(records: DataFrame) -> DataFrame:
    rated = drop_missing(records, ["rating", "amount"])
    unlabelled = rated.where(~_has_header("will_return"))
    means = unlabelled.groupBy("upload_id").agg(F.avg("amount").alias("mean"))
    by_rule = retail.likely_to_return(F.col("mean") * SPEND_FACTOR)
    label = F.when(_has_header("will_return"), F.col("will_return")).otherwise(by_rule)
    labelled = lookup_join(rated, means, ["upload_id"]).where(label.isin(0, 1))
    return _build_samples(labelled, "return", label == 1, ["item"])


def _restock_samples(records: DataFrame) -> DataFrame:
    items = count_rows(drop_missing(records, ["item"]), "upload_id", "item")
    cuts = grouped_quantiles(items, "upload_id", "n", features.VOLUME_PERCENTILES)
    volume = F.get(array_literal(retail.LEVELS, "string"), _quantile_bin("n")).alias(
        "sales_volume"
    )
    volumes = lookup_join(items.frame, cuts, ["upload_id"]).select(
        "upload_id", "item", volume
    )
    rows = lookup_join(
        features.with_restock_conditions(records), volumes, ["upload_id", "item"]
    )
    label = retail.should_restock("sales_volume", "profit_margin", "customer_demand")
    return _decision_samples(RESTOCK, rows.withColumn(RESTOCK.label, label))


def _review_samples(records: DataFrame) -> DataFrame:
    def with_quantiles(rows: DataFrame, percents: Sequence[int]) -> DataFrame:
        cuts = grouped_quantiles(rows, "upload_id", "amount", percents)
        return lookup_join(rows.drop("quantiles"), cuts, ["upload_id"])

    rated = with_quantiles(drop_missing(records, ["rating"]), [50])
    amount = F.coalesce(finite_or_null("amount"), F.col("quantiles")[0], F.lit(0.0))
    filled = with_quantiles(rated.withColumn("amount", amount), DECILES)
    values = {
        name: F.coalesce(name, F.lit(retail.UNKNOWN)) for name in reviews.TEXT_FACTORS
    }
    values["amount"] = _quantile_bin("amount").cast("string")
    present = [F.when(_has_header(name), values[name]) for name in reviews.FACTORS]
    return _build_samples(filled, "review", retail.is_good_review(), present)


def _quantile_bin(column: str) -> Column:
    """The right-closed bin of a value among its row's `quantiles`."""
    return F.size(F.filter("quantiles", lambda cut: F.col(column) > cut))


def _best_features(cases: DataFrame) -> DataFrame:
    values = cases.select(
        *KEY_COLUMNS, "label", F.posexplode("values").alias("place", "feature_value")
    )
    feature = F.struct(*KEY_COLUMNS, "place").alias("feature")
    counts = count_rows(
        drop_missing(values, ["feature_value"]), feature, "feature_value", "label"
    )
    names = {
        name: array_literal(listed, "string") for name, (listed, _) in RANKINGS.items()
    }
    measures = {name: F.col(measure) for name, (_, measure) in RANKINGS.items()}
    scores = feature_gains(counts, "label").select(
        "feature.*",
        F.get(translate("feature.analysis", names), "feature.place").alias("finding"),
        translate("feature.analysis", measures).alias("score"),
    )
    order = [F.round("score", SCORE_DECIMALS).desc(), "place"]
    return top_k(scores, 1, "rank", order, KEY_COLUMNS).select(
        *KEY_COLUMNS, "finding", "score"
    )


def _best_items(cases: DataFrame) -> DataFrame:
    items = drop_missing(cases.withColumn("item", F.col("values")[0]), ["item"])
    rates = items.groupBy(*KEY_COLUMNS, "item").agg(
        rate(F.sum("label"), F.count("*")).alias("rate")
    )
    best = rates.groupBy(*KEY_COLUMNS).agg(max_by_score("rate", "item").alias("best"))
    return best.select(*KEY_COLUMNS, "best.key", "best.score")
