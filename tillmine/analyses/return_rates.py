"""Returning-customer rates by dimension, with association rules and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import retail
from tillmine.functions.lookups import index_of, translate
from tillmine.functions.numbers import Share, rate, ratio_at_least
from tillmine.operators.columns import drop_missing, require_columns
from tillmine.operators.counting import (
    RowsOrCounts,
    class_sizes,
    count_feature_values,
    count_rows,
)
from tillmine.operators.encoding import look_up_feature
from tillmine.operators.ordering import max_by_score, lowest, with_rank
from tillmine.operators.rules import rule_measures
from tillmine.runtime.sizing import SizedFrame

LABEL = "will_return"
BANDS = {
    "spend_band": ("amount", retail.SPEND_BAND),
    "rating_band": ("rating", retail.RATING_BAND),
}
DIMENSIONS = ("item", "payment_method", *BANDS)
# If the best item's return rate exceeds this, recommend growing the product range over improving it.
GROWTH_RATE = 0.7


def filter_labelled_rows(purchases: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the purchases with a rating, an amount and a label of 0 or 1."""
    require_columns(purchases, ["rating", "amount", label], "return analysis")
    valid_df = drop_missing(purchases, ["rating", "amount"]).where(
        F.col(label).isin(0, 1)
    )
    return valid_df.withColumn(label, F.col(label).cast("int"))


def with_bands(df: DataFrame) -> DataFrame:
    """Add the spend band and the rating band."""
    return df.withColumns(
        {name: bands.of(source_col) for name, (source_col, bands) in BANDS.items()}
    )


def return_rates(
    table: RowsOrCounts, dimensions: tuple[str, ...] = DIMENSIONS, label: str = LABEL
) -> SizedFrame:
    """Compute `(dimension, dimension_value, n, positives, return_rate)` per non-missing value."""
    counts = count_feature_values(table, dimensions, positives=F.col(label) == 1)
    rates = counts.frame.toDF("dimension", "dimension_value", "n", "positives")
    return counts.derive(rates.withColumn("return_rate", rate("positives", "n")))


def return_insights(table: RowsOrCounts, label: str = LABEL) -> DataFrame:
    """Compute `return_rates` for banded rows and add `value_rank` within each dimension.

    Bands are ranked in their defined order, and other values by descending return rate.
    """
    band_order = {
        name: index_of("dimension_value", b.labels) for name, (_, b) in BANDS.items()
    }
    order = [
        translate("dimension", band_order),
        F.desc("return_rate"),
        "dimension_value",
    ]
    return with_rank(
        return_rates(table, label=label), "value_rank", order, ["dimension"]
    ).frame


def return_advice(rates: DataFrame) -> DataFrame:
    """Up to five `(finding, subject, return_rate)`; a finding without a candidate is left out."""
    value = F.col("dimension_value")

    def get_dimension_rate(dimension: str) -> Column:
        return F.when(F.col("dimension") == dimension, F.col("return_rate"))

    extremes = rates.agg(
        max_by_score(get_dimension_rate("item"), value).alias("best_item"),
        lowest(get_dimension_rate("item"), value).alias("worst_item"),
        max_by_score(get_dimension_rate("payment_method"), value).alias("best_payment"),
        F.max(F.when(value == "High", get_dimension_rate("rating_band"))).alias(
            "high_band"
        ),
    )
    best_rate = F.col("best_item.score")
    findings = {
        **{
            name: (F.col(f"{name}.key"), F.col(f"{name}.score"))
            for name in extremes.columns[:3]
        },
        "strategy": (
            F.when(best_rate > GROWTH_RATE, "grow").otherwise("improve"),
            best_rate,
        ),
        "rating_target": (F.lit("High"), F.coalesce("high_band", F.lit(0.0))),
    }
    structs = (
        F.struct(
            F.lit(name).alias("finding"),
            subject.alias("subject"),
            score.alias("return_rate"),
        )
        for name, (subject, score) in findings.items()
    )
    return extremes.select(F.inline(F.array(*structs))).where(
        F.col("return_rate").isNotNull()
    )


def return_rules(
    purchases: DataFrame, min_support: Share = 0.01, min_confidence: Share = 0.4
) -> DataFrame:
    """Mine association rules of the form `conditions` -> customer returns, over dimension values.

    A purchase has one value per dimension, so every candidate is a cell of the dimensions' cube.
    The cube is computed on pre-aggregated counts, after merging the items below `min_support`.
    """
    counts = count_rows(with_bands(filter_labelled_rows(purchases)), *DIMENSIONS, LABEL)
    class_counts = class_sizes(counts, LABEL)
    masked_counts = _mask_rare_items(counts, sum(class_counts.values()), min_support)
    cells = masked_counts.frame.cube(*DIMENSIONS).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col(LABEL)).alias("positives"),
        (len(DIMENSIONS) - F.bit_count(F.grouping_id())).alias("n_fixed"),
    )
    conditions = (F.concat(F.lit(f"{name}="), F.col(name)) for name in DIMENSIONS)
    rules = cells.withColumns(
        {
            "conditions": F.array_compact(F.array(*conditions)),
            "all_rows": F.lit(sum(class_counts.values())),
            "all_positives": F.lit(class_counts.get(1, 0)),
        }
    )
    valid_rules = rules.where(
        (F.col("n_fixed") > 0)
        & (F.size("conditions") == F.col("n_fixed"))
        & ratio_at_least("positives", "all_rows", min_support)
        & ratio_at_least("positives", "n", min_confidence)
    )
    metrics = rule_measures("positives", "n", "all_positives", "all_rows")
    return valid_rules.withColumns(metrics).select(
        "conditions", "n", "positives", *metrics
    )


def _mask_rare_items(
    counts: SizedFrame, total_rows: int, min_support: Share
) -> SizedFrame:
    """Replace items below `min_support` with null, which matches no rule, and re-aggregate."""
    item_counts = count_feature_values(counts, ["item"], positives=F.col(LABEL) == 1)
    frequent = item_counts.where(
        ratio_at_least("positives", F.lit(total_rows), min_support)
    )
    joined = look_up_feature(
        counts.frame, frequent, "item", "feature_value", "frequent_item"
    )
    masked = counts.derive(joined.withColumn("item", F.col("frequent_item")))
    return count_rows(masked, *DIMENSIONS, LABEL)
