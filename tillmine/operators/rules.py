"""Generate association rules from frequent itemsets, rank them, and apply them to baskets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import (
    Share,
    fraction_sort_key,
    ratio_at_least,
    bit_mask,
    wide,
)
from tillmine.operators.itemsets import Itemsets
from tillmine.operators.ordering import top_k, with_rank
from tillmine.runtime.sizing import SizedFrame, local_table, lookup_join, measure

RULE_SIDES = ("antecedents", "consequents")
# n itemsets yield fewer than n ** 1.6 candidate rules. Repartition them above this itemset count.
SMALL_ITEMSET_COUNT = 2_000


def rule_measures(
    joint_count_col: str = "n_baskets",
    antecedent_count_col: str = "n_antecedents",
    consequent_count_col: str = "n_consequents",
    total_count_col: str = "all_baskets",
) -> dict[str, Column]:
    """Return support, confidence and lift expressions. Each is null on division by zero."""
    observed = (wide(joint_count_col) * wide(total_count_col)).cast("double")
    expected = (wide(antecedent_count_col) * wide(consequent_count_col)).cast("double")
    return {
        "support": F.try_divide(joint_count_col, total_count_col),
        "confidence": F.try_divide(joint_count_col, antecedent_count_col),
        "lift": F.try_divide(observed, expected),
    }


def association_rules(itemsets: Itemsets, min_confidence: Share) -> DataFrame:
    """Generate all rules that meet `min_confidence` from the frequent itemsets.

    Each rule splits an itemset into non-empty antecedents and consequents. Unlike in MLlib, both
    sides may contain multiple items. The result includes the rule metrics and the counts
    `n_baskets`, `n_antecedents`, `n_consequents` and `all_baskets`.
    """
    table, group_cols = itemsets.table, itemsets.by
    max_split_mask = bit_mask(F.size("itemset")) - 2
    splits = table.frame.where(F.size("itemset") > 1).withColumn(
        "_split", F.explode(F.sequence(F.lit(1), max_split_mask))
    )
    if table.n_rows > SMALL_ITEMSET_COUNT:
        splits = splits.repartition("itemset", "_split")
    antecedents = F.filter("itemset", lambda _, index: F.getbit("_split", index) == 1)
    rules = splits.withColumn("antecedents", antecedents).withColumn(
        "consequents", F.array_except("itemset", "antecedents")
    )
    for side in RULE_SIDES:
        counts = table.frame.select(
            *group_cols,
            F.col("itemset").alias(side),
            F.col("n_baskets").alias(f"n_{side}"),
        )
        rules = lookup_join(rules, table.derive(counts), [*group_cols, side], "inner")
    confident_rules = rules.where(
        ratio_at_least("n_baskets", "n_antecedents", min_confidence)
    )
    return confident_rules.select(
        *group_cols,
        *RULE_SIDES,
        "n_baskets",
        "n_antecedents",
        "n_consequents",
        "all_baskets",
    ).withColumns(rule_measures())


def _with_strength(rules: DataFrame) -> DataFrame:
    """Add `_strength`, an exact sort key that orders a group's rules by lift, then confidence."""
    lift_key = fraction_sort_key("n_baskets", "n_antecedents", "n_consequents")
    return rules.withColumn(
        "_strength", F.concat(lift_key, fraction_sort_key("n_baskets", "n_antecedents"))
    )


def top_rules(rules: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rules per group by lift, then confidence, with their `rule_rank`.

    Ties are broken by antecedents, then consequents.
    """
    ranked = top_k(
        _with_strength(rules),
        k,
        "rule_rank",
        [F.desc("_strength"), *RULE_SIDES],
        group_cols,
    )
    return ranked.drop("_strength")


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Format the antecedents and consequents as comma-separated strings."""
    return rules.withColumns({side: F.array_join(side, ", ") for side in RULE_SIDES})


def threshold_sweep(
    itemsets: Itemsets, support_pcts: Sequence[int], confidence_pcts: Sequence[int]
) -> DataFrame:
    """Return the itemset count, rule count and maximum lift for each pair of thresholds.

    All pairs reuse one mining run, so `itemsets` must have been mined without grouping at the
    lowest support threshold.
    """
    threshold_cols = ["support_pct", "confidence_pct"]
    rules = association_rules(itemsets, f"{min(confidence_pcts)}/100")
    rules_and_itemsets = rules.unionByName(
        itemsets.table.frame, allowMissingColumns=True
    )
    passing = (
        rules_and_itemsets.withColumn(
            "support_pct", F.explode(F.lit(list(support_pcts)))
        )
        .withColumn("confidence_pct", F.explode(F.lit(list(confidence_pcts))))
        .where(F.col("n_baskets") * 100 >= F.col("all_baskets") * F.col("support_pct"))
        .where(
            F.col("n_baskets") * 100
            >= F.zeroifnull("n_antecedents") * F.col("confidence_pct")
        )
    )
    threshold_grid = local_table(
        rules.sparkSession,
        product(support_pcts, confidence_pcts),
        "support_pct int, confidence_pct int",
    )
    return (
        passing.unionByName(threshold_grid.frame, allowMissingColumns=True)
        .groupBy(*threshold_cols)
        .agg(
            F.count("itemset").alias("n_itemsets"),
            F.count("lift").alias("n_rules"),
            F.max("lift").alias("max_lift"),
        )
    )


def _match_baskets_to_patterns(
    basket_items: DataFrame,
    patterns: SizedFrame,
    itemset_col: str,
    relevant_items: Column,
) -> DataFrame:
    """Join each basket to the patterns whose `itemset_col` is a subset of its items.

    Baskets are first filtered to the patterns' `relevant_items` and collected into `_held`, so the
    array size is bounded by the patterns rather than the data. Each pattern's first item is the
    join key, so only baskets containing that item are checked.
    """
    items = patterns.frame.select(F.explode(relevant_items).alias("item")).distinct()
    baskets = (
        lookup_join(basket_items, measure(items), ["item"], "semi")
        .groupBy("basket")
        .agg(F.collect_set("item").alias("_held"))
        .withColumn("_anchor", F.explode("_held"))
    )
    keyed_patterns = patterns.with_columns(_anchor=F.col(itemset_col)[0])
    candidates = lookup_join(baskets, keyed_patterns, ["_anchor"], "inner")
    is_subset = F.size(F.array_except(itemset_col, "_held")) == 0
    return candidates.where((F.size(itemset_col) == 1) | is_subset)


def recommend(basket_items: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the top `k` items per basket as `(basket, item_rank, item, confidence, lift)`.

    When a basket contains all of a rule's antecedents, the rule recommends any consequents not
    already in the basket. Each item is ranked by the strongest rule that recommends it.
    """
    candidates = _with_strength(rules).select(
        "antecedents",
        F.explode("consequents").alias("item"),
        "confidence",
        "lift",
        "_strength",
    )
    ranked = with_rank(
        candidates, "_place", [F.desc("_strength"), "item", "antecedents"]
    )
    ranked = measure(ranked.frame.drop("_strength"))
    relevant_items = F.array_append("antecedents", F.col("item"))
    matches = _match_baskets_to_patterns(
        basket_items, ranked, "antecedents", relevant_items
    )
    best_matches = (
        matches.where(~F.array_contains("_held", F.col("item")))
        .groupBy("basket", "item")
        .agg(
            F.min("_place").alias("_place"),
            F.min_by("confidence", "_place").alias("confidence"),
            F.min_by("lift", "_place").alias("lift"),
        )
    )
    top_items = top_k(best_matches, k, "item_rank", ["_place"], ["basket"])
    return top_items.select("basket", "item_rank", "item", "confidence", "lift")


def validate_rules(
    rules: DataFrame, basket_items: DataFrame, min_confidence: Share
) -> DataFrame:
    """Evaluate rules on new baskets, adding `new_support`, `new_confidence` and `new_lift`.

    `still_holds` is true if the new confidence meets `min_confidence` and the new lift exceeds 1.
    """
    sized_rules = measure(rules.withColumn("both", F.sort_array(F.concat(*RULE_SIDES))))
    itemset_cols = ("both", *RULE_SIDES)
    itemsets = sized_rules.frame.select(
        F.explode(F.array(*itemset_cols)).alias("itemset")
    ).distinct()
    matches = _match_baskets_to_patterns(
        basket_items, measure(itemsets), "itemset", F.col("itemset")
    )
    counts = measure(matches.groupBy("itemset").count())

    rule_counts = sized_rules.frame
    for column in itemset_cols:
        renamed = counts.frame.select(F.col("itemset").alias(column), "count")
        rule_counts = lookup_join(rule_counts, counts.derive(renamed), [column])
        rule_counts = rule_counts.withColumn(f"_{column}", F.zeroifnull("count")).drop(
            "count"
        )
    rule_counts = rule_counts.withColumn(
        "_baskets", F.lit(basket_items.select("basket").distinct().count())
    )

    metrics = rule_measures("_both", "_antecedents", "_consequents", "_baskets")
    lift_above_one = wide("_both") * wide("_baskets") > wide("_antecedents") * wide(
        "_consequents"
    )
    return rule_counts.select(
        *rules.columns,
        *(value.alias(f"new_{name}") for name, value in metrics.items()),
        (
            lift_above_one & ratio_at_least("_both", "_antecedents", min_confidence)
        ).alias("still_holds"),
    )
