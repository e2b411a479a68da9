"""Reject documents that are outliers for their own language and source.

Thresholds tuned for English prose reject German for its long words and manuals for their symbols.
Each rule therefore derives its thresholds from the quartiles of the document's own group,
estimated from mergeable sketches of all its documents. Unlike a fixed percentile cutoff, this
drops nothing from a clean group. Junk shifts a threshold only if it makes up a quarter of a group.

The margin around the quartiles also comes from the sketches. It is a multiple of the interquartile
range or, in near-uniform groups, of the change one word causes in the shortest 10% of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.llm.documents import filter_by_key, row_key
from tillmine.llm.signals import TextCounts, ratio, ratio_step, text_counts
from tillmine.llm.sketches import (
    build_sketches,
    merge_sketches,
    scale_sketches,
    sketch_quantiles,
)
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure
from tillmine.runtime.workspace import scratch_table

SKETCH_KEYS = ("group", "rule", "is_step")


@dataclass(frozen=True)
class Rule:
    """An outlier check that rejects high values of a `signals` ratio, and low ones if `two_sided`."""

    ratio: str
    two_sided: bool = False


@dataclass(frozen=True)
class RuleSet:
    """Quality rules and the settings for their adaptive thresholds.

    Thresholds lie `reach` times the spread outside the quartiles. Each group's sketch is smoothed
    with its language's distribution, weighted as `borrowed` documents, and each language's with
    the corpus distribution in the same way. This prior dominates small groups and matters less as
    they grow. Two base rules apply to all groups: a text needs at least `min_words` words, and at
    most `max_repeated_percent` percent of them may be repeated.
    """

    rules: Sequence[Rule] = (
        Rule("word_length", two_sided=True),
        Rule("symbols"),
        Rule("duplicate_lines_per_word"),
        Rule("repeated_words"),
        Rule("capitals"),
        Rule("non_letters"),
    )
    reach: float = 10.0
    borrowed: int = 100
    min_words: int = 50
    max_repeated_percent: int = 50


@dataclass(frozen=True)
class QualityReport:
    """The result of `apply_quality_rules`.

    `verdicts`: doc_id, group, the `signals.TextCounts`, base_failed, failed_rules and kept per row.
    `thresholds`: group, rule, low and high.
    `sketches`: group, rule, is_step, bucket and n, which can be stored and merged across runs.
    """

    thresholds: DataFrame
    sketches: DataFrame
    _judged: DataFrame
    _docs: DataFrame
    _key: Column
    _judge_rows: Callable[[], DataFrame]

    @property
    def verdicts(self) -> DataFrame:
        """The rule evaluation results, one row per input row."""
        columns = ("group", *TextCounts._fields, "base_failed", "failed_rules", "kept")
        return self._judged.select(F.col("key.id").alias("doc_id"), *columns)

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass every rule, with all their columns.

        To avoid shuffling the text, the rejected keys are broadcast. If there are too many, the
        text counts are recomputed and joined to the per-group thresholds instead.
        """
        rejected_keys = measure(
            self._judged.where(~F.col("kept")).select("key").distinct()
        )
        if rejected_keys.fits_broadcast:
            return filter_by_key(self._docs, self._key, rejected_keys, "anti")
        return self._judge_rows().where("kept").select("row.*")


def apply_quality_rules(
    docs: DataFrame,
    rule_set: RuleSet = RuleSet(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: Sequence[str] = ("lang", "source"),
) -> QualityReport:
    """Compute text counts once, derive per-group thresholds, and evaluate each row against them.

    Order `group_columns` from coarse to fine. Sketches exclude texts that fail a base rule.

    Null and empty texts have no words and fail the base rules. Texts are never truncated. A null
    language or source forms a regular group. Thresholds are inclusive. Rows with null or duplicate
    ids are each counted and evaluated. Empty input gives empty results.
    """
    group = F.array(*(F.col(name).cast("string") for name in group_columns)).cast(
        "array<string>"
    )
    key = row_key(id_column, text_column, F.to_json(group))
    is_too_short = F.col("n_words") < rule_set.min_words
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > rule_set.max_repeated_percent * F.col("n_words")

    def compute_counts(passthrough_column: Column) -> DataFrame:
        nested_df = docs.select(
            passthrough_column,
            group.alias("group"),
            text_counts(text_column).alias("counts"),
        )
        flat_df = nested_df.select("*", "counts.*").drop("counts")
        return flat_df.withColumn("base_failed", is_too_short | is_repetitive)

    counts_df = scratch_table(compute_counts(key.alias("key")))
    sketches = measure(
        _sketch_ratios(counts_df.where(~F.col("base_failed")), rule_set.rules)
    )
    group_thresholds = measure(
        _thresholds_by_group(sketches, len(group_columns), rule_set)
    )
    exploded_df = group_thresholds.frame.select(
        "group", F.explode("limits").alias("rule", "fence")
    )
    thresholds_df = exploded_df.select("group", "rule", "fence.*")

    def evaluate_full_rows() -> DataFrame:
        return _evaluate_rules(
            compute_counts(F.struct("*").alias("row")), group_thresholds, rule_set.rules
        )

    evaluated_df = _evaluate_rules(counts_df, group_thresholds, rule_set.rules)
    return QualityReport(
        thresholds_df, sketches.frame, evaluated_df, docs, key, evaluate_full_rows
    )


def _evaluate_rules(
    counts_df: DataFrame, thresholds: SizedFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add `failed_rules` and `kept` by checking each row against its group's thresholds."""
    failed_rules = F.array_compact(F.array(*map(_rule_name_if_failed, rules)))
    evaluated_df = lookup_join(counts_df, thresholds, ["group"]).withColumn(
        "failed_rules", failed_rules
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _sketch_ratios(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(rule.ratio), F.lit(metric_fn is ratio_step), metric_fn(rule.ratio)
        )
        for rule in rules
        for metric_fn in (ratio, ratio_step)
    ]
    values_df = counts_df.select("group", F.inline(F.array(*entries))).toDF(
        *SKETCH_KEYS, "value"
    )
    return build_sketches(values_df, SKETCH_KEYS, "value")


def _blend_with_parent_sketches(
    sketches: SizedFrame, depth: int, prior_weight: int
) -> SizedFrame:
    """Roll up sketches to the first `depth` group keys and smooth each with its parent's sketch."""
    level_df = sketches.frame.withColumn("group", F.slice("group", 1, depth))
    if depth:
        parent_df = _blend_with_parent_sketches(sketches, depth - 1, prior_weight).frame
        prior_df = scale_sketches(
            parent_df, SKETCH_KEYS, prior_weight
        ).withColumnRenamed("group", "parent")
        groups_df = level_df.select(
            "group", F.slice("group", 1, depth - 1).alias("parent")
        ).distinct()
        level_df = level_df.unionByName(
            lookup_join(groups_df, prior_df, ["parent"], "inner").drop("parent")
        )
    return measure(merge_sketches(level_df, SKETCH_KEYS))


def _thresholds_by_group(
    sketches: SizedFrame, depth: int, rule_set: RuleSet
) -> DataFrame:
    """Return `(group, limits)`, where `limits` maps each rule to its lower and upper bounds."""
    blended_df = _blend_with_parent_sketches(sketches, depth, rule_set.borrowed).frame
    quantiles_df = sketch_quantiles(
        blended_df, SKETCH_KEYS, {"q1": 0.25, "q3": 0.75, "tail": 0.9}
    )
    rule_stats_df = quantiles_df.groupBy("group", "rule").agg(
        *(F.min_by(name, "is_step").alias(name) for name in ("q1", "q3")),
        F.max_by("tail", "is_step").alias("step"),
    )
    margin = rule_set.reach * F.greatest(F.col("q3") - F.col("q1"), "step")
    is_two_sided = F.col("rule").isin(
        [rule.ratio for rule in rule_set.rules if rule.two_sided]
    )
    lower_bound = F.when(is_two_sided, F.col("q1") - margin).otherwise(0.0)
    bounds = F.struct(lower_bound.alias("low"), (F.col("q3") + margin).alias("high"))
    bounds_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", bounds)))
    return rule_stats_df.groupBy("group").agg(bounds_by_rule.alias("limits"))


def _rule_name_if_failed(rule: Rule) -> Column:
    bounds = F.col("limits")[rule.ratio]
    return F.when(~ratio(rule.ratio).between(bounds["low"], bounds["high"]), rule.ratio)
