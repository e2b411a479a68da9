"""Rerun all analyses after merging the feed, and report which findings changed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses import Report, segments
from tillmine.analyses.features import Categories, get_category_table, repair_amounts
from tillmine.analyses.runner import ANALYSES, Analysis, analyse_concurrently
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import local_table
from tillmine.sources.feed import apply_feed
from tillmine.sources.store import Store

# Segments are refined rather than fitted from scratch, so they stay comparable across the merge.
COMPARED_ANALYSES = {
    **ANALYSES,
    "segment": Analysis(segments.refine_segments, segments.FEATURES),
}
COMPARISON_SCHEMA = (
    "analysis string, old_rows bigint, new_rows bigint, old_finding string, new_finding string, "
    "old_score double, new_score double, changed boolean"
)


class Headline(NamedTuple):
    """The number of rows an analysis used, and its main finding and score, if any."""

    rows_used: int
    finding: str | None = None
    score: float | None = None


def refresh_analyses(
    purchases: DataFrame,
    feed: DataFrame,
    output_path: str,
    categories: Categories = None,
) -> DataFrame:
    """Compare each analysis's main finding before and after the feed merge and amount repair.

    Under `output_path`, the feed is applied to the `merged` store, `repaired` holds the new table,
    each analysis writes its new results to its own store, and `changes` is committed last. Every
    step is atomic and safe to retry, so an interrupted run can be restarted.
    """
    spark = purchases.sparkSession
    lookup = get_category_table(spark, categories)

    def merge_and_analyse() -> tuple[int, dict[str, Headline]]:
        merged = apply_feed(purchases, feed, Store(spark, f"{output_path}/merged"))
        repaired = Store(spark, f"{output_path}/repaired").commit(
            {"purchases": repair_amounts(merged)}
        )
        return write_analyses(repaired.read("purchases"), output_path, lookup)

    (_, old), (_, new) = run_concurrently(
        spark,
        lambda: analyse_concurrently(
            purchases, COMPARED_ANALYSES, headline, categories=lookup
        ),
        merge_and_analyse,
    )
    rows = []
    for name in COMPARED_ANALYSES:
        interleaved = (value for pair in zip(old[name], new[name]) for value in pair)
        rows.append((name, *interleaved, old[name].finding != new[name].finding))
    comparison = local_table(spark, rows, COMPARISON_SCHEMA).frame
    return (
        Store(spark, f"{output_path}/changes")
        .commit({"findings": comparison})
        .read("findings")
    )


def write_analyses(
    purchases: DataFrame, output_path: str, categories: Categories = None
) -> tuple[int, dict[str, Headline]]:
    """Write each analysis under `output_path`; return the purchase count and the main findings."""

    def write_report(name: str, report: Report) -> Headline:
        snapshot = Store(purchases.sparkSession, f"{output_path}/{name}").commit(
            report.tables
        )
        return headline(
            name, Report(report.rows_used, {t: snapshot.read(t) for t in report.tables})
        )

    return analyse_concurrently(
        purchases, COMPARED_ANALYSES, write_report, categories=categories
    )


def headline(name: str, report: Report) -> Headline:
    """Extract the main finding and its score from an analysis report."""
    tables = report.tables
    if name == "basket":
        rule = F.concat_ws(" => ", "antecedents", "consequents")
        best = tables["rules"].where("rule_rank = 1").select(rule, "lift")
    elif name == "segment":
        segments_by_size = tables["segments"].orderBy(F.desc("n"), "cluster_id")
        best = segments_by_size.select("segment_type", F.col("n") / report.rows_used)
    elif name == "return":
        best = (
            tables["advice"]
            .where("finding = 'best_item'")
            .select("subject", "return_rate")
        )
    elif name == "review":
        best = (
            tables["factors"]
            .where("factor_rank = 1")
            .select("factor", "mutual_information")
        )
    else:
        best = tables["summary"].select("top_feature", "top_score")
    return Headline(report.rows_used, *best.first() or ())
