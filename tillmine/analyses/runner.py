"""Run any or all of the seven analyses on one purchase table, and store their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillmine.analyses import Report, baskets, decisions, returns, reviews, segments
from tillmine.analyses.decisions import DECISIONS, DecisionStats
from tillmine.analyses.features import Categories, repair_amounts
from tillmine.operators.baskets import basket_key
from tillmine.operators.columns import require_columns
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import local_table
from tillmine.sources.inputs import Source
from tillmine.sources.store import Store


@dataclass(frozen=True)
class Analysis:
    """A function that builds a report from purchases, and its required columns."""

    run: Callable[..., Report]
    needs: tuple[str, ...]

    @property
    def defaults(self) -> dict[str, Any]:
        """The configurable settings and their default values."""
        _, *params = inspect.signature(self.run).parameters.values()
        input_names = ("categories", "scan")
        return {
            param.name: param.default
            for param in params
            if param.name not in input_names
        }


ANALYSES = {
    "basket": Analysis(baskets.analyse_baskets, ("customer_id", "item")),
    "segment": Analysis(segments.analyse_segments, segments.FEATURES),
    "return": Analysis(returns.analyse_returns, returns.FEATURES),
    "restock": Analysis(decisions.analyse_restock, decisions.RESTOCK.needs),
    "purchase": Analysis(decisions.analyse_purchases, decisions.PURCHASE.needs),
    "seasonal": Analysis(decisions.analyse_seasons, decisions.SEASONAL.needs),
    "review": Analysis(reviews.analyse_reviews, ("rating",)),
}

Settings = Mapping[str, Mapping[str, Any]]
Outcome = TypeVar("Outcome")


def validate_request(names: Sequence[str], settings: Settings) -> None:
    """Raise ValueError for unknown analyses or settings."""
    for name in (*names, *settings):
        if name not in ANALYSES:
            raise ValueError(
                f"Unknown analysis {name!r}; choose from {', '.join(ANALYSES)}"
            )
    for name, options in settings.items():
        supported = ANALYSES[name].defaults
        if unknown := sorted(set(options) - set(supported)):
            raise ValueError(
                f"The {name} analysis has no setting {', '.join(unknown)}; "
                f"it has {', '.join(supported)}"
            )


def analyse_source(
    spark: SparkSession,
    source: Source,
    output_path: str,
    names: Sequence[str] = tuple(ANALYSES),
    settings: Settings | None = None,
    categories: Source | None = None,
    repair: bool = False,
) -> DataFrame:
    """Read purchases from a CSV file or a table, and pass them to `run_analyses`.

    CSV records that do not match the schema go to `rejected` in the store `<output_path>/input`.
    With `repair`, prices under the misspelt amount header are recovered first.
    """
    validate_request(names, settings or {})
    purchases, rejected = source.read_purchases(spark)
    if rejected is not None:
        Store(spark, f"{output_path}/input").commit({"rejected": rejected})
    if repair:
        purchases = repair_amounts(purchases).select(*purchases.columns)
    return run_analyses(
        purchases, output_path, names, settings, categories and categories.read(spark)
    )


def run_analyses(
    purchases: DataFrame,
    output_path: str,
    names: Sequence[str] = tuple(ANALYSES),
    settings: Settings | None = None,
    categories: Categories = None,
) -> DataFrame:
    """Run the named analyses concurrently; return `(analysis, rows_in, rows_used, status)`.

    Names, settings and columns are validated before any analysis starts. Each analysis commits its
    tables atomically to the store `<output_path>/<name>`, so an interrupted run leaves each store
    with either its previous results or its new ones. A rerun publishes a new version.
    """
    validate_request(names, settings or {})
    spark = purchases.sparkSession

    def write_report(name: str, report: Report) -> int:
        Store(spark, f"{output_path}/{name}").commit(report.tables)
        return report.rows_used

    selected = {name: ANALYSES[name] for name in names}
    rows_in, rows_used = analyse_concurrently(
        purchases, selected, write_report, settings, categories
    )
    rows = [
        (name, rows_in, n, "done" if n else "no_rows") for name, n in rows_used.items()
    ]
    schema = "analysis string, rows_in bigint, rows_used bigint, status string"
    return local_table(spark, rows, schema).frame


def analyse_concurrently(
    purchases: DataFrame,
    analyses: Mapping[str, Analysis],
    handle_report: Callable[[str, Report], Outcome],
    settings: Settings | None = None,
    categories: Categories = None,
) -> tuple[int, dict[str, Outcome]]:
    """Return the purchase count and the result of `handle_report(name, report)` for each analysis.

    Required columns are validated first. The analyses then run concurrently, and the decision tree
    analyses share a single scan.
    """
    settings, spark = settings or {}, purchases.sparkSession
    for name, analysis in analyses.items():
        required_cols = analysis.needs
        if name == "basket":
            required_cols = (
                settings.get(name, {}).get("key") or basket_key(purchases),
                "item",
            )
        require_columns(purchases, required_cols, f"{name} analysis")
    tree_names = [name for name in analyses if name in DECISIONS]
    other_names = [name for name in analyses if name not in DECISIONS]

    def run(name: str, **inputs: DecisionStats) -> tuple[str, Outcome]:
        return name, handle_report(
            name, analyses[name].run(purchases, **inputs, **settings.get(name, {}))
        )

    def run_trees() -> tuple[int, list]:
        if not tree_names:
            return purchases.count(), []
        tree_specs = [DECISIONS[name] for name in tree_names]
        stats = DecisionStats.of(purchases, tree_specs, categories).for_all_reports()
        return stats.n_rows, run_concurrently(
            spark, *(partial(run, name, scan=stats) for name in tree_names)
        )

    (n_rows, tree_results), *other_results = run_concurrently(
        spark, run_trees, *(partial(run, n) for n in other_names)
    )
    results = dict(tree_results + other_results)
    return n_rows, {name: results[name] for name in analyses}
