"""Allocate a token budget across a weighted hierarchy, such as domain, language and source."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName
from tillmine.operators.ordering import with_group_totals, with_running_totals
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure

# Weights are scaled to fixed-point integers so that budgets sum exactly to the total.
WEIGHT_SCALE = 10**9
BIG_INTEGER_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class BudgetLevel:
    """One hierarchy level: the key column of its nodes and their weights relative to siblings.

    A node's weight is its entry in `weights` (or `default_weight`) multiplied by its token count
    raised to `size_exponent`. An exponent of 0 gives fixed weights, 1 makes them proportional to
    size, and values in between upweight small nodes. A weight of 0 excludes a node.
    """

    key: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= w < math.inf for w in [*self.weights.values(), self.default_weight]
        ):
            raise ValueError("Weights must be finite and not negative")

    def listed_weight(self, name: Column) -> Column:
        """Return a node's configured weight, before scaling by size."""
        overrides = (
            F.when(name == key, float(weight)) for key, weight in self.weights.items()
        )
        return F.coalesce(*overrides, F.lit(float(self.default_weight)))


def allocate_budgets(
    leaves: SizedFrame,
    levels: Sequence[BudgetLevel],
    total_tokens: int,
    max_epochs: float,
) -> SizedFrame:
    """Return `(path, available, budget)` for each `(path, available)` leaf.

    A path has one name per level. A leaf's capacity is `max_epochs` times its token count, and a
    node's capacity is the sum over its leaves. Budget in excess of a node's capacity is
    redistributed to its siblings by weight, and to the parent's siblings only when all of them are
    at capacity. Budgets sum to `total_tokens` if the corpus has enough capacity.
    """
    weights = [
        level.listed_weight(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacity = F.when(is_included, F.floor(F.col("available") * max_epochs)).otherwise(
        0
    )
    budgets = None
    for depth, level in enumerate(levels):
        nodes = (
            leaves.frame.withColumn("capacity", capacity)
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(
                F.sum("available").alias("available"),
                F.sum("capacity").alias("capacity"),
            )
        )
        scaled_weight = (
            weights[depth]
            * F.pow("available", F.lit(level.size_exponent))
            * WEIGHT_SCALE
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": F.greatest(scaled_weight, F.lit(1)).cast(BIG_INTEGER_TYPE),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("offered", F.lit(total_tokens).cast("long"))
        else:
            parent_budgets = budgets.select(
                F.col("path").alias("parent"), F.col("budget").alias("offered")
            )
            nodes = lookup_join(nodes, parent_budgets, ["parent"])
        budgets = measure(_allocate_among_siblings(nodes))
    return budgets


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: saturate siblings in capacity/weight order, then split the rest by weight."""
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("offered")
    order_by = [capacity / weight.cast("double"), F.col("path")]
    sum_columns = {"capacity_so_far": "capacity", "weight_so_far": "weight"}
    running_totals = with_running_totals(nodes, sum_columns, order_by, ["parent"])
    running_totals = with_group_totals(
        running_totals, {"all_weight": "weight"}, ["parent"]
    )

    remaining_budget = parent_budget - F.col("capacity_so_far") + capacity
    remaining_weight = F.col("all_weight") - F.col("weight_so_far") + weight
    is_saturated = capacity * remaining_weight <= remaining_budget * weight
    saturated_columns = {
        "dry_capacity": F.when(is_saturated, capacity).otherwise(0),
        "dry_weight": F.when(is_saturated, weight).otherwise(0),
    }
    totals = with_group_totals(running_totals, saturated_columns, ["parent"]).frame

    def cumulative_budget(cumulative_weight: Column) -> Column:
        numerator = (parent_budget - F.col("dry_capacity")) * (
            cumulative_weight - F.col("dry_weight")
        )
        return F.call_function(
            "div", numerator, F.col("all_weight") - F.col("dry_weight")
        )

    share = cumulative_budget(F.col("weight_so_far")) - cumulative_budget(
        F.col("weight_so_far") - weight
    )
    budget = F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    return totals.select("path", "available", budget.alias("budget"))
