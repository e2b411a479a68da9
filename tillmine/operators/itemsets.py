"""Exact frequent itemset mining.

The miner uses the Count Distribution algorithm (Agrawal and Shafer 1996):

1. One scan counts the rows per item. Items whose row count is below the minimum support count
   are pruned, which leaves few items regardless of catalogue size.
2. Each remaining item is assigned a bit, and one shuffle encodes the baskets as bitmasks.
3. A few passes over the masks count candidates of increasing size, several sizes per pass.

Items and candidates are sent to every task, so their numbers are capped. Above these limits the
miner falls back to MLlib's FP-growth, which finds the same itemsets without candidate generation.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, groupby, islice
from typing import Any, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.lookups import translate
from tillmine.functions.numbers import Share, to_fraction, integer_divide
from tillmine.operators.baskets import collect_baskets
from tillmine.operators.bitmaps import MAX_ITEMS, basket_masks, count_itemsets_in_masks
from tillmine.operators.columns import type_name, union_all
from tillmine.operators.counting import count_rows
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import (
    SizedFrame,
    collect_up_to,
    local_table,
    lookup_join,
    measure,
)
from tillmine.runtime.workspace import checkpoint

MAX_GROUPS = 256
MAX_CANDIDATES = 500_000
# Larger itemsets are counted speculatively while a pass has fewer candidates than this. Counting
# this many costs about as much as one extra scan of the masks.
LOOKAHEAD_CANDIDATES = 4_000

FEW_BASKETS = 50
FALLBACK_SUPPORT = Fraction(2, 100)

# A fixed fraction of baskets, or a function that maps a basket count to that fraction.
MinSupport = Share | Callable[[int], Fraction]
# A group's bit index, followed by item bit indices in ascending order.
_Candidate = tuple[int, ...]

log = logging.getLogger(__name__)


class GroupStats(NamedTuple):
    """Row and basket counts for one group, and the minimum support used to mine it."""

    group: Any
    n_rows: int
    n_baskets: int
    support_used: float


@dataclass(frozen=True)
class Itemsets:
    """The result of frequent itemset mining.

    `table` has the `by` columns and `(itemset, n_baskets, all_baskets)`, with each itemset
    sorted. `n_items` is the number of distinct input items per group, summed over all groups.
    """

    table: SizedFrame
    by: tuple[str, ...]
    sizes: tuple[GroupStats, ...]
    n_items: int

    def with_support(self) -> DataFrame:
        """Return the `by` columns and `(itemset, n_items, n_baskets, support)`."""
        return self.table.frame.select(
            *self.by,
            "itemset",
            F.size("itemset").alias("n_items"),
            "n_baskets",
            (F.col("n_baskets") / F.col("all_baskets")).alias("support"),
        )

    def overview(self) -> DataFrame:
        """Return a single-row summary of the input: `(n_rows, n_baskets, n_items)`."""
        n_rows = sum(stats.n_rows for stats in self.sizes)
        totals = (n_rows, sum(stats.n_baskets for stats in self.sizes), self.n_items)
        schema = "n_rows bigint, n_baskets bigint, n_items bigint"
        return local_table(self.table.frame.sparkSession, [totals], schema).frame


def _supports_by_size(requested: Share) -> tuple[Fraction, Fraction]:
    """Return the minimum supports for inputs below `FEW_BASKETS` baskets and for all others."""
    return max(FALLBACK_SUPPORT, to_fraction(requested) * 3 / 10), to_fraction(
        requested
    )


def adaptive_support(requested: Share, n_baskets: int) -> Fraction:
    """Adjust the minimum support so that small inputs or very high thresholds still yield rules.

    Inputs under 50 baskets use 30% of the requested support, but at least 2%. Support also falls
    back to 2% if the required basket count (at least two) exceeds 80% of all baskets.
    """
    small_input_support, default_support = _supports_by_size(requested)
    support = small_input_support if n_baskets < FEW_BASKETS else default_support
    is_feasible = 5 * max(2, math.floor(support * n_baskets)) <= 4 * n_baskets
    return support if is_feasible else FALLBACK_SUPPORT


def adaptive_support_column(requested: Share, n_baskets: Column) -> Column:
    """Compute `adaptive_support` for a column of basket counts."""

    def with_fallback(support: Fraction) -> Column:
        min_count = F.greatest(
            F.lit(2), integer_divide(n_baskets * support.numerator, support.denominator)
        )
        is_feasible = 5 * min_count <= 4 * n_baskets
        return F.when(is_feasible, float(support)).otherwise(float(FALLBACK_SUPPORT))

    small_input_support, default_support = map(
        with_fallback, _supports_by_size(requested)
    )
    return F.when(n_baskets < FEW_BASKETS, small_input_support).otherwise(
        default_support
    )


def mine_itemsets(
    lines: DataFrame, min_support: MinSupport, by: str | None = None
) -> Itemsets:
    """Mine all itemsets, of any size, that meet `min_support` in the output of `basket_lines`.

    If `by` is set, each value of that column is mined independently, sharing the same passes.
    """
    miner = _ItemsetMiner(
        lines.withColumn("_group", F.col(by) if by else F.lit(0)), min_support
    )
    table, group_sizes = miner.count_candidates() or miner.grow_patterns()
    itemsets_df = (
        table.frame.withColumnRenamed("_group", by)
        if by
        else table.frame.drop("_group")
    )
    group_stats = tuple(
        GroupStats(group, miner.n_rows[group], n, float(miner.support(n)))
        for group, n in group_sizes.items()
    )
    return Itemsets(
        table.derive(itemsets_df),
        (by,) if by else (),
        group_stats,
        miner.item_rows.n_rows,
    )


class _ItemsetMiner:
    """Mines `(_group, basket, item)` lines; both algorithms return itemsets and group sizes."""

    def __init__(self, lines: DataFrame, min_support: MinSupport) -> None:
        self.lines = lines
        self.spark = lines.sparkSession
        self.group_type = type_name(lines, "_group")
        self.support = (
            min_support if callable(min_support) else lambda _: to_fraction(min_support)
        )
        estimates_df = lines.groupBy("_group").agg(
            F.count("*"), F.approx_count_distinct("basket")
        )
        self.item_rows, estimates = run_concurrently(
            self.spark,
            partial(count_rows, lines, "_group", "item"),
            partial(collect_up_to, estimates_df, MAX_GROUPS),
        )
        if estimates is None:
            raise ValueError(f"At most {MAX_GROUPS} groups can be mined together")
        self.n_rows = {group: n for group, n, _ in estimates}
        self.estimates = {group: n for group, _, n in sorted(estimates)}

    def min_count(self, n_baskets: int) -> int:
        """Return the minimum support count for a group of `n_baskets` baskets."""
        support = self.support(n_baskets)
        if not 0 < support <= 1:
            raise ValueError(
                f"The minimum support must lie in (0, 1], but is {float(support)}"
            )
        return math.ceil(support * n_baskets)

    def count_candidates(self) -> tuple[SizedFrame, dict[Any, int]] | None:
        """Mine by counting candidates, or return None if there are too many to send to the tasks.

        Items are pruned using a conservative estimate of the basket count. Counting yields the
        exact value, and mining is rerun with it if the estimated threshold was too high.
        """
        thresholds = {
            group: self.min_count(n * 3 // 4) for group, n in self.estimates.items()
        }
        result = self._count_above(thresholds)
        if result is None:
            return None
        min_counts = {group: self.min_count(n) for group, n in result[1].items()}
        is_complete = all(
            thresholds[group] <= min_counts[group] for group in min_counts
        )
        return result if is_complete else self._count_above(min_counts)

    def _count_above(
        self, min_rows: Mapping[Any, int]
    ) -> tuple[SizedFrame, dict[Any, int]] | None:
        """Mine only the items whose row count meets their group's threshold in `min_rows`."""
        eligible_df = self.item_rows.frame.where(
            F.col("n") >= translate("_group", min_rows)
        )
        eligible = collect_up_to(
            eligible_df.select("_group", "item"), MAX_ITEMS * len(min_rows)
        )
        if (
            eligible is None
            or len(items := sorted({item for _, item in eligible})) > MAX_ITEMS
        ):
            return None
        if not eligible:
            return self._as_table({}, [], {}), self._group_sizes()
        group_bits = {group: bit for bit, group in enumerate(min_rows)}
        item_bits = {item: bit for bit, item in enumerate(items, len(group_bits))}
        singletons = [(group_bits[group], item_bits[item]) for group, item in eligible]
        masks = checkpoint(
            basket_masks(self.lines, item_bits, translate("_group", group_bits))
        )
        counts = self._frequent(
            masks, [(bit,) for bit in group_bits.values()], singletons
        )
        if counts is None:
            return None
        group_sizes = {group: counts.pop((bit,)) for group, bit in group_bits.items()}
        return (
            self._as_table(counts, [*group_bits, *item_bits], group_sizes),
            group_sizes,
        )

    def _frequent(
        self, masks: DataFrame, groups: list[_Candidate], singletons: list[_Candidate]
    ) -> dict[_Candidate, int] | None:
        """Return counts for the groups and frequent itemsets, or None above the candidate limit."""
        frequent: dict[_Candidate, int] = {}
        candidates: list[_Candidate] | None = singletons
        while candidates:
            levels = [groups, candidates]
            while next_level := _generate_candidates(
                levels[-1], LOOKAHEAD_CANDIDATES - sum(map(len, levels))
            ):
                levels.append(next_level)
            counts = count_itemsets_in_masks(masks, levels)
            min_counts = {group[0]: self.min_count(counts[group]) for group in groups}
            frequent.update(
                (key, n) for key, n in counts.items() if n >= min_counts[key[0]]
            )
            last_level = [
                candidate for candidate in levels[-1] if candidate in frequent
            ]
            candidates = _generate_candidates(
                last_level, MAX_CANDIDATES - len(frequent)
            )
        return None if candidates is None else frequent

    def _group_sizes(self) -> dict[Any, int]:
        baskets = self.lines.select("_group", "basket").distinct()
        return dict(baskets.groupBy("_group").count().collect())

    def _as_table(
        self,
        counts: Mapping[_Candidate, int],
        names: Sequence[Any],
        group_sizes: Mapping[Any, int],
    ) -> SizedFrame:
        rows = (
            (names[group], [names[bit] for bit in bits], n, group_sizes[names[group]])
            for (group, *bits), n in counts.items()
        )
        schema = f"_group {self.group_type}, itemset array<string>, n_baskets bigint, all_baskets bigint"
        return local_table(self.spark, rows, schema)

    def grow_patterns(self) -> tuple[SizedFrame, dict[Any, int]]:
        """Mine each group with FP-growth, leaving the itemsets distributed."""
        log.warning(
            "Too many items or candidates at this support; mining with FP-growth instead"
        )
        sizes = self._group_sizes()
        return (
            measure(union_all(self._patterns_of(*entry) for entry in sizes.items())),
            sizes,
        )

    def _patterns_of(self, group: Any, n_baskets: int) -> DataFrame:
        min_count = self.min_count(n_baskets)
        in_group = F.col("_group") == group
        items_df = self.item_rows.frame.where(
            in_group & (F.col("n") >= min_count)
        ).select("item")
        lines = lookup_join(self.lines.where(in_group), items_df, ["item"], "semi")
        baskets = measure(collect_baskets(lines).select("basket_items"))
        # Subtract 0.5 so that rounding cannot drop an itemset exactly at the threshold.
        support = min(1.0, (min_count - 0.5) / max(baskets.n_rows, 1))
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        fpgrowth = FPGrowth(
            itemsCol="basket_items", minSupport=support, numPartitions=n_partitions
        )
        itemsets_df = fpgrowth.fit(baskets.frame).freqItemsets
        return itemsets_df.where(F.col("freq") >= min_count).select(
            F.lit(group).cast(self.group_type).alias("_group"),
            F.sort_array("items").alias("itemset"),
            F.col("freq").alias("n_baskets"),
            F.lit(n_baskets).cast("long").alias("all_baskets"),
        )


def _generate_candidates(
    level: Sequence[_Candidate], limit: int
) -> list[_Candidate] | None:
    """Return candidates one item larger whose subsets are all in `level`, or None above `limit`."""
    known = set(level)

    def join_and_prune() -> Iterator[_Candidate]:
        for prefix, itemsets in groupby(
            sorted(level), key=lambda itemset: itemset[:-1]
        ):
            for pair in combinations([itemset[-1] for itemset in itemsets], 2):
                candidate = prefix + pair
                if all(
                    candidate[:i] + candidate[i + 1 :] in known
                    for i in range(1, len(prefix))
                ):
                    yield candidate

    candidates = list(islice(join_and_prune(), max(limit, 0) + 1))
    return candidates if len(candidates) <= limit else None
