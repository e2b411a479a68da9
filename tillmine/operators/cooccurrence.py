"""Exact basket co-occurrence counts for item pairs, including rare items.

There is no support threshold to prune items, and a basket of m items contributes to m * m counts.
Four optimisations keep large baskets from dominating the cost:

* Items in too few baskets to reach the required co-occurrence count are dropped first.
* Items with identical basket sets (twins) are deduplicated to the first of them (`leader`). This
  reduces the long tail found only on a few wholesale receipts to a few representatives.
* The largest baskets are never expanded into pairs. Each is a bit in its items' masks, and
  `mask_search` uses bounds on ranges of masks to find items with enough shared bits. It returns
  only an item's top companions, or its degree and one edge, to avoid shuffling pairs.
* All other baskets are expanded in tiles of bounded size, and `expansion` counts only the pairs
  not pruned by upper bounds. Shared mask bits are then added to get each pair's total count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import (
    Share,
    to_fraction,
    fraction_sort_key,
    integer_divide,
    wide,
)
from tillmine.operators.bitmaps import MAX_ITEMS, basket_masks, count_itemsets_in_masks
from tillmine.operators.components import connected_components
from tillmine.operators.expansion import (
    count_in_tiles,
    count_ordinary_first,
    signature,
    join_pair_items,
)
from tillmine.operators.mask_search import LINKS_SCHEMA, PAIRS_SCHEMA, SearchCell
from tillmine.operators.ordering import (
    top_k,
    with_group_aggregates,
    with_group_totals,
    with_rank,
)
from tillmine.operators.rules import rule_measures
from tillmine.operators.tiles import split_into_cells
from tillmine.runtime.sizing import (
    SizedFrame,
    collect_up_to,
    local_table,
    lookup_join,
    measure,
)
from tillmine.runtime.workspace import scratch_table

# Baskets with more items than this are treated as large.
LARGE_ITEMS = 64
# Target number of items on each side of a tile when expanding a basket.
TILE_ITEMS = 512
# Maximum number of large baskets assigned a mask bit, which bounds the size of an item's row.
MASK_BITS = 4096
# Target number of items on each side of a mask cell; every `ITEM_BITS` bits count as an extra item.
CELL_ITEMS = 1 << 15
ITEM_BITS = 64


@dataclass(frozen=True)
class Cooccurrence:
    """Item pairs whose co-occurrence count meets the `needed` threshold of both items.

    `items` has `(item, n_item, needed, leader, n_twins)` for every item. If items with identical
    basket sets are merged, only their representative (`leader`) is paired, and `n_twins` is the
    size of the merged group, including the item itself.

    `expanded` has the pairs that co-occur in a basket without a mask bit, in both orders, with
    their total count `n_baskets` and whether the shared bits alone meet the threshold (`in_masks`).
    `search` finds all pairs that meet it on shared bits alone, but counts only those bits.
    """

    expanded: DataFrame
    items: SizedFrame
    all_baskets: int
    _cells: DataFrame

    @property
    def pairs(self) -> DataFrame:
        """One `(item, n_item, other, n_other, n_baskets)` row per unordered pair."""
        mask_pairs = self.search(SearchCell.all_pairs, PAIRS_SCHEMA)
        combined = mask_pairs.union(self.expanded.select(*mask_pairs.columns))
        return _deduplicate_pairs(combined.where("item < other"))

    def search(
        self, query_fn: Callable[[SearchCell], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `query_fn` to every mask cell. Each ordered pair belongs to only one cell."""
        cells = self._cells.groupBy("block", "cell")
        return cells.applyInArrow(lambda table: query_fn(SearchCell(table)), schema)


def count_cooccurrence(
    lines: DataFrame,
    min_shared: int = 2,
    min_share: Share = 0,
    merge_twins: bool = False,
) -> Cooccurrence:
    """Count pairs sharing at least `min_shared` baskets and `min_share` of each item's baskets."""
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, but is {min_shared}")
    distinct_lines = scratch_table(lines.select("basket", "item").distinct())
    min_hash = F.min(F.xxhash64("item")).alias("min_hash")
    sizes = measure(
        distinct_lines.groupBy("basket").agg(F.count("*").alias("n"), min_hash)
    )
    large = measure(sizes.frame.where(F.col("n") > LARGE_ITEMS))
    defaults = {"is_large": False, "n_tiles": 1}
    tagged = lookup_join(
        distinct_lines, _index_large_baskets(large), ["basket"]
    ).fillna(defaults)
    share = to_fraction(min_share)
    min_count = integer_divide(
        wide("n_item") * share.numerator + share.denominator - 1, share.denominator
    )
    items = _build_item_stats(tagged, merge_twins).with_columns(
        needed=F.greatest(min_count, F.lit(min_shared))
    )

    representatives = items.where("n_item >= needed AND item = leader")
    count_fn = count_ordinary_first if large.n_rows > MASK_BITS else count_in_tiles
    counts = count_fn(tagged.where(F.col("bit").isNull()), representatives)
    item_stats = items.select("item", "n_item", "needed", "leader", "n_twins")
    return Cooccurrence(
        _finalize_pair_counts(counts, representatives),
        item_stats,
        sizes.n_rows,
        _cells(representatives.frame),
    )


def _index_large_baskets(large_baskets: SizedFrame) -> SizedFrame:
    """Return `(basket, is_large, n_tiles, bit, block)`; only the largest get a bit and a block.

    Baskets are blocked by the MinHash of their items, so heavily overlapping baskets tend to share
    a block. Bits are assigned block by block, starting with blocks of many small baskets, and a
    block's ID is its first bit.
    """
    ranked = with_rank(large_baskets, "place", [F.desc("n"), "basket"])
    flagged = ranked.with_columns(has_bit=F.col("place") <= MASK_BITS)
    block_keys = ["has_bit", "min_hash"]
    sized = with_group_aggregates(
        flagged, {"widest": F.max("n"), "size": F.count("*")}, block_keys
    )
    order = [F.desc("has_bit"), F.col("widest") / F.col("size"), "min_hash", "place"]
    with_bits = with_rank(sized, "bit", order)
    with_blocks = with_group_aggregates(with_bits, {"block": F.min("bit")}, block_keys)
    return with_blocks.select(
        "basket",
        F.lit(True).alias("is_large"),
        F.ceil(F.col("n") / TILE_ITEMS).cast("int").alias("n_tiles"),
        *(
            F.when(F.col("has_bit"), F.col(name)).alias(name)
            for name in ("bit", "block")
        ),
    )


def _build_item_stats(lines: DataFrame, merge_twins: bool) -> SizedFrame:
    """Return `(item, n_item, n_large, signature, bits, blocks, id, leader, n_twins)` per item.

    `blocks` holds the block of each sorted bit. Basket sets are compared by a 128-bit hash.
    """
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    items = lines.groupBy("item").agg(
        F.count("*").alias("n_item"),
        F.count_if("is_large").alias("n_large"),
        signature("basket").alias("signature"),
        F.struct(*hash_parts).alias("set"),
    )
    mask_aggs = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("bit", "block")
    )
    masks = lines.where(F.col("bit").isNotNull()).groupBy("item").agg(*mask_aggs)
    items = items.join(masks.hint("merge"), "item", "left")
    items = items.withColumn("id", F.monotonically_increasing_id())
    if not merge_twins:
        return measure(
            items.withColumns({"leader": F.col("item"), "n_twins": F.lit(1)})
        )
    dedup_aggs = {"leader": F.min("item"), "n_twins": F.count("*")}
    return measure(with_group_aggregates(items, dedup_aggs, ["n_item", "set"]).frame)


def _cells(items: DataFrame) -> DataFrame:
    """Partition each block's masks into cells, emitting them as both left and right rows.

    Applies a prefix filter: two items sharing s bits must share one before the last s - 1 bits of
    either. An item only joins the blocks in its prefix, so a basket far larger than all others
    has no items assigned to its block.
    """
    n_bits = F.size("bits")
    prefix = F.array_distinct(
        F.slice("blocks", 1, (n_bits - F.col("needed") + 1).cast("int"))
    )
    candidates = items.where(n_bits >= F.col("needed")).withColumn("joined", prefix)
    suffix_bits = F.slice(
        "bits", F.array_position("blocks", F.col("block")).cast("int"), n_bits
    )
    members = candidates.select(
        "*", F.posexplode("joined").alias("place", "block")
    ).select(
        *("block", "item", "n_item", "n_twins", "needed"),
        suffix_bits.alias("bits"),
        F.slice("joined", 1, F.col("place")).alias("earlier_blocks"),
        F.explode(F.lit([True, False])).alias("is_left"),
    )
    load = (1 + (n_bits + F.size("earlier_blocks")) / ITEM_BITS) / CELL_ITEMS
    return split_into_cells(
        members, ["block"], F.col("is_left"), F.xxhash64("item"), load
    )


def _finalize_pair_counts(counts: DataFrame, items: SizedFrame) -> DataFrame:
    """Join item attributes to expanded pairs, add their shared bits, and filter by threshold."""
    counts = join_pair_items(
        counts, items, "item", "n_item", "n_twins", "needed", "bits"
    )
    left, right = F.col("one"), F.col("two")
    mask_count = F.zeroifnull(F.array_size(F.array_intersect(left.bits, right.bits)))
    total_count = F.col("n_counted") + mask_count
    threshold = F.greatest(left.needed, right.needed)
    ordered_pairs = (
        F.struct(a["item"], a.n_item, b["item"], b.n_item, b.n_twins)
        for a, b in ((left, right), (right, left))
    )
    return counts.where(total_count >= threshold).select(
        F.inline(F.array(*ordered_pairs)).alias(
            "item", "n_item", "other", "n_other", "other_twins"
        ),
        total_count.alias("n_baskets"),
        (mask_count >= threshold).alias("in_masks"),
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs found by both expansion and mask search, keeping the max (total) count."""
    grouped = pairs.groupBy("item", "n_item", "other", "n_other")
    return grouped.agg(F.max("n_baskets").alias("n_baskets"))


def count_pairs_among(lines: DataFrame, items: SizedFrame) -> DataFrame:
    """Return `(item, other, n_baskets)` for the `items` that co-occur in `lines`, in both orders.

    Intended for frequent items, where most pairs co-occur. Uses bitmasks up to `MAX_ITEMS` items.
    """
    item_rows = collect_up_to(items.frame, MAX_ITEMS)
    if item_rows is None:
        counts = count_cooccurrence(
            lookup_join(lines, items, ["item"], "semi"), min_shared=1
        )
        symmetrize_expr = "stack(2, item, other, other, item) AS (item, other)"
        return counts.pairs.selectExpr(symmetrize_expr, "n_baskets")
    names, support = [row.item for row in item_rows], {}
    if len(names) > 1:
        masks = basket_masks(lines, {name: bit for bit, name in enumerate(names)})
        support = count_itemsets_in_masks(
            masks, [list(combinations(range(len(names)), 2))]
        )
    rows = (
        (names[a], names[b], n)
        for pair, n in support.items()
        for a, b in (pair, pair[::-1])
    )
    schema = "item string, other string, n_baskets bigint"
    return local_table(lines.sparkSession, rows, schema).frame


def item_companions(lines: DataFrame, k: int = 5, min_shared: int = 2) -> DataFrame:
    """Return each item's top `k` co-occurring items, ranked by lift, confidence, then name."""
    counts = count_cooccurrence(lines, min_shared, merge_twins=True)
    merged_items = counts.items.where(
        (F.col("n_twins") > 1) & (F.col("n_item") >= min_shared)
    )
    self_pairs = merged_items.frame.where("item = leader").selectExpr(
        "item", "n_item", "item AS other", "n_item AS n_other", "n_item AS n_baskets"
    )
    # For a given item, lift is proportional to n_baskets / n_other and confidence to n_baskets,
    # so these serve as the sort keys.
    lift = fraction_sort_key("n_baskets", "n_other")
    order = [F.desc("_lift"), F.desc("n_baskets"), "other"]
    # Keep k + 1 candidates throughout, because a merged item may be paired with itself.
    mask_pairs = counts.search(lambda cell: cell.best_pairs(k + 1), PAIRS_SCHEMA)
    pairs = mask_pairs.union(counts.expanded.select(*mask_pairs.columns)).union(
        self_pairs
    )
    # A pair occurs at most twice, and the row with its total count sorts first.
    candidates = top_k(
        pairs.withColumn("_lift", lift), 2 * (k + 1), "_place", order, ["item"]
    )
    top_pairs = _deduplicate_pairs(candidates).withColumn("_lift", lift)
    # Merged items tie on everything but name, so only the first k + 1 per group can be companions.
    top_members = merged_items.derive(
        top_k(merged_items.frame, k + 1, "_place", ["item"], ["leader"])
    )
    for side, members in (("other", top_members), ("item", merged_items)):
        lookup = members.select(
            F.col("leader").alias(side), F.col("item").alias("_twin")
        )
        top_pairs = lookup_join(
            top_k(top_pairs, k + 1, "_place", order, ["item"]), lookup, [side]
        )
        top_pairs = top_pairs.withColumn(side, F.coalesce("_twin", side)).drop("_twin")
    top_pairs = top_k(
        top_pairs.where("item <> other"), k, "companion_rank", order, ["item"]
    )
    measures = rule_measures("n_baskets", "n_item", "n_other")
    return top_pairs.withColumn("all_baskets", F.lit(counts.all_baskets)).select(
        "item",
        "companion_rank",
        F.col("other").alias("companion"),
        "n_baskets",
        measures["confidence"].alias("confidence"),
        measures["lift"].alias("lift"),
    )


def item_groups(
    lines: DataFrame, min_share: Share = 0.4, min_shared: int = 2
) -> DataFrame:
    """Group items into connected components, returning `(item, n_links, group_name, group_size)`.

    Two items are linked if they co-occur in at least `min_share` of each item's baskets. A group
    is named after its first item, and an item without links forms a singleton group.
    """
    counts = count_cooccurrence(lines, min_shared, min_share, merge_twins=True)
    expanded_edges = counts.expanded.where("NOT in_masks").select(
        "item", "other", "other_twins"
    )
    edges = measure(counts.search(SearchCell.links, LINKS_SCHEMA).union(expanded_edges))
    edges_by_node = edges.frame.groupBy(F.col("item").alias("leader"))
    degrees = edges_by_node.agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        edges.where("item > other").select("item", "other")
    )

    joined = counts.items.frame.join(
        edges.summarize(degrees).join_side, "leader", "left"
    )
    joined = joined.join(
        components.join_side.toDF("leader", "group_name"), "leader", "left"
    )
    can_link = F.col("n_item") >= F.col("needed")
    n_links = F.when(
        can_link, F.zeroifnull("n_links") + F.col("n_twins") - 1
    ).otherwise(0)
    group_name = F.when(can_link, F.coalesce("group_name", "leader")).otherwise(
        F.col("item")
    )
    members = joined.select(
        "item", n_links.alias("n_links"), group_name.alias("group_name")
    )
    sized = counts.items.summarize(members, growth=2)
    return with_group_totals(sized, {"group_size": F.lit(1)}, ["group_name"]).frame
