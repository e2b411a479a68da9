"""Count item pairs across any number of baskets, pruning pairs that cannot reach the minimum count.

Pruning uses three upper bounds on the co-occurrence count, and never drops a qualifying pair:

* Ordinary baskets are counted first. Large baskets can add at most the smaller of the two items'
  large-basket counts, so an item that cannot qualify with any other item is removed from its large
  baskets before they are expanded into pairs.
* A pair's count cannot exceed the count of its less frequent item.
* Each basket sets one hashed bit in its items' bitmap signatures. A bit set for only one of two
  items implies a basket they do not share (Sandes et al. 2020). Chance pairs of rare items, which
  make up most pairs in a large catalogue, are therefore never counted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import bit_mask
from tillmine.runtime.sizing import SizedFrame, lookup_join
from tillmine.runtime.workspace import scratch_table

PAIR = ("id", "other_id")
TILE = ("basket", "low", "high")
SIGNATURE_WORDS = tuple(f"word_{i}" for i in range(4))
SIGNATURE_BITS = 64 * len(SIGNATURE_WORDS)
ENTRY = ("id", "n_item", "needed", *SIGNATURE_WORDS)


def signature(basket: str) -> Column:
    """Aggregate an item's baskets into a bitmap signature, as a struct of `SIGNATURE_WORDS`."""
    bit_index = F.pmod(F.xxhash64(basket), F.lit(SIGNATURE_BITS)).cast("int")
    words = (
        F.bit_or(
            F.when(F.shiftright(bit_index, 6) == i, bit_mask(bit_index % 64)).otherwise(
                0
            )
        )
        for i in range(len(SIGNATURE_WORDS))
    )
    return F.struct(
        *(F.zeroifnull(word).alias(name) for word, name in zip(words, SIGNATURE_WORDS))
    )


def count_ordinary_first(lines: DataFrame, items: SizedFrame) -> DataFrame:
    """Count pairs like `count_in_tiles`, using ordinary baskets to prune the `is_large` ones.

    `n_large` is an upper bound on each item's large-basket count. It must include any baskets
    that the caller counts separately.
    """
    ordinary_counts = count_in_tiles(lines.where("NOT is_large"), items)
    candidates = scratch_table(
        join_pair_items(ordinary_counts, items, "n_large", "needed")
        .where(
            "n_counted + least(one.n_large, two.n_large) >= greatest(one.needed, two.needed)"
        )
        .select(*ordinary_counts.columns)
    )
    frequent_in_large = items.frame.where("n_large >= needed").select("id")
    candidate_ids = frequent_in_large.union(
        candidates.select(F.explode(F.array(*PAIR)))
    ).distinct()
    active_items = items.derive(lookup_join(items.frame, candidate_ids, ["id"], "semi"))
    # These tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _deal_into_tiles(lines.where("is_large"), active_items).repartition(
        n_partitions, *TILE
    )
    partial_counts = candidates.union(_count_pairs(tiles))
    return partial_counts.groupBy(*PAIR).agg(F.sum("n_counted").alias("n_counted"))


def count_in_tiles(lines: DataFrame, items: SizedFrame) -> DataFrame:
    """Count pairs of `items` in `(basket, item, n_tiles)` lines as `(id, other_id, n_counted)`.

    `items` has columns `(item, id, n_item, needed, signature)`. A pair is omitted or undercounted
    only if its count cannot meet both items' `needed` thresholds.
    """
    return _count_pairs(_deal_into_tiles(lines, items).repartition(*TILE))


def join_pair_items(
    pair_counts: DataFrame, items: SizedFrame, *fields: str
) -> DataFrame:
    """Join the given fields of both items onto each pair, as the structs `one` and `two`."""
    for side, join_key in zip(("one", "two"), PAIR):
        item_lookup = items.select(
            F.col("id").alias(join_key), F.struct(*fields).alias(side)
        )
        pair_counts = lookup_join(pair_counts, item_lookup, [join_key], "inner")
    return pair_counts


def _deal_into_tiles(lines: DataFrame, items: SizedFrame) -> DataFrame:
    """Hash a basket's items into `n_tiles` buckets and replicate each to its tiles (bucket pairs).

    An ordinary basket is a single tile, in which every item is both a row and a column.
    """
    entry = F.struct("id", "n_item", "needed", "signature.*").alias("entry")
    own, partner = F.col("own"), F.col("partner")
    tiled_df = lookup_join(
        lines, items.select("item", entry), ["item"], "inner"
    ).select(
        "basket",
        "entry",
        F.pmod(F.hash("entry.id"), "n_tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("partner"),
    )
    return tiled_df.withColumns(
        {"low": F.least(own, partner), "high": F.greatest(own, partner)}
    )


def _count_pairs(tiled_df: DataFrame) -> DataFrame:
    own, partner = F.col("own"), F.col("partner")
    tiles = tiled_df.groupBy(*TILE).agg(
        F.collect_list(F.when(own <= partner, F.col("entry"))).alias("rows"),
        F.collect_list(F.when(own >= partner, F.col("entry"))).alias("columns"),
    )
    min_count = F.greatest("needed", "other_needed")
    pairs = (
        tiles.select("low", "high", "columns", F.inline("rows"))
        .select("*", F.inline("columns").alias(*(f"other_{name}" for name in ENTRY)))
        .where("low < high OR id < other_id")
        .where(
            (_overlap_upper_bound("", "other_") >= min_count)
            & (_overlap_upper_bound("other_", "") >= min_count)
        )
    )
    grouped = pairs.groupBy(
        F.least(*PAIR).alias("id"), F.greatest(*PAIR).alias("other_id")
    )
    return grouped.agg(F.count("*").alias("n_counted"))


def _overlap_upper_bound(own: str, other: str) -> Column:
    """Return an upper bound on two items' shared baskets; `own` and `other` are column prefixes."""
    exclusive_bits = (
        F.expr(f"{own}{word} & ~{other}{word}") for word in SIGNATURE_WORDS
    )
    return F.col(f"{own}n_item") - sum(map(F.bit_count, exclusive_bits))
