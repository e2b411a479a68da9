"""Assign shingle sets to blocks so that every similar pair shares one, and find links per block.

Two similar sets share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and
Kaushik 2006). A rare shingle's *block* is keyed by the smallest node id among the sets containing
it. A near-duplicate cluster therefore produces a few blocks rather than one per shingle, and a
widely quoted passage produces none. A block too large for one task is split into *tiles*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmine.llm.documents import ceil_percent
from tillmine.llm.signature_tree import link_sets
from tillmine.operators.components import connected_components
from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import (
    SizedFrame,
    join_with_key_counts,
    lookup_join,
    measure,
)
from tillmine.runtime.workspace import scratch_space

# Minimum weight of a set when sizing tiles. Bounds the sets per tile, and hence the bitmap sizes.
MIN_SET_WEIGHT = 512
# Minimum number of sets per tile when shrinking tiles to spread work across all partitions.
MIN_TILE_SETS = 64


def assign_blocks(sets: DataFrame, percent: int) -> SizedFrame:
    """Map materialized `(node, size, shingles)` sets to `(block, node, size, earlier_blocks)`."""
    exploded = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    with scratch_space(sets.sparkSession) as materialize:
        freqs = exploded.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("node").alias("block")
        )
        shared = join_with_key_counts(
            exploded, materialize(freqs.where("n > 1")), ["shingle"], "n"
        )
        shared_counts = shared.groupBy("node", "size", "n", "block").count()
        # `reach` is an upper bound on the overlap with a set whose rarest shared shingle is in this row.
        suffix_window = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("block"))
        overlap_bounds = shared_counts.withColumn(
            "reach", F.sum("count").over(suffix_window)
        )
        prefixes = overlap_bounds.where(
            F.col("reach") >= ceil_percent(F.col("size"), percent)
        )
        members = measure(
            prefixes.groupBy("node", "size", "block").agg(F.max("reach").alias("reach"))
        )

    block_aggs = {"n_sets": F.count("*"), "smallest": F.min("size")}
    min_union_size = F.col("size") + F.col("smallest") - F.col("reach")
    candidates = with_group_aggregates(members, block_aggs, ["block"]).frame.where(
        (F.col("n_sets") > 1) & (100 * F.col("reach") >= percent * min_union_size)
    )
    window = (
        Window.partitionBy("node")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_blocks = F.collect_list("block").over(window).alias("earlier_blocks")
    return measure(candidates.select("block", "node", "size", earlier_blocks))


def count_links(
    sets: DataFrame, members: SizedFrame, percent: int, tile_size: int
) -> SizedFrame:
    """Return `(node, root, n_links)` rows connecting all similar sets, counting each link once."""
    return _link_within_blocks(
        sets, members.with_columns(is_open=F.lit(True)), percent, tile_size
    )


def connect(
    sets: DataFrame, members: SizedFrame, percent: int, tile_size: int
) -> SizedFrame:
    """Return links that give the same components as `count_links`, skipping redundant comparisons.

    The first pass compares one tile of each block with all the others. Pairs that are then both in
    the block's largest component are skipped, so the cost stays roughly linear even for very large
    near-duplicate clusters.
    """
    n_tiles = _tile_count(F.lit(True), _balanced_tile_size(members, tile_size))
    tile_counts = members.frame.groupBy("block").agg(n_tiles.alias("n_tiles"))
    members = members.widen(lookup_join(members.frame, tile_counts, ["block"]))
    in_first_tile = F.pmod(F.xxhash64("node", "block"), F.col("n_tiles")) == 0
    links = _link_within_blocks(
        sets, members.with_columns(is_open=in_first_tile), percent, tile_size
    )
    remaining = members.frame.where(~in_first_tile)
    if remaining.isEmpty():
        return links

    components = connected_components(links.select("node", "root"))
    labelled = remaining.join(components.join_side, "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    sizes = labelled.groupBy("block", "root").count()
    largest = sizes.groupBy("block").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    is_open = F.col("root") != F.col("largest")
    second_pass = measure(
        lookup_join(labelled, largest, ["block"]).withColumn("is_open", is_open)
    )
    return links + _link_within_blocks(sets, second_pass, percent, tile_size)


def _balanced_tile_size(members: SizedFrame, tile_size: int) -> int:
    n_partitions = int(
        members.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        tile_size,
        max(2 * members.n_rows // n_partitions, MIN_TILE_SETS) * MIN_SET_WEIGHT,
    )


def _total_set_weight(condition: Column) -> Column:
    return F.sum(
        F.when(condition, F.greatest("size", F.lit(MIN_SET_WEIGHT))).otherwise(0)
    )


def _tile_count(condition: Column, tile_size: Column | int) -> Column:
    """Return an aggregate for the number of tiles needed by the sets matching `condition`."""
    return F.least(
        F.ceil(_total_set_weight(condition) / tile_size), F.count_if(condition)
    )


def _link_within_blocks(
    sets: DataFrame, members: SizedFrame, percent: int, tile_size: int
) -> SizedFrame:
    """Compare sets flagged `is_open` with all sets in their block, one pair of tiles at a time."""
    is_open = F.col("is_open")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    # Open sets are replicated to every closed tile, so size those tiles to at least their total weight.
    closed_size = F.greatest(
        _total_set_weight(is_open), F.lit(_balanced_tile_size(members, tile_size))
    )
    tile_counts = members.frame.groupBy("block").agg(
        _tile_count(is_open, tile_size).alias("n_open"),
        _tile_count(~is_open, F.least(closed_size, F.lit(tile_size))).alias("n_closed"),
    )
    node_hash = F.xxhash64("node")
    tile = F.when(is_open, F.pmod(node_hash, n_open)).otherwise(
        n_open + F.pmod(node_hash, n_closed)
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(is_open, n_open + n_closed).otherwise(n_open) - 1
    )
    tiled = lookup_join(
        members.frame, tile_counts.where(n_open > 0), ["block"], "inner"
    ).select(
        "block",
        "node",
        "earlier_blocks",
        tile.alias("tile"),
        paired_tiles.alias("partners"),
    )
    replicated = sets.join(measure(tiled).join_side, "node").withColumn(
        "other", F.explode("partners")
    )
    cells = replicated.select(
        *("block", "node", "copies", "shingles", "earlier_blocks"),
        F.least("tile", "other").alias("left_tile"),
        F.greatest("tile", "other").alias("right_tile"),
        (F.col("tile") < F.col("other")).alias("is_left"),
        (F.col("tile") == F.col("other")).alias("is_diagonal"),
    ).groupBy("block", "left_tile", "right_tile")
    schema = "node bigint, root bigint, n_links bigint"
    return measure(cells.applyInArrow(lambda cell: link_sets(cell, percent), schema))
