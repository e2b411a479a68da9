"""Cluster 64-bit fingerprints within a Hamming distance without materialising all matching pairs.

The bits are partitioned and a histogram is built per partition (`pigeonhole`). Index entries and
probes are then shuffled to cells by a few bits of each partition, and each cell returns a spanning
forest (`hamming_probes`).

Large clusters of near-duplicates cause skewed cells. Their probes are first compared with one tile
of the index, which connects most of the cluster. Only entries outside a cell's largest component
then need a full comparison, so the cluster takes roughly linear work and no connection is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.llm import pigeonhole
from tillmine.llm.covariance import weighted_moments
from tillmine.llm.hamming_probes import (
    ENTRY_SCHEMA,
    INDEX_ENTRY_RADIUS,
    link_cell,
    route,
)
from tillmine.llm.pigeonhole import BITS, BitPartition, mask_of
from tillmine.operators.components import connected_components
from tillmine.operators.ordering import top_k
from tillmine.operators.tiles import split_into_cells
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure
from tillmine.runtime.workspace import scratch_space

CELL_KEYS = ("part", "route")
# Maximum number of heavy hitters in a partition's histogram.
MAX_HEAVY_VALUES = 512
# Fraction of a tile that a typical cell fills, and the lower limit when shrinking tiles for parallelism.
CELL_LOAD_FACTOR = 0.25
MIN_TILE_SIZE = 2048


def hamming_components(
    nodes: SizedFrame, max_distance: int, tile_size: int
) -> SizedFrame:
    """Return `(node, root)` for distinct `node` fingerprints, omitting each component's minimum."""
    spark = nodes.frame.sparkSession
    n_parts = pigeonhole.count_partitions(nodes.n_rows, max_distance)
    entries_per_task = (
        nodes.n_rows * n_parts // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tile_size = min(tile_size, max(2 * entries_per_task, MIN_TILE_SIZE))
    n_route_bits = math.ceil(
        math.log2(max(nodes.n_rows / (CELL_LOAD_FACTOR * tile_size), 1))
    )
    partitions = _plan_bit_partitions(nodes, n_parts, n_route_bits)

    def build_forests(entries: DataFrame, group_keys: Sequence[str]) -> SizedFrame:
        is_probe = F.col("radius") != INDEX_ENTRY_RADIUS
        # With a threshold of 1, a fingerprint probes its own route and every route one bit away.
        load = 1 / F.when(is_probe, tile_size * (1 + n_route_bits)).otherwise(tile_size)
        cells = split_into_cells(
            entries, group_keys, is_probe, F.xxhash64("node"), load
        )
        forests = cells.groupBy(*group_keys, "cell").applyInArrow(
            lambda cell: link_cell(cell, partitions, max_distance),
            "node bigint, root bigint",
        )
        return measure(forests)

    with scratch_space(spark) as materialise:
        repartitioned = nodes.frame.repartition("node")
        entries = materialise(
            repartitioned.mapInArrow(
                partial(route, partitions, max_distance), ENTRY_SCHEMA
            )
        )
        is_indexed = F.col("radius") == INDEX_ENTRY_RADIUS
        cell_sizes = (
            entries.where(is_indexed)
            .groupBy(*CELL_KEYS)
            .agg(F.count("*").alias("size"))
        )
        skewed_cells = measure(cell_sizes.where(F.col("size") > tile_size))
        sized_entries = lookup_join(entries, skewed_cells, CELL_KEYS)
        sample_bucket = F.zeroifnull(F.pmod(F.xxhash64("node", *CELL_KEYS), "size"))
        is_deferred = is_indexed & (2 * sample_bucket >= tile_size)
        components = connected_components(
            build_forests(sized_entries.where(~is_deferred).drop("size"), CELL_KEYS)
        )
        if not skewed_cells.n_rows:
            return components
        remaining = sized_entries.where(
            F.col("size").isNotNull() & (is_deferred | ~is_indexed)
        ).drop("size")
        unresolved = materialise(
            _unresolved_entries(
                materialise(lookup_join(remaining, components, ["node"]))
            )
        )
        return connected_components(
            components + build_forests(unresolved, [*CELL_KEYS, "for_outsiders"])
        )


def _plan_bit_partitions(
    nodes: SizedFrame, n_parts: int, n_route_bits: int
) -> list[BitPartition]:
    """Partition the bits by correlation and build a value histogram for each partition."""

    def unpack_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.ones(len(batch)),
            batch["node"].to_numpy()[:, None] >> np.arange(BITS) & 1,
        )

    covariance = weighted_moments(nodes.frame, unpack_bits, BITS).covariance
    bit_groups = pigeonhole.group_correlated_bits(covariance, n_parts)
    values = F.array(*(F.col("node").bitwiseAND(mask_of(bits)) for bits in bit_groups))
    counts = nodes.frame.select(F.posexplode(values)).groupBy("pos", "col").count()
    count_threshold = 16 + 4 * nodes.n_rows / 2 ** (BITS // n_parts)
    frequent_values = counts.where(F.col("count") > count_threshold)
    heavy_hitters = top_k(
        frequent_values, MAX_HEAVY_VALUES, "place", [F.desc("count"), "col"], ["pos"]
    ).collect()
    parts, values, counts, _ = np.array(heavy_hitters, np.int64).reshape(-1, 4).T

    def build_partition(part: int, bits: list[int]) -> BitPartition:
        # Route on the bits added last: they are the least correlated and distribute values best.
        n_local_bits = max(len(bits) - n_route_bits, 0)
        in_partition = parts == part
        density = (nodes.n_rows - counts[in_partition].sum()) / 2 ** len(bits)
        return BitPartition(
            bits[:n_local_bits],
            bits[n_local_bits:],
            values[in_partition],
            counts[in_partition],
            density,
        )

    return [build_partition(part, bits) for part, bits in enumerate(bit_groups)]


def _unresolved_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of skewed cells that still need comparing, given their current `root`.

    The `for_outsiders` group compares probes outside the cell's largest component with the full
    index. All other probes are compared only with index entries outside that component.
    """
    with_roots = entries.withColumn("root", F.coalesce("root", "node"))
    component_sizes = with_roots.groupBy(*CELL_KEYS, "root").count()
    largest_components = component_sizes.groupBy(*CELL_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    is_outside_largest = F.col("root") != F.col("largest")
    uses_full_index = F.col("for_outsiders")
    replicated = lookup_join(with_roots, largest_components, CELL_KEYS).withColumn(
        "for_outsiders", F.explode(F.lit([True, False]))
    )
    is_indexed = F.col("radius") == INDEX_ENTRY_RADIUS
    in_group = F.when(is_indexed, uses_full_index | is_outside_largest).otherwise(
        uses_full_index == is_outside_largest
    )
    return replicated.where(in_group).drop("root", "largest")
