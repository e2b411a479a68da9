"""Executor-side Hamming join kernels: route probes to cells, then find and verify candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillmine.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    hamming_distances,
    flips,
    mask_of,
)
from tillmine.operators.kernels import union_components

ENTRY_SCHEMA = "part int, route bigint, node bigint, radius int"
# Sentinel radius that marks an index entry rather than a probe.
INDEX_ENTRY_RADIUS = -1
# Approximate chunk sizes for routing fingerprints and for looking up or verifying values.
ROUTE_CHUNK_SIZE = 2048
CHUNK_SIZE = 1 << 18
# Per-round limits on the bucket candidates compared with a probe before components are rechecked.
CANDIDATE_LIMITS = (32, 1024, np.iinfo(np.int64).max)


def route(
    partitions: Sequence[BitPartition],
    max_distance: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one index entry per partition for each `node` fingerprint, plus its allocated probes.

    A probe is sent to every `route` within its threshold; `radius` is the remaining distance budget.
    """
    for batch in batches:
        for start in range(0, len(batch), ROUTE_CHUNK_SIZE):
            nodes = batch["node"][start : start + ROUTE_CHUNK_SIZE].to_numpy()
            partition_thresholds = allocate_thresholds(
                [p.costs(nodes, max_distance) for p in partitions]
            )
            for part, (partition, thresholds) in enumerate(
                zip(partitions, partition_thresholds)
            ):
                yield _build_entry_batch(part, partition, nodes, INDEX_ENTRY_RADIUS)
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    yield _build_entry_batch(
                        part, partition, nodes[thresholds == threshold], threshold
                    )


def _build_entry_batch(
    part: int, partition: BitPartition, nodes: np.ndarray, threshold: int
) -> pa.RecordBatch:
    flip_masks = flips(partition.route_bits, max(threshold, 0))
    routes = (nodes[:, None] & mask_of(partition.route_bits)) ^ flip_masks
    radii = threshold - hamming_distances(flip_masks, 0).astype(np.int32)
    return pa.record_batch(
        {
            "part": np.full(routes.size, part, np.int32),
            "route": routes.ravel(),
            "node": nodes.repeat(len(flip_masks)),
            "radius": np.tile(radii, len(nodes)),
        }
    )


def link_cell(
    cell: pa.Table, partitions: Sequence[BitPartition], max_distance: int
) -> pa.Table:
    """Return a `(node, root)` forest connecting each probe to its matches within `max_distance`.

    A bucket's candidates are compared in rounds. Those already in the probe's component are
    skipped, so a large cluster of near-duplicates is connected early and is cheap afterwards.
    """
    bits = partitions[cell["part"][0].as_py()].local_bits
    radii = cell["radius"].to_numpy()
    nodes, node_ids = np.unique(cell["node"].to_numpy(), return_inverse=True)
    indexed_ids = node_ids[radii == INDEX_ENTRY_RADIUS]
    roots = np.arange(len(nodes))
    values, buckets = np.unique(nodes[indexed_ids] & mask_of(bits), return_inverse=True)
    for entry_indices, target_buckets in _search_within_radius(
        nodes[node_ids] & mask_of(bits), radii, values, bits
    ):
        probe_ids = node_ids[entry_indices]
        for limit in CANDIDATE_LIMITS:
            # Sort by bucket and component so candidates form one range on each side of the probe's component.
            keys = buckets * len(nodes) + roots[indexed_ids]
            order = np.argsort(keys)
            bucket_keys = target_buckets * len(nodes)
            component_keys = bucket_keys + roots[probe_ids]
            bounds = keys[order].searchsorted(
                [
                    bucket_keys,
                    component_keys,
                    component_keys + 1,
                    bucket_keys + len(nodes),
                ]
            )
            starts = bounds[::2]
            lengths = bounds[1::2] - bounds[::2]
            for range_indices, positions in _iter_range_positions(
                starts.ravel(), lengths.ravel(), limit
            ):
                src = probe_ids[range_indices % len(probe_ids)]
                dst = indexed_ids[order[positions]]
                is_match = hamming_distances(nodes[src], nodes[dst]) <= max_distance
                union_components(roots, src[is_match], dst[is_match])
            exceeds_limit = lengths.max(axis=0) > limit
            probe_ids = probe_ids[exceeds_limit]
            target_buckets = target_buckets[exceeds_limit]
            if not len(probe_ids):
                break
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def _search_within_radius(
    probes: np.ndarray,
    radii: np.ndarray,
    sorted_values: np.ndarray,
    bits: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `(probe indices, value indices)` for the values within each probe's radius."""
    for radius in (
        np.unique(radii[radii != INDEX_ENTRY_RADIUS]).tolist()
        if len(sorted_values)
        else ()
    ):
        flip_masks = flips(bits, radius)
        probe_indices = np.flatnonzero(radii == radius)
        for chunk in np.array_split(
            probe_indices,
            min(
                len(probe_indices),
                len(probe_indices) * len(flip_masks) // CHUNK_SIZE + 1,
            ),
        ):
            lookup_keys = probes[chunk, None] ^ flip_masks
            positions = np.minimum(
                sorted_values.searchsorted(lookup_keys), len(sorted_values) - 1
            )
            is_found = sorted_values[positions] == lookup_keys
            yield chunk[np.nonzero(is_found)[0]], positions[is_found]


def _iter_range_positions(
    starts: np.ndarray, lengths: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `(range indices, positions)`, with at most `limit` positions per range.

    Each scan starts at a different offset, so truncated scans together cover a long range.
    """
    capped_lengths = np.minimum(lengths, limit)
    split_points = np.flatnonzero(np.diff(capped_lengths.cumsum() // CHUNK_SIZE)) + 1
    for chunk in np.split(np.arange(len(capped_lengths)), split_points):
        range_indices = chunk.repeat(capped_lengths[chunk])
        yield range_indices, starts[range_indices] + np.arange(
            len(range_indices)
        ) % lengths[range_indices]
