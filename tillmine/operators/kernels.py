"""NumPy kernels that aggregate a partition inside a Spark task, one Arrow batch at a time.

The module imports nothing from this package and is pickled by value, so executors need only
NumPy and PyArrow.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bitmaps are intersected in chunks of this many words so that they fit in the CPU cache.
CHUNK_WORDS = 1 << 16


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch without nulls to a matrix of shape `(n_columns, n_rows)`."""
    return np.stack([column.to_numpy() for column in batch.columns])


def count_itemsets(
    levels: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `(itemset_no, n)` counts from basket bitmasks with one 64-bit word per column.

    Each level lists itemsets of one size as rows of bit indices. Each batch is transposed into
    one basket bitmap per item, so a single AND tests 64 baskets.
    """
    counts = [np.zeros(len(level), np.int64) for level in levels]
    for batch in batches:
        masks = np.ascontiguousarray(_batch_to_matrix(batch).T, dtype="<i8")
        bit_matrix = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        bit_matrix = np.pad(bit_matrix, ((0, -len(bit_matrix) % 64), (0, 0)))
        bitmaps = np.packbits(np.ascontiguousarray(bit_matrix.T), axis=1).view(
            np.uint64
        )
        step = max(1, CHUNK_WORDS // max(1, bitmaps.shape[1]))
        for level, totals in zip(levels, counts):
            for start in range(0, len(level), step):
                first_bits, *other_bits = level[start : start + step].T
                shared = bitmaps[first_bits]
                for bits in other_bits:
                    shared &= bitmaps[bits]
                totals[start : start + step] += np.bitwise_count(shared).sum(
                    axis=1, dtype=np.int64
                )
    flat_counts = np.concatenate(counts)
    nonzero_ids = np.flatnonzero(flat_counts)
    yield pa.record_batch({"itemset_no": nonzero_ids, "n": flat_counts[nonzero_ids]})


def pack_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of points `(hash, weight, z_0, ...)` into one row `(hashes, values)`."""
    for batch in filter(len, batches):
        hashes = batch["hash"].to_numpy()
        values = _batch_to_matrix(batch.drop_columns("hash"))
        yield pa.record_batch(
            {"hashes": [hashes.tobytes()], "values": [values.tobytes()]}
        )


def _unpack_points(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialise each `pack_points` row to hashes, weights and coordinates (one row per axis)."""
    for batch in batches:
        for packed_hashes, packed_values in zip(*batch.columns):
            hashes = np.frombuffer(packed_hashes.as_buffer(), np.int64)
            values = np.frombuffer(packed_values.as_buffer(), np.float64).reshape(
                -1, len(hashes)
            )
            yield hashes, values[0], values[1:]


def _squared_distances(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape `(n_centers, n_points)`."""
    diffs = (
        np.subtract(axis, center_axis[:, None])
        for axis, center_axis in zip(coords, centers.T)
    )
    return reduce(operator.iadd, (np.square(diff, out=diff) for diff in diffs))


def _nearest_centers(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Ties go to the first centre. Avoids `argmin`, which is slow along a short axis.
    """
    distances = _squared_distances(coords, centers)
    min_distances = distances.min(axis=0)
    labels = np.zeros(len(min_distances), np.int32)
    is_unassigned = np.ones(len(min_distances), bool)
    for distance in distances[:-1]:
        is_unassigned &= distance > min_distances
        labels += is_unassigned
    return labels.astype(np.intp), min_distances


def sum_clusters(
    center_sets: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign points to each set of centres and aggregate `(set_no, cluster_id, members, sum_...)`.

    The sum columns hold the weights, weighted squared distances and weighted coordinates.
    `members` is the XOR of the points' hashes. Ties go to the first centre.
    """
    keys = [
        (i, j) for i, centers in enumerate(center_sets) for j in range(len(centers))
    ]
    members = np.zeros(len(keys), np.int64)
    sums = np.zeros((2 + center_sets[0].shape[1], len(keys)))
    for hashes, weights, coords in _unpack_points(batches):
        offset, weighted_coords = 0, weights * coords
        for centers in center_sets:
            labels, min_distances = _nearest_centers(coords, centers)
            labels += offset
            np.bitwise_xor.at(members, labels, hashes)
            for total, term in zip(
                sums, (weights, weights * min_distances, *weighted_coords)
            ):
                total += np.bincount(labels, term, len(keys))
            offset += len(centers)
    sum_cols = {f"sum_{i}": total for i, total in enumerate(sums)}
    set_ids, cluster_ids = zip(*keys)
    yield pa.record_batch(
        dict(set_no=set_ids, cluster_id=cluster_ids, members=members, **sum_cols)
    )


def race_points(
    trials: Sequence[Sequence[np.ndarray]],
    salts: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted samples `(start, trial, draw, inertia, speed, point)` per trial centre set.

    A point's sampling weight is its weight times its squared distance to the nearest centre. Its
    priority (`speed`) is that product divided by an exponential variate derived from its hash and
    the draw's salt. Taking the highest priority across all partitions samples a point in
    proportion to its sampling weight, regardless of partitioning.
    """
    samples: dict[tuple[int, int, int], tuple] = {}
    for hashes, weights, coords in _unpack_points(batches):
        for start, center_sets in enumerate(trials):
            salted_hashes = hashes.view(np.uint64) * salts[start, :, None]
            inv_exponentials = -1 / np.log(((salted_hashes >> 12) + 0.5) / 2.0**52)
            for trial, centers in enumerate(center_sets):
                sampling_weights = weights
                if len(centers):
                    sampling_weights = weights * _squared_distances(
                        coords, centers
                    ).min(axis=0)
                for draw, priorities in enumerate(sampling_weights * inv_exponentials):
                    inertia, *best = samples.get((start, trial, draw), (0.0, 0.0, []))
                    batch_best = [
                        priorities.max(),
                        coords[:, priorities.argmax()].tolist(),
                    ]
                    samples[start, trial, draw] = (
                        inertia + sampling_weights.sum(),
                        *max(best, batch_best),
                    )
    if samples:
        columns = list(zip(*((*key, *sample) for key, sample in samples.items())))
        yield pa.record_batch(
            columns, ["start", "trial", "draw", "inertia", "speed", "point"]
        )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place.

    The forest stays fully path-compressed: each node points to the lowest index in its component.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
