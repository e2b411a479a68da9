"""Compute the weighted covariance of vectors with one centred matrix product per Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmine.llm.vectors import as_list_array, as_matrix

# Extracts the row weights and the matrix of row vectors from a batch.
BatchReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class Moments(NamedTuple):
    """Total weight, weighted sum per dimension, and covariance normalised by the total weight."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray


def weighted_moments(df: DataFrame, read_batch: BatchReader, n_dims: int) -> Moments:
    """Compute the moments of a materialised DataFrame with integer weights; all zero if empty.

    The first pass computes the mean. The second centres the vectors before multiplying them, which
    avoids losing precision when the mean is much larger than the standard deviation.
    """

    def compute_totals(batch: pa.RecordBatch) -> np.ndarray:
        weights, vectors = read_batch(batch)
        return np.append(weights @ vectors, weights.sum())

    *sums, total_weight = sum_over_batches(df, compute_totals, (1, n_dims + 1))[0]
    mean = np.array(sums) / max(total_weight, 1)

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        weights, vectors = read_batch(batch)
        centred = vectors - mean
        return centred.T @ (centred * weights[:, None])

    covariance = sum_over_batches(df, compute_scatter_matrix, (n_dims, n_dims)) / max(
        total_weight, 1
    )
    return Moments(int(total_weight), np.array(sums), covariance)


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum per-batch matrices, merging partial sums by row so the driver collects only one matrix."""

    def to_sparse_batch(total: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        return pa.record_batch(
            {"line": nonzero_rows, "sums": as_list_array(total[nonzero_rows])}
        )

    def sum_sparse_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["line"].to_numpy(), as_matrix(batch["sums"], shape[1])
            )
        return total

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_sparse_batch(sum(map(batch_func, batches), np.zeros(shape)))

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_sparse_batch(sum_sparse_batches(batches))

    schema = "line bigint, sums array<double>"
    merged = (
        df.mapInArrow(sum_partition, schema)
        .repartition("line")
        .mapInArrow(merge_partial_sums, schema)
    )
    return sum_sparse_batches(merged.toArrow().to_batches())
