"""Weighted k-means points, repartitioned and cached on the executors for iterative passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row

from tillmine.operators import kernels
from tillmine.runtime.jobs import cached

# Give each task enough points to amortize its startup cost, but no more than it can cache.
MIN_TASK_POINTS = 50_000
MAX_TASK_POINTS = 2_000_000
# Collect partial aggregates directly from up to this many tasks; above that, merge via a shuffle.
MAX_UNMERGED_TASKS = 64


@dataclass(frozen=True)
class PointBlocks:
    """Points with `n_axes` dimensions, stored in `n_tasks` partitions.

    Each row holds a packed block of points, so a pass copies bytes instead of converting each one.
    """

    frame: DataFrame
    n_tasks: int
    n_axes: int

    def summaries(
        self,
        kernel: Callable,
        schema: str,
        keys: Sequence[str],
        merge_aggs: Sequence[Column],
    ) -> list[Row]:
        """Run `kernel` on each partition and collect its partial aggregates.

        Each task emits one row per key, so a key may appear more than once in the result.
        `merge_aggs` combine rows with the same key and must follow the non-key column order.
        """
        partials_df = self.frame.mapInArrow(kernel, schema)
        if self.n_tasks > MAX_UNMERGED_TASKS:
            partials_df = partials_df.groupBy(*keys).agg(*merge_aggs)
        return partials_df.collect()


@contextmanager
def spread_points(frame: DataFrame, n_points: int) -> Iterator[PointBlocks]:
    """Repartition points by compute cost and cache them; sizing by bytes would idle most cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(cores, n_points // MIN_TASK_POINTS), n_points // MAX_TASK_POINTS + 1
    )
    points = frame.repartition(n_tasks, "hash")
    with cached(
        points.mapInArrow(kernels.pack_points, "hashes binary, values binary")
    ) as blocks:
        yield PointBlocks(blocks, n_tasks, len(frame.drop("hash", "weight").columns))
