"""Concurrency, timeout and caching helpers for work that spans multiple Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    The steps inherit the caller's job group, so cancelling the group stops them too. If one
    fails, the others still finish before its error is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_timeout(timeout_seconds: float, step: Callable[[], Any]) -> Any | None:
    """Run a step that may block indefinitely and return its result, or None on timeout."""
    results: list[Any] = []
    thread = Thread(target=lambda: results.append(step()), daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    return results[0] if results else None


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse and unpersist it on exit; lost blocks are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()
