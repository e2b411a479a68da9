"""Spark session configuration for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE choose the partition count of cached tables based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Clean up Spark's checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single analysis exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so have Spark split up such code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Local-mode inputs are small: use smaller file splits and avoid reserving 64 MB per sort.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "2m",
}

_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tillmine").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values the user has already set."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
