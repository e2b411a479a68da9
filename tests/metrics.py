"""Collect a job's I/O and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillmine.runtime.workspace import new_run_folder


class JobMetrics(NamedTuple):
    """Counts of records read, written and shuffled, plus shuffle bytes written."""

    read_by_stage: list[int]
    written: int
    shuffled: int
    shuffled_bytes: int

    @property
    def read(self) -> int:
        return sum(self.read_by_stage)


def measure_job(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    """Run a job with a dedicated event log and return its aggregated task metrics."""
    log_dir = Path(new_run_folder(spark, "events"))
    log_dir.mkdir(parents=True)
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    read_by_stage = Counter()
    records_written = 0
    shuffle_records = 0
    shuffle_bytes = 0
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            read_by_stage[event["Stage ID"]] += task_metrics["Input Metrics"][
                "Records Read"
            ]
            records_written += task_metrics["Output Metrics"]["Records Written"]
            shuffle_records += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return JobMetrics(
        list(read_by_stage.values()), records_written, shuffle_records, shuffle_bytes
    )
