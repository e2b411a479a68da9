"""Storage shared by all executors, for checkpoints and results with no explicit output path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillmine.runtime.files import SharedFiles

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

TableMaterializer = Callable[[DataFrame], DataFrame]


def is_single_machine(master: str) -> bool:
    """Return whether a master URL selects local mode, where all tasks run in one process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a subfolder of the warehouse.

    On a cluster, the fallback raises an error if the warehouse is on a local file system.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not is_single_machine(sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{warehouse.rstrip('/')}/tillmine-shared"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{shared_folder(spark)}/tillmine/{job_name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, which is much smaller and faster to scan than a checkpoint.

    Use this for input-sized tables. For aggregates, `checkpoint` has less startup overhead.
    """
    return written(frame, new_run_folder(frame.sparkSession, "scratch"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[TableMaterializer]:
    """Yield a materializer like `scratch_table` whose temporary folder is deleted on exit."""
    folder = new_run_folder(spark, "scratch")
    try:
        yield lambda frame: written(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files = SharedFiles(spark, folder)
        files.system.delete(files.root, True)


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet to a new folder and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
