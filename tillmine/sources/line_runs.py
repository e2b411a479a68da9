"""Read text files as runs of consecutive lines, concatenated within each input partition.

A grouped aggregate could do the same, but would shuffle all the text. The module is pickled by
value, so executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_FIELDS = ("file_path", "file_name", "file_modification_time")


def group_line_runs(lines: DataFrame, run_lines: int) -> DataFrame:
    """Return `(file, run, text)` rows of up to `run_lines` lines each; `run` sorts in file order.

    Every line ends with a line feed. All other bytes are preserved, including invalid UTF-8.
    """
    numbered = lines.select(
        *(f"_metadata.{name}" for name in (*FILE_FIELDS, "file_block_start")),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat("value", F.lit("\n")).cast("binary").alias("text"),
    )
    return numbered.mapInArrow(
        partial(_concat_run_lines, run_lines), numbered.schema
    ).select(
        F.struct(*FILE_FIELDS).alias("file"),
        F.struct("file_block_start", "line_no").alias("run"),
        F.col("text").cast("string"),
    )


def _concat_run_lines(
    run_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run's first row with its full text; runs never span batches or file blocks."""
    for batch in batches:
        is_run_start = np.arange(len(batch)) % run_lines == 0
        for column in (batch["file_path"], batch["file_block_start"]):
            is_run_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        offsets = np.flatnonzero(is_run_start)
        lines = batch["text"]
        runs = pa.ListArray.from_arrays(np.append(offsets, len(batch)), lines)
        texts = pc.binary_join(runs, pa.scalar(b"", lines.type))
        yield pa.record_batch([*batch.take(offsets).columns[:-1], texts], batch.schema)
