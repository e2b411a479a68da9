"""Base class for streaming jobs, with one atomic store commit per micro-batch.

No job sets a watermark, because corrections and receipt lines may arrive arbitrarily late and must
still be counted. Unbounded state, such as previously seen message IDs, is therefore kept in Spark's
RocksDB state store on the executors' disks. It is checkpointed incrementally to the shared
directory, from which any executor can restore it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmine.runtime.session import default_settings
from tillmine.sources.store import Change, Store

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state stores on an executor share one memory limit, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing commits faster than snapshots, but the log must be replayed on restart.
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class StreamJob(ABC):
    """A streaming job that writes its output tables and checkpoint to a single store.

    Each commit records its batch ID. On restart Spark replays the unfinished batch, and the job
    skips it if it was already committed, giving exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, store: Store) -> None:
        self.store = store

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        """Return the table changes for one prepared micro-batch, which must be fully consumed."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if omitted, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_progress")
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        settings = {
            **STATE_SETTINGS,
            CHANGELOG_SETTING: "true" if interval else "false",
        }
        # A query copies the session's settings when it starts.
        with default_settings(stream_df.sparkSession, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> Store:
        """Process all available input and return the store."""
        self.start(stream_df).awaitTermination()
        return self.store

    def with_stored(self, table_name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the matching columns of a stored table, if the table exists."""
        if not self.store.has(table_name):
            return df
        return df.unionByName(self.store.read(table_name).select(*df.columns))

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.last_batch_id:
            self.store.commit(self.changes(batch_df), batch_id)
        else:
            # Spark commits a batch's state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
