"""Load CSV uploads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmine.sources.store import Change
from tillmine.sources.uploads import build_upload_changes
from tillmine.streaming.job import StreamJob


class UploadLoader(StreamJob):
    """Appends each upload once to `purchases` and `rejected`, and records it in `load_report`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("upload_id", "csv_text")

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        return build_upload_changes(batch, self.store)
