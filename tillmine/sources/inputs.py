"""User-specified input sources: CSV or other files, a catalog table, or a store's purchases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmine.sources.csv_files import read_csv, read_purchase_csv
from tillmine.sources.purchase_csv import PURCHASE_COLUMNS
from tillmine.sources.store import Store

FILE_FORMATS = ("csv", "parquet", "orc", "json")
FORMATS = (*FILE_FORMATS, "table", "store")


@dataclass(frozen=True)
class Source:
    """A path or table name. An unset `format` is inferred from the suffix, defaulting to Parquet."""

    location: str
    format: str | None = None

    @property
    def _kind(self) -> str:
        suffix = (
            self.location.rstrip("/").removesuffix(".gz").rpartition(".")[2].lower()
        )
        return self.format or (suffix if suffix in FILE_FORMATS else "parquet")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as is, inferring the schema for text formats."""
        if self._kind == "csv":
            return read_csv(spark, self.location)
        if self._kind == "table":
            return spark.read.table(self.location)
        if self._kind == "store":
            return Store(spark, self.location).read("purchases")
        return spark.read.load(self.location, self._kind)

    def read_purchases(self, spark: SparkSession) -> tuple[DataFrame, DataFrame | None]:
        """Return the data with standard purchase column names, plus rejected records for CSV."""
        if self._kind == "csv":
            return read_purchase_csv(spark, self.location)
        table = self.read(spark)
        renames = {
            c.header: c.name for c in PURCHASE_COLUMNS if c.name not in table.columns
        }
        return table.withColumnsRenamed(renames), None
