"""A directory of Parquet tables with atomic multi-table commits.

Data is always written to new directories, `<store>/<table>/<version>-<id>/`. A commit then
publishes a small manifest, `<store>/_commits/<version>.json`, listing the directories of every
table. Uncommitted writes are invisible to readers, so retrying a failed job creates no duplicates.
Nothing is overwritten or deleted, so earlier versions stay readable. A store supports only one
writer at a time.

An append or upsert writes only its own rows, as a new layer, without reading the table; upserts are
resolved with merge-on-read. Layers are compacted once they are of similar size, which keeps both
the layer count and write amplification low.
"""

from __future__ import annotations

import json
import logging
import operator
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillmine.operators.columns import union_all
from tillmine.operators.ordering import top_k
from tillmine.runtime.files import SharedFiles
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, measure, measure_with_aggregates
from tillmine.runtime.workspace import new_run_folder, written

# Compact a layer with all newer layers once they reach this fraction of its row count.
COMPACTION_RATIO = 0.25
# Append-only layers of at least this size do not benefit from compaction.
FULL_LAYER_BYTES = 1 << 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by key. Keys must be unique and non-null.

    With `version` columns, a row only replaces one of equal or lower version; nulls sort lowest.
    A key is treated as deleted if its latest row matches the SQL predicate `delete_if`.
    """

    rows: DataFrame
    keys: Sequence[str]
    version: Sequence[str] = ()
    delete_if: str | None = None


# A plain DataFrame overwrites the whole table.
Change = DataFrame | Append | Upsert


class _Layer(NamedTuple):
    """A data directory and its size. Overwrites record no size, so the next change compacts them."""

    folder: str
    n_rows: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema, layers (oldest first) and upsert configuration."""

    schema: dict
    layers: list[_Layer] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    version: list[str] = field(default_factory=list)
    delete_if: str | None = None

    @classmethod
    def load(cls, entry: dict) -> _TableMetadata:
        if "layers" not in entry:
            raise ValueError(
                "This store has an earlier format; write its tables to a new one"
            )
        return cls(**{**entry, "layers": [_Layer(*layer) for layer in entry["layers"]]})

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def first_to_merge(self) -> int | None:
        """Return the index of the oldest layer due for compaction with all newer ones, if any."""
        start_index, n_newer_rows = None, 0
        for index, layer in reversed(list(enumerate(self.layers))):
            if not self.keys and layer.n_bytes >= FULL_LAYER_BYTES:
                break
            if n_newer_rows >= COMPACTION_RATIO * layer.n_rows:
                start_index = index
            n_newer_rows += layer.n_rows
        return start_index


class Store:
    """The tables under `path`, as of the latest commit or an earlier `version`."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = SharedFiles(spark, self.path)
        self.version = self._latest_version() if version is None else version
        if version and not self._files.exists(_commit_file(version)):
            raise ValueError(f"{self.path} has no version {version}")
        manifest = (
            json.loads(self._files.read(_commit_file(self.version)))
            if self.version
            else {}
        )
        self.last_batch_id: int = manifest.get("last_batch_id", -1)
        self._tables = {
            name: _TableMetadata.load(t)
            for name, t in manifest.get("tables", {}).items()
        }

    @classmethod
    def for_run(
        cls, spark: SparkSession, job_name: str, path: str | None = None
    ) -> Store:
        """Open the store at `path`, defaulting to a new one in the session's shared directory."""
        return cls(spark, path or new_run_folder(spark, job_name))

    @property
    def names(self) -> list[str]:
        """The names of the tables."""
        return list(self._tables)

    def has(self, name: str) -> bool:
        """Return whether a table has been committed."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self._rows(self._table(name))

    def commit(
        self, changes: Mapping[str, Change], batch_id: int | None = None
    ) -> Store:
        """Write changes concurrently and publish them atomically; other tables are unchanged."""
        writes = (
            partial(self._apply, name, change) for name, change in changes.items()
        )
        return self._publish(
            dict(zip(changes, run_concurrently(self.spark, *writes))), batch_id
        )

    def compact(self, name: str) -> Store:
        """Compact a table into a single layer so that repeated reads are plain scans."""
        table = self._table(name)
        return (
            self._publish({name: self._merged(name, table, 0)})
            if table.layers[1:]
            else self
        )

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to delete."""
        referenced = {
            layer.folder for table in self._tables.values() for layer in table.layers
        }
        existing = {
            f"{name}/{entry}"
            for name in self._tables
            for entry in self._files.list(name)
        }
        return sorted(f"{self.path}/{folder}" for folder in existing - referenced)

    def _publish(
        self, updates: dict[str, _TableMetadata], batch_id: int | None = None
    ) -> Store:
        tables = {**self._tables, **updates}
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest_json = json.dumps({"last_batch_id": last_batch_id, "tables": entries})
        self._files.publish(_commit_file(self.version + 1), manifest_json)
        self.version, self.last_batch_id, self._tables = (
            self.version + 1,
            last_batch_id,
            tables,
        )
        log.info(
            "Committed version %d of %s: %s",
            self.version,
            self.path,
            ", ".join(updates),
        )
        return self

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise ValueError(f"{self.path} has no table {name!r}; it has {self.names}")
        return self._tables[name]

    def _scan(self, table: _TableMetadata, *layers: _Layer) -> DataFrame:
        paths = (f"{self.path}/{layer.folder}" for layer in layers)
        return self.spark.read.schema(table.struct).parquet(*paths)

    def _rows(self, table: _TableMetadata, start_index: int = 0) -> DataFrame:
        """Read the layers from `start_index` onward, retaining tombstones if older layers exist."""
        layers = table.layers[start_index:]
        read_layers = self._newest if table.keys and len(layers) > 1 else self._scan
        df = read_layers(table, *layers)
        if start_index or not table.delete_if:
            return df
        return df.where(f"({table.delete_if}) IS NOT TRUE")

    def _newest(
        self, table: _TableMetadata, base_layer: _Layer, *deltas: _Layer
    ) -> DataFrame:
        """Return the latest row per key, filtering the much larger base layer to avoid ranking it."""
        delta_keys = SizedFrame(
            self._scan(table, *deltas),
            sum(d.n_rows for d in deltas),
            sum(d.n_bytes for d in deltas),
        ).select(*table.keys)
        base_df = self._scan(table, base_layer)
        delta_keys = _prune_keys(base_df, delta_keys)
        candidates = [self._scan(table, layer) for layer in deltas]
        if table.version:
            # Unlike `dropna`, this predicate lets Parquet skip row groups with only null versions.
            has_version = reduce(
                operator.or_, (F.col(name).isNotNull() for name in table.version)
            )
            versioned_df = base_df.where(has_version).dropna(
                "all", subset=table.version
            )
            candidates.insert(
                0, versioned_df.join(delta_keys.join_side, table.keys, "semi")
            )
        tagged_dfs = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(candidates)
        )
        order_by = [F.desc(name) for name in (*table.version, "_layer")]
        latest_df = top_k(union_all(tagged_dfs), 1, "_place", order_by, table.keys)
        unchanged_df = base_df.join(delta_keys.join_side, table.keys, "anti")
        return unchanged_df.unionByName(latest_df.drop("_layer", "_place")).select(
            *table.struct.names
        )

    def _apply(self, name: str, change: Change) -> _TableMetadata:
        """Write one change and return the table metadata to commit."""
        if isinstance(change, DataFrame):
            folder = self._new_folder(name)
            change.write.parquet(f"{self.path}/{folder}")
            return _TableMetadata(change.schema.jsonValue(), [_Layer(folder)])
        table = self._tables.get(name) or _TableMetadata(change.rows.schema.jsonValue())
        expected = table.struct.simpleString()
        actual = change.rows.schema.simpleString()
        if expected != actual:
            raise ValueError(f"Table {name} holds {expected}, but was given {actual}")
        new_metadata = _TableMetadata(table.schema, table.layers)
        if isinstance(change, Upsert):
            upsert_config = {"keys": list(change.keys), "version": list(change.version)}
            new_metadata = replace(
                new_metadata, **upsert_config, delete_if=change.delete_if
            )
        if table.keys and new_metadata != table:
            raise ValueError(
                f"Table {name} takes only upserts like its first, by {table.keys}"
            )
        table = self._extended(name, new_metadata, change.rows)
        start_index = table.first_to_merge()
        return table if start_index is None else self._merged(name, table, start_index)

    def _merged(
        self, name: str, table: _TableMetadata, start_index: int
    ) -> _TableMetadata:
        base_table = replace(table, layers=table.layers[:start_index])
        return self._extended(name, base_table, self._rows(table, start_index))

    def _extended(
        self, name: str, table: _TableMetadata, df: DataFrame
    ) -> _TableMetadata:
        """Write `df` to a new directory and, unless empty, add it as the table's newest layer."""
        folder = self._new_folder(name)
        size, _ = measure_with_aggregates(
            df, keep=partial(written, path=f"{self.path}/{folder}")
        )
        layer = _Layer(folder, size.n_rows, size.n_bytes)
        return replace(table, layers=[*table.layers, layer]) if layer.n_rows else table

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"


def _prune_keys(base_df: DataFrame, keys: SizedFrame) -> SizedFrame:
    """Drop keys absent from `base_df`, stopping once the rest are small enough to broadcast.

    Newly inserted keys supersede no rows, so they should not force a full-table shuffle. A min/max
    filter on integer keys prunes them cheaply; the fallback is a semi join on just the key columns.
    """
    for key_field in keys.frame.schema:
        if isinstance(key_field.dataType, IntegralType) and not keys.fits_broadcast:
            bounds = base_df.agg(F.min(key_field.name), F.max(key_field.name)).first()
            keys = measure(keys.frame.where(F.col(key_field.name).between(*bounds)))
    if keys.fits_broadcast:
        return keys
    key_cols = keys.frame.columns
    return measure(
        keys.frame.join(base_df.select(*key_cols).hint("merge"), key_cols, "semi")
    )


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"
