"""Write a corpus as raw token ids with a minimal perfect hash index, and read it back by key."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmine.llm.documents import broadcast_model, sanitize_text
from tillmine.llm.token_files import (
    LOCATION,
    MANIFEST_FILE,
    create_file,
    digests_to_keys,
    serialize_index,
    look_up_keys,
    new_file_name,
    open_file,
)
from tillmine.llm.tokenizing import TextEncoder
from tillmine.llm.vocabularies import load_tokenizer
from tillmine.operators.columns import type_name
from tillmine.runtime.files import SharedFiles
from tillmine.runtime.sizing import lookup_join
from tillmine.runtime.workspace import scratch_space

LOCATION_COLUMNS = "shard bigint, offset bigint, n_tokens bigint"
# Approximate cap on the token ids fetched when adjacent documents are coalesced into one read.
IDS_PER_READ = 1 << 21


class TokenStore:
    """A committed directory of shards and index files; see `token_files` for the format.

    Documents are keyed by `(doc_id, copy)`, where `copy` is the zero-based row number within an id.
    Tasks open the files through PyArrow, so the directory must be on a shared mount, HDFS, S3 or
    GCS.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        files = SharedFiles(spark, folder)
        self._spark = spark
        self._folder = folder
        self._uri = files.uri
        self.manifest = json.loads(files.read(MANIFEST_FILE))

    def keys(self) -> DataFrame:
        """Return the `(doc_id, copy)` key of every stored document."""
        keys_df = self._spark.read.parquet(f"{self._folder}/{self.manifest['keys']}")
        return keys_df.select("doc_id", "copy")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return `(doc_id, copy, shard, offset, n_tokens)` for the `keys` found in the index."""
        hashed = _with_digest(keys.select("doc_id", "copy"), self.manifest["n_parts"])
        sorted_keys = hashed.repartition("part").sortWithinPartitions("part")
        search = partial(_search_indexes, self._uri, self.manifest["indexes"])
        return sorted_keys.mapInArrow(
            search, f"{_key_schema(keys)}, {LOCATION_COLUMNS}"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read `(doc_id, copy, start, n_tokens, ids)` from the shards, skipping unknown `keys`.

        `start` is the document's global token offset. `ids` contains little-endian unsigned 32-bit
        integers, regardless of the stored dtype.
        """
        shards = self.manifest["shards"]
        # Without an explicit partition count, Spark would size tasks by keys, not by token volume.
        partitioned = self.locate(keys).repartition(max(len(shards), 1), "shard")
        locations = partitioned.sortWithinPartitions("shard", "offset")
        read = partial(_read_shards, self._uri, shards, self.manifest["dtype"])
        schema = f"{_key_schema(keys)}, start bigint, n_tokens bigint, ids binary"
        return locations.mapInArrow(read, schema)


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    order_column: str | None = None,
    vocabulary: str | None = None,
    end_id: int = 0,
    keys_per_index: int = 250_000,
    shard_bytes: int = 256 << 20,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the token ids to a new store.

    Documents are sorted by `order_column`, if given, and then by id. One shard is written per
    `shard_bytes` of text, and at least one per shuffle partition so that encoding uses all cores.
    Keys are hash-partitioned into index files of about `keys_per_index` keys, each built by one
    task. The manifest is written last, which makes the commit atomic. `vocabulary` is the path to a
    `tokenizers` file. Document ids may be integers or strings.

    A null or empty text is stored as just `end_id`, and texts are never truncated. Null ids sort
    first. Rows with duplicate ids, e.g. from multiple epochs, are all stored, ordered by a hash of
    the text. Empty input produces an empty store.
    """
    if min(keys_per_index, shard_bytes) < 1:
        raise ValueError(
            "An index file and a shard need room for at least one key and one byte"
        )
    spark = docs.sparkSession
    files = SharedFiles(spark, folder)
    if files.exists(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds a token store")
    encoder = TextEncoder(load_tokenizer(vocabulary))
    end_token = np.array([end_id], encoder.dtype).tobytes()
    write = partial(_write_shard, files.uri, broadcast_model(spark, encoder), end_token)
    schema = f"doc_id {type_name(docs, id_column)}, file string, {LOCATION_COLUMNS}"

    with scratch_space(spark) as materialize:
        sorted_docs = _sort_documents(
            docs, id_column, text_column, order_column, shard_bytes
        )
        locations = materialize(sorted_docs.mapInArrow(write, schema))
        shard_stats = locations.groupBy("shard", "file").agg(
            F.count("*"), F.sum("n_tokens")
        )
        shards = sorted(shard_stats.collect())
        keys_dir = f"keys-{uuid.uuid4().hex[:12]}"
        _with_copy_numbers(locations).write.parquet(f"{folder}/{keys_dir}")

    n_docs = sum(n for _, _, n, _ in shards)
    n_parts = max(spark.sparkContext.defaultParallelism, -(-n_docs // keys_per_index))
    starts = accumulate((n_tokens for *_, n_tokens in shards), initial=0)
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": end_id,
        "n_docs": n_docs,
        "n_parts": n_parts,
        "keys": keys_dir,
        "shards": {
            s.shard: {"file": s.file, "start": start}
            for s, start in zip(shards, starts)
        },
        "indexes": _write_indexes(
            spark.read.parquet(f"{folder}/{keys_dir}"), files.uri, n_parts
        ),
    }
    files.publish(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(spark, folder)


def _sort_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    order_column: str | None,
    shard_bytes: int,
) -> DataFrame:
    """Return sorted `(doc_id, text)` rows; tie-breakers spread a skewed id across partitions."""
    order = (
        {"place": order_column, "doc_id": id_column}
        if order_column
        else {"doc_id": id_column}
    )
    texts = docs.select(*order.values(), text_column).toDF(*order, "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(shuffle_partitions, -(-n_bytes // shard_bytes))
    keyed = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(n_shards, *order, "content", "origin")
    sorted_docs = partitioned.sortWithinPartitions(*order, "content")
    return sorted_docs.select("doc_id", sanitize_text("text").alias("text"))


def _write_shard(
    folder: str, encoder: Broadcast, end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard, offset = TaskContext.get().partitionId(), 0
    file_name = new_file_name("shard", shard)
    with create_file(folder, file_name) as file:
        for batch in chain([first_batch], batches):
            payloads = encoder.value.encode(batch["text"])
            file.write(end.join([*payloads.to_pylist(), b""]))
            n_tokens = pc.binary_length(payloads).to_numpy() // len(end) + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "shard": pa.repeat(shard, len(batch)),
                    "offset": offset + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                }
            )
            offset += int(n_tokens.sum())


def _with_copy_numbers(locations: DataFrame) -> DataFrame:
    """Add `copy`: the row number per id and shard, offset by the id's count in earlier shards."""
    df = locations.select("doc_id", *LOCATION, F.struct("doc_id", "shard").alias("run"))
    counts = df.groupBy("run").count()
    window = Window.partitionBy("run.doc_id").orderBy("run.shard")
    offsets = counts.select(
        "run", (F.sum("count").over(window) - F.col("count")).alias("carried")
    )
    row_index = F.row_number().over(Window.partitionBy("run").orderBy("offset")) - 1
    numbered = lookup_join(
        df.withColumn("copy", row_index), offsets.where("carried > 0"), ["run"]
    )
    copy_number = F.col("copy") + F.zeroifnull("carried")
    return numbered.select("doc_id", copy_number.alias("copy"), *LOCATION)


def _key_schema(keys: DataFrame) -> str:
    return f"doc_id {type_name(keys, 'doc_id')}, copy {type_name(keys, 'copy')}"


def _with_digest(keys: DataFrame, n_parts: int) -> DataFrame:
    """Add each key's digest and index partition, matching `TokenReader`'s single-key lookup."""
    digest = F.md5(F.concat_ws(":", "copy", "doc_id"))
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_parts
    return keys.withColumns({"digest": F.unhex(digest), "part": part})


def _write_indexes(locations: DataFrame, folder: str, n_parts: int) -> dict[int, dict]:
    def write_index(keys: pa.Table) -> pa.Table:
        part = keys["part"][0].as_py()
        file_name = new_file_name("index", part)
        with create_file(folder, file_name) as file:
            file.write(
                serialize_index(digests_to_keys(keys["digest"].to_pylist()), keys)
            )
        return pa.table({"part": [part], "file": [file_name], "n_keys": [len(keys)]})

    grouped = (
        _with_digest(locations, n_parts)
        .select("part", "digest", *LOCATION)
        .groupBy("part")
    )
    indexes = grouped.applyInArrow(
        write_index, "part bigint, file string, n_keys bigint"
    ).collect()
    return {row.part: {"file": row.file, "n_keys": row.n_keys} for row in indexes}


def _group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group batches into `(str(value), slices)` pairs; they must be sorted by `column`."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch[column].to_numpy(), return_index=True)
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(iter_slices(), lambda batch: str(batch[column][0].as_py()))


def _search_indexes(
    folder: str, indexes: dict[str, dict], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, slices in _group_batches_by(batches, "part"):
        if part not in indexes:
            continue
        with open_file(folder, indexes[part]["file"]) as file:
            index = file.read()
        for batch in slices:
            keys = digests_to_keys(batch["digest"].to_pylist())
            found, slots = look_up_keys(index, indexes[part]["n_keys"], keys)
            columns = {name: batch[name].filter(found) for name in ("doc_id", "copy")}
            yield pa.record_batch(
                columns | {name: slots[name].astype("i8") for name in LOCATION}
            )


def _read_shards(
    folder: str, shards: dict[str, dict], dtype: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    itemsize = np.dtype(dtype).itemsize
    for shard, slices in _group_batches_by(batches, "shard"):
        with open_file(folder, shards[shard]["file"]) as file:
            for batch in chain.from_iterable(map(_split_contiguous_runs, slices)):
                offsets, lengths = (
                    batch["offset"].to_numpy(),
                    batch["n_tokens"].to_numpy(),
                )
                raw = file.read_at(
                    int(lengths.sum()) * itemsize, int(offsets[0]) * itemsize
                )
                ids = np.split(
                    np.frombuffer(raw, dtype).astype("<u4"), offsets[1:] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "copy": batch["copy"],
                        "start": offsets + shards[shard]["start"],
                        "n_tokens": lengths,
                        "ids": [doc_tokens.tobytes() for doc_tokens in ids],
                    }
                )


def _split_contiguous_runs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted locations at gaps between documents and at `IDS_PER_READ` boundaries."""
    offsets = rows["offset"].to_numpy()
    lengths = rows["n_tokens"].to_numpy()
    is_split = (offsets[1:] != offsets[:-1] + lengths[:-1]) | (
        np.diff(offsets // IDS_PER_READ) > 0
    )
    boundaries = [0, *(np.flatnonzero(is_split) + 1), len(rows)]
    return (rows[start:end] for start, end in pairwise(boundaries))
