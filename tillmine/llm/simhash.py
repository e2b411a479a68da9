"""Detect near-duplicates with 64-bit SimHash fingerprints (Charikar 2002; Manku et al. 2007).

Texts are read once and never shuffled. Identical fingerprints collapse into one node, and exact
connected components are computed with the generalised pigeonhole search in `hamming_join`.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.llm.documents import deduplicate_groups, apply_text_udf, row_key
from tillmine.llm.hamming_join import hamming_components
from tillmine.llm.pigeonhole import BITS
from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import lookup_join, measure
from tillmine.runtime.workspace import scratch_table

# Above this Hamming distance, unrelated texts match by chance and no bit partition is selective.
MAX_DISTANCE = 12
# Number of shingle hashes per chunk, capped so that per-bit counts fit in 16-bit counters.
VOTE_CHUNK_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents are linked within a Hamming distance of `max_distance`.

    Shingles are `width` words long and hashed with XXH64 using `seed`. `tile_size` is the
    approximate maximum number of fingerprints indexed per task.
    """

    width: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            min(self.width, self.tile_size) < 1
            or not 0 <= self.max_distance <= MAX_DISTANCE
        ):
            raise ValueError(
                f"Need a positive width and tile and 0 to {MAX_DISTANCE} bits: {self}"
            )


@dataclass(frozen=True)
class DeduplicationResult:
    """The retained `documents` and the distinct `fingerprints` of all rows, even dropped ones."""

    documents: DataFrame
    fingerprints: DataFrame


def fingerprint(text: str, width: int = 4, seed: int = 42) -> int:
    """Return the SimHash as a signed long, with the bits set in over half of the shingle hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Shingles are space-joined and
    weighted by frequency. Text shorter than `width` words is one shingle; text with none returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(width, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_CHUNK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + VOTE_CHUNK_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def simhash_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, component_size)` for each row.

    `component_id` is the smallest id in the row's connected component, so keeping rows where it
    equals `doc_id` removes near-duplicates. `component_size` is the component's row count.

    Null, empty and blank texts have fingerprint 0 and are linked as usual; long texts are not
    truncated. Tied bits resolve to 0, and `max_distance` is inclusive. Rows with null or duplicate
    ids are treated as regular documents, but `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, F.col(id_column), text_column, config)
    return _assign_components(fingerprints, config).withColumnRenamed("name", "doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    seen: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DeduplicationResult:
    """Keep one row, with all its columns, per `simhash_groups` component.

    `seen` holds a `fingerprint` column from earlier crawls with the same config. These are linked
    like new rows, and any component containing one is dropped entirely. To deduplicate
    incrementally without rereading old text, append each result's `fingerprints` to the next `seen`.

    The row with the smallest id is kept, with null ids last. Ties are broken by a hash of the text
    and then by the remaining columns, which may have any name. Null, empty and blank texts are
    duplicates of each other; long texts are not truncated. Null and duplicate rows in `seen` have
    no effect, and empty input returns no rows.
    """
    key = row_key(id_column, text_column)
    new_nodes = _compute_fingerprints(docs, key, text_column, config)
    nodes = new_nodes
    if seen is not None:
        seen_nodes = seen.select(F.col("fingerprint").alias("node")).dropna()
        nodes = new_nodes.unionByName(seen_nodes, allowMissingColumns=True)
    # Wrap the key in a struct so that `min` ranks a seen row's null key first instead of skipping it.
    groups = _assign_components(
        nodes.withColumn("name", F.struct(F.col("name").alias("key"))), config
    )
    members = groups.selectExpr(
        "name.key", "component_id.key AS first", "component_size"
    )
    deduped = deduplicate_groups(
        docs, key, members.where("key IS NOT NULL AND component_size > 1")
    )
    return DeduplicationResult(
        deduped, new_nodes.select(F.col("node").alias("fingerprint")).distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, key: Column, text_column: str, config: SimHashConfig
) -> DataFrame:
    """Materialize each row's key and fingerprint as a `(name, node)` scratch table."""
    width, seed = config.width, config.seed
    simhash = apply_text_udf(
        lambda text: fingerprint(text, width, seed), "bigint", text_column
    )
    return scratch_table(docs.select(key.alias("name"), simhash.alias("node")))


def _assign_components(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return `(name, fingerprint, component_id, component_size)`; the id is the minimum `name`."""
    nodes = measure(
        df.groupBy("node").agg(
            F.min("name").alias("first"), F.count("*").alias("copies")
        )
    )
    roots = hamming_components(
        nodes.select("node"), config.max_distance, config.tile_size
    )

    members = roots.frame.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    )
    joined = nodes.frame.join(
        roots.summarize(members.distinct(), 2).join_side, "node", "left"
    )
    duplicates = joined.where((F.col("copies") > 1) | F.col("root").isNotNull())
    aggregates = {"component_id": F.min("first"), "component_size": F.sum("copies")}
    components = with_group_aggregates(
        duplicates.withColumn("root", F.coalesce("root", "node")), aggregates, ["root"]
    )
    return lookup_join(df, components.select("node", *aggregates), ["node"]).select(
        "name",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "name").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
