"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Prefilter sets that overlap too little with the rest of the corpus to have any match.
3. Assign the remaining sets to blocks (`jaccard_blocks`) and compare them with `signature_tree`.
4. Compute the connected components of the resulting links.

No step introduces false negatives. Shingles are compared by 64-bit hashes, and sets by 128-bit
digests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.llm import jaccard_blocks
from tillmine.llm.bloom import bloom_filter_join
from tillmine.llm.documents import (
    ceil_percent,
    validate_shingle_settings,
    deduplicate_groups,
    apply_text_udf,
    row_key,
)
from tillmine.llm.hashing import window_hashes, word_hashes
from tillmine.operators.components import connected_components
from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure
from tillmine.runtime.workspace import scratch_space, scratch_table

# Percentage of each set that the prefilter reads beyond the share that a matching set may lack.
PREFILTER_PERCENT = 8
PROFILE_TYPE = "struct<digest:binary,size:bigint,lowest:array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have at least `percent` Jaccard similarity.

    A-Z are lower-cased and words are split on ASCII whitespace. A shingle is `width` consecutive
    words, or all words of a shorter text. A task compares two tiles of about `tile_size` shingles.
    """

    width: int = 5
    percent: int = 80
    tile_size: int = 1 << 19

    def __post_init__(self) -> None:
        validate_shingle_settings(self.width, self.percent)


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, n_shingles, component_id)` for each row.

    `component_id` is the smallest id in the row's connected component, including its own. The cost
    is roughly linear in the size of a near-duplicate cluster. `count_links` adds `n_links`, the
    exact number of other rows directly linked to each row. This enumerates every link between
    distinct sets, which is quadratic in the cluster size but distributed over many tasks.

    Null and empty texts have no shingles and no links; long texts are not truncated. The threshold
    is inclusive. Rows with null or duplicate ids are processed normally, but `component_id` is null
    only if every id in the component is null. Empty input gives an empty result.
    """
    components = _assign_components(docs, id_column, text_column, config, count_links)
    return components.select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` component, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text and then by the other columns, so the result is deterministic. Null, empty and blank texts
    have no links and are all kept; long texts are not truncated. Other columns may have any name,
    and empty input gives an empty result.
    """
    components = _assign_components(
        docs, id_column, text_column, config, count_links=False
    )
    return deduplicate_groups(
        docs, row_key(id_column, text_column), components.where("is_grouped")
    )


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    config: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return `(key, size, is_grouped, first, n_links)` for each row.

    `first` is the smallest key in the row's component. `n_links` is complete only if `count_links`
    is set.
    """
    width, percent = config.width, config.percent
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text"))

    with scratch_space(docs.sparkSession) as materialize:
        profile = apply_text_udf(
            lambda text: _summarize_shingles(text, width, percent), PROFILE_TYPE, "text"
        )
        numbered = texts.select(
            "key", F.monotonically_increasing_id().alias("node"), "text"
        )
        profiled = numbered.select("key", "node", profile.alias("profile"))
        profiles = materialize(profiled.select("key", "node", "profile.*"))
        doc_digests = scratch_table(profiles.select("key", "digest", "size"))
        distinct_sets = scratch_table(_distinct_sets(profiles))
        candidates = measure(_filter_candidate_sets(profiles, distinct_sets, percent))

    with scratch_space(docs.sparkSession) as materialize:
        filtered = bloom_filter_join(texts, candidates, "key", "inner").dropDuplicates(
            ["node"]
        )
        shingles = apply_text_udf(
            lambda text: _shingle_hashes(text, width), "array<bigint>", "text"
        )
        sets = materialize(
            filtered.select("node", "size", "copies", shingles.alias("shingles"))
        )
        members = jaccard_blocks.assign_blocks(sets, percent)
        find_links = (
            jaccard_blocks.count_links if count_links else jaccard_blocks.connect
        )
        links = find_links(sets, members, percent, config.tile_size)

    return lookup_join(
        doc_digests, _group_duplicate_sets(distinct_sets, links), ["digest"]
    ).select(
        "key",
        "size",
        F.col("first").isNotNull().alias("is_grouped"),
        F.coalesce("first", "key").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text in ascending order."""
    words = word_hashes(text.encode().lower().split())
    hashes = np.sort(window_hashes(words, min(width, len(words))).view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _summarize_shingles(
    text: str, width: int, percent: int
) -> tuple[bytes, int, np.ndarray]:
    shingles = _shingle_hashes(text, width)
    size = len(shingles)
    n_prefix = size * (100 - percent) // 100 + (size * PREFILTER_PERCENT + 99) // 100
    return xxhash.xxh3_128_digest(shingles.tobytes()), size, shingles[:n_prefix].copy()


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return `(digest, size, node, key, copies)` for each distinct non-empty shingle set."""
    return (
        profiles.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
        )
    )


def _filter_candidate_sets(
    profiles: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the distinct sets that may have a match, using a prefix filter on their lowest hashes.

    A match lacks at most `100 - percent` percent of a set. The k lowest hashes shared by two
    matching sets therefore appear in both prefixes, where k is `PREFILTER_PERCENT` of the smaller
    set. A set that shares fewer than k prefix hashes with the other prefixes cannot have a match.
    """
    distinct_profiles = profiles.join(
        measure(sets.select("node")).join_side, "node", "semi"
    )
    by_hash = distinct_profiles.select(
        "node", F.explode("lowest").alias("hash")
    ).groupBy("hash")
    unshared = by_hash.agg(F.count("*").alias("n"), F.min("node").alias("node")).where(
        "n = 1"
    )
    unshared_counts = unshared.groupBy("node").agg(F.count("*").alias("n_private"))

    size = F.col("size")
    min_size = ceil_percent(size, percent)
    n_prefix = F.least(size, size - min_size + ceil_percent(size, PREFILTER_PERCENT))
    is_candidate = n_prefix - F.zeroifnull("n_private") >= ceil_percent(
        min_size, PREFILTER_PERCENT
    )
    return (
        sets.join(unshared_counts, "node", "left")
        .where(is_candidate)
        .drop("digest", "n_private")
    )


def _group_duplicate_sets(sets: DataFrame, links: SizedFrame) -> SizedFrame:
    """Return `(digest, first, n_links)` for each distinct set with exact or near duplicates."""
    roots = connected_components(links.select("node", "root"))
    degrees = links.summarize(
        links.frame.groupBy("node").agg(F.sum("n_links").alias("outside"))
    )
    joined = sets.join(degrees.join_side, "node", "left").join(
        roots.join_side, "node", "left"
    )
    duplicates = joined.where(
        (F.col("copies") > 1) | F.col("outside").isNotNull()
    ).select(
        "digest",
        "key",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.zeroifnull("outside")).alias("n_links"),
    )
    labelled = with_group_aggregates(duplicates, {"first": F.min("key")}, ["root"])
    return labelled.select("digest", "first", "n_links")
