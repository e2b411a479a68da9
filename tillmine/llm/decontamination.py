"""Find short test items inside long documents by size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its shingles that occur in the document.
Jaccard similarity is unsuitable because it approaches zero for long documents. As in LSH Ensemble
(Zhu et al. 2016), sets are partitioned by size and the search is tuned for each partition:

- Items are partitioned by size at powers of two. An item's signature is its k smallest shingle
  hashes (bottom-k MinHash, Broder 1997), with k determined by the partition's upper bound.
- A document's sketch uses the same hash function and keeps all hashes up to the largest signature
  value of the partitions whose items it is long enough to contain. The fraction of a signature
  found in that sketch estimates containment regardless of document length.
- k exceeds the number of missing shingles allowed for a match, so there are no false negatives.

Candidate documents are then verified against the exact shingle text (`item_index`). This module
uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillmine.llm.bloom import bloom_filter_join
from tillmine.llm.documents import (
    ceil_percent,
    validate_shingle_settings,
    filter_by_key,
    row_key,
    sanitize_text,
)
from tillmine.llm.item_index import ItemIndex
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure

# Scripts written without spaces, in which each character counts as a word: Thai and Lao, Myanmar,
# Khmer, kana, Han, its compatibility forms, half-width kana, and the Han extensions.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}&&[^" + UNSPACED_SCRIPT_RANGES + r"]]++|[\p{L}\p{M}\p{N}]"
)
# Extra signature values beyond the allowed number of missing shingles; candidates must match this many.
GUARANTEED_MATCHES = 4


@dataclass(frozen=True)
class Leaks:
    """The test items that were found in a corpus."""

    _matches: SizedFrame
    _index: ItemIndex
    _docs: DataFrame
    _key: Column

    def pairs(self) -> DataFrame:
        """Return `(doc_id, item_id, n_shared, n_shingles, containment)` per document-item match."""
        return self._index.each_item(self._matches.frame).select(
            F.col("key.id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            "n_shared",
            F.col("size").alias("n_shingles"),
            (F.col("n_shared") / F.col("size")).alias("containment"),
        )

    def verdicts(self) -> DataFrame:
        """Return `(doc_id, contaminated, containment, item_id, n_items)` for each input row.

        `item_id` has the highest containment of the row's `n_items` matches; ties break by item key.
        """
        sort_key = F.struct((-F.col("n_shared") / F.col("size")).alias("lack"), "item")
        best_matches = self._matches.frame.groupBy("key").agg(
            F.min(sort_key).alias("best"), F.sum("n_items").alias("n_items")
        )
        return lookup_join(
            self._docs.select(self._key.alias("key")), best_matches, ["key"]
        ).select(
            F.col("key.id").alias("doc_id"),
            F.col("best").isNotNull().alias("contaminated"),
            F.zeroifnull(-F.col("best.lack")).alias("containment"),
            F.col("best.item.id").alias("item_id"),
            F.zeroifnull("n_items").alias("n_items"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that contain no test item, preserving all columns."""
        return filter_by_key(self._docs, self._key, self._matches.select("key"), "anti")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    min_item_words: int = 1,
) -> Leaks:
    """Find every document that contains at least `percent` of an item's distinct shingles.

    A shingle is `width` consecutive words, ignoring case, punctuation and line breaks. A shorter
    item forms a single shingle and matches wherever its words appear consecutively. Increase
    `min_item_words` to ignore items short enough to occur by chance.

    Null or empty texts never match, and long texts are not truncated. The containment threshold is
    inclusive. Documents and items with null or duplicate ids are distinguished by their text; exact
    duplicate rows share one pair. If there are no items, every document is clean.
    """
    validate_shingle_settings(width, percent)
    doc_key = row_key(id_column, text_column)
    doc_texts = docs.select(doc_key.alias("key"), F.col(text_column).alias("text"))
    item_key = row_key(item_id_column, item_text_column)
    item_texts = items.select(
        item_key.alias("item"), F.col(item_text_column).alias("text")
    )
    eligible_items = _words(item_texts.distinct(), "item").where(
        F.size("words") >= min_item_words
    )
    n_positions = F.greatest(F.size("words") - width + 1, F.lit(1))
    item_shingles = _build_shingles(eligible_items, "item", width, n_positions).select(
        "item", _shingle_text([width])
    )
    index = ItemIndex.of(item_shingles.distinct())

    signatures = measure(_build_signatures(index.shingles.frame, width, percent))
    # Safe to collect: there is one partition per power of two, and only the lowest has several widths.
    bounds = ceil_percent(F.min("size"), percent).alias("min_size"), F.max(
        "hash"
    ).alias("ceiling")
    partitions = signatures.frame.groupBy("partition", "width").agg(*bounds).collect()
    widths = sorted({partition.width for partition in partitions}) or [width]
    candidates = _find_candidate_docs(
        _words(doc_texts, "key"), signatures, partitions, widths, percent
    )
    words = _words(bloom_filter_join(doc_texts, candidates, "key", "semi"), "key")
    doc_shingles = _build_shingles(words, "key", max(widths), F.size("words"))
    matches = index.matches(doc_shingles.select("key", _shingle_text(widths)), percent)
    return Leaks(measure(matches), index, docs, doc_key)


def _words(texts: DataFrame, key_column: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0)
    # Wrap the expression in a generator so that predicate pushdown cannot duplicate tokenisation.
    return texts.select(key_column, F.explode(F.array(words)).alias("words"))


def _build_shingles(
    words: DataFrame, key_column: str, width: int, n_positions: Column
) -> DataFrame:
    """Return `(key, n_words, word_0, ...)` for a text's first `n_positions`, padded with nulls.

    Zips shifted copies of the word array, because a higher-order function over the positions would
    be interpreted and disable whole-stage codegen for the scan.
    """
    shifted = (
        F.slice("words", offset + 1, n_positions).alias(f"word_{offset}")
        for offset in range(width)
    )
    with_word_count = words.withColumn("n_words", F.size("words"))
    return with_word_count.select(
        key_column, "n_words", F.inline(F.arrays_zip(*shifted))
    )


def _explode_widths(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    """Emit one row per width by applying `combine` to that many words; `combine` must skip nulls."""
    values = [
        combine(*(f"word_{offset}" for offset in range(width))) for width in widths
    ]
    return F.explode(F.array(*values)) if len(values) > 1 else values[0]


def _shingle_text(widths: Sequence[int]) -> Column:
    return _explode_widths(widths, partial(F.concat_ws, " ")).alias("shingle")


def _max_missing_shingles(size: Column, percent: int) -> Column:
    return size - ceil_percent(size, percent)


def _build_signatures(item_shingles: DataFrame, width: int, percent: int) -> DataFrame:
    """Return `(hash, width, partition, owner, size, min_matches)` for each signature value.

    Shingles common to many items, such as question template boilerplate, are selected last. If an
    item's signature still needs some, they are assumed to match. When they alone would meet the
    threshold, they are also added to one partition-wide signature with a null `owner`. This avoids
    joining a document that contains the boilerplate to every item.
    """
    words = F.split("shingle", " ")
    is_common = F.col("is_common")
    partition = F.ceil(F.log2("size"))
    upper_bound = F.pow(F.lit(2), partition).cast("long")
    hashed = item_shingles.withColumns(
        {
            "hash": F.xxhash64(*(F.get(words, offset) for offset in range(width))),
            "width": F.size(words),
            "partition": partition,
            "k": F.least(
                "size", _max_missing_shingles(upper_bound, percent) + GUARANTEED_MATCHES
            ),
        }
    )
    item_window = Window.partitionBy("item")
    rank_window = item_window.orderBy(
        is_common, F.floor(F.log10("n_holders")), "hash", "shingle"
    )
    bottom_k = hashed.withColumn("rank", F.row_number().over(rank_window)).where(
        "rank <= k"
    )
    required_matches = F.col("k") - _max_missing_shingles(F.col("size"), percent)
    with_thresholds = bottom_k.withColumn(
        "own_needed", required_matches - F.count_if(is_common).over(item_window)
    )
    grouped = with_thresholds.where(~is_common | (F.col("own_needed") < 1)).groupBy(
        "hash", "width", "partition", F.when(~is_common, F.col("item")).alias("owner")
    )
    min_matches = F.when(is_common, required_matches).otherwise(F.col("own_needed"))
    return grouped.agg(
        F.min("size").alias("size"), F.min(min_matches).alias("min_matches")
    )


def _find_candidate_docs(
    words: DataFrame,
    signatures: SizedFrame,
    partitions: list[Row],
    widths: list[int],
    percent: int,
) -> DataFrame:
    """Return the `key` of each document whose sketch reaches `min_matches` for any signature."""
    in_sketch = F.lit(False)
    for partition in partitions:
        in_sketch |= (F.col("n_words") >= partition.min_size) & (
            F.col("hash") <= partition.ceiling
        )
    hashes = _build_shingles(words, "key", max(widths), F.size("words")).select(
        "key", "n_words", _explode_widths(widths, F.xxhash64).alias("hash")
    )
    hits = bloom_filter_join(hashes.where(in_sketch), signatures, "hash", "inner")
    eligible_hits = hits.where(F.col("n_words") >= ceil_percent(F.col("size"), percent))
    meets_threshold = F.count_distinct("hash") >= F.min("min_matches")
    signature_matches = eligible_hits.groupBy("key", "partition", "owner").agg(
        meets_threshold.alias("is_enough")
    )
    return signature_matches.where("is_enough").select("key").distinct()
