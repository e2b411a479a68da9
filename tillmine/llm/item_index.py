"""Compute exact shingle overlap between documents and test items without scanning every item.

Shingles that occur in exactly the same items form a *group*, and matches are counted once per
document and group. A group that occurs in many items, such as template text, is *common*. Items of
equal size with the same common groups form a *family*. A document's common shingles are counted
once per family, and per-item rows are produced only for items that share a rare shingle with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmine.llm.bloom import bloom_filter_join
from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure

# A shingle that occurs in more items than this is treated as common.
MAX_RARE_SHINGLE_ITEMS = 4


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of `(item, shingle, n_holders, group, is_common, size, family)` rows."""

    shingles: SizedFrame

    @classmethod
    def of(cls, item_shingles: DataFrame) -> ItemIndex:
        """Index distinct `(item, shingle)` rows, keying groups and families by 64-bit hashes."""
        shingle_aggs = {
            "n_holders": F.count("*"),
            "group": F.bit_xor(F.xxhash64("item")),
        }
        grouped = with_group_aggregates(item_shingles, shingle_aggs, ["shingle"])
        flagged = grouped.with_columns(
            is_common=F.col("n_holders") > MAX_RARE_SHINGLE_ITEMS
        )
        digest = F.bit_xor(F.when(F.col("is_common"), F.xxhash64("shingle")))
        indexed = with_group_aggregates(
            flagged, {"size": F.count("*"), "family": digest}, ["item"]
        )
        return cls(
            measure(indexed.frame.withColumn("family", F.xxhash64("family", "size")))
        )

    def matches(self, doc_shingles: DataFrame, percent: int) -> DataFrame:
        """Find the items and families that have at least `percent` of their shingles in a document.

        Takes `(key, shingle)` rows and returns
        `(key, family, item, size, n_shared, n_items, is_family)`.

        `is_family` means that the common shingles alone meet the threshold for every item in the
        family, and `item` is then the first of them. `n_items` excludes items already counted in
        another row.
        """
        lookup = self.shingles.frame.select("shingle", "group").distinct()
        hits = bloom_filter_join(
            doc_shingles, self.shingles.summarize(lookup), "shingle", "inner"
        )
        group_counts = hits.groupBy("key", "group").agg(
            F.count_distinct("shingle").alias("n")
        )
        joined = lookup_join(group_counts, self._owners(), ["group"], "inner")
        totals = joined.groupBy(
            "key", "family", "item", "size", "n_items", "is_family"
        ).sum("n")
        n, is_family = F.col("sum(n)"), F.col("is_family")
        n_common = F.zeroifnull(
            F.max(F.when(is_family, n)).over(Window.partitionBy("key", "family"))
        )

        def is_match(n_shared: Column) -> Column:
            return 100 * n_shared >= percent * F.col("size")

        return totals.select(
            *("key", "family", "item", "size"),
            F.when(is_family, n).otherwise(n_common + n).alias("n_shared"),
            F.when(is_family | ~is_match(n_common), F.col("n_items"))
            .otherwise(0)
            .alias("n_items"),
            "is_family",
        ).where(is_match(F.col("n_shared")))

    def each_item(self, matches: DataFrame) -> DataFrame:
        """Expand family matches, returning `(key, item, size, n_shared)` for every matched item."""
        members = self.shingles.frame.select("family", "item").distinct()
        family_rows = matches.where("is_family").drop("item")
        expanded = lookup_join(
            family_rows, self.shingles.summarize(members), ["family"], "inner"
        )
        pairs = matches.unionByName(expanded).groupBy("key", "item", "size")
        return pairs.agg(F.max("n_shared").alias("n_shared"))

    def _owners(self) -> SizedFrame:
        """Map each common group to its families and each rare group to its items."""
        rows = self.shingles.frame.select(
            "group", "family", "size", "is_common", "item"
        ).distinct()
        group_targets = rows.groupBy(
            *("group", "family", "size"),
            F.col("is_common").alias("is_family"),
            F.when(~F.col("is_common"), F.col("item")).alias("single"),
        ).agg(F.min("item").alias("item"), F.count("*").alias("n_items"))
        return self.shingles.summarize(group_targets.drop("single"))
