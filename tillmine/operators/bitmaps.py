"""Count candidate itemsets in baskets encoded as bitmasks.

One shuffle ORs every basket into a fixed-width mask, so each map task emits a single row even for
a hot basket. Every task then counts all itemsets in its own masks, and only counts are shuffled.
No basket is ever expanded into its pairs or subsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import sum_columns, bit_mask
from tillmine.operators import kernels
from tillmine.runtime.sizing import local_table, lookup_join

# Maximum number of items assigned a bit, which bounds the mask width.
MAX_ITEMS = 1_000
WORD_BITS = 64

Bits = tuple[int, ...]


def basket_masks(
    lines: DataFrame, item_bits: Mapping[str, int], group_bit: Column | None = None
) -> DataFrame:
    """Encode each basket as one row of bitmask words, ignoring items not in `item_bits`.

    If given, `group_bit` becomes part of the grouping key and is also set in the mask. It must be
    lower than all item bits.
    """
    bit_lookup = local_table(
        lines.sparkSession, item_bits.items(), "item string, bit int"
    )
    group_cols = [] if group_bit is None else [group_bit]
    words = []
    for start in range(0, max(item_bits.values()) + 1, WORD_BITS):
        parts = (
            F.when(
                bit.between(start, start + WORD_BITS - 1), bit_mask(bit - start)
            ).otherwise(0)
            for bit in (F.col("bit"), *group_cols)
        )
        words.append(F.bit_or(sum_columns(parts)).alias(f"from_bit_{start}"))
    masks = (
        lookup_join(lines, bit_lookup, ["item"])
        .groupBy("basket", *group_cols)
        .agg(*words)
    )
    return masks.select(*masks.columns[-len(words) :])


def count_itemsets_in_masks(
    masks: DataFrame, levels: Sequence[Sequence[Bits]]
) -> dict[Bits, int]:
    """Count the masks containing each itemset in one pass, omitting zero counts.

    Each entry of `levels` is a non-empty list of equal-sized itemsets, given as bit positions.
    """
    count_fn = partial(
        kernels.count_itemsets, [np.array(level, np.int16) for level in levels]
    )
    partial_counts = masks.mapInArrow(count_fn, "itemset_no bigint, n bigint")
    indices, totals = partial_counts.groupBy("itemset_no").sum("n").toArrow().columns
    itemsets = list(chain.from_iterable(levels))
    return {itemsets[i]: n for i, n in zip(indices.to_pylist(), totals.to_pylist())}
