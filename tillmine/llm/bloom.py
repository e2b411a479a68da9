"""Prune unmatched rows before a join's shuffle, using a Bloom filter of 64-bit masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import bit_mask
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure

# Maximum rows in a filter (48 MB in total). The false positive rate is 1% at ten million keys.
N_MASKS = 1 << 21
# Above this load factor the false positive rate reaches 50%, and filtering is not worth its cost.
MAX_KEYS_PER_MASK = 32


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame | SizedFrame, on: str, how: str
) -> DataFrame:
    """Run an inner, semi or anti `lookup_join` on rows that are costly to shuffle, such as text.

    If the lookup is too large to broadcast, its Bloom filter is broadcast instead, and only
    candidate matches are shuffled for the exact join. An anti join scans `rows` again to recover
    the pruned rows. The join key `on` must have the same type in both tables.
    """
    lookup = measure(lookup)
    if lookup.fits_broadcast or lookup.n_rows > MAX_KEYS_PER_MASK * N_MASKS:
        return lookup_join(rows, lookup, [on], how)

    slot, bits = _slot_and_bitmask(F.xxhash64(on))
    masks = measure(
        lookup.frame.groupBy(slot.alias("_slot")).agg(F.bit_or(bits).alias("_mask"))
    )
    probed = rows.withColumn("_slot", slot).join(
        F.broadcast(masks.frame), "_slot", "left"
    )
    may_match = F.zeroifnull("_mask").bitwiseAND(bits) == bits
    candidates, unmatched = (
        probed.where(cond).drop("_slot", "_mask") for cond in (may_match, ~may_match)
    )
    joined = lookup_join(candidates, lookup, [on], how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def _slot_and_bitmask(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's slot in the filter and the mask of the three bits that it sets."""
    first, second, third = (
        bit_mask(F.pmod(F.shiftright(key_hash, n), 64)) for n in (40, 46, 52)
    )
    return F.pmod(key_hash, N_MASKS), first.bitwiseOR(second).bitwiseOR(third)
