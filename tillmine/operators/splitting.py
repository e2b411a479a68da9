"""Exact-size train/test splitting without shuffling or sorting the full table.

Rows are ordered by a seeded hash of their key, and the first rows of each class form the test
set. Only each class's cutoff row is needed: a histogram of hash buckets locates its bucket, that
bucket alone is ranked, and every row is then compared with the cutoff in place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.numbers import Share, to_fraction, integer_divide, wide
from tillmine.operators.counting import count_rows
from tillmine.operators.ordering import with_group_totals, with_running_totals
from tillmine.runtime.sizing import SizedFrame, lookup_join

BUCKET_BITS = 10


def split_bucket(key: str, seed: int) -> Column:
    """Return the row's hash bucket, aliased as `_bucket`."""
    return F.shiftright(F.xxhash64(F.lit(seed), key), 64 - BUCKET_BITS).alias("_bucket")


def stratified_split(
    rows: DataFrame,
    label: str,
    key: str,
    test_share: Share = 0.2,
    seed: int = 42,
    histogram: SizedFrame | None = None,
) -> DataFrame:
    """Return the n labeled rows with `is_test` set for exactly ceil(test_share * n) of them.

    Test rows are allocated to classes proportionally using the largest remainder method.
    Stratification is skipped if any class has only one row. `key` must be unique. Sampling depends
    only on `key` and `seed`, so it is deterministic across reruns, retries and repartitioning.
    To save a scan, pass a precomputed `histogram` of these rows by label and `split_bucket`.
    """
    test_fraction = to_fraction(test_share)
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, but is {test_share}"
        )
    labeled = rows.where(F.col(label).isNotNull())
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket = split_bucket(key, seed)

    histogram = histogram or count_rows(labeled, label, bucket)
    n_rows, min_class_size = (
        count_rows(histogram, label).frame.agg(F.sum("n"), F.min("n")).first()
    )
    if not n_rows:
        return labeled.withColumn("is_test", F.lit(False))
    strata = [label] if min_class_size > 1 else []
    if not strata:
        histogram = count_rows(histogram, "_bucket")
    cutoff_buckets = _get_cutoff_buckets(
        histogram, strata, n_rows, math.ceil(test_fraction * n_rows)
    )

    hashed = labeled.select(
        *strata, bucket, key_hash.alias("_draw"), F.col(key).alias("_key")
    )
    candidates = lookup_join(hashed, cutoff_buckets, [*strata, "_bucket"], "inner")
    ranked = with_running_totals(
        candidates, {"_place": F.lit(1)}, ["_draw", "_key"], strata
    )
    cutoff_rows = ranked.frame.where(F.col("_place") == F.col("_wanted"))
    cutoffs = cutoff_rows.select(*strata, "_draw", "_key")
    if strata:
        with_cutoffs = lookup_join(labeled, ranked.summarize(cutoffs), strata)
    else:
        with_cutoffs = labeled.withColumns(
            {c: F.lit(v) for c, v in cutoffs.first().asDict().items()}
        )
    wins_tiebreak = (key_hash == F.col("_draw")) & (F.col(key) <= F.col("_key"))
    is_test = F.coalesce((key_hash < F.col("_draw")) | wins_tiebreak, F.lit(False))
    return with_cutoffs.select(*rows.columns, is_test.alias("is_test"))


def _get_cutoff_buckets(
    histogram: SizedFrame, strata: list[str], n_rows: int, n_test: int
) -> SizedFrame:
    """Find the bucket in which each stratum reaches its test quota.

    Returns `(*strata, _bucket, _wanted)`, where `_wanted` is the bucket's number of test rows.
    """
    table = with_running_totals(histogram, {"_upto": "n"}, ["_bucket"], strata)
    n_preceding = F.col("_upto") - F.col("n")
    quota = F.lit(n_test)
    if strata:
        # Allocate quotas by largest remainder. Count each class once, using its first bucket.
        numerator = wide("_size") * n_test
        is_first = (n_preceding == 0).cast("int")
        base_quota = integer_divide(numerator, n_rows)
        by_remainder = (numerator % n_rows).desc()
        table = with_group_totals(table, {"_size": "n"}, strata)
        table = with_running_totals(
            table, {"_turn": is_first}, [by_remainder, *strata, "_bucket"]
        )
        table = with_group_totals(table, {"_granted": base_quota * is_first}, [])
        quota = base_quota + (F.col("_granted") + F.col("_turn") <= n_test).cast("int")
    remaining_quotas = table.frame.withColumn("_wanted", quota - n_preceding)
    cutoff_buckets = remaining_quotas.where(F.col("_wanted").between(1, F.col("n")))
    return histogram.summarize(cutoff_buckets.select(*strata, "_bucket", "_wanted"))
