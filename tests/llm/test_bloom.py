"""Tests that the Bloom filter join matches a regular join and shuffles few unmatched rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table
from tillmine.llm import bloom
from tillmine.llm.documents import filter_by_key, row_key

LOOKUP_KEYS = range(0, 3000, 10)


def join(spark, how):
    df = spark.range(LOOKUP_KEYS.stop).select(
        "id", F.sha1(F.col("id").cast("string")).alias("text")
    )
    return bloom.bloom_filter_join(
        df, spark.range(0, LOOKUP_KEYS.stop, LOOKUP_KEYS.step), "id", how
    )


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize("n_masks", [4, 16], ids=["overloaded", "crowded"])
def test_false_positives_do_not_affect_results(
    large_scale_spark, monkeypatch, how, n_masks
):
    monkeypatch.setattr(bloom, "N_MASKS", n_masks)
    expected = [
        (n,) for n in range(LOOKUP_KEYS.stop) if (n in LOOKUP_KEYS) != (how == "anti")
    ]
    assert_same_rows(join(large_scale_spark, how).select("id"), expected)


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_shuffles_only_candidate_matches(large_scale_spark, monkeypatch, how):
    shuffled_counts = []
    exact_join = bloom.lookup_join

    def counting_join(df, *args):
        shuffled_counts.append(df.count())
        return exact_join(df, *args)

    monkeypatch.setattr(bloom, "lookup_join", counting_join)
    monkeypatch.setattr(bloom, "N_MASKS", 64)
    plan = get_physical_plan(join(large_scale_spark, how))
    assert (
        len(LOOKUP_KEYS)
        <= sum(shuffled_counts)
        < len(LOOKUP_KEYS) + LOOKUP_KEYS.stop // 50
    )
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("listed", [slice(0, 0), slice(2, 5), slice(10, 11)])
def test_filter_by_key_handles_edge_case_rows(large_scale_spark, listed):
    key = row_key("doc_id", "text")
    keys_df = table(large_scale_spark, EDGE_CASE_ROWS[listed]).select(key.alias("key"))
    filtered_df = filter_by_key(
        table(large_scale_spark, EDGE_CASE_ROWS), key, keys_df, "anti"
    )
    assert_same_rows(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_ROWS
            if row not in EDGE_CASE_ROWS[listed]
        ],
    )
