"""Tests for size estimation, the shared folder, and distributed ordering."""

from __future__ import annotations

from itertools import accumulate, groupby
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tillmine.operators.ordering import top_k, with_group_totals, with_running_totals
from tillmine.runtime import sizing
from tillmine.runtime.jobs import cached, run_concurrently
from tillmine.runtime.sizing import (
    collect_up_to,
    join_with_key_counts,
    local_table,
    lookup_join,
    measure,
)
from tillmine.runtime.workspace import (
    new_run_folder,
    scratch_space,
    scratch_table,
    shared_folder,
)


def test_few_rows_with_long_strings_exceed_single_task_limit(spark):
    short_text, long_text = (
        measure(spark.range(10).select(F.repeat(F.lit("x"), length).alias("text")))
        for length in (5, 1 << 20)
    )
    assert short_text.n_rows == long_text.n_rows == 10
    assert short_text.fits_one_task and not long_text.fits_one_task
    assert long_text.select(F.length("text")).n_bytes < short_text.n_bytes


def test_struct_size_depends_on_fields_not_string_representation(spark):
    def estimate_bytes(*fields):
        return measure(spark.range(10).select(F.struct(*fields).alias("key"))).n_bytes

    assert estimate_bytes("id") == estimate_bytes(F.xxhash64("id")) == 10 * 32
    assert estimate_bytes(F.struct(F.repeat(F.lit("x"), 1000))) == 10 * (48 + 1000)


def test_total_columns_increase_size_estimate(any_scale_spark):
    table = measure(any_scale_spark.range(10))
    running = with_running_totals(table, {"upto": "id"}, ["id"])
    assert (
        table.n_bytes
        < running.n_bytes
        < with_group_totals(running, {"all": "id"}, []).n_bytes
    )


def test_measure_falls_back_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(sizing, "METRICS_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait(5)))
    table, (total,) = sizing.measure_with_aggregates(spark.range(5), F.sum("id"))
    assert (table.n_rows, total) == (5, 10)


def test_lookup_join_broadcasts_only_within_size_threshold(spark, large_scale_spark):
    for session, expect_broadcast in ((spark, True), (large_scale_spark, False)):
        df = session.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
        joined_df = lookup_join(
            df, local_table(session, [(1, "one")], "key int, name string"), ["key"]
        )
        assert_same_rows(joined_df, [(1, "one"), (1, "one"), (2, None), (None, None)])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


def test_large_lookup_join_distributes_skewed_key_across_partitions(large_scale_spark):
    skewed_df = large_scale_spark.range(0, 900, numPartitions=9).select(
        (F.col("id") % 1).alias("id")
    )
    joined_df = lookup_join(skewed_df, large_scale_spark.range(10), ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 > max(partition_sizes)


def test_collect_up_to_returns_none_above_limit(spark):
    assert len(collect_up_to(spark.range(3), 3)) == 3
    assert collect_up_to(spark.range(4), 3) is None


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first, second = (new_run_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/here"}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.sql.warehouse.dir"] = "hdfs:///warehouse"
    assert shared_folder(session).startswith("hdfs:///warehouse/")


def test_scratch_space_removes_only_its_own_tables(spark):
    unscoped_df = scratch_table(spark.range(3))
    with scratch_space(spark) as materialize:
        scoped_df = materialize(spark.range(5))
        assert scoped_df.count() == 5
    assert not any(Path(urlparse(uri).path).exists() for uri in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_join_with_key_counts_handles_skewed_key(any_scale_spark):
    key_col = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 50).alias("key")
    df = any_scale_spark.range(3000).select("id", key_col)
    counts_df = df.groupBy("key").count().where("key <> 7")
    expected = [
        (n % 50, n, 60) if n % 2 else (-1, n, 1500) for n in range(3000) if n % 50 != 7
    ]
    assert_same_rows(join_with_key_counts(df, counts_df, ["key"], "count"), expected)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cached_unpersists_on_error(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize("within", [["group"], []])
def test_running_and_group_totals(any_scale_spark, within):
    rows = [
        ("hot" if n % 3 else [None, "a", "b"][n % 9 // 3], n, n % 7) for n in range(300)
    ]
    df = any_scale_spark.createDataFrame(rows, "group string, id int, n long")
    running = with_running_totals(df, {"upto": "n"}, [F.desc("id")], within)

    def get_group_key(row):
        return str(row[0]) if within else ""

    expected = []
    for _, group_rows in groupby(
        sorted(reversed(rows), key=get_group_key), key=get_group_key
    ):
        group_rows = list(group_rows)
        sums = list(accumulate(n for _, _, n in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    assert_same_rows(with_group_totals(running, {"total": "n"}, within).frame, expected)


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("odd", F.col("id") % 2)
    top_df = top_k(df, 2, "place", [F.desc("id")], ["odd"])
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(
        top_k(df, 500, "place", ["id"]), [(n, n % 2, n + 1) for n in range(100)]
    )
