"""Tests for streaming jobs across micro-batches, including failures before and after commits."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from tests import awkward_tables
from tests.helpers import QUERIES, REFERENCE_SQL, assert_same_rows, run_sql
from tests.metrics import measure_job
from tillmine.runtime.files import SharedFiles
from tillmine.sources.store import Store
from tillmine.sources.tables import stream_table
from tillmine.streaming.baskets import PairRules
from tillmine.streaming.corrections import ReturnRates
from tillmine.streaming.job import STATE_SETTINGS

STREAMED_TABLES = {
    "stream_upload_load": "csv_uploads",
    "stream_customer_baskets": "purchase_feed",
    "stream_pair_rules": "basket_lines",
    "stream_return_rates": "purchase_feed",
    "stream_return_scores": "purchase_feed",
    "stream_monthly_reviews": "purchase_feed",
    "stream_information_gain": "purchases",
    "stream_segment_mix": "purchase_feed",
}


class StreamSourceDir:
    """A data directory where one table is written file by file as a streaming source."""

    def __init__(
        self, folder: Path, table: str, static_tables: dict[str, pa.Table]
    ) -> None:
        self.files = folder / "data" / f"{table}.parquet"
        self.files.mkdir(parents=True)
        self.data_dir = awkward_tables.write(self.files.parent, static_tables)
        self.output = str(folder / "output")

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(batch, self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def run(self, spark, name: str):
        return QUERIES[name](spark, self.data_dir, self.output)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_batching_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    tables = awkward_tables.build_tables()
    input_table = tables.pop(STREAMED_TABLES[name])
    source = StreamSourceDir(tmp_path, STREAMED_TABLES[name], tables)
    first, second, third = np.array_split(
        np.random.default_rng(5).permutation(len(input_table)), 3
    )
    original_publish = SharedFiles.publish

    def fail_before_commit(*_):
        raise RuntimeError("stopped")

    def fail_after_commit(*args):
        original_publish(*args)
        raise RuntimeError("stopped")

    source.deliver(input_table.take(first))
    source.run(spark, name)
    source.deliver(input_table.take(second))
    for failing_publish in (fail_before_commit, fail_after_commit):
        monkeypatch.setattr(SharedFiles, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="stopped"):
            source.run(spark, name)
    monkeypatch.undo()
    source.deliver(input_table.take(third))
    assert_same_rows(
        source.run(spark, name), run_sql(source.data_dir, REFERENCE_SQL[name])[1]
    )
    if name == "stream_upload_load":
        _, expected = run_sql(source.data_dir, REFERENCE_SQL["csv_upload_load"])
        assert_same_rows(Store(spark, source.output).read("purchases"), expected)


def messages(ids, day: int, item: str = "Hat", rating: float = 4.5) -> pa.Table:
    """Build synthetic rows usable as purchases, feed messages or receipt lines."""
    ids = np.asarray(ids)
    key_columns = dict.fromkeys(["row_id", "customer_id", "transaction_id"], ids)
    values = {
        "received_at": awkward_tables.START_TIME + timedelta(days=day),
        **{"item": item, "amount": 20.0, "purchase_date": "1-2-2026", "rating": rating},
        **{"payment_method": "Cash", "will_return": day % 2},
    }
    columns = {name: pa.repeat(value, len(ids)) for name, value in values.items()}
    return pa.table(
        {"message_id": (day << 32) + np.arange(len(ids)), **key_columns, **columns}
    )


@pytest.mark.parametrize(
    "name",
    [
        f"stream_{n}"
        for n in ("customer_baskets", "pair_rules", "return_rates", "monthly_reviews")
    ],
)
def test_sparse_update_cost_is_independent_of_history_size(spark, tmp_path, name):
    def measure_batch(n_rows):
        tables = {
            **awkward_tables.build_tables(),
            "purchases": messages(range(n_rows), 0, "Belt"),
        }
        del tables[STREAMED_TABLES[name]]
        source = StreamSourceDir(tmp_path / str(n_rows), STREAMED_TABLES[name], tables)
        source.deliver(messages(range(n_rows), 0))
        source.deliver(messages(range(1, n_rows, 2), 1, "Jeans"))
        source.run(spark, name)
        source.deliver(messages(range(0, n_rows, n_rows // 100), 3, "Jeans", 2.0))
        state_dir = Path(source.output, "_progress", "state")
        existing_files = set(state_dir.rglob("*"))
        metrics = measure_job(spark, lambda: source.run(spark, name))
        assert_same_rows(
            source.run(spark, name), run_sql(source.data_dir, REFERENCE_SQL[name])[1]
        )
        new_files = set(state_dir.rglob("*")) - existing_files
        return (
            metrics.read,
            metrics.written,
            metrics.shuffled,
            sum(file.stat().st_size for file in new_files),
        )

    baseline_cost = measure_batch(15_000)
    scaled_cost = measure_batch(150_000)
    assert 0 < min(baseline_cost) and max(baseline_cost[:3]) < 5_000
    assert scaled_cost == pytest.approx(baseline_cost, rel=0.2)
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_hot_key_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    source = StreamSourceDir(tmp_path, "purchase_feed", {})
    source.deliver(messages([7] * 50_000, 1))
    assert (
        measure_job(spark, lambda: source.run(spark, "stream_return_rates")).shuffled
        < 20
    )


def test_superseded_row_is_fully_retracted_from_aggregates(spark, tmp_path):
    static_tables = {
        "item_categories": awkward_tables.build_tables()["item_categories"]
    }
    source = StreamSourceDir(tmp_path, "purchase_feed", static_tables)
    for batch in (messages([1], 0, "Jeans", 1e300), messages([1, 2], 1, "Dress", 0.1)):
        source.deliver(batch)
        rates, monthly_reviews = (
            QUERIES[name](spark, source.data_dir, f"{source.output}/{name}").collect()
            for name in ("stream_return_rates", "stream_monthly_reviews")
        )
    assert sorted(rates) == [
        ("item", "Dress", 2, 2, 1),
        ("payment_method", "Cash", 2, 2, 1),
    ]
    assert [row[1:] for row in monthly_reviews] == [("Clothing", 2, 0, 0, 0.1)]


def test_pair_rules_stay_exact_when_rare_items_become_frequent(spark, tmp_path):
    source = StreamSourceDir(tmp_path, "basket_lines", {})
    frequent_lines = [
        (receipt, item) for receipt in range(1, 600) for item in ("Hat", "Scarf")
    ]
    batches = (
        [*frequent_lines, (0, "Cape"), (0, "Mask")],
        [(5, "Cape"), (5, "Hat"), (700, "Hat")],
        [
            (5, "Mask"),
            *((receipt, item) for receipt in range(6, 12) for item in ("Cape", "Mask")),
        ],
        [(700, "Scarf"), (700, "Cape"), (700, "Mask")],
    )
    for lines in batches:
        source.deliver(pa.table(list(zip(*lines)), names=["transaction_id", "item"]))
        rules_df = source.run(spark, "stream_pair_rules")
        assert_same_rows(
            rules_df, run_sql(source.data_dir, REFERENCE_SQL["stream_pair_rules"])[1]
        )
    assert (
        rules_df.where("antecedent = 'Cape' AND consequent = 'Mask'").first().n_baskets
        == 9
    )


def create_receipts_table(lines) -> pa.Table:
    return pa.table(list(zip(*lines)), names=["transaction_id", "item"])


def test_pair_rules_do_not_double_count_when_clock_moves_backwards(
    spark, tmp_path, monkeypatch
):
    source = StreamSourceDir(tmp_path, "basket_lines", {})
    batches = (
        (5000, [(receipt, item) for receipt in range(9) for item in ("Hat", "Scarf")]),
        (4000, [(1, "Cape"), (20, "Hat")]),
        (5000, [(0, "Hat"), (0, "Cape"), (1, "Hat"), (20, "Scarf"), (21, "Hat")]),
    )
    for timestamp, lines in batches:
        monkeypatch.setattr(
            "tillmine.streaming.baskets.batch_time", partial(F.lit, timestamp)
        )
        source.deliver(create_receipts_table(lines))
        rules_df = source.run(spark, "stream_pair_rules")
    assert_same_rows(
        rules_df, run_sql(source.data_dir, REFERENCE_SQL["stream_pair_rules"])[1]
    )
    assert Store(spark, source.output).read("lines").count() == 23


def test_pair_rules_batch_cost_is_independent_of_catalogue_size(spark, tmp_path):
    def measure_batch(n_items):
        source = StreamSourceDir(tmp_path / str(n_items), "basket_lines", {})
        receipts = (
            (n, ("Hat", f"Pin {n}", "Scarf" if n % 2 else "Hat"))
            for n in range(n_items)
        )
        source.deliver(
            create_receipts_table((n, item) for n, items in receipts for item in items)
        )
        source.run(spark, "stream_pair_rules")
        updated_ids = range(0, n_items, n_items // 100)
        source.deliver(
            create_receipts_table(
                (n, i) for n in updated_ids for i in ("Scarf", f"Pin {n + 1}")
            )
        )
        metrics = measure_job(spark, lambda: source.run(spark, "stream_pair_rules"))
        store = Store(spark, source.output)
        _, expected = run_sql(source.data_dir, REFERENCE_SQL["stream_pair_rules"])
        assert_same_rows(store.read("rules"), expected)
        assert store.read("item_counts").where("n_item = 2").count() == 100
        return metrics.read, metrics.written, metrics.shuffled

    baseline_cost = measure_batch(5_000)
    scaled_cost = measure_batch(50_000)
    assert max(baseline_cost) < 5_000 and scaled_cost == pytest.approx(
        baseline_cost, rel=0.1
    )


def test_lowering_min_support_finds_rules_for_items_absent_from_batch(spark, tmp_path):
    source = StreamSourceDir(tmp_path, "basket_lines", {})

    def update_rules(lines, min_support):
        source.deliver(create_receipts_table(lines))
        job = PairRules(Store(spark, source.output), min_support)
        store = job.catch_up(stream_table(spark, source.data_dir, "basket_lines"))
        return sorted(row[:3] for row in store.read("rules").collect())

    rare_lines = [(receipt, item) for receipt in range(3) for item in ("Cape", "Mask")]
    assert (
        update_rules(
            [*rare_lines, *((receipt, "Hat") for receipt in range(3, 100))], 0.5
        )
        == []
    )
    assert update_rules([(99, "Hat")], 0.02) == [
        ("Cape", "Mask", 3),
        ("Mask", "Cape", 3),
    ]


@pytest.fixture
def loyal_segment_after(spark, tmp_path):
    """Seed four segments; the helper streams high-rated purchases and returns their segment's stats."""
    seed_points = [(20.0, 2.0), (20.0, 5.0), (2000.0, 2.0), (2000.0, 5.0)] * 10
    purchases = pa.table(list(zip(*seed_points)), names=["amount", "rating"])
    source = StreamSourceDir(tmp_path, "purchase_feed", {"purchases": purchases})

    def process_batch(first_id, day, amount, size=10):
        received_at = datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
        message = {"received_at": received_at, "amount": amount, "rating": 5.0}
        source.deliver(
            pa.Table.from_pylist(
                [{"message_id": first_id + n, **message} for n in range(size)]
            )
        )
        segments = sorted(source.run(spark, "stream_segment_learning").collect())
        assert [segment.drift > 0 for segment in segments] == [
            False,
            amount != 20,
            False,
            False,
        ]
        loyal = segments[1]
        return loyal.avg_amount, loyal.weight, loyal.n_messages, loyal.segment_type

    return process_batch


def test_segments_adapt_to_new_data_and_decay_old_weights(loyal_segment_after):
    assert loyal_segment_after(0, day=0, amount=60.0) == (40, 20, 10, "loyal")
    assert loyal_segment_after(0, day=0, amount=60.0) == (
        40,
        20,
        10,
        "loyal",
    ), "redelivered"
    assert loyal_segment_after(10, day=30, amount=160.0) == (
        100,
        20,
        20,
        "vip",
    ), "a half-life on"
    assert loyal_segment_after(20, day=0, amount=50.0) == (90, 25, 30, "vip"), "late"


def test_far_future_timestamp_does_not_stall_weight_decay(loyal_segment_after):
    assert loyal_segment_after(0, day=3650, amount=20.0, size=1)[:2] == (
        20,
        11,
    ), "first of all"
    assert loyal_segment_after(1, day=0, amount=20.0, size=8)[:2] == (20, 19)
    assert loyal_segment_after(10, day=3650, amount=20.0, size=1)[:2] == (
        20,
        20,
    ), "alone"
    assert loyal_segment_after(20, day=30, amount=300.0, size=90)[:2] == (272, 100)


def test_first_batch_initializes_segments_when_purchases_are_empty(spark, tmp_path):
    tables = awkward_tables.build_tables()
    source = StreamSourceDir(
        tmp_path, "purchase_feed", {"purchases": tables["purchases"].slice(0, 0)}
    )
    source.deliver(tables["purchase_feed"])
    assert source.run(spark, "stream_segment_learning").count() == 4


def test_long_running_and_catch_up_jobs_resume_from_same_checkpoint(spark, tmp_path):
    feed = awkward_tables.build_tables()["purchase_feed"]
    source = StreamSourceDir(tmp_path, "purchase_feed", {})
    source.deliver(feed.slice(0, 120))
    source.run(spark, "stream_return_rates")
    source.deliver(feed.slice(120, 120))
    stream_df = stream_table(spark, source.data_dir, "purchase_feed")
    query = ReturnRates(Store(spark, source.output)).start(
        stream_df, interval="1 second"
    )
    query.processAllAvailable()
    query.stop()
    source.deliver(feed.slice(240))
    _, expected = run_sql(source.data_dir, REFERENCE_SQL["stream_return_rates"])
    assert_same_rows(source.run(spark, "stream_return_rates"), expected)


def test_backlog_is_processed_in_multiple_commits(spark, tmp_path):
    feed = awkward_tables.build_tables()["purchase_feed"]
    source = StreamSourceDir(tmp_path, "purchase_feed", {})
    for offset in range(0, len(feed), 100):
        source.deliver(feed.slice(offset, 100))
    stream_df = stream_table(spark, source.data_dir, "purchase_feed", files_per_batch=1)
    store = ReturnRates(Store(spark, source.output)).catch_up(stream_df)
    assert store.version == 4
    _, expected = run_sql(source.data_dir, REFERENCE_SQL["stream_return_rates"])
    assert_same_rows(store.read("rates"), expected)
