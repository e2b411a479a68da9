"""Tests for the store, CSVs, uploads and feed. All CSV data, valid or malformed, is synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import REFERENCE_SQL, assert_same_rows, get_physical_plan, run_sql
from tests.metrics import measure_job
from tillmine.analyses.features import repair_amounts
from tillmine.plans import loading
from tillmine.runtime.sizing import local_table
from tillmine.sources.csv_files import read_csv, read_purchase_csv
from tillmine.sources.feed import merge_feed
from tillmine.sources.inputs import Source
from tillmine.sources.store import Append, Store, Upsert
from tillmine.sources.tables import read_table
from tillmine.sources.uploads import load_uploads, read_upload_files


def pairs(spark, *rows):
    return local_table(spark, rows, "key int, value int").frame


def test_replace_append_and_upsert(spark, tmp_path):
    initial_df = pairs(spark, (1, 1), (2, 2))
    updates_df = pairs(spark, (2, None), (3, 3))
    store = Store(spark, tmp_path).commit(
        dict.fromkeys(["a", "b", "c", "untouched"], initial_df)
    )
    store.commit(
        {"a": updates_df, "b": Append(updates_df), "c": Upsert(updates_df, ["key"])}
    )
    reopened = Store(spark, tmp_path)
    assert_same_rows(reopened.read("a"), [(2, None), (3, 3)])
    assert_same_rows(reopened.read("b"), [(1, 1), (2, 2), (2, None), (3, 3)])
    assert_same_rows(reopened.read("c"), [(1, 1), (2, None), (3, 3)])
    assert_same_rows(reopened.read("untouched"), initial_df.collect())
    assert_same_rows(Store(spark, tmp_path, version=1).read("c"), initial_df.collect())
    unused_prefixes = [
        folder.rpartition("-")[0] for folder in reopened.unused_folders()
    ]
    superseded = [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 2)]
    assert unused_prefixes == [
        f"{tmp_path}/{name}/{version:08d}" for name, version in superseded
    ]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    old_df = pairs(spark, (1, 1))
    new_df = pairs(spark, (2, 2))
    store = Store(spark, tmp_path).commit({"a": old_df, "b": old_df})
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {"a": new_df, "b": new_df.where(F.raise_error("stopped").isNull())}
        )
    for reader in (store, Store(spark, tmp_path)):
        assert_same_rows(reader.read("a"), [(1, 1)])
    assert_same_rows(store.commit({"a": Append(new_df)}).read("a"), [(1, 1), (2, 2)])


def test_store_rejects_stale_writer_schema_mismatch_and_unknown_table_or_version(
    spark, tmp_path
):
    df = pairs(spark, (1, 1))
    store = Store(spark, tmp_path)
    stale_store = Store(spark, tmp_path)
    store.commit({"a": df})
    with pytest.raises(FileExistsError):
        stale_store.commit({"a": df})
    with pytest.raises(ValueError, match="holds"):
        store.commit({"a": Append(df.drop("value"))})
    with pytest.raises(ValueError, match="no table 'b'"):
        store.read("b")
    with pytest.raises(ValueError, match="no version 2"):
        Store(spark, tmp_path, version=2)


def get_layer_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


@pytest.mark.parametrize("history", [5_000, 50_000])
def test_sparse_upsert_cost_is_independent_of_history_size(spark, tmp_path, history):
    purchases_df = spark.range(history).selectExpr("id AS row_id", "0 AS amount")
    feed_df = spark.range(100).selectExpr(
        f"id * {history // 100} AS row_id",
        "1 AS amount",
        "0 AS received_at",
        "id AS message_id",
    )
    store = Store(spark, tmp_path)
    merge_feed(purchases_df, feed_df.limit(0), store)
    metrics = measure_job(spark, lambda: merge_feed(purchases_df, feed_df, store))
    assert (metrics.read, metrics.written, metrics.shuffled) == (100, 100, 100)
    expected = [(0, history - 100), (1, 100)]
    assert_same_rows(store.read("purchases").groupBy("amount").count(), expected)

    compacted_df = store.compact("purchases").read("purchases")
    assert_same_rows(compacted_df.groupBy("amount").count(), expected)
    assert "Join" not in get_physical_plan(
        compacted_df
    ) and "Exchange" not in get_physical_plan(compacted_df)


@pytest.mark.parametrize(
    "new_id", ["40000 + id", "2 * id + 1"], ids=["later", "between"]
)
def test_read_after_large_upsert_does_not_shuffle_existing_rows(
    spark, tmp_path, new_id
):
    session = spark.newSession()
    session.conf.set("spark.tillmine.broadcastBytes", "10000")
    purchases_df = session.range(20_000).selectExpr(
        "2 * id AS row_id", "sha2(string(id), 512) item"
    )
    feed_df = session.range(2_000).selectExpr(
        f"if(id < 100, 2 * id, {new_id}) row_id",
        "'new' item",
        "0 received_at",
        "id message_id",
    )
    store, actual = Store(session, tmp_path), []
    merge_feed(purchases_df, feed_df, store)
    metrics = measure_job(
        session, lambda: actual.extend(store.read("purchases").collect())
    )
    expected = dict(purchases_df.collect()) | dict(
        feed_df.select("row_id", "item").collect()
    )
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    assert metrics.shuffled_bytes < 20 * 20_000


def test_repeated_commits_apply_versions_and_deletes_with_bounded_layers(
    any_scale_spark, tmp_path
):
    rng, log_rows, latest = random.Random(0), [], {}
    for size in (200, 30, 5, 1, 1, 1, 3, 40):
        batch = [
            (key, rng.randrange(9)) for key in rng.sample(range(max(size, 8)), size)
        ]
        log_rows += batch
        latest |= {key: max(value, latest.get(key, 0)) for key, value in batch}
        batch_df = pairs(any_scale_spark, *batch)
        upsert = Upsert(batch_df, ["key"], version=["value"], delete_if="value % 2 = 1")
        store = Store(any_scale_spark, tmp_path).commit(
            {"log": Append(batch_df), "last": upsert}
        )
        assert_same_rows(
            store.read("last"), [row for row in latest.items() if row[1] % 2 == 0]
        )
        assert max(len(get_layer_dirs(store.read(name))) for name in store.names) <= 4
    assert_same_rows(store.read("log"), log_rows)
    assert (store.version, len(get_layer_dirs(store.read("last")))) == (8, 1)
    with pytest.raises(ValueError, match="only upserts like its first"):
        store.commit({"last": Append(batch_df)})


def test_csv_parses_quoted_multiline_fields(spark, tmp_path):
    header = (
        "Customer Reference ID,Item Purchased,Purchase Amount (USD),Review Rating\n"
    )
    (tmp_path / "till [1].csv").write_text(
        header + '1,"Silk\nScarf",20,4.5\n2,"a ""b""\n",5,1\n'
    )
    (tmp_path / "till 2%.csv").write_text(header + '3,Belt 42",7,2\n4,"Hat, red",8,3\n')
    accepted_df, rejected_df = Source(str(tmp_path), "csv").read_purchases(spark)
    expected = [(1, "Silk\nScarf", 20.0, 4.5), (2, 'a "b"\n', 5.0, 1.0)]
    expected += [(3, 'Belt 42"', 7.0, 2.0), (4, "Hat, red", 8.0, 3.0)]
    assert_same_rows(accepted_df.drop("row_id"), expected)
    assert rejected_df.isEmpty()

    (tmp_path / "cut.csv").write_text(header + '5,"Silk\n6,Hat,1,1\n')
    with pytest.raises(ValueError, match="never closed in .*cut.csv"):
        read_purchase_csv(spark, str(tmp_path))


def test_csv_accepts_string_ids_and_decimal_labels(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(
        "Customer Reference ID,Will_Return\nC-1,1.0\n07,0.0\n7,0.5\n8,yes\n"
    )
    accepted_df, rejected_df = read_purchase_csv(spark, str(path))
    assert_same_rows(accepted_df.drop("row_id"), [("C-1", 1), ("07", 0), ("7", None)])
    assert_same_rows(rejected_df, [("sheet.csv", 4, ["8", "yes"], "bad_number")])


def test_modified_file_with_same_name_is_loaded(spark, tmp_path):
    for items in ("Hat", "Hat", "Cap\nBelt", "Cap\nBelt"):
        (tmp_path / "till.csv").write_text(f"Item Purchased\n{items}\n")
        uploads_df = read_upload_files(spark, str(tmp_path / "till.csv"))
        store = load_uploads(uploads_df, Store(spark, tmp_path / "store"))
    assert_same_rows(
        store.read("purchases").select("item"), zip(["Hat", "Cap", "Belt"])
    )


@pytest.mark.parametrize("note", ["x", '"two\r\nlines"'])
def test_purchase_csv_schema_is_derived_from_header(spark, tmp_path, note):
    lines = [
        "\ufeffReview Rating,Note,Item Purchased,Purchase Amount (USD,Date Purchase",
        '4.5,,"Belt 42"", wide",12.5,1-2-2025',
        f"NA,{note}, Hat,N/A,pending",
        "3",
        "good,,Hat,1,",
        "3,,Hat,1,,",
    ]
    path = tmp_path / "export.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8")
    accepted_df, rejected_df = read_purchase_csv(spark, str(path))
    assert accepted_df.columns == [
        "row_id",
        "item",
        "purchase_date",
        "rating",
        "amount_stray",
    ]
    assert_same_rows(
        accepted_df.drop("row_id"),
        [
            ('Belt 42", wide', "1-2-2025", 4.5, 12.5),
            (" Hat", "pending", None, None),
            (None, None, 3.0, None),
        ],
    )
    assert sorted(row.reason for row in rejected_df.collect()) == [
        "bad_number",
        "too_long",
    ]


def test_generic_csv_schema_is_inferred(spark, tmp_path):
    path = tmp_path / "days.csv"
    path.write_text('Store,Visitors,Takings\n"Corner\nshop",3,1.5\n')
    assert_same_rows(read_csv(spark, str(path)), [("Corner\nshop", 3, 1.5)])
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        "string",
        "int",
        "double",
    ]


def test_table_source_accepts_csv_header_names(spark):
    spark.createDataFrame([(4.0, 1)], ["Review Rating", "Will_Return"]).createTempView(
        "exports"
    )
    purchases_df, rejected_df = Source("exports", "table").read_purchases(spark)
    assert (purchases_df.columns, rejected_df) == (["rating", "will_return"], None)


def test_load_uploads_is_idempotent_and_uses_per_file_headers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "Item Purchased,Date Purchase\nHat,1-2-2025\nCap,30-2-2025\n"
    )
    load_uploads(
        read_upload_files(spark, str(input_dir)), Store(spark, tmp_path / "store")
    )
    (input_dir / "b.csv").write_text('Review Rating,Item Purchased\n5,"Two\nlines"\n')
    for _ in range(2):
        store = load_uploads(
            read_upload_files(spark, str(input_dir)), Store(spark, tmp_path / "store")
        )
        loaded_df = store.read("purchases").select("item", "purchase_date", "rating")
        assert_same_rows(
            loaded_df, [("Hat", date(2025, 2, 1), None), ("Two\nlines", None, 5.0)]
        )
        assert_same_rows(
            store.read("rejected").drop("upload_id"), [(2, "Cap,30-2-2025", "bad_date")]
        )
        assert store.read("load_report").count() == 2


def test_large_upload_preserves_records_and_record_numbers(spark, tmp_path):
    ratings = [
        str(record_no) if record_no % 999 else "bad" for record_no in range(1, 2501)
    ]
    uploads_df = spark.createDataFrame(
        [(1, "\n".join(["Review Rating", *ratings]))], "upload_id long, csv_text string"
    )
    store = load_uploads(uploads_df, Store(spark, tmp_path))
    expected = [(float(rating),) for rating in ratings if rating != "bad"]
    assert_same_rows(store.read("purchases").select("rating"), expected)
    assert_same_rows(store.read("rejected").select("record_no"), [(999,), (1998,)])


def test_merge_feed_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    purchases_df, feed_df = (
        read_table(spark, awkward_dir, n) for n in ("purchases", "purchase_feed")
    )
    late_df = feed_df.where("day(received_at) > 7")
    early_df = feed_df.where("day(received_at) <= 7")
    _, expected = run_sql(awkward_dir, REFERENCE_SQL["purchase_feed_merge"])
    for case_id, (first_df, second_df) in enumerate(
        [(late_df, early_df), (early_df, late_df)]
    ):
        merge_feed(purchases_df, first_df, Store(spark, tmp_path / str(case_id)))
        for batch_df in (second_df, feed_df):
            assert_same_rows(
                merge_feed(
                    purchases_df, batch_df, Store(spark, tmp_path / str(case_id))
                ),
                expected,
            )


def test_amount_repair_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    loading.amount_repair(spark, awkward_dir, str(tmp_path))
    stored_df = Store(spark, tmp_path).read("purchases")
    other_columns_df = read_table(spark, awkward_dir, "purchases").drop("amount")
    assert_same_rows(
        stored_df.select(*other_columns_df.columns), other_columns_df.collect()
    )
    amounts = stored_df.select("row_id", "amount").collect()
    assert_same_rows(repair_amounts(stored_df).select("row_id", "amount"), amounts)
