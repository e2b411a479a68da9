"""CSV files of any size, split at any point, parse the same as unsplit text and Python's reader.

All CSV text here is synthetic, including the malformed records.
"""

from __future__ import annotations

import csv
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import awkward_tables
from tests.findings import expected_combined_findings
from tests.helpers import QUERIES, REFERENCE_SQL, assert_same_rows, run_sql
from tests.metrics import measure_job
from tillmine.sources import csv_pieces, uploads
from tillmine.sources.csv_files import read_purchase_csv
from tillmine.sources.store import Store

HEADER = "Customer Reference ID,Item Purchased,Review Rating"
ITEMS = [
    "Hat",
    '"Silk\nScarf"',
    '"a,\r\n\n\n\n\n\n\n\n""b"""',
    '12" Bag',
    '"\n"',
    '""',
    "Cap,4",
]


@pytest.fixture(scope="module")
def texts():
    """CSV exports with quoted newlines and malformed records, plus random fuzz inputs."""
    rng = random.Random(0)
    records = [f"{n},{rng.choice(ITEMS)},{rng.choice('12345x')}" for n in range(200)]
    return [
        "\n".join([HEADER, *records]),
        "\ufeff" + "\r\n" * 7 + "\r\n\r\n".join([HEADER, *records, ""]),
        "\n".join([HEADER, *['7,"two\nlines",5'] * 50]),
        "\n".join([HEADER, "1,Hat,3", '2,"never closed,3', *["3,Hat,x"] * 9]),
        "\n".join(["colour,size", *["red,1"] * 9]),
        "\n" * 9,
        HEADER,
        "\r".join([HEADER, '1,"a\rb"c"d,3', "2,b,4", ""]),
        "\n".join(["Item Purchased,Item Purchased", *["\ufeffHat,Cap"] * 5]),
        *(
            HEADER + "\n" + "".join(rng.choices('",\n\r1a', k=300)) + "\n"
            for _ in range(20)
        ),
    ]


@pytest.fixture
def folder(tmp_path, texts):
    (tmp_path / "files").mkdir()
    for index, text in enumerate(texts):
        (tmp_path / "files" / f"{index}.csv").write_bytes(text.encode())
    return tmp_path / "files"


def create_data_dir(folder, texts):
    file_names = [f"{index}.csv" for index in range(len(texts))]
    uploads_table = pa.table(
        {"upload_id": range(len(texts)), "file_name": file_names, "csv_text": texts}
    )
    return awkward_tables.write(
        folder, {**awkward_tables.build_tables(), "csv_uploads": uploads_table}
    )


@pytest.fixture
def read_in_pieces(folder, monkeypatch):
    def read(spark, run_lines):
        monkeypatch.setattr(csv_pieces, "RUN_LINES", run_lines)
        return uploads.read_upload_files(spark, str(folder))

    return read


def load_tables(uploads_df, path):
    store = uploads.load_uploads(uploads_df, Store(uploads_df.sparkSession, path))
    file_names = dict(uploads_df.select("upload_id", "file_name").collect())
    tables = {table: store.read(table).collect() for table in store.names}
    return {
        table: [(file_names[row[0]], *row[1:]) for row in rows]
        for table, rows in tables.items()
    }


def test_records_and_fields_match_python_csv_reader(spark, texts, tmp_path):
    data_dir = create_data_dir(tmp_path, texts)
    uploads_df = spark.read.parquet(f"{data_dir}/csv_uploads.parquet")
    expected, malformed_ids = [], []
    for upload_id, text in enumerate(texts):
        lines = io.StringIO(text.removeprefix("\ufeff") + "\nthe end", newline="")
        *records, last_record = filter(None, csv.reader(lines))
        if last_record == ["the end"]:
            expected += [(upload_id, *record) for record in enumerate(records)]
        else:
            malformed_ids.append(upload_id)
    assert_same_rows(
        uploads.find_invalid_uploads(uploads_df),
        [(upload_id, "broken") for upload_id in malformed_ids],
    )
    records = uploads.explode_records(
        uploads.with_header(uploads_df.where(~uploads_df.upload_id.isin(malformed_ids)))
    )
    assert_same_rows(
        records.select("upload_id", "record_no", "fields").dropna(), expected
    )
    for name in ("csv_upload_load", "csv_upload_rejects"):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(data_dir, REFERENCE_SQL[name])[1]
        )


def test_chunked_load_matches_whole_file_load(spark, texts, read_in_pieces, tmp_path):
    uploads_df = spark.read.parquet(
        f"{create_data_dir(tmp_path, texts)}/csv_uploads.parquet"
    )
    expected = load_tables(uploads_df, tmp_path / "whole")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    chunks_df = read_in_pieces(session, run_lines=2)
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    for table, rows in load_tables(chunks_df, tmp_path / "cut").items():
        assert expected[table]
        assert_same_rows(rows, expected[table])
    well_formed_df = chunks_df.where(
        "file_name IN ('0.csv', '1.csv', '2.csv', '3.csv')"
    )
    assert max(len(row.csv_text) for row in well_formed_df.collect()) < 150


def test_upload_id_depends_on_content_not_chunk_size(spark, folder, read_in_pieces):
    def get_upload_ids(run_lines):
        return set(
            read_in_pieces(spark, run_lines).select("file_name", "upload_id").collect()
        )

    original_ids = get_upload_ids(3)
    modified_path = folder / "0.csv"
    modified_path.write_bytes(modified_path.read_bytes().replace(b"\n150,", b"\n151,"))
    assert [name for name, _ in get_upload_ids(10_000) - original_ids] == ["0.csv"]


def test_large_multiline_csv_is_read_in_parallel(any_scale_spark, tmp_path):
    records = (f'{n},"Silk\nScarf {n * 7919 % 100_003}",4' for n in range(1, 150_001))
    (tmp_path / "large.csv").write_text("\n".join([HEADER, *records]))
    accepted_df, rejected_df = read_purchase_csv(
        any_scale_spark, str(tmp_path / "large.csv")
    )
    matches_expected = F.expr(
        "row_id = customer_id AND item = concat('Silk\nScarf ', customer_id * 7919 % 100003)"
    )
    counts_by_task = (
        accepted_df.where(matches_expected)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in counts_by_task) == 150_000 and rejected_df.isEmpty()
    )
    assert (
        len(counts_by_task)
        > int(any_scale_spark.conf.get("spark.sql.shuffle.partitions")) / 2
    )


def test_read_avoids_shuffling_text_and_tolerates_invalid_utf8(spark, tmp_path):
    rng = random.Random(1)
    csv_path = tmp_path / "large.csv"
    records = (f'{n},"Pin, {rng.randbytes(20).hex()}",4' for n in range(1, 60_000))
    csv_path.write_bytes("\n".join([HEADER, "0,Béret,5", *records]).encode("latin-1"))
    tables = []
    metrics = measure_job(
        spark, lambda: tables.extend(read_purchase_csv(spark, str(csv_path)))
    )
    assert metrics.shuffled_bytes < csv_path.stat().st_size / 100
    assert tables[0].agg(F.count("*"), F.min("item")).first() == (60_000, "B\ufffdret")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            f'{HEADER}\n1,5" heel,3\n2,"Silk,4\n3,Hat,5\n',
            "never closed in .*faulty.csv",
        ),
        ("colour,size\nred,1\n", "no known header in .*faulty.csv"),
    ],
    ids=["unclosed after an inch mark", "other columns"],
)
def test_unparseable_csv_raises(spark, tmp_path, text, complaint):
    (tmp_path / "faulty.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_purchase_csv(spark, str(tmp_path))


def test_quarantines_duplicate_and_malformed_files_and_rerun_is_idempotent(
    spark, tmp_path
):
    base_texts = awkward_tables.build_tables()["csv_uploads"]["csv_text"].to_pylist()[
        :-1
    ]
    truncated = f'{HEADER}\n1,Hat,3\n2,"Silk,4\n'
    data_dir = create_data_dir(
        tmp_path, [*base_texts, None, "", base_texts[-1], truncated, truncated]
    )
    for _ in range(2):
        findings_df = QUERIES["combined_upload_analysis"](
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(findings_df, expected_combined_findings(data_dir, tmp_path))
    store = Store(spark, tmp_path / "out" / "combined")
    expected_reasons = enumerate(
        ["resent", "resent", "broken", "resent"], len(base_texts) + 1
    )
    assert_same_rows(
        store.read("set_aside").where(F.col("upload_id") >= len(base_texts)),
        expected_reasons,
    )
    assert store.read("purchases").count() == findings_df.first().rows_in
    assert Store(spark, tmp_path / "out" / "basket").has("rules")
