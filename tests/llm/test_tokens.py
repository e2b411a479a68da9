"""Tests for the encoder, perfect hash and token store, using the tokenizer as the reference."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_sample_rows,
    table,
)
from tillmine.llm import token_store, tokenizing
from tillmine.llm.perfect_hash import bucket_indices, find_displacements, slot_indices
from tillmine.llm.queries import token_export
from tillmine.llm.token_files import TokenReader, create_file
from tillmine.llm.token_store import TokenStore, write_tokens
from tillmine.llm.tokenizing import TextEncoder
from tillmine.llm.vocabularies import load_tokenizer

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000a1.é😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    payloads = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    return [np.frombuffer(payload, encoder.dtype).tolist() for payload in payloads]


@settings(max_examples=400)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_with_full_cache_matches_each_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 14_000)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 500)
    bpe_tokenizer = load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    bpe_encoder = TextEncoder(bpe_tokenizer)
    for texts in (
        [generate_text(1, 900), "", " ", "x"],
        [generate_text(2), generate_text(1)],
    ):
        assert encode_texts(bpe_encoder, texts) == [
            reference_token_ids(bpe_tokenizer, text) for text in texts
        ]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 100, 50_000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).integers(0, 2**64, (n, 2), np.uint64)
    slots = slot_indices(keys, find_displacements(keys)[bucket_indices(keys, n)], n)
    assert sorted(slots) == list(range(n))
    with pytest.raises(ValueError, match="distinct"):
        find_displacements(keys.repeat(2, axis=0))


def test_edge_cases_and_skewed_id_round_trip_by_key(
    large_scale_spark, tokenizer, tmp_path
):
    rows = EDGE_CASE_ROWS + [(7, f"Text {i % 50}", None, None) for i in range(200)]
    docs_df = table(large_scale_spark, rows)
    store_dir = str(tmp_path / "a store")
    store = write_tokens(docs_df, store_dir, keys_per_index=10)
    fetched = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched]
    assert_same_rows(
        actual, [(row[0], [*reference_token_ids(tokenizer, row[1]), 0]) for row in rows]
    )
    sorted_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in fetched] == [None, None, *sorted_doc_ids]
    assert [row.start for row in fetched] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    assert [row["copy"] for row in fetched if row.doc_id == 7] == list(range(200))
    assert (
        store.locate(store.keys().where("doc_id = 7"))
        .select("shard")
        .distinct()
        .count()
        > 1
    )

    reader = TokenReader(store_dir)
    assert [
        (row.doc_id, reader.get(row.doc_id, row["copy"]).tolist()) for row in fetched
    ] == actual
    assert not [key for key in range(8, 500) if reader.get(key) is not None]
    keys_df = table(
        large_scale_spark, [(6, 0), (6, 0), (6, 1), (99, 0)], "doc_id long, n int"
    )
    assert store.fetch(keys_df.selectExpr("doc_id", "n AS copy")).count() == 2
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, store_dir)


def test_store_is_complete_after_write_task_retries(
    spark, tokenizer, tmp_path, monkeypatch
):
    def fail_on_first_attempt(folder, name):
        file = create_file(folder, name)
        if TaskContext.get().attemptNumber() == 0:
            with file:
                file.write(b"half")
            raise OSError("A failure made up for the test")
        return file

    monkeypatch.setattr(token_store, "create_file", fail_on_first_attempt)
    texts = [generate_text(i, 24) for i in range(30)]
    write_tokens(create_docs_df(spark, texts), str(tmp_path))
    partial_files = (
        path.name for path in tmp_path.glob("*.bin") if path.read_bytes() == b"half"
    )
    assert {name.partition("-")[0] for name in partial_files} == {"shard", "index"}
    stored_ids = map(TokenReader(str(tmp_path)).get, range(30))
    assert [ids.tolist() for ids in stored_ids] == [
        [*reference_token_ids(tokenizer, text), 0] for text in texts
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_tokens(table(spark, []), str(tmp_path))
    assert store.fetch(store.keys()).isEmpty()
    assert TokenReader(str(tmp_path)).get(1) is None


def test_sample_corpus_export_ignores_orphaned_shard(
    spark, small_dir, tokenizer, tmp_path
):
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "shard-000000-lost.bin").write_bytes(b"half")
    rows = sorted(
        read_sample_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    token_ids = [
        np.array([*reference_token_ids(tokenizer, row["text"]), 0], "<u4")
        for row in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert_same_rows(
        token_export(spark, small_dir, str(tmp_path)).drop("copy"), expected
    )
    shards = TokenStore(spark, str(tmp_path)).manifest["shards"].values()
    raw_bytes = b"".join((tmp_path / shard["file"]).read_bytes() for shard in shards)
    assert raw_bytes == np.concatenate(token_ids).astype("<u2").tobytes()


def test_shard_count_scales_with_text_bytes(spark, tokenizer, tmp_path):
    rows = [(n, f"{n:04} " * 20, "en", "a") for n in range(400)]
    store = write_tokens(table(spark, rows), str(tmp_path / "store"), shard_bytes=2000)
    assert len(store.manifest["shards"]) == 20
    lengths = [len(reference_token_ids(tokenizer, text)) + 1 for _, text, *_ in rows]
    expected = zip(range(400), accumulate(lengths, initial=0), lengths)
    assert_same_rows(
        store.fetch(store.keys()).select("doc_id", "start", "n_tokens"), expected
    )
