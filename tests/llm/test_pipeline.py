"""The corpus pipeline from end to end. The planted junk and leaks are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tillmine.llm.token_files import TokenReader
from tillmine.llm.vocabularies import load_tokenizer
from tillmine.runtime.workspace import scratch_table
from tillmine.sources.tables import read_table

BENCHMARK_ITEM = generate_text(500, 36)


def write_inputs(spark, data_dir, rows):
    table(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (n, generate_text(n), ("en", "de")[n % 2], f"src{n % 5}")
        for n in range(100, 200)
    ]
    low_quality = (300, generate_text(300).replace(" ", "$$$ "), "en", "src0")
    near_duplicate = (301, generate_text(100) + " More.", "en", "src1")
    contaminated = (302, f"{generate_text(302)} {BENCHMARK_ITEM}", "en", "src2")
    data_dir = write_inputs(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *clean, low_quality, near_duplicate, contaminated],
    )
    docs = read_table(spark, data_dir, "documents")
    schema = docs.dtypes
    id_counts = [Counter(row[0] for row in docs.select("doc_id").collect())]
    *filters, (_, export) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = scratch_table(stage(spark, docs, data_dir))
        id_counts.append(Counter(row[0] for row in docs.select("doc_id").collect()))
        assert docs.dtypes == schema

    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert dropped[:3] == [
        Counter([2, 3, 4, None, 300]),
        Counter([1, 301]),
        Counter([302]),
    ]
    assert dropped[3] and max(id_counts[4].values()) == 2

    output_dir = str(tmp_path / "tokens")
    exported = export(spark, docs, data_dir, output_dir).orderBy("start").collect()
    assert Counter(row.doc_id for row in exported) == id_counts[4]
    assert [row.copy for row in exported] == sorted(
        row.copy for row in exported
    ), "epoch by epoch"
    first_epoch = [row.doc_id for row in exported if row.doc_id and not row.copy]
    assert first_epoch != sorted(first_epoch)
    reader = TokenReader(output_dir)
    tokenizer = load_tokenizer()
    for doc_id, text in (
        docs.where("doc_id BETWEEN 100 AND 200").select("doc_id", "text").collect()
    ):
        assert tokenizer.decode(reader.get(doc_id)[:-1].tolist()) == text


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, []))
    assert result.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.isEmpty()
