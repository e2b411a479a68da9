"""Tests for containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random

import pytest
import regex

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    shingles,
    read_sample_rows,
    table,
    words,
)
from tests.metrics import measure_job
from tillmine.llm.decontamination import find_leaks
from tillmine.llm.queries import benchmark_leaks

ITEM_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = regex.compile(r"(?V1)[\p{L}\p{M}\p{N}--\p{Han}\p{Hiragana}]+|\p{L}")


def reference_containment(docs, items, threshold_pct=80):
    def tokenize(rows):
        return [
            (n, WORD_PATTERN.findall((text or "").lower()))
            for n, text in {row[:2] for row in rows}
        ]

    item_shingles = [(n, shingles(tokens)) for n, tokens in tokenize(items) if tokens]
    widths = {len(shingle) for _, item in item_shingles for shingle in item}
    doc_shingles = [
        (n, set().union(*(shingles(doc, width) for width in widths)))
        for n, doc in tokenize(docs)
    ]
    return [
        (doc_id, item_id, overlap, len(item), overlap / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if 100 * (overlap := len(item & doc)) >= threshold_pct * len(item)
    ]


def verdicts(docs, items):
    doc_matches = {row[0]: [] for row in docs}
    for doc_id, item_id, *_, score in reference_containment(docs, items):
        doc_matches[doc_id].append((-score, item_id))
    best = {
        doc_id: min(matches, default=(-0.0, None))
        for doc_id, matches in doc_matches.items()
    }
    return [
        (n, bool(doc_matches[n]), -score, item, len(doc_matches[n]))
        for n, (score, item) in best.items()
    ]


def test_finds_all_contained_items_regardless_of_length(any_scale_spark):
    rng, template = random.Random(0), words(0, 9)
    items = [
        (n, " ".join(template[: n % 2 * 9] + words(n, n))) for n in range(5, 140, 3)
    ]
    docs = []
    for doc_id in range(300):
        item_words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, len(item_words) // 14 + 1)):
            item_words[rng.randrange(len(item_words))] = "changed"
        padding = words(1000 + doc_id, rng.choice([0, 10, 300]))
        docs.append(
            (
                doc_id,
                " ".join(padding + item_words + padding[::-1] + template),
                "en",
                "a",
            )
        )
    expected = reference_containment(docs, items)
    assert 100 < len(expected) < 250 and any(row[-1] < 0.82 for row in expected)
    leaks = find_leaks(
        table(any_scale_spark, docs), table(any_scale_spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(leaks.pairs(), expected)


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    item = words(8, 14)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, generate_text(2, 24)),
        (2, "Yes, sir"),
    ]
    items += [(3, None), (4, "?!")]
    contaminated = [
        EDGE_CASE_ROWS[2],
        (20, generate_text(9, 60_000) + "--" + ",\n".join(item).upper(), None, None),
        *[(None, " ".join(item[:12]), None, None)] * 2,
        (21, "yes sir!", None, None),
        (22, " ".join(item[:11]) + " yes sir", None, None),
    ]
    clean = [
        *EDGE_CASE_ROWS[:2],
        *EDGE_CASE_ROWS[3:],
        (23, " ".join(item[:11]) + " sir yes", None, None),
    ]
    leaks = find_leaks(
        table(spark, clean + contaminated), table(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(leaks.pairs(), reference_containment(clean + contaminated, items))
    assert_same_rows(
        leaks.clean_documents(), [(*row, *CONFLICTING_COLUMNS) for row in clean]
    )
    flagged = [
        (1, 1.0, None),
        (20, 1.0, 1),
        *[(None, 0.8, 1)] * 2,
        (21, 1.0, 2),
        (22, 1.0, 2),
    ]
    expected = [(row[0], False, 0.0, None, 0) for row in clean]
    assert_same_rows(
        leaks.verdicts(), expected + [(n, True, *best, 1) for n, *best in flagged]
    )


def test_finds_short_and_cjk_items_in_long_documents(spark):
    """The questions are made up for the test."""
    texts = [
        "Guernica",
        "Largest moon?",
        "Who painted Guernica?",
        "Name the largest moon",
    ]
    items = list(enumerate([*texts, "太阳系中最大的卫星是哪一颗", "木卫三"]))
    docs = [
        (n, f"{generate_text(n, 200)} 请问{text}的 {generate_text(n + 9, 200)}")
        for n, text in items
    ]
    docs += [
        (6, f"{generate_text(6, 400)} name the largest moon"),
        (7, f"{generate_text(7, 400)} who painted 木卫"),
    ]
    tables = table(spark, docs, "doc_id bigint, text string"), table(
        spark, items, ITEM_SCHEMA
    )
    expected = reference_containment(docs, items)
    assert {row[:2] for row in expected} >= {
        *zip(range(6), range(6)),
        (2, 0),
        (6, 1),
        (6, 3),
    }
    assert_same_rows(find_leaks(*tables).pairs(), expected)
    long_item_pairs = find_leaks(*tables, min_item_words=4).pairs()
    assert_same_rows(long_item_pairs, [row for row in expected if row[1] in (3, 4)])


@pytest.mark.parametrize(
    "n_own_words", [8, 20], ids=["the template suffices", "it does not"]
)
def test_shuffle_scales_near_linearly_for_templated_items(spark, n_own_words):
    def measure_shuffle(n):
        template = words(0, 60)
        items = [(i, " ".join(template + words(i + 1, n_own_words))) for i in range(n)]
        docs = [
            (i, generate_text(i + 5000, 24) + (t if i % 2 else " ".join(template)))
            for i, t in items
        ]
        tables = table(spark, docs, "doc_id bigint, text string"), table(
            spark, items, ITEM_SCHEMA
        )
        actual = []
        metrics = measure_job(
            spark, lambda: actual.extend(find_leaks(*tables).verdicts().collect())
        )
        assert_same_rows(actual, verdicts(docs, items))
        return metrics.shuffled

    assert measure_shuffle(400) < 5 * measure_shuffle(100)


def test_repeated_partial_match_is_not_flagged_as_leak(any_scale_spark):
    item, repeated_phrase = words(3, 40), words(4, 6)
    items = [(1, " ".join(item)), (2, " ".join(repeated_phrase * 30))]
    docs = [
        (1, " ".join(item[:20] * 50)),
        (2, " ".join(item * 3)),
        (3, " ".join(repeated_phrase * 2)),
    ]
    docs_df = table(any_scale_spark, docs, "doc_id bigint, text string")
    leaks = find_leaks(docs_df, table(any_scale_spark, items, ITEM_SCHEMA))
    assert_same_rows(leaks.pairs(), [(2, 1, 36, 36, 1.0), (3, 2, 6, 6, 1.0)])


def test_empty_tables(spark):
    docs = table(spark, EDGE_CASE_ROWS[:3])
    items = table(spark, [(1, generate_text(1, 24))], ITEM_SCHEMA)
    assert find_leaks(docs, items.limit(0)).clean_documents().count() == 3
    assert find_leaks(docs.limit(0), items).verdicts().isEmpty()


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir):
    docs, items = (
        [tuple(row.values()) for row in read_sample_rows(sample_dir, name)]
        for name in ("documents", "benchmark")
    )
    result = benchmark_leaks(spark, sample_dir)
    expected = verdicts(docs, items)
    assert any(row[1] for row in expected) and "Python" not in get_physical_plan(result)
    assert_same_rows(result, expected)
