"""Tests for secret detection and redaction. All keys, passwords and digests are fake."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    create_docs_df,
    generate_text,
    read_sample_rows,
    table,
)
from tillmine.llm.queries import secret_scan
from tillmine.llm.secret_scan import scan_secrets
from tillmine.llm.vocabularies import load_ranks

FAKE_API_KEY = "xQ7vLp2ZrK9mWd4TbN8sHc3YfJ6g"
HEX_STRING = "0123456789abcdef01234567"
SECRET_PATTERNS = (
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    r"(?-i:(AKIA[A-Z0-9]+))",
    r"(?-i:([0-9a-f]+))",
)


def reference_secret_spans(text):
    matches = [
        (match.start(), pattern_idx, match.end(), kind)
        for pattern_idx, (kind, min_length) in enumerate(
            [("assign", 6), ("access", 20), ("hex", 24)]
        )
        for match in re.finditer(SECRET_PATTERNS[pattern_idx], text, re.I | re.A)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_detects_and_redacts_known_patterns(spark):
    cases = {
        '😀 PassWord" = "hunter2" ok': (
            [("assign", 15, 22)],
            '😀 PassWord" = "<secret>" ok',
        ),
        "token=abcde to\u212aen=abcdef": ([], "token=abcde to\u212aen=abcdef"),
        "token=token: abcdef": ([], "token=token: abcdef"),
        f"apikey:{HEX_STRING}!": (
            [("assign", 7, 31), ("hex", 7, 31)],
            "apikey:<secret>!",
        ),
        f"{HEX_STRING} {HEX_STRING[1:]}": (
            [("hex", 0, 24)],
            f"<secret> {HEX_STRING[1:]}",
        ),
        f"AKIA{'A' * 16} AKIA{'A' * 15}": (
            [("access", 0, 20)],
            f"<secret> AKIA{'A' * 15}",
        ),
        f"use {FAKE_API_KEY} or secret={FAKE_API_KEY}": (
            [("random", 4, 32), ("assign", 43, 71)],
            "use <secret> or secret=<secret>",
        ),
    }
    assert [
        row[1:]
        for row in collect_sorted_by_id(scan_secrets(create_docs_df(spark, cases)))
    ] == [*cases.values()]


def test_whole_matches_start_at_the_keyword_and_redact_only_the_value(spark, tmp_path):
    cases = {
        '😀 PassWord" = "hunter2" ok': (1, 0, 0, "assign:2:22"),
        f"apikey:{HEX_STRING}!": (1, 0, 1, "assign:0:31,hex:7:31"),
        f"AKIA{'A' * 16}TOKEN=abcdef token=abcde": (
            1,
            1,
            0,
            "access:0:25,assign:20:32",
        ),
    }
    docs_df = create_docs_df(spark, cases)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[1:] for row in collect_sorted_by_id(secret_scan(spark, str(tmp_path)))
    ] == [
        (*counts, sha256(spans_str.encode()).hexdigest(), spans_str)
        for *counts, spans_str in cases.values()
    ]
    assert [
        row.redacted
        for row in collect_sorted_by_id(scan_secrets(docs_df, whole_matches=True))
    ] == [
        '😀 PassWord" = "<secret>" ok',
        "apikey:<secret>!",
        "<secret>=<secret> token=abcde",
    ]


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_CONNECTION_RETRY_COUNT",
        "Donaudampfschifffahrtsgesellschaft",
        "https://example.org/docs/2024/getting-started/index",
        "f81d4fae-7dec-11d0-a765-00a0c91e6bf6",
        "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B2B0B822CD15D6C15B0F00A08",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "31415926535897932384626",
        "x1" * 40,
        f'integrity="sha384-{FAKE_API_KEY}"',
        f"data:image/png;base64,{FAKE_API_KEY}",
        f"checksum: {FAKE_API_KEY}",
        "Jane.Doe+news@mail7.example.org",
        "document.getElementById('mainMenu').style",
        "2024-01-02T03:04:05.678Z",
    ]
    rows = collect_sorted_by_id(scan_secrets(create_docs_df(spark, keys + non_secrets)))
    assert sum(row.spans == [("random", 0, 32)] for row in rows[:300]) >= 294
    assert [text for text, row in zip(non_secrets, rows[300:]) if row.spans] == []


@pytest.mark.parametrize(
    ("before", "alphabet"),
    [
        (
            "https://hooks.example.org/services/incoming/",
            string.ascii_letters + string.digits,
        ),
        ("please recommit ", string.ascii_letters + string.digits),
        ("use ", string.ascii_letters + string.digits + "+/"),
        ("use ", string.ascii_lowercase),
        ("use ", string.ascii_letters + string.digits + "!@#$%^&*"),
        ("use ", string.ascii_letters + string.digits + string.punctuation),
    ],
    ids=[
        "in a path",
        "after recommit",
        "base64",
        "lower case",
        "some marks",
        "all marks",
    ],
)
def test_fully_redacts_at_least_90_percent_of_keys(spark, before, alphabet):
    rng = random.Random(1)
    texts = [before + "".join(rng.choices(alphabet, k=32)) + " now" for _ in range(200)]
    redacted = [
        row.redacted for row in scan_secrets(create_docs_df(spark, texts)).collect()
    ]
    prefixes = [text.removesuffix("<secret> now") for text in redacted]
    assert sum(map(before.startswith, prefixes)) >= 180


def test_flags_word_as_random_iff_it_tokenizes_inefficiently(spark):
    rng, encoding = random.Random(2), load_ranks()
    fragments = ["Table", "Name", "Reader", "index", *"qZxK7v", *"Jw3pQz"]
    words = [
        "k9" + "".join(rng.choices(fragments, k=rng.randint(6, 16))) for _ in range(400)
    ]
    expected = []
    for word in words:
        tokens = encoding.encode_ordinary(word)
        is_random = 20 <= len(word) <= 1.8 * len(tokens) and 2 * len(set(tokens)) > len(
            tokens
        )
        expected.append([("random", 0, len(word))] if is_random else [])
    assert 20 < sum(map(bool, expected)) < 380
    assert [
        row.spans
        for row in collect_sorted_by_id(scan_secrets(create_docs_df(spark, words)))
    ] == expected


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(9, 60_000) + " " + "z" * 300_000 + " "
    docs_df = table(spark, [*EDGE_CASE_ROWS, (9, long_text + FAKE_API_KEY, None, None)])
    expected = [(row[0], [], row[1] or "") for row in EDGE_CASE_ROWS]
    expected += [
        (
            9,
            [("random", len(long_text), len(long_text + FAKE_API_KEY))],
            long_text + "<secret>",
        )
    ]
    assert_same_rows(scan_secrets(docs_df), expected)
    assert scan_secrets(docs_df.limit(0)).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        spans = reference_secret_spans(row["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(secret_scan(spark, sample_dir), expected)
