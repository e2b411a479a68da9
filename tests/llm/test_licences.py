"""Tests for licence notice detection, SPDX tags and licence expression parsing."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    create_docs_df,
    generate_text,
    table,
)
from tillmine.llm.licence_terms import RESTRICTION_SCORES, parse_expression
from tillmine.llm.licences import BASE_NOTICES, EXTENDED_NOTICES, scan_licences
from tillmine.llm.queries import licence_scan
from tillmine.llm.queries_sql import BASE_NOTICES_SQL


@pytest.mark.parametrize(
    ("expression", "labels", "score"),
    [
        ("MIT", {"mit"}, 0.1),
        ("GPL-2.0+ or MIT */", {"gpl", "mit"}, 0.1),
        ("MIT OR MPL-2.0 AND GPL-3.0-only", {"mit", "mpl", "gpl"}, 0.1),
        ("(MIT OR MPL-2.0) AND GPL-3.0-only", {"mit", "mpl", "gpl"}, 0.6),
        (
            "CC-BY-SA-4.0 AND GPL-2.0 WITH Classpath-exception-2.0",
            {"cc-by-sa", "gpl"},
            0.5,
        ),
        ("CC-BY-NC-SA-4.0 applies to this page", {"cc-by-nc"}, 0.85),
        ("CC0-1.0) AND GPL-3.0", {"public-domain"}, 0.0),
        ("0BSD\nAND GPL-3.0", {"bsd"}, 0.1),
        ("LicenseRef-Own", {"unknown"}, 0.75),
        ("Mitten", {"unknown"}, 0.75),
        ("Proprietary with no rights granted", {"proprietary"}, 1.0),
        ("Proprietary WITH Classpath-exception-2.0", {"proprietary"}, 1.0),
        ("GPL-2.0 with thanks", {"gpl"}, 0.6),
        ("Proprietary or ask us", {"proprietary", "unknown"}, 1.0),
        ("MIT or ask us", {"mit", "unknown"}, 0.1),
        ("GPL-3.0 or later", {"gpl"}, 0.6),
        ("GPL-2.0 or later WITH Linux-syscall-note", {"gpl"}, 0.45),
        *(
            (invalid, {"unknown"}, 0.75)
            for invalid in ["", "(MIT", "MIT AND", "OR MIT", "()", ")"]
        ),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, {"mit"}, 0.1, id="deep"),
    ],
)
def test_parses_expression_labels_and_score(expression, labels, score):
    assert parse_expression(expression, 0)[0] == (labels, pytest.approx(score))


def either(a, b):
    return max(a, b) if min(a, b) == RESTRICTION_SCORES["unknown"] else min(a, b)


def combined(parts):
    (left, a), (operator, combine_scores), (right, b) = parts
    return f"({left} {operator} {right})", combine_scores(a, b)


@settings(max_examples=200)
@given(
    st.recursive(
        st.sampled_from(list(RESTRICTION_SCORES.items())),
        lambda inner: st.tuples(
            inner, st.sampled_from([("OR", either), ("AND", max)]), inner
        ).map(combined),
    )
)
def test_nested_expressions_match_reference_evaluation(case):
    text, score = case
    terms, end = parse_expression(text, 0)
    assert (terms.score, end) == (score, len(text))


def test_findings_report_word_index_and_code_point_offsets(spark):
    texts = [
        "😀 Ünï: CC-BY cc_by, ALL\nrights… reserved. All rights; reserved",
        "GNU Lesser General Public License",
        "// SPDX-License-Identifier: Apache-2.0 OR GPL-3.0\ncode",
        "acc by, cc bye, cc\u00a0by, general public licenses",
    ]
    rows = collect_sorted_by_id(scan_licences(create_docs_df(spark, texts)))
    actual = [
        [(f.word, t[f.start : f.end]) for f in row.findings]
        for t, row in zip(texts, rows)
    ]
    assert actual == [
        [(2, "CC-BY"), (4, "cc_by"), (9, "All rights; reserved")],
        [(1, "Lesser General Public License"), (2, "General Public License")],
        [(0, "SPDX-License-Identifier: Apache-2.0 OR GPL-3.0")],
        [],
    ]
    assert [(row.labels, row.score) for row in rows] == [
        (["cc-by", "reserved"], 1.0),
        (["gpl", "lgpl"], 0.45),
        (["apache", "gpl"], 0.15),
        ([], 0.0),
    ]


def test_scores_spelling_variants_of_cc_by_conditions(spark):
    conditions = {
        "-NoDerivs 3.0": 0.8,
        "-Share Alike 3.0": 0.5,
        " Non-Commercial 4.0": 0.85,
        "-No Derivative Works 2.5": 0.8,
        "-ShareAlike-NonCommercial 1.0": 0.85,
        " 4.0": 0.2,
    }
    texts = [f"Creative Commons Attribution{suffix}" for suffix in conditions]
    rows = collect_sorted_by_id(scan_licences(create_docs_df(spark, texts)))
    assert [row.score for row in rows] == list(conditions.values())


def test_labels_and_scores_match_brute_force_search(spark):
    rng = random.Random(0)
    notices = {**EXTENDED_NOTICES, **BASE_NOTICES}
    phrases = [
        *list(notices)[::9],
        *list(notices)[-25:],
        "lesser",
        "nc",
        "share",
        "alike",
        "x",
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(5))) for _ in range(300)]
    expected = []
    for text in texts:
        tokens = text.split()
        spans = [(a, b) for b in range(len(tokens) + 1) for a in range(b)]
        matches = {(a, b): notices.get(" ".join(tokens[a:b])) for a, b in spans}
        matches = {span: label for span, label in matches.items() if label}
        maximal = [
            s
            for s in matches
            if not any(o != s and o[0] <= s[0] < s[1] <= o[1] for o in matches)
        ]
        score = max((RESTRICTION_SCORES[matches[span]] for span in maximal), default=0)
        expected.append((sorted(set(matches.values())), score))
    rows = collect_sorted_by_id(scan_licences(create_docs_df(spark, texts)))
    assert [(row.labels, row.score) for row in rows] == expected


def test_handles_edge_case_rows(spark):
    docs = table(
        spark,
        [*EDGE_CASE_ROWS, (9, generate_text(9, 60_000) + " MIT License", None, None)],
    )
    expected = [(row[0], [], 0.0) for row in EDGE_CASE_ROWS] + [(9, ["mit"], 0.1)]
    assert_same_rows(scan_licences(docs).select("doc_id", "labels", "score"), expected)
    assert scan_licences(docs.limit(0)).isEmpty()


def test_sample_corpus_scan_is_single_pass_and_matches_sql_reference(spark, sample_dir):
    result = licence_scan(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("EvalPython") == 1
    )
    columns, expected = run_sql(sample_dir, BASE_NOTICES_SQL)
    rows = result.collect()
    assert result.dtypes[:6] == columns
    assert_same_rows([row[:6] for row in rows], expected)
    assert {"mit", "apache", "cc-by,cc-by-nc", "gpl", "reserved"} <= {
        row.labels for row in rows
    }
