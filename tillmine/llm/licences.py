"""Find licence notices and SPDX identifier tags with one Aho-Corasick pass over each text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import chain, permutations, product
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.llm.documents import apply_text_udf
from tillmine.llm.licence_terms import (
    RESTRICTION_SCORES,
    parse_expression,
    get_licence_terms,
)

# The three most common notices, mapped to their licence families. Included in every scan.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Spellings of the Creative Commons attribution licence and of the conditions that may follow it.
CC_ATTRIBUTION_PHRASES = (
    "cc by",
    "creative commons attribution",
    "creativecommons org licenses by",
)
CC_CONDITION_PHRASES = {
    "cc-by-sa": ("sa", "sharealike", "share alike"),
    "cc-by-nd": (
        "nd",
        "noderivs",
        "no derivs",
        "noderivatives",
        "no derivatives",
        "no derivative",
    ),
    "cc-by-nc": ("nc", "noncommercial", "non commercial"),
}


def _attribution_notices() -> Iterator[tuple[str, str]]:
    """Yield CC BY phrases with up to two conditions in either order, and their strictest family."""
    for families in chain.from_iterable(
        permutations(CC_CONDITION_PHRASES, n) for n in range(3)
    ):
        strictest = max(families, key=RESTRICTION_SCORES.get, default="cc-by")
        for words in product(
            CC_ATTRIBUTION_PHRASES, *map(CC_CONDITION_PHRASES.get, families)
        ):
            yield " ".join(words), strictest


# Additional licence names and well-known opening phrases.
EXTENDED_NOTICES = {
    **dict(_attribution_notices()),
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "apache license": "apache",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "proprietary and confidential": "proprietary",
}
SPDX_TAG = "spdx license identifier"
SPDX_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
FINDING_SCHEMA = "phrase:string,word:bigint,start:bigint,end:bigint,labels:array<string>,score:double"
SCAN_SCHEMA = (
    f"struct<n_words:bigint,findings:array<struct<{FINDING_SCHEMA}>>,score:double>"
)


class Finding(NamedTuple):
    """A matched notice or tag, with its first word index, code point span, labels and score."""

    phrase: str
    word: int
    start: int
    end: int
    labels: list[str]
    score: float


def scan_licences(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: Mapping[str, str] = EXTENDED_NOTICES,
) -> DataFrame:
    """Return `(doc_id, n_words, findings, score, labels)` for each row, without a shuffle.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A
    phrase from `BASE_NOTICES` or `notices` matches wherever its words appear consecutively, even
    inside a longer phrase. The licence expression following an SPDX tag is evaluated.

    `score` is the highest restriction score among the findings, from 0 to 1. Matches nested in a
    longer match do not affect it, so "Lesser General Public License" scores as LGPL.

    Null texts, empty texts and texts without notices have no findings and score 0. Texts are never
    truncated. Rows with null or duplicate ids are preserved. Empty input gives empty output.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, **BASE_NOTICES, SPDX_TAG: None}.items():
        words = _words(phrase)
        automaton.add_word(_pad_words(words), (phrase, len(words), label))
    automaton.make_automaton()

    scan = apply_text_udf(lambda text: _scan(automaton, text), SCAN_SCHEMA, text_column)
    scanned_df = docs.select(F.col(id_column).alias("doc_id"), scan.alias("scan"))
    return scanned_df.select("doc_id", "scan.*").withColumn(
        "labels", distinct_labels(F.col("findings"))
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return F.array_sort(F.array_distinct(F.flatten(findings["labels"])))


def _words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_TRANSLATION_TABLE).split()


def _pad_words(words: list[bytes]) -> str:
    """Join and pad the words with single spaces so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[int, list[Finding], float]:
    words = _words(text)
    findings = sorted(
        _iter_findings(automaton, text, _pad_words(words)),
        key=lambda f: (f.start, -f.end),
    )
    score, max_end = 0.0, 0
    for finding in findings:
        if finding.end > max_end:
            score = max(score, finding.score)
            max_end = finding.end
    return len(words), findings, score


def _iter_findings(
    automaton: ahocorasick.Automaton, text: str, padded_text: str
) -> Iterator[Finding]:
    matches = list(automaton.iter(padded_text))
    if not matches:
        return
    starts, ends = _word_bounds(text)
    words_seen = prev_match_end = 0
    for match_end, (phrase, length, label) in matches:
        words_seen += padded_text.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        word_index = words_seen - length
        end = int(ends[words_seen - 1])
        if phrase == SPDX_TAG:
            (labels, score), end = parse_expression(
                text, SPDX_TAG_SEPARATOR.match(text, end).end()
            )
        else:
            labels = [label]
            score = get_licence_terms(label).score
        yield Finding(
            phrase, word_index, int(starts[word_index]), end, sorted(labels), score
        )


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    data = np.frombuffer(text.encode().translate(WORD_TRANSLATION_TABLE), np.uint8)
    in_word = data[(data & 0xC0) != 0x80] != 32
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
