"""Counts and ratios used as text quality signals."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName
from tillmine.llm.documents import apply_text_udf
from tillmine.llm.hashing import window_hashes, word_hashes

REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    string.whitespace,
    SYMBOLS,
    string.ascii_uppercase,
    string.digits + string.punctuation,
    ".!?",
)
CHARACTER_CLASS_TABLE = np.array(
    [[chr(b) in chars for b in range(256)] for chars in CHARACTER_CLASSES], int
)


class TextCounts(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds.

    Blank lines are ignored; a duplicate line matches an earlier one. A repeated word is part of a
    trigram that occurs at least twice. Capital and non-letter counts cover ASCII only.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_non_letters: int
    n_sentence_marks: int


# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "sentence_marks": ("n_sentence_marks", "n_words"),
}


def text_counts(text: ColumnOrName) -> Column:
    """Return the `TextCounts` of the full text as a struct; all are 0 for null or empty text."""
    fields = ",".join(f"{name}:bigint" for name in TextCounts._fields)
    return apply_text_udf(_compute_text_counts, f"struct<{fields}>", text)


def ratio(name: str) -> Column:
    """Compute one of the `RATIOS` from the count columns; 0 for text with no words."""
    numerator, denominator = RATIOS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def ratio_step(name: str) -> Column:
    """Estimate how much one outlier word changes a ratio; repeats count a full window at a time."""
    return (REPEAT_WINDOW if name == "repeated_words" else 1) / F.greatest(
        "n_words", F.lit(1)
    )


def _compute_text_counts(text: str) -> TextCounts:
    data = text.encode()
    hashes = word_hashes(data.split())
    lines = [line for line in data.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    whitespace, symbols, capitals, non_letters, marks = (
        CHARACTER_CLASS_TABLE @ byte_counts
    ).tolist()
    return TextCounts(
        n_words=len(hashes),
        word_chars=len(text) - whitespace,
        n_symbols=symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(hashes),
        n_lines=len(lines),
        n_distinct_words=len(hashes)
        - int(np.count_nonzero(np.diff(np.sort(hashes)) == 0)),
        n_capitals=capitals,
        n_non_letters=non_letters,
        n_sentence_marks=marks,
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    equals_next = np.diff(ngram_hashes[order]) == 0
    repeat_starts = np.concatenate([order[:-1][equals_next], order[1:][equals_next]])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return int(np.count_nonzero(is_repeated))
