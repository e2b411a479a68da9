"""Naive Bayes language identification model over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName
from tillmine.llm.documents import sanitize_text

N_FEATURES = 1 << 16
SMOOTHING = 0.1
# Misfit is 0 for a text as likely as its best language's training data, and 1 for uniform noise.
# The log-odds of a related unknown language are 0 at EVEN_MISFIT and rise MISFIT_SLOPE nats per unit.
EVEN_MISFIT, MISFIT_SLOPE = 0.75, 12.0
# Shrinkage for short texts: the log-odds are halved at this trigram count.
FEW_TRIGRAMS = 20
# Maps every non-letter ASCII byte to a space.
LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities, with one column per language in sorted order.

    `typical` holds each language's mean log probability per trigram on its training data.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    typical: np.ndarray

    def log_likelihoods(self, text: str, weight: float = 1.0) -> np.ndarray | None:
        """Return one log-likelihood per language, followed by one for unknown languages.

        Each trigram is weighted by `weight`. An unknown language is modelled as either uniform
        noise or a poor fit to the best known language. Returns None if the text has no letters or
        the model has no languages.
        """
        features, counts = np.unique(_hash_trigrams(text), return_counts=True)
        if not (len(features) and self.languages):
            return None
        scores = counts.astype(float) @ self.log_probabilities[features]
        n = counts.sum()
        expected = self.typical[scores.argmax()]
        noise = -np.log(N_FEATURES)
        misfit = (expected - scores.max() / n) / (expected - noise)
        log_odds = MISFIT_SLOPE * (misfit - EVEN_MISFIT) * n / (n + FEW_TRIGRAMS)
        return np.append(
            weight * scores, max(weight * n * noise, weight * scores.max() + log_odds)
        )


def language_code(tag: ColumnOrName) -> Column:
    """Extract the two- or three-letter language code from a tag like `en-GB`, or null if absent."""
    code = F.regexp_extract(
        F.lower(sanitize_text(tag)), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1
    )
    return F.nullif(code, F.lit(""))


def train_language_model(
    docs: DataFrame, *, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Train a model on the trigrams of all texts with a language code and at least one letter.

    The model has `N_FEATURES` values per language, regardless of corpus size. Rows with a null or
    invalid code, or with a null or empty text, are skipped. Long texts are not truncated, rows are
    not deduplicated, and other columns are ignored. Empty input gives a model with no languages.
    """
    labelled = docs.select(
        language_code(language_column).alias("language"),
        sanitize_text(text_column).alias("text"),
    ).dropna()
    partial = labelled.mapInArrow(
        _count_trigrams, "language string, feature bigint, n bigint"
    )
    totals = partial.groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages, lang_indices = np.unique(
        totals["language"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((N_FEATURES, len(languages)))
    counts[totals["feature"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    # Give unseen trigrams the same probability in every language, so noise favours none of them.
    probs = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / N_FEATURES
    mean_log_probs = (counts * np.log(probs)).sum(axis=0) / counts.sum(axis=0)
    return LanguageModel(
        tuple(languages), np.log(probs).astype(np.float32), mean_log_probs
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(N_FEATURES, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            np.add.at(counts[language], _hash_trigrams(text.as_py()), 1)
    for language, n in counts.items():
        features = np.flatnonzero(n)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(features)),
                "feature": features,
                "n": n[features],
            }
        )


def _hash_trigrams(text: str) -> np.ndarray:
    """Return the hashed feature index of each byte trigram centred on a letter byte."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(LETTER_TRANSLATION_TABLE), np.uint8
    )
    data_u32 = data.astype(np.uint32)
    trigrams = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:])[
        data[1:-1] != 32
    ]
    return (trigrams * np.uint32(0x9E3779B1)) >> 16
