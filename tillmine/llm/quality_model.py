"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document, `weak_labels` estimates their accuracies, and the
resulting soft labels train a logistic regression on hashed features. Unlike the heuristics, the
trained scorer never abstains.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmine.functions import ColumnOrName
from tillmine.llm.documents import apply_text_udf
from tillmine.llm.hashing import splitmix64_mix, word_hashes
from tillmine.llm.signals import ratio, text_counts
from tillmine.llm.weak_labels import GOOD, JUNK, LabelModel, fit_label_model
from tillmine.runtime.workspace import new_run_folder

N_FEATURES = 1 << 16
# Maps bytes to shapes: uppercase to A, lowercase and non-ASCII to a, digits to 0, others unchanged.
SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
# The schema MLlib uses to store a sparse vector in Parquet.
SPARSE_VECTOR_SCHEMA = (
    "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
)
TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("posterior", "double")


def default_labellers() -> dict[str, Column]:
    """Return labelling functions for prose based on `signals` counts; each abstains if uncertain."""
    n_words = F.col("n_words")
    punctuation_ratio = ratio("sentence_marks")
    is_plain_text = (ratio("symbols") < 0.02) & (ratio("capitals") < 0.1)
    junk_rules = {
        "symbol_heavy": ratio("symbols") > 0.1,
        "few_letters": (n_words >= 20) & (ratio("non_letters") > 0.11),
        "shouting": (n_words >= 5) & (ratio("capitals") > 0.3),
        "over_punctuated": (n_words >= 20) & (punctuation_ratio > 0.5),
        "unpunctuated": (n_words >= 100) & (punctuation_ratio < 0.005),
        "odd_word_length": (n_words >= 20) & ~ratio("word_length").between(3, 7.5),
        "repeated_phrases": ratio("repeated_words") > 0.5,
        "repeated_lines": ratio("duplicate_lines") > 0.3,
        "tiny_vocabulary": (n_words >= 50)
        & (F.col("n_distinct_words") < 3 * F.sqrt(n_words)),
    }
    good_rules = {
        "regular_sentences": punctuation_ratio.between(0.03, 0.2)
        & is_plain_text
        & (ratio("repeated_words") < 0.5),
        "varied_words": (ratio("distinct_words") > 0.6) & (ratio("non_letters") < 0.1),
        "plain_and_fresh": (n_words > 0)
        & is_plain_text
        & (ratio("repeated_words") < 0.2),
    }
    votes = {name: F.when(condition, JUNK) for name, condition in junk_rules.items()}
    return votes | {
        name: F.when(condition, GOOD) for name, condition in good_rules.items()
    }


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer and the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is good quality, or 0 if it has no words."""
        weights, intercept = self.weights, self.intercept

        def predict_probability(value: str) -> float:
            indices, values = _extract_features(value)
            log_odds = intercept + float(weights[indices] @ values)
            return (1 + math.tanh(log_odds / 2)) / 2 if len(indices) else 0.0

        return apply_text_udf(predict_probability, "double", text)


def train_quality_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    labellers: Mapping[str, Column] | None = None,
    sample_size: int = 20_000,
    regularization: float = 1e-4,
    seed: int = 42,
) -> QualityModel:
    """Estimate the labellers' accuracies on all rows, and fit the scorer on a bounded sample.

    Texts are sampled by a seeded hash and deduplicated, so the sample has at most about
    `sample_size` rows regardless of duplicates. Each example is used as both a good and a junk
    instance in the regression, weighted by its posterior.

    The label model uses every row, including duplicates. Null, empty and blank texts are excluded
    only from the scorer's training set. Texts are never truncated, and other columns are ignored.
    With no training examples, as with empty input, every text with words scores 0.5.
    """
    labellers = labellers or default_labellers()
    texts_df = docs.select(F.col(text_column).alias("text"))
    label_model = fit_label_model(_with_text_counts(texts_df), labellers)

    sampled_df = texts_df.where(
        F.pmod(F.xxhash64(F.lit(seed), "text"), texts_df.count() or 1) < sample_size
    )
    examples_df = _with_text_counts(sampled_df.distinct()).where(F.col("n_words") > 0)
    path = new_run_folder(docs.sparkSession, "examples")
    examples_df.select(
        apply_text_udf(_to_sparse_vector, SPARSE_VECTOR_SCHEMA, "text").alias(
            "features"
        ),
        label_model.posterior(labellers).alias("posterior"),
    ).write.parquet(path)
    training_df = docs.sparkSession.read.schema(TRAINING_SCHEMA).parquet(path)
    return QualityModel(*_fit_scorer(training_df, regularization), label_model)


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return `(doc_id, score, kept)` for each row, without a shuffle; `min_score` is inclusive.

    Null and empty texts score 0, and texts are never truncated. Rows with null or duplicate ids
    are preserved. Empty input gives empty output.
    """
    scored_df = docs.select(
        F.col(id_column).alias("doc_id"), model.score(text_column).alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= min_score)


def _with_text_counts(texts_df: DataFrame) -> DataFrame:
    return texts_df.select("text", text_counts("text").alias("counts")).select(
        "text", "counts.*"
    )


def _fit_scorer(
    examples_df: DataFrame, regularization: float
) -> tuple[np.ndarray, float]:
    if examples_df.isEmpty():
        return np.zeros(N_FEATURES), 0.0
    # Clip the posterior so that both classes have non-zero weight.
    good_weight = F.least(F.greatest("posterior", F.lit(1e-3)), F.lit(1 - 1e-3))
    weighted_df = examples_df.select(
        "features",
        F.posexplode(F.array(1 - good_weight, good_weight)).alias("label", "weight"),
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=regularization, standardization=False, maxIter=60
    )
    parallelism = examples_df.sparkSession.sparkContext.defaultParallelism
    model = regression.fit(weighted_df.coalesce(parallelism))
    return model.coefficients.toArray(), model.intercept


def _to_sparse_vector(text: str) -> tuple:
    return 0, N_FEATURES, *_extract_features(text)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed features for words, byte shape trigrams and log2 word frequency bins.

    Each value is the square root of the feature's relative frequency within its feature family,
    which normalises for text length.
    """
    data = text.encode()
    words, word_counts = np.unique(word_hashes(data.split()), return_counts=True)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0)
    shapes = np.frombuffer(
        b" " + data.translate(SHAPE_TRANSLATION_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    trigrams, trigram_counts = np.unique(
        shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:], return_counts=True
    )
    bin_counts = np.bincount(np.log2(word_counts).astype(int), word_counts)
    bin_ids = np.arange(len(bin_counts), dtype=np.uint64) + (1 << 24)

    hashes = np.concatenate(
        [words, splitmix64_mix(np.concatenate([trigrams, bin_ids]))]
    )
    frequencies = np.concatenate(
        [
            word_counts / word_counts.sum(),
            trigram_counts / trigram_counts.sum(),
            bin_counts / word_counts.sum(),
        ]
    )
    indices, inverse = np.unique(
        (hashes % N_FEATURES).astype(np.int32), return_inverse=True
    )
    return indices, np.sqrt(np.bincount(inverse, frequencies))
