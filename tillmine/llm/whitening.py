"""PCA whitening of embeddings: centre, project onto principal axes, and scale to unit variance.

Vectors are first deduplicated and counted. The covariance is a weighted, centred matrix product
over the distinct vectors. Each distinct vector is whitened once, and the result is joined back on a
128-bit digest. Even a vector shared by a third of all rows is therefore a single row in the fit,
and its duplicates get identical coordinates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.llm.covariance import Moments, weighted_moments
from tillmine.llm.vectors import (
    as_list_array,
    as_matrix,
    filter_finite_vectors,
    is_finite,
    most_common_dimension,
)
from tillmine.runtime.files import SharedFiles
from tillmine.runtime.sizing import join_with_key_counts
from tillmine.runtime.workspace import scratch_space, scratch_table

# A component is treated as noise if its variance is below this fraction of the largest variance,
# or its standard deviation is below this fraction of the norm of the mean.
NOISE_TOLERANCE = 1e-12
MODEL_FILE = "whitener.json"


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening model: `moments` and unit eigenvectors as rows, by descending variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> Whitener:
        """Build a model from the top principal components with variance above the noise floor.

        Signs are normalised so that each component's largest-magnitude element is positive.
        """
        variances, eigenvectors = np.linalg.eigh(moments.covariance)
        mean = moments.sums / max(moments.weight, 1)
        threshold = NOISE_TOLERANCE * variances.max(
            initial=0
        ) + NOISE_TOLERANCE**2 * (mean @ mean)
        top_indices = np.flatnonzero(variances > threshold)[::-1][:n_components]
        components = eigenvectors.T[top_indices]
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(moments, variances[top_indices], components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        centred = vectors - self.moments.sums / max(self.moments.weight, 1)
        return centred @ self.components.T / np.sqrt(self.variances)

    def apply(self, vector: ColumnOrName) -> Column:
        """Whiten a column of any batch or streaming DataFrame, e.g. new queries, without a shuffle.

        The result is null if the vector is null, contains a null or non-finite element, or does not
        match the fitted dimension.
        """
        dimension = len(self.moments.sums)
        vector_col = as_column(vector).cast("array<double>")

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            results = as_list_array(
                self.transform(as_matrix(vectors.drop_null(), dimension))
            )
            return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        valid_vector = F.when(
            is_finite(vector_col) & (F.size(vector_col) == dimension), vector_col
        )
        return F.arrow_udf(whiten_batch, "array<double>")(valid_vector)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model at full precision; fail if `folder` already contains one."""
        state = {
            **self.moments._asdict(),
            "variances": self.variances,
            "axes": self.components,
        }
        payload = json.dumps(
            {name: np.asarray(value).tolist() for name, value in state.items()}
        )
        SharedFiles(spark, folder).publish(MODEL_FILE, payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitener:
        """Load a saved model from `folder`."""
        state = json.loads(SharedFiles(spark, folder).read(MODEL_FILE))
        sums = np.array(state["sums"])
        variances = np.array(state["variances"])
        covariance = np.reshape(state["covariance"], (len(sums), len(sums)))
        components = np.reshape(state["axes"], (len(variances), len(sums)))
        return cls(Moments(state["weight"], sums, covariance), variances, components)


@dataclass(frozen=True)
class WhiteningResult:
    """A fitted `model` and its whitened vectors.

    `identity_error` is the maximum absolute difference between the identity matrix and the
    covariance of the whitened vectors, computed on the output with the same weights as the fit.
    """

    model: Whitener
    identity_error: float
    _whitened: DataFrame
    _embeddings: DataFrame
    _vector_column: str

    def rows(self, *columns: ColumnOrName) -> DataFrame:
        """Return `(*columns, whitened)` for each valid input row, with one value per component."""
        row_struct = F.struct(*columns).alias("row")
        vectors = filter_finite_vectors(
            self._embeddings, self._vector_column, row_struct
        )
        valid_df = vectors.where(F.size("vector") == len(self.model.moments.sums))
        joined = join_with_key_counts(
            valid_df.select("row", _vector_digest()),
            self._whitened,
            ["digest"],
            "copies",
        )
        return joined.select("row.*", F.col("vector").alias("whitened"))


def whiten(
    embeddings: DataFrame,
    n_components: int | None = None,
    *,
    vector_column: str = "embedding",
    count_copies: bool = True,
) -> WhiteningResult:
    """Fit a whitening model with up to `n_components` on all vectors, and transform them.

    If `count_copies` is true, each distinct vector is weighted by its row count. Otherwise each has
    weight 1, so that heavily duplicated content does not bias the components.

    Rows are dropped if the vector is null or empty, contains a null or non-finite element, or does
    not have the most common dimension. Other columns may be null or have any name, and duplicate
    rows are preserved. Zero-variance components are dropped, so a single distinct vector yields no
    components. Components with equal variance form an arbitrary orthogonal basis of their subspace.
    Empty input produces no rows.
    """
    if n_components is not None and n_components < 1:
        raise ValueError(f"n_components must be at least 1, but is {n_components}")
    weight = (
        (F.col("copies") if count_copies else F.lit(1)).cast("double").alias("weight")
    )
    grouped = filter_finite_vectors(embeddings, vector_column).groupBy("vector")
    with scratch_space(embeddings.sparkSession) as materialize:
        distinct = materialize(grouped.agg(F.count("*").alias("copies")))
        dimension, _ = most_common_dimension(distinct, F.sum("copies"))
        distinct = distinct.where(F.size("vector") == dimension)
        model = Whitener.of(
            _compute_moments(distinct.select(weight, "vector"), dimension), n_components
        )
        coordinates = model.apply("vector").alias("vector")
        whitened = scratch_table(
            distinct.select(_vector_digest(), "copies", coordinates)
        )

    identity = np.eye(len(model.components))
    covariance = _compute_moments(
        whitened.select(weight, "vector"), len(identity)
    ).covariance
    identity_error = float(np.abs(covariance - identity).max(initial=0))
    return WhiteningResult(model, identity_error, whitened, embeddings, vector_column)


def _compute_moments(weighted_vectors: DataFrame, dimension: int) -> Moments:
    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["weight"].to_numpy(), as_matrix(batch["vector"], dimension)

    return weighted_moments(weighted_vectors, unpack_batch, dimension)


def _vector_digest() -> Column:
    return F.struct(*(F.xxhash64(F.lit(seed), "vector") for seed in (1, 2))).alias(
        "digest"
    )
