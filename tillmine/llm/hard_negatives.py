"""Exact hard negative mining for contrastive training, using columnar scans (`bond`).

A hard negative scores almost as well against an anchor as a positive does, but not so well that it
is likely to be a mislabelled positive. Rows and anchors are partitioned into blocks. Each task
scans one row block for one anchor block and returns the local top k of each score window, which
Spark then merges. The first pass finds the positives within each label, and their scores define the
windows that the second pass searches for negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillmine.llm.bond import ColumnarBlock
from tillmine.llm.vectors import as_matrix, filter_finite_vectors, most_common_dimension
from tillmine.operators.ordering import top_k
from tillmine.operators.tiles import split_into_cells, with_cells
from tillmine.runtime.workspace import scratch_table

# Number of values budgeted for each search result when sizing anchor blocks.
RESULT_VALUES = 4


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining `n_positives` per anchor and `n_negatives` per positive.

    A negative scores between `low_percent` and `high_percent` of the positive's score, inclusive.
    Each row block, and each anchor block including its results, holds about `block_values` values.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.block_values) < 1:
            raise ValueError(
                f"Need at least one positive, negative and block value: {self}"
            )
        if self.low_percent > self.high_percent:
            raise ValueError(
                f"{self.low_percent}% to {self.high_percent}% is an empty window"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Find the top positives for each anchor and the hard negatives for each positive.

    Returns `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`.

    A row's score is its inner product with the anchor. Positives are the top-scoring other rows
    with the anchor's label. Negatives are the top-scoring rows with a different label within a
    positive's score window, with `rank` starting at 1. Scores are doubles, and are exact for
    integers as long as they stay below 2 ** 46.

    A row is excluded if its label is null, or if its vector is null or empty, contains a null or
    non-finite value, or does not have the most common dimension. Ties are broken by ascending id,
    nulls last. Rows are not deduplicated, so a duplicate of the anchor counts as a positive. A
    positive with a negative score has an empty window. Other columns are ignored, and the result is
    empty if there are no rows or no anchors.
    """
    columns = (F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    valid = filter_finite_vectors(
        embeddings, vector_column, *columns, is_anchor.alias("is_anchor")
    )
    numbered = valid.dropna(subset="label").withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    rows = scratch_table(numbered)
    dimension, n_rows, n_anchors = most_common_dimension(
        rows, F.count("*"), F.count_if("is_anchor")
    )
    rows = rows.where(F.size("vector") == dimension)
    anchors = scratch_table(rows.where("is_anchor"))
    grid = _Grid.of(rows, dimension, n_rows, n_anchors, config)

    unbounded_anchors = anchors.withColumn("windows", F.lit([[-math.inf, math.inf]]))
    positives = scratch_table(
        grid.search(unbounded_anchors, config.n_positives, same_label=True)
    )
    bounds = (
        F.col("score") * pct / 100 for pct in (config.low_percent, config.high_percent)
    )
    ranked_bounds = F.sort_array(
        F.collect_list(F.struct("rank", F.array(*bounds).alias("ends")))
    )
    windows = positives.groupBy("row_no").agg(ranked_bounds["ends"].alias("windows"))
    negatives = grid.search(
        anchors.join(windows, "row_no"), config.n_negatives, same_label=False
    )

    positive_pairs = positives.selectExpr(
        "row_no", "rank AS window", "id AS positive_id", "score AS positive_score"
    ).join(anchors.selectExpr("row_no", "id AS anchor_id"), "row_no")
    return negatives.join(positive_pairs, ["row_no", "window"]).selectExpr(
        *("anchor_id", "positive_id", "rank", "id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


@dataclass(frozen=True)
class _Grid:
    """The rows to search, with the block counts and sizes used to partition rows and anchors."""

    rows: DataFrame
    dimension: int
    n_row_blocks: int
    n_anchor_blocks: int
    block_rows: int
    block_anchors: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        dimension: int,
        n_rows: int,
        n_anchors: int,
        config: MiningConfig,
    ) -> _Grid:
        """Build a grid whose blocks each fit in a task.

        Extra row blocks are added to use idle cores, as long as the replicated anchors do not
        outnumber the rows.
        """
        values_per_anchor = (
            dimension + RESULT_VALUES * config.n_positives * config.n_negatives
        )
        n_anchor_blocks = max(
            1, math.ceil(n_anchors * values_per_anchor / config.block_values)
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        min_row_blocks = min(n_cores // n_anchor_blocks, n_rows // max(n_anchors, 1))
        n_row_blocks = max(
            1, math.ceil(n_rows * dimension / config.block_values), min_row_blocks
        )
        block_sizes = n_rows // n_row_blocks + 1, n_anchors // n_anchor_blocks + 1
        return cls(rows, dimension, n_row_blocks, n_anchor_blocks, *block_sizes)

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` rows per anchor and window as `(row_no, window, id, score, rank)`."""
        combined = anchors.unionByName(self.rows, allowMissingColumns=True).drop(
            "is_anchor"
        )
        dimension = self.dimension
        id_type = combined.schema["id"].dataType.simpleString()
        local_top_k = self._cells(combined, same_label).applyInArrow(
            lambda cell: _search_cell(cell, dimension, k, same_label),
            f"row_no bigint, window int, id {id_type}, score double",
        )
        order = [F.desc("score"), F.asc_nulls_last("id")]
        return top_k(local_top_k, k, "rank", order, ["row_no", "window"])

    def _cells(self, combined: DataFrame, same_label: bool) -> GroupedData:
        """Group into one cell per anchor block and row block, within each label if `same_label`.

        Cells are compute-heavy for their size, so the partition count is set explicitly to prevent
        coalescing.
        """
        is_anchor = F.col("windows").isNotNull()
        row_hash = F.xxhash64("row_no")
        n_partitions = int(
            combined.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if same_label:
            row_weight = 1 / F.when(is_anchor, self.block_anchors).otherwise(
                self.block_rows
            )
            cells = split_into_cells(
                combined, ["label"], is_anchor, row_hash, row_weight
            )
            return cells.repartition(n_partitions, "label", "cell").groupBy(
                "label", "cell"
            )
        shape = self.n_anchor_blocks, self.n_row_blocks
        cells = with_cells(combined, is_anchor, row_hash, *shape)
        return cells.repartitionById(
            min(math.prod(shape), n_partitions), "cell"
        ).groupBy("cell")


def _search_cell(cell: pa.Table, dimension: int, k: int, same_label: bool) -> pa.Table:
    """Return a cell's top `k` rows per anchor and window; anchors have non-null `windows`."""
    cell = cell.sort_by("id").combine_chunks().to_batches()[0]
    vectors = as_matrix(cell["vector"], dimension)
    numbers = cell["row_no"].to_numpy()
    labels = pc.dictionary_encode(cell["label"]).indices.to_numpy()
    is_anchor = cell["windows"].is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(~is_anchor)
    hit_groups = []
    hit_indices = [np.zeros(0, int)]
    scores = [np.zeros(0)]
    if len(rows):
        block = ColumnarBlock(vectors[rows])
        row_labels = labels[rows]
        row_numbers = numbers[rows]
        for anchor in np.flatnonzero(is_anchor):
            candidate_mask = (row_labels == labels[anchor]) == same_label
            candidate_mask &= row_numbers != numbers[anchor]
            windows = np.array(cell["windows"][anchor].as_py())
            results = block.search(vectors[anchor], candidate_mask, windows, k)
            for window, (top_indices, top_scores) in enumerate(results, 1):
                hit_groups.append((anchor, window, len(top_indices)))
                hit_indices.append(rows[top_indices])
                scores.append(top_scores)
    anchors, windows, n_hits = np.array(hit_groups, np.int32).reshape(-1, 3).T
    return pa.table(
        {
            "row_no": cell["row_no"].take(anchors.repeat(n_hits)),
            "window": windows.repeat(n_hits),
            "id": cell["id"].take(np.concatenate(hit_indices)),
            "score": np.concatenate(scores),
        }
    )
