"""Binary decision trees on categorical features, grown level by level.

Each level takes one aggregation and no join: rows are routed to their nodes by comparing values,
and counted per node, feature value and class. Unlike MLlib's trees, these are deterministic,
accept features with any number of values, and keep sibling leaves that predict alike.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.functions.impurity import validate_criterion, impurity
from tillmine.functions.lookups import array_literal
from tillmine.functions.numbers import percent
from tillmine.operators.columns import all_present, type_name
from tillmine.operators.counting import class_sizes, count_feature_values
from tillmine.operators.cuts import Cut, CutSearch
from tillmine.operators.encoding import Codebook
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.sizing import SizedFrame, local_table, lookup_join

ROOT = 1
# Limits the number of nodes a fitted tree holds in memory and in its routing arrays.
DEPTH_LIMIT = 12


@dataclass(frozen=True)
class Node:
    """A tree node. Node i has left child 2i (`code <= threshold`) and right child 2i + 1."""

    node_id: int
    class_counts: tuple[int, ...]
    feature: str | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        """The number of splits between the root and this node."""
        return self.node_id.bit_length() - 1

    @property
    def n(self) -> int:
        """The number of training rows that reach this node."""
        return sum(self.class_counts)

    @property
    def n_correct(self) -> int:
        """The number of training rows in this node's majority class."""
        return max(self.class_counts)

    @property
    def majority(self) -> int:
        """The index of the majority class. Ties resolve to the lowest index."""
        return self.class_counts.index(self.n_correct)

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no split."""
        return self.feature is None


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree and the codebook that encodes its features."""

    codebook: Codebook
    criterion: str
    classes: tuple[Any, ...]
    class_type: str
    nodes: Mapping[int, Node]

    @classmethod
    def load(cls, model_df: DataFrame, codebook_df: DataFrame) -> DecisionTree:
        """Load a tree from its `model_table` and codebook table."""
        features, criterion, classes, node_rows = model_df.first()
        nodes = {
            n: Node(n, tuple(counts), feature, threshold)
            for n, counts, feature, threshold in node_rows
        }
        class_type = model_df.schema["classes"].dataType.elementType.simpleString()
        return cls(
            Codebook.load(codebook_df, features),
            criterion,
            tuple(classes),
            class_type,
            nodes,
        )

    def model_table(self) -> DataFrame:
        """Serialize the tree to a single-row DataFrame, excluding the codebook table."""
        nodes = [asdict(node) for node in self.nodes.values()]
        schema = (
            f"features array<string>, criterion string, classes array<{self.class_type}>, nodes "
            "array<struct<node_id:int,class_counts:array<bigint>,feature:string,threshold:double>>"
        )
        row = (self.codebook.features, self.criterion, self.classes, nodes)
        return local_table(self.codebook.table.frame.sparkSession, [row], schema).frame

    @property
    def leaves(self) -> list[Node]:
        """The nodes without a split."""
        return [node for node in self.nodes.values() if node.is_leaf]

    @property
    def class_sizes(self) -> dict[Any, int]:
        """The number of training rows of each class."""
        return (
            dict(zip(self.classes, self.nodes[ROOT].class_counts)) if self.nodes else {}
        )

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())

    @property
    def train_accuracy(self) -> float | None:
        """The fraction of training rows classified correctly."""
        return (
            sum(leaf.n_correct for leaf in self.leaves) / self.n_train
            if self.nodes
            else None
        )

    def cut_at(self, max_depth: int) -> DecisionTree:
        """Return a copy truncated to `max_depth`. Training is greedy, so this matches a refit."""
        nodes = {
            node_id: (
                node if node.depth < max_depth else Node(node_id, node.class_counts)
            )
            for node_id, node in self.nodes.items()
            if node.depth <= max_depth
        }
        return replace(self, nodes=nodes)

    def count_of(self, label: Any) -> Column:
        """Return a `node_table` expression for the number of training rows with this label."""
        if label in self.classes:
            return F.col("class_counts")[self.classes.index(label)]
        return F.col("n") * 0

    def node_table(self) -> SizedFrame:
        """Return one row per node with its split, counts, impurity, prediction and confidence."""
        rows = [
            (
                node.node_id,
                node.depth,
                node.feature,
                node.threshold,
                node.n,
                list(node.class_counts),
                self.classes[node.majority],
                node.n_correct,
            )
            for node in self.nodes.values()
        ]
        schema = (
            "node_id int, depth int, feature string, threshold double, n bigint, "
            f"class_counts array<bigint>, prediction {self.class_type}, n_correct bigint"
        )
        nodes = local_table(self.codebook.table.frame.sparkSession, rows, schema)
        metrics = {
            "impurity": impurity("class_counts", "n", self.criterion),
            "confidence_pct": percent("n_correct", "n"),
        }
        return nodes.derive(nodes.frame.withColumns(metrics))

    def route(self, df: DataFrame) -> DataFrame:
        """Add each row's leaf as `node_id`, or null if any feature value is missing or unseen."""
        code_cols = {feature: f"_code_{feature}" for feature in self.codebook.features}
        encoded = self.codebook.encode(df, code_cols)
        splits = {
            node_id: (
                self.codebook.features.index(node.feature),
                math.floor(node.threshold),
            )
            for node_id, node in self.nodes.items()
            if not node.is_leaf
        }
        routed = _with_node(encoded, "node_id", list(code_cols.values()), splits, "int")
        leaf_id = F.when(all_present(routed, code_cols.values()), F.col("node_id"))
        return routed.withColumn("node_id", leaf_id).drop(*code_cols.values())

    def score(self, df: DataFrame, positive: Any) -> DataFrame:
        """Add each row's leaf `node_id`, `prediction`, `positive_pct` and `confidence_pct`."""
        nodes = self.node_table()
        predictions = nodes.frame.select(
            "node_id",
            "prediction",
            percent(self.count_of(positive), "n").alias("positive_pct"),
            "confidence_pct",
        )
        return lookup_join(self.route(df), nodes.derive(predictions), ["node_id"])


def fit_tree(
    counts: SizedFrame,
    features: Sequence[str],
    label: str,
    criterion: str = "gini",
    max_depth: int = 4,
    min_rows_to_split: int = 2,
) -> DecisionTree:
    """Fit a tree on row counts by features and label, which must have no missing values.

    Each node uses its best split, even with zero gain, unless it is pure, too small or at the
    depth limit. The threshold is the midpoint of the codes on either side of the split. The tree
    is not pruned.
    """
    return fit_trees(
        counts, features, label, [criterion], max_depth, min_rows_to_split
    )[0]


def fit_trees(
    counts: SizedFrame,
    features: Sequence[str],
    label: str,
    criteria: Sequence[str],
    max_depth: int = 4,
    min_rows_to_split: int = 2,
    codebook: Codebook | None = None,
) -> list[DecisionTree]:
    """Fit one tree per criterion as in `fit_tree`, sharing the passes over `counts`.

    Pass a `codebook` to also encode values that do not occur in the training set.
    """
    for criterion in criteria:
        validate_criterion(criterion)
    if not 0 <= max_depth <= DEPTH_LIMIT:
        raise ValueError(
            f"max_depth must lie between 0 and {DEPTH_LIMIT}, but is {max_depth}"
        )
    sizes = class_sizes(counts, label)
    classes = tuple(sizes)
    class_type = type_name(counts.frame, label)
    root = {ROOT: Node(ROOT, tuple(sizes.values()))} if sizes else {}
    partial_trees = [
        _PartialTree(CutSearch(features, label, classes, c), dict(root))
        for c in criteria
    ]
    codebook, _ = run_concurrently(
        counts.frame.sparkSession,
        lambda: codebook or Codebook.fit(counts, features),
        lambda: _grow_trees(counts, partial_trees, max_depth, min_rows_to_split),
    )
    return [
        DecisionTree(
            codebook, criterion, classes, class_type, tree.with_thresholds(codebook)
        )
        for criterion, tree in zip(criteria, partial_trees)
    ]


@dataclass
class _PartialTree:
    """A tree being trained, with splits defined on raw feature values rather than codes."""

    search: CutSearch
    nodes: dict[int, Node]
    cuts: dict[int, Cut] = field(default_factory=dict)

    def open_ids(self, depth: int, min_rows: int) -> set[int]:
        """Return the IDs of the nodes at `depth` that are impure and large enough to split."""
        level = (node for node in self.nodes.values() if node.depth == depth)
        return {
            node.node_id
            for node in level
            if node.n >= min_rows and node.n_correct < node.n
        }

    def route(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's current leaf ID as `output_col`."""
        splits = {
            node_id: (cut.feature_no, cut.low) for node_id, cut in self.cuts.items()
        }
        return _with_node(df, output_col, self.search.features, splits, "string")

    def split(self, node_id: int, cut: Cut) -> None:
        """Record a node's split and create its two children."""
        self.cuts[node_id] = cut
        left = cut.left_counts
        right = tuple(
            total - n_left
            for total, n_left in zip(self.nodes[node_id].class_counts, left)
        )
        for child_id, class_counts in ((2 * node_id, left), (2 * node_id + 1, right)):
            self.nodes[child_id] = Node(child_id, class_counts)

    def with_thresholds(self, codebook: Codebook) -> dict[int, Node]:
        """Return the nodes with their split features and encoded thresholds set."""
        codes = codebook.codes_of(
            (self._feature(cut), value)
            for cut in self.cuts.values()
            for value in (cut.low, cut.high)
        )
        nodes = dict(self.nodes)
        for node_id, cut in self.cuts.items():
            feature = self._feature(cut)
            threshold = (codes[feature, cut.low] + codes[feature, cut.high]) / 2
            nodes[node_id] = replace(
                nodes[node_id], feature=feature, threshold=threshold
            )
        return nodes

    def _feature(self, cut: Cut) -> str:
        return self.search.features[cut.feature_no]


def _grow_trees(
    counts: SizedFrame, trees: Sequence[_PartialTree], max_depth: int, min_rows: int
) -> None:
    """Grow the trees in place, sharing one histogram per level across all of them."""
    features = trees[0].search.features
    label = trees[0].search.label
    node_cols = [f"_node_{index}" for index in range(len(trees))]
    for depth in range(max_depth):
        if not any(tree.open_ids(depth, min_rows) for tree in trees):
            return
        routed = counts.frame
        for node_col, tree in zip(node_cols, trees):
            routed = tree.route(routed, node_col)
        shared_histogram = count_feature_values(
            counts.derive(routed), features, *node_cols, label
        )
        for node_col, tree in zip(node_cols, trees):
            histogram = shared_histogram.with_columns(node_id=F.col(node_col))
            best_cuts = tree.search.best_cuts(histogram)
            for node_id in sorted(best_cuts.keys() & tree.open_ids(depth, min_rows)):
                tree.split(node_id, best_cuts[node_id])


def _with_node(
    df: DataFrame,
    output_col: str,
    feature_cols: Sequence[str],
    splits: Mapping[int, tuple[int, Any]],
    value_type: str,
) -> DataFrame:
    """Route each row to a leaf and add its node ID as `output_col`.

    `splits` maps a node ID to an index into `feature_cols` and the largest value that goes left.
    Splits are looked up in arrays, so the generated code grows with depth rather than node count.
    """
    max_node_id = max(splits, default=0)
    feature_indices, thresholds = zip(
        *(splits.get(node_id, (None, None)) for node_id in range(max_node_id + 1))
    )
    node = F.col(output_col)
    value = F.get("_values", F.get(array_literal(feature_indices, "int"), node))
    goes_right = value > F.get(array_literal(thresholds, value_type), node)
    next_node = F.coalesce(2 * node + goes_right.cast("int"), node)
    values = F.array(*(F.col(column).cast(value_type) for column in feature_cols))
    df = df.withColumns({"_values": values, output_col: F.lit(ROOT)})
    for _ in range(max_node_id.bit_length()):
        df = df.withColumn(output_col, next_node)
    return df.drop("_values")
