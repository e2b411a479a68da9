"""Find items that co-occur in large baskets, using a branch-and-bound search within one task.

Each item is encoded as a bitmask of its large baskets. A cell's right-side items are sorted by
mask and recursively split into a binary tree. The intersection and union of a node's masks give
lower and upper bounds on the baskets a left-side item can share with any member. Left-side items
traverse the tree as a batch, and each is pruned once the bounds decide the node for it. Pairs are
compared only in the leaves that an item reaches, which avoids an all-pairs comparison.

The module is pickled by value, so executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillmine.operators.kernels import union_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_SCHEMA = (
    "item string, n_item bigint, other string, n_other bigint, n_baskets bigint"
)
LINKS_SCHEMA = "item string, other string, n_links bigint"
LEAF_ITEMS = 8


class NodeVisit(NamedTuple):
    """Left-side rows at a tree node, with bounds that hold for each of its `members`.

    Each row shares between `least` and `most` baskets with a member, and is missing from at least
    `absent` of that member's baskets.
    """

    rows: np.ndarray
    members: np.ndarray
    least: np.ndarray
    most: np.ndarray
    absent: np.ndarray


class SearchCell:
    """Search over one task's rows `(item, n_item, n_twins, needed, bits, earlier_blocks, is_left)`.

    Two items match only if their shared `bits` meet both `needed` thresholds and their
    `earlier_blocks` are disjoint; if those overlap, another cell handles the pair. `n_compared`
    tracks the number of pairs compared.
    """

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("item").combine_chunks().to_batches()[0]
        encoded_items = pc.dictionary_encode(self.table["item"])
        self.names = encoded_items.dictionary
        self.item_no = encoded_items.indices.to_numpy()
        self.sizes = self.table["n_item"].to_numpy()
        self.needed = self.table["needed"].to_numpy().astype(np.int16)
        self.masks, self.earlier = (
            _build_masks(self.table[name]) for name in ("bits", "earlier_blocks")
        )
        self.n_compared = 0

    def all_pairs(self) -> pa.Table:
        """Return all matching left/right item pairs as a `PAIRS_SCHEMA` table."""
        matches = [np.zeros((3, 0), np.int64)]
        for rows, members, shared in self._walk(lambda visit: True):
            row, member = np.nonzero(shared)
            matches.append(np.stack([rows[row], members[member], shared[row, member]]))
        return self._pairs(*np.hstack(matches))

    def best_pairs(self, k: int) -> pa.Table:
        """Return the top `k` matches for each left item as a `PAIRS_SCHEMA` table.

        Matches are ranked by the fraction of their baskets shared, then shared count, then name.
        """
        # Running top k per row, best first, as (fraction, count, negated row index of the match).
        best = np.zeros((3, len(self.sizes), k))

        def may_improve(visit: NodeVisit) -> np.ndarray:
            min_size = np.maximum(
                self.sizes[visit.members].min(), visit.most + visit.absent
            )
            upper_bound = visit.most / min_size, visit.most, -visit.members.min()
            return _is_key_greater(upper_bound, best[:, visit.rows, -1])

        for rows, members, shared in self._walk(may_improve):
            candidates = np.broadcast_arrays(
                shared / self.sizes[members], shared, -members
            )
            improves = _is_key_greater(candidates, best[:, rows, -1:]).any(axis=1)
            merged = np.dstack(
                [best[:, rows[improves]], [part[improves] for part in candidates]]
            )
            order = np.lexsort(-merged[::-1])[None, :, :k]
            best[:, rows[improves]] = np.take_along_axis(merged, order, axis=2)
        rows, ranks = np.nonzero(best[1])
        _, shared, negated_right_rows = best[:, rows, ranks].astype(np.int64)
        return self._pairs(rows, -negated_right_rows, shared)

    def links(self) -> pa.Table:
        """Return link counts and connected components as a `LINKS_SCHEMA` table.

        `n_links` counts the right items matching each left item, weighted by `n_twins`. Individual
        links are not returned; `other` is the first item in the item's connected component.
        """
        weights = self.table["n_twins"].to_numpy()
        ids = self.item_no
        roots = np.arange(len(self.names))
        n_links = np.zeros(len(self.names), np.int64)

        def link_and_prune(visit: NodeVisit) -> np.ndarray:
            rows, members = visit.rows, visit.members
            matches_all = visit.least >= np.maximum(
                self.needed[rows], self.needed[members].max()
            )
            if matches_all.any():
                left_ids = ids[rows[matches_all]]
                right_ids = ids[members]
                self_links = weights[rows[matches_all]] * np.isin(left_ids, right_ids)
                n_links[left_ids] += weights[members].sum() - self_links
                linked_ids = np.append(left_ids, right_ids)
                union_components(
                    roots, linked_ids, np.full(len(linked_ids), linked_ids.min())
                )
            return ~matches_all

        for rows, members, shared in self._walk(link_and_prune):
            is_link = shared > 0
            n_links[ids[rows]] += (is_link * weights[members]).sum(axis=1)
            if np.ptp(roots[ids[np.append(rows[is_link.any(axis=1)], members)]]) == 0:
                continue
            # Members linked to the same row are connected, so each row needs only one edge.
            src, dst = np.nonzero(
                is_link.T.astype(np.float32) @ is_link.astype(np.float32)
            )
            union_components(roots, ids[members[src]], ids[members[dst]])
            has_link = is_link.any(axis=1)
            union_components(
                roots,
                ids[rows[has_link]],
                ids[members[is_link.argmax(axis=1)[has_link]]],
            )
        result = pa.table(
            {"item": self.names, "other": self.names.take(roots), "n_links": n_links}
        )
        return result.filter(np.bincount(roots)[roots] > 1)

    def _walk(
        self, should_descend: Callable[[NodeVisit], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each leaf's left rows, members and shared basket counts (0 for non-matches)."""
        is_left = self.table["is_left"].to_numpy(zero_copy_only=False)
        right, split_ranks = self._sorted(np.flatnonzero(~is_left))
        stack = [(0, len(right), np.flatnonzero(is_left))] if len(right) else []
        while stack:
            start, stop, rows = stack.pop()
            visit = self._visit(rows, right[start:stop])
            rows = visit.rows[np.broadcast_to(should_descend(visit), len(visit.rows))]
            if len(rows) and stop - start <= LEAF_ITEMS:
                yield rows, visit.members, self._shared(rows, visit.members)
            elif len(rows):
                # Split near the middle, where adjacent masks differ at the most significant bit.
                margin = (stop - start + 3) // 4
                split = (
                    start
                    + margin
                    + split_ranks[start + margin - 1 : stop - margin].argmax()
                )
                stack += [(split, stop, rows), (start, split, rows)]

    def _sorted(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rows sorted by mask and the rank of each adjacent pair's highest differing bit."""
        words = np.hstack([self.masks[rows], self.earlier[rows]])
        order = np.lexsort([self.sizes[rows], *words.T])
        _, top_bits = np.frexp(words[order[1:]] ^ words[order[:-1]])
        ranks = (top_bits > 0) * (top_bits + 128 * np.arange(words.shape[1]))
        return rows[order], ranks.max(axis=1)

    def _visit(self, rows: np.ndarray, members: np.ndarray) -> NodeVisit:
        """Compute a node's overlap bounds, pruning rows that cannot match any member."""
        n_bits = np.bitwise_count(self.masks[members]).sum(axis=1, dtype=np.int64)
        baskets = _intersection_and_union(self.masks[members])
        lower, upper = _count_shared_bits(baskets, self.masks[rows])
        all_seen, any_seen = (
            _count_shared_bits(
                _intersection_and_union(self.earlier[members]), self.earlier[rows]
            )
            > 0
        )
        n_missing = int(np.bitwise_count(baskets[0]).sum()) - lower
        upper = np.minimum(upper, n_bits.max() - n_missing)
        absent = n_missing + (self.sizes[members] - n_bits).min()
        keep = ~all_seen & (
            upper >= np.maximum(self.needed[rows], self.needed[members].min())
        )
        return NodeVisit(
            rows[keep], members, (lower * ~any_seen)[keep], upper[keep], absent[keep]
        )

    def _shared(self, rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        self.n_compared += len(rows) * len(members)
        # NumPy is much faster with the long axis last.
        shared = _count_shared_bits(self.masks[members], self.masks[rows])
        is_match = (shared >= self.needed[members, None]) & (
            shared >= self.needed[rows]
        )
        is_match &= _count_shared_bits(self.earlier[members], self.earlier[rows]) == 0
        return (
            shared * (is_match & (self.item_no[members, None] != self.item_no[rows]))
        ).T

    def _pairs(
        self, left: np.ndarray, right: np.ndarray, shared: np.ndarray
    ) -> pa.Table:
        items, sizes = self.table["item"], self.sizes
        columns = [
            items.take(left),
            sizes[left],
            items.take(right),
            sizes[right],
            shared,
        ]
        return pa.table(
            columns, names=["item", "n_item", "other", "n_other", "n_baskets"]
        )


def _build_masks(lists: pa.ListArray) -> np.ndarray:
    """Encode each list as a row of 64-bit words, with one bit per distinct value in any list."""
    values, bits = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    masks = np.zeros((len(lists), -(-len(values) // 64)), np.uint64)
    rows = pc.list_parent_indices(lists).to_numpy()
    np.bitwise_or.at(masks, (rows, bits // 64), 1 << (bits % 64).astype(np.uint64))
    return masks


def _intersection_and_union(masks: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_and.reduce(masks), np.bitwise_or.reduce(masks)])


def _count_shared_bits(masks: np.ndarray, other_masks: np.ndarray) -> np.ndarray:
    """Return the pairwise counts of bits set in both `masks` and `other_masks`."""
    shared = np.zeros((len(masks), len(other_masks)), np.int16)
    for word in np.flatnonzero(masks.any(axis=0) & other_masks.any(axis=0)):
        shared += np.bitwise_count(masks[:, word, None] & other_masks[:, word])
    return shared


def _is_key_greater(key: tuple, other: np.ndarray) -> np.ndarray:
    """Return whether the three-part `key` is lexicographically greater than `other`."""
    tail_greater = (key[1] > other[1]) | (key[1] == other[1]) & (key[2] > other[2])
    return (key[0] > other[0]) | (key[0] == other[0]) & tail_greater
