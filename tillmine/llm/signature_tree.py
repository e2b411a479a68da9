"""Signature trees: find all similar set pairs within a task using dual-tree traversal.

Each leaf stores a set's size and a bitmap with one bit per shingle shared with another set in the
task. An internal node stores the OR of its children's bitmaps and the range of their sizes. The
overlap of two nodes' bitmaps is an upper bound on the overlap of any two sets below them, so most
pairs are pruned near the root. For two leaves, the bound is the exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmine.operators.kernels import union_components

FANOUT = 4
# Node pairs are tested in chunks of about this many bitmap words.
CHUNK_WORDS = 1 << 17


class TreeLevel(NamedTuple):
    """The nodes of one tree level; node i's children start at `FANOUT * i` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the tree levels bottom-up. Requires between 1 and `FANOUT ** height` leaves."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    for _ in range(height):
        children = levels[-1]
        offsets = np.arange(0, len(children.bitmaps), FANOUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(children.bitmaps, offsets),
                np.minimum.reduceat(children.smallest, offsets),
                np.maximum.reduceat(children.largest, offsets),
            )
        )
    return levels


def find_similar_leaves(
    left: list[TreeLevel], right: list[TreeLevel], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the leaf pairs with a Jaccard similarity of at least `percent`.

    A self-join (`left is right`) yields each pair of distinct leaves once.
    """
    chunk_size = max(1, CHUNK_WORDS // left[0].bitmaps.shape[1])
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        is_candidate = _may_be_similar(left[height], right[height], a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b
            continue
        a_offsets, b_offsets = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        a = (FANOUT * a[:, None] + a_offsets).ravel()
        b = (FANOUT * b[:, None] + b_offsets).ravel()
        is_valid = (a < len(left[height - 1].bitmaps)) & (
            b < len(right[height - 1].bitmaps)
        )
        if left is right:
            is_valid &= a < b if height == 1 else a <= b
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), chunk_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + chunk_size],
                    b[start : start + chunk_size],
                )
            )


def _may_be_similar(
    left: TreeLevel, right: TreeLevel, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    n_shared = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(n_shared, np.minimum(left.largest[a], right.largest[b]))
    min_union = left.smallest[a] + right.smallest[b] - max_overlap
    return 100 * max_overlap >= percent * min_union


def link_sets(sets: pa.Table, percent: int) -> pa.Table:
    """Link similar sets, comparing `is_left` sets with the rest, or all pairs if `is_diagonal`.

    Each set has a `node` id, its `shingles` and a `copies` count. Instead of an edge list, return
    one `(node, root, n_links)` row per linked set. `root` is the smallest node in its connected
    component, and `n_links` is the sum of its neighbours' copies. Pairs whose `earlier_blocks`
    intersect are counted in an earlier block and excluded from `n_links` here.
    """
    sets = sets.sort_by("node")
    nodes = sets["node"].to_numpy()
    copies = sets["copies"].to_numpy()
    earlier_blocks, _ = _shared_bitmaps(sets["earlier_blocks"].combine_chunks())
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for a, b in _find_similar_rows(sets, percent):
        union_components(roots, a, b)
        is_new = ~(earlier_blocks[a] & earlier_blocks[b]).any(axis=1)
        np.add.at(n_links, a[is_new], copies[b[is_new]])
        np.add.at(n_links, b[is_new], copies[a[is_new]])
    is_linked = np.bincount(roots)[roots] > 1
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        is_linked
    )


def _find_similar_rows(
    sets: pa.Table, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles = sets["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    bitmaps, first_bits = _shared_bitmaps(shingles)
    # Similar sets tend to have the same first bit, so this order keeps internal bitmaps sparse.
    order = np.lexsort((sizes, first_bits))
    is_left = sets["is_left"].to_numpy()[order]
    height = max(1, int(np.ceil(np.log2(len(sets)) / np.log2(FANOUT))))
    sides = (
        [order] if sets["is_diagonal"][0].as_py() else [order[is_left], order[~is_left]]
    )
    if all(len(rows) for rows in sides):
        trees = [build_tree(bitmaps[rows], sizes[rows], height) for rows in sides]
        for a, b in find_similar_leaves(trees[0], trees[-1], percent):
            yield sides[0][a], sides[-1][b]


def _shared_bitmaps(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap over values found in at least two sets, and its first set bit."""
    _, value_ids, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[value_ids]
    n_bits = np.count_nonzero(counts > 1)
    bits = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())[
        is_shared
    ]
    bitmaps = np.zeros((len(sets), n_bits // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + bits // 64,
        1 << (bits % 64).astype("u8"),
    )
    first_bits = np.full(len(sets), n_bits)
    np.minimum.at(first_bits, rows, bits)
    return bitmaps, first_bits
