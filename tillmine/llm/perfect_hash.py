"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger 2009).

Keys are rows of two random 64-bit words, hashed into buckets of about two keys. Each bucket
stores one displacement that maps its keys to collision-free slots. n keys map to exactly the
slots 0..n-1, using 16 bits per key.
"""

from __future__ import annotations

import numpy as np

from tillmine.llm.hashing import splitmix64_mix

DISPLACEMENT = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, each with one displacement, for `n_keys` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index into the displacement table."""
    return (splitmix64_mix(keys[:, 0]) % np.uint64(bucket_count(n_keys))).astype(
        np.int64
    )


def slot_indices(
    keys: np.ndarray, displacements: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's displacement.

    A displacement is a hash seed or, if negative, the bitwise complement of the slot.
    """
    hashes = splitmix64_mix(
        keys[:, 0] ^ splitmix64_mix(keys[:, 1] + displacements.astype(np.uint64))
    )
    hashed_slots = (hashes % np.uint64(n_keys)).astype(np.int64)
    return np.where(displacements < 0, ~displacements, hashed_slots)


def find_displacements(keys: np.ndarray) -> np.ndarray:
    """Find each bucket's displacement, placing large buckets first while most slots are free."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("A perfect hash needs distinct keys")
    buckets = bucket_indices(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    sorted_keys = keys[np.argsort(buckets)]
    offsets = np.cumsum(sizes) - sizes
    displacements = np.zeros(len(sizes), DISPLACEMENT)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        bucket_ids = np.flatnonzero(sizes == size)
        displacements[bucket_ids] = _place(
            sorted_keys[offsets[bucket_ids, None] + np.arange(size)], occupied
        )
    displacements[sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements


def _place(buckets: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Find collision-free seeds for a batch of equal-sized buckets, updating `occupied` in place."""
    seeds = np.zeros(len(buckets), DISPLACEMENT)
    pending = np.arange(len(buckets))
    size = buckets.shape[1]
    while len(pending):
        slots = slot_indices(
            buckets[pending].reshape(-1, 2), seeds[pending].repeat(size), len(occupied)
        )
        is_first_occurrence = np.zeros(len(slots), bool)
        is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
        collision_free = (
            (is_first_occurrence & ~occupied[slots]).reshape(-1, size).all(axis=1)
        )
        occupied[slots.reshape(-1, size)[collision_free]] = True
        pending = pending[~collision_free]
        seeds[pending] += 1
    return seeds
