"""Plan a Hamming search using the generalised pigeonhole principle (Qin et al. 2018).

Split 64 bits into m partitions and assign each a threshold of at least -1. If the thresholds sum
to d - m + 1, two fingerprints within distance d are within the threshold in some partition, and
partitions with -1 need not be probed. Any such allocation is correct, so each fingerprint uses
the cheapest one according to its estimated candidate counts. Grouping correlated bits
concentrates the skew in a few partitions, which fingerprints in dense clusters can then skip.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64
# Costs of looking up a value and of shuffling a probe, relative to verifying one candidate.
LOOKUP_COST = 6
SHUFFLE_COST = 130
# Approximate cost of a very large bucket, capped because probes skip already connected candidates.
MAX_BUCKET_COST = 1024


def mask_of(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def flips(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all masks with at most `radius` of the given bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array(list(map(mask_of, subsets)), np.int64)


def hamming_distances(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between arrays of signed 64-bit integers."""
    return np.bitwise_count((values ^ other).view(np.uint64))


def count_partitions(n_fingerprints: int, max_distance: int) -> int:
    """Choose a partition count so that each has about `n_fingerprints` possible values."""
    return max(2, min(max_distance, round(BITS / math.log2(max(n_fingerprints, 2)))))


def group_correlated_bits(covariance: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the bit most correlated with each group."""
    stddev = np.sqrt(np.diag(covariance))
    scale = np.outer(stddev, stddev)
    # A constant bit adds no information, so treat it as fully correlated with every other bit.
    affinity = (
        np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0) ** 2
    )
    unassigned, groups = list(range(BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits and a histogram of their values.

    `route_bits` determine which task indexes a value, and `local_bits` are the lookup key within
    that task. The histogram stores counts for the heavy hitters in `heavy_values` and assumes a
    uniform `density` for all other values.
    """

    local_bits: Sequence[int]
    route_bits: Sequence[int]
    heavy_values: np.ndarray
    heavy_counts: np.ndarray
    density: float

    @property
    def mask(self) -> int:
        """The bitmask covering all bits in the partition."""
        return mask_of([*self.local_bits, *self.route_bits])

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate each fingerprint's cost at every threshold from -1 to `max_distance`."""
        n_route_bits = len(self.route_bits)
        width = len(self.local_bits) + len(self.route_bits)
        distances = hamming_distances(
            (fingerprints & self.mask)[:, None], self.heavy_values
        )
        bucket_costs = np.minimum(self.heavy_counts, MAX_BUCKET_COST).astype(np.float32)
        radius_costs = np.zeros((len(fingerprints), max_distance + 2))
        for radius in range(max_distance + 1):
            radius_costs[:, radius + 1] = (distances == radius) @ bucket_costs
            radius_costs[:, radius + 1] += math.comb(width, radius) * (
                self.density + LOOKUP_COST
            )
            radius_costs[:, radius + 1] += (
                math.comb(n_route_bits, radius) * SHUFFLE_COST
            )
        return radius_costs.cumsum(axis=1)


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds, one row per partition, given each partition's `costs`.

    A threshold t uses t + 1 of the d + 1 units that must be allocated. Dynamic programming runs
    over the partitions and the units allocated so far, vectorised across all fingerprints.
    """
    min_costs, backpointers = costs[0], []
    n_fingerprints, n_options = min_costs.shape
    for cost in costs[1:]:
        candidate_costs = np.full((n_fingerprints, n_options, n_options), np.inf)
        for n_units in range(n_options):
            candidate_costs[:, n_units:, n_units] = (
                min_costs[:, : n_options - n_units] + cost[:, n_units, None]
            )
        backpointers.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2)
    allocations = [np.full(n_fingerprints, n_options - 1)]
    for backpointer in reversed(backpointers):
        n_units = backpointer[np.arange(n_fingerprints), allocations[0]]
        allocations = [allocations[0] - n_units, n_units, *allocations[1:]]
    return np.stack(allocations) - 1
