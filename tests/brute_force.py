"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from heapq import nsmallest
from itertools import combinations

import numpy as np


def group_into_baskets(lines):
    """Group `(basket, item)` lines into one item set per basket, skipping nulls."""
    baskets = defaultdict(set)
    for basket, item in lines:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return list(baskets.values())


def itemsets(baskets, min_support):
    """Return all frequent itemsets with their support counts."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    min_count = Fraction(str(min_support)) * len(baskets)
    return {itemset: n for itemset, n in counts.items() if n >= min_count}


def pair_counts(baskets, min_count):
    """Return co-occurrence counts for item pairs found in at least `min_count` baskets."""
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: n for pair, n in counts.items() if n >= min_count}


def top_cooccurring_items(baskets, k, min_count=2):
    """Return `(item, rank, other item, pair count)` for each item's top k co-occurring items."""
    item_counts = Counter(item for basket in baskets for item in basket)
    candidates = defaultdict(list)
    for pair, n in pair_counts(baskets, min_count).items():
        for item, other in (pair, pair[::-1]):
            candidates[item].append((-Fraction(n, item_counts[other]), -n, other))
    return [
        (item, rank, other, -n)
        for item in candidates
        for rank, (_, n, other) in enumerate(nsmallest(k, candidates[item]), 1)
    ]


def groups(baskets, threshold_pct, min_count=2):
    """Return `(item, degree, smallest item in its component, component size)` for every item."""
    item_counts = Counter(item for basket in baskets for item in basket)
    components = {item: {item} for item in item_counts}
    degrees = Counter()
    for (src, dst), n in pair_counts(baskets, min_count).items():
        if 100 * n >= threshold_pct * max(item_counts[src], item_counts[dst]):
            degrees.update((src, dst))
            if dst not in components[src]:
                merged = components[src] | components[dst]
                components.update(dict.fromkeys(merged, merged))
    return [
        (item, degrees[item], min(members), len(members))
        for item, members in components.items()
    ]


def component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    for _ in roots:
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def standardised(points):
    """Return column-wise z-scores, with 0 for a constant column."""
    points = np.asarray(points, float)
    std = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (points - points.mean(axis=0)) / std


def squared_distances(points, centers):
    """Return squared Euclidean distances, with one row per point and one column per center."""
    return np.square(points[:, None] - np.asarray(centers)[None]).sum(axis=2)


def best_inertia(points, k, n_starts=10):
    """Return the lowest inertia over `n_starts` runs of k-means with k-means++ initialization."""
    rng = np.random.default_rng(1)
    inertias = []
    for _ in range(n_starts):
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (weights := squared_distances(points, centers).min(axis=1)).any()
        ):
            centers.append(rng.choice(points, p=weights / weights.sum()))
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centers).argmin(1)
        ):
            centers = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def predict_gaussian_nb(train, labels, test):
    """Predict with Gaussian naive Bayes, scaling features by the training set's statistics."""
    mean = train.mean(axis=0)
    std = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    train = (train - mean) / std
    test = (test - mean) / std
    classes, scores = np.unique(labels), []
    for label in classes:
        class_rows = train[labels == label]
        variance = class_rows.var(axis=0) + 1e-9
        nll_terms = (
            np.log(2 * np.pi * variance)
            + (test - class_rows.mean(axis=0)) ** 2 / variance
        )
        scores.append(np.log(len(class_rows) / len(train)) - nll_terms.sum(axis=1) / 2)
    return classes[np.argmax(scores, axis=0)]


def knn_mutual_information(values, labels, n_trials):
    """Return the unclipped k-NN mutual information estimate, averaged over tie-breaking jitter."""
    values = np.asarray(values, float)
    labels = np.asarray(labels)
    same_class = labels[:, None] == labels[None]
    class_sizes = same_class.sum(axis=1)
    k = np.minimum(3, class_sizes - 1)
    digamma = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    rng = np.random.default_rng(2)
    estimates = []
    for _ in range(n_trials):
        jittered = values + 1e-7 * rng.standard_normal(len(values))
        distances = np.abs(jittered[:, None] - jittered[None])
        radius = np.sort(np.where(same_class, distances, np.inf), axis=1)[
            np.arange(len(k)), k
        ]
        n_within_radius = (distances < radius[:, None]).sum(axis=1)
        terms = digamma[k] - digamma[class_sizes] - digamma[n_within_radius]
        estimates.append(digamma[len(values)] + terms.mean())
    return np.mean(estimates)
