"""Tests for hierarchical token budget allocation and document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table
from tillmine.llm.budgets import BudgetLevel, allocate_budgets
from tillmine.llm.documents import row_key
from tillmine.llm.mixing import MixtureConfig, build_mixture, assign_training_order
from tillmine.llm.queries import DOMAIN_WEIGHTS, source_mix
from tillmine.runtime.sizing import local_table


def collect_budgets(spark, sizes, levels, total, max_epochs=1):
    rows = [(list(path), size) for path, size in sizes.items()]
    leaves = local_table(spark, rows, "path array<string>, available bigint")
    allocations = allocate_budgets(leaves, levels, total, max_epochs).frame.collect()
    return {"".join(row.path): row.budget for row in allocations}


def reference_budgets(sizes, weights, budget, prefix=""):
    """Allocate by weight, cap nodes at capacity and redistribute the excess, in exact fractions."""
    if prefix in sizes:
        return {prefix: budget}
    children = {path[: len(prefix) + 1] for path in sizes if path.startswith(prefix)}
    capacity = {
        c: sum(n for path, n in sizes.items() if path.startswith(c)) for c in children
    }
    allocated = dict.fromkeys(children, Fraction(0))
    while (remaining := budget - sum(allocated.values())) and children:
        per_weight = remaining / sum(weights[c[-1]] for c in children)
        allocated |= {
            c: min(capacity[c], allocated[c] + per_weight * weights[c[-1]])
            for c in children
        }
        children = {c for c in children if allocated[c] < capacity[c]}
    return {
        p: n
        for c in allocated
        for p, n in reference_budgets(sizes, weights, allocated[c], c).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    levels = [
        BudgetLevel("domain", {"X": 0}),
        BudgetLevel("lang"),
        BudgetLevel("source"),
    ]
    sizes = {"Aea": 10, "Aeb": 1000, "Afa": 1000, "Bea": 1000, "Xea": 1000}
    expected = {"Aea": 10, "Aeb": 90, "Afa": 100, "Bea": 200, "Xea": 0}
    assert collect_budgets(spark, sizes, levels, 400) == expected
    expected = {"Aea": 20, "Aeb": 40, "Afa": 60, "Bea": 280, "Xea": 0}
    assert (
        collect_budgets(
            spark, sizes | {"Aeb": 20, "Afa": 30}, levels, 400, max_epochs=2
        )
        == expected
    )


def test_large_budgets_sum_to_total_and_match_reference(large_scale_spark):
    rng = random.Random(0)
    weights = {name: rng.randint(1, 9) for name in "ABCwxyz"}
    sizes = {
        d + s: rng.randint(1, 10 ** rng.randint(11, 13)) for d in "ABC" for s in "wxyz"
    }
    total = sum(sizes.values()) // 3
    actual = collect_budgets(
        large_scale_spark,
        sizes,
        [BudgetLevel("a", weights), BudgetLevel("b", weights)],
        total,
    )
    assert sum(actual.values()) == total
    assert all(
        abs(actual[p] - n) < 2
        for p, n in reference_budgets(sizes, weights, total).items()
    )


def test_each_leaf_selects_prefix_of_seeded_epoch_order(spark):
    rows = [
        (n, "x" * (1 + n % 9), "en", "small" if n < 40 else "large") for n in range(400)
    ]
    docs = table(spark, rows)

    def run_selection(documents, total, seed=1):
        config = MixtureConfig([BudgetLevel("source")], total_tokens=total, seed=seed)
        return build_mixture(documents, config, F.length("text")).selection().collect()

    selected = run_selection(docs, 1000)
    for source, n_docs, counts in (("small", 40, {2, 3}), ("large", None, {1})):
        source_rows = [row for row in selected if row.path == [source]]
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert 500 - 9 < sum(row.n_tokens for row in source_rows) <= 500
        assert set(doc_counts.values()) == counts and n_docs in (None, len(doc_counts))
    baseline, larger, reseeded = (
        {(row.doc_id, row.epoch) for row in result}
        for result in (
            selected,
            run_selection(docs.repartition(5), 1100),
            run_selection(docs, 1000, seed=2),
        )
    )
    assert baseline < larger and baseline != reseeded


def test_selection_and_training_order_match_sequential_reference(spark):
    rows = [
        (n, "x" * (1 + n % 9), "en", "small" if n < 40 else "large") for n in range(400)
    ]
    docs = table(spark, rows)
    key = row_key("doc_id", "text")
    hashes = F.array(
        *(F.xxhash64(F.lit(1), F.lit(epoch).cast("long"), key) for epoch in range(4))
    )
    hashed = docs.select(
        "source", "doc_id", F.length("text"), F.posexplode(hashes)
    ).collect()
    expected = []
    for source in ("small", "large"):
        stream = sorted(
            (e, sort_key, n, size)
            for leaf, n, size, e, sort_key in hashed
            if leaf == source
        )
        totals = accumulate(size for *_, size in stream)
        expected += [row[:3] for row, total in zip(stream, totals) if total <= 500]
    mixture = build_mixture(
        docs,
        MixtureConfig([BudgetLevel("source")], total_tokens=1000, seed=1),
        F.length("text"),
    )
    assert_same_rows(
        mixture.selection().select("epoch", "doc_id"), [row[::2] for row in expected]
    )
    ordered = assign_training_order(mixture.documents(), seed=1)
    assert_same_rows(ordered.select("place.*", "doc_id"), expected)


def reference_document_counts(lengths, budgets):
    """Return the number of documents selected per leaf after redistributing unused budget."""
    counts = {
        p: sum(n <= budgets[p] for n in accumulate(sizes))
        for p, sizes in lengths.items()
    }
    for depth in (1, 0):
        for node in {path[:depth] for path in lengths}:
            leaves = [path for path in lengths if path[:depth] == node]
            unused = {
                path: budgets[path] - sum(lengths[path][: counts[path]])
                for path in leaves
            }
            pool = sum(unused.values())
            costs = {
                path: lengths[path][counts[path]] for path in leaves if unused[path] > 0
            }
            queue = sorted(
                (-unused[p] / cost, p) for p, cost in costs.items() if cost <= pool
            )
            for (_, path), total_cost in zip(
                queue, accumulate(costs[path] for _, path in queue)
            ):
                counts[path] += total_cost <= pool
    return counts


def test_shared_remainders_match_reference_priority_queue(any_scale_spark):
    rng = random.Random(3)
    rows = [
        (n, "x" * rng.randint(20, 90), "efg"[n % 3], f"s{n % 7}") for n in range(300)
    ]
    docs = table(any_scale_spark, rows)
    config = MixtureConfig(
        [BudgetLevel("lang"), BudgetLevel("source")],
        2100,
        seed=1,
        share_remainders=True,
    )
    mixture = build_mixture(docs, config, F.length("text"))
    first_epoch_hash = F.xxhash64(
        F.lit(1), F.lit(0).cast("long"), row_key("doc_id", "text")
    )
    ids = defaultdict(list)
    lengths = defaultdict(list)
    for _, doc_id in sorted(docs.select(first_epoch_hash, "doc_id").collect()):
        ids[rows[doc_id][2:]].append(doc_id)
        lengths[rows[doc_id][2:]].append(len(rows[doc_id][1]))
    counts = reference_document_counts(lengths, dict.fromkeys(lengths, 100))
    expected = [(doc_id,) for path, n in counts.items() for doc_id in ids[path][:n]]
    assert_same_rows(mixture.documents().select("doc_id"), expected)
    selected = [leaf.selected for leaf in mixture.leaves().collect()]
    assert 2100 - 90 < sum(selected) <= 2100 and all(
        abs(n - 100) < 90 for n in selected
    )


def test_shared_remainders_respect_max_epochs(spark):
    docs = table(spark, [(n, "x" * 10, None, f"s{n % 4}") for n in range(8)])
    config = MixtureConfig(
        [BudgetLevel("lang"), BudgetLevel("source")],
        max_epochs=0.9,
        share_remainders=True,
    )
    assert build_mixture(docs, config, F.length("text")).documents().count() == 4


@pytest.mark.parametrize("share_remainders", [False, True])
def test_handles_edge_case_rows(spark, share_remainders):
    levels = [BudgetLevel("lang"), BudgetLevel("source")]
    config = MixtureConfig(
        levels, corpus_share=5, max_epochs=2, share_remainders=share_remainders
    )
    mixture = build_mixture(table(spark, EDGE_CASE_ROWS), config, F.length("text"))
    expected = [
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS if row[2:] != ("de", "b")
    ]
    assert_same_rows(mixture.documents(), expected * 2)
    for leaf in mixture.leaves().collect():
        assert leaf.selected == leaf.budget == 2 * leaf.available
    assert (
        build_mixture(table(spark, []), config, F.length("text")).documents().isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        BudgetLevel("lang", {"en": -1})


def test_default_mixture_matches_domain_weights(spark, sample_dir):
    leaves = source_mix(spark, sample_dir).groupBy(
        "domain", "lang", "source", "leaf_budget"
    )
    budgets, sampled_tokens = Counter(), Counter()
    for domain, _, _, budget, n_tokens in leaves.sum("n_tokens").collect():
        assert n_tokens <= budget
        budgets[domain] += budget
        sampled_tokens[domain] += n_tokens
    assert sampled_tokens.total() > 0.8 * budgets.total()
    proportions = {
        domain: n / sampled_tokens.total() for domain, n in sampled_tokens.items()
    }
    assert proportions == pytest.approx(DOMAIN_WEIGHTS, abs=0.05)
