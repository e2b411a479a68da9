"""Synthetic test documents and reference implementations of the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import component_roots
from tillmine.runtime.sizing import local_table

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "score",
        "kept",
        "path",
        "group",
        "node",
        "counts",
        "spans",
        "part",
    ),
    *(
        "n_words",
        "n_tokens",
        "epoch",
        "budget",
        "copy",
        "content",
        "item",
        "site",
        "_salt",
        "a.b",
    ),
)
SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]


def words(seed: int, n: int) -> list[str]:
    """Generate `n` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n)]


def generate_text(seed: int, n: int = 120) -> str:
    """Generate a text of `n` random words in twelve-word sentences."""
    tokens = words(seed, n)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n, 12)
    )


# Nulls in every column, empty, blank and very long texts, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "a"),
    (1, generate_text(1), "en", "a"),
    (1, generate_text(2), "en", "a"),
    (None, generate_text(3), "en", "b"),
    (2, None, "en", "b"),
    (3, "", "de", "b"),
    (4, " \t\n\x0b\x0c\r", None, None),
    (-5, generate_text(5) + " Ünï 😀\x00\u00a0\u2028 <|endoftext|>", None, "a"),
    (6, generate_text(6), "de", None),
    (2**62, generate_text(7, 60_000), "en", "a"),
    (None, None, None, None),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    df = local_table(spark, rows, schema).frame.repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with one language and source, and sequential ids from 0."""
    return table(
        spark, [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column, which must contain unique ids."""
    return sorted(df.collect(), key=lambda row: row[0])


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def shingles(sequence: Sequence, width: int = 5) -> set[tuple]:
    """Return the distinct n-grams; a non-empty sequence shorter than `width` is one shingle."""
    starts = range(max(len(sequence) - width, 0) + 1) if sequence else ()
    return {tuple(sequence[start : start + width]) for start in starts}


def jaccard_groups(
    rows: Sequence[Sequence], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Compare `(id, text)` rows pairwise; return `(id, shingle count, min cluster id, degree)`."""
    shingle_sets = [
        shingles((row[1] or "").encode().lower().split(), width) for row in rows
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and b
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    roots = {node: node for node in range(len(rows))} | component_roots(edges)

    def get_cluster_id(root: int) -> int | None:
        ids = [rows[n][0] for n in roots if roots[n] == root and rows[n][0] is not None]
        return min(ids, default=None)

    return [
        (
            row[0],
            len(shingle_sets[n]),
            get_cluster_id(roots[n]),
            sum(n in edge for edge in edges),
        )
        for n, row in enumerate(rows)
    ]
