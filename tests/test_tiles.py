"""Tests for partitioning groups into grid cells."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from tillmine.operators.tiles import split_into_cells


def test_cells_cover_each_group_cross_product_exactly_once(any_scale_spark):
    sizes = {
        "hot": (90, 50),
        "lopsided": (2, 70),
        "small": (3, 4),
        "one-sided": (30, 0),
    }
    rows = [
        (group, side == 0, row_number)
        for group, counts in sizes.items()
        for side, count in enumerate(counts)
        for row_number in range(count)
    ]
    df = any_scale_spark.createDataFrame(rows, "g string, is_left boolean, number long")
    cells_df = split_into_cells(
        df, ["g"], F.col("is_left"), F.col("number"), F.lit(1 / 16)
    )
    cells = defaultdict(lambda: ([], []))
    for row in cells_df.collect():
        cells[row.g, row.cell][not row.is_left].append(row.number)

    pair_counts = Counter(
        (group, *pair)
        for (group, _), sides in cells.items()
        for pair in product(*sides)
    )
    assert pair_counts == {
        (g, *pair): 1 for g in sizes for pair in product(*map(range, sizes[g]))
    }
    assert max(len(side) for sides in cells.values() for side in sides) <= 16
    assert Counter(group for group, _ in cells) == {
        "hot": 24,
        "lopsided": 5,
        "small": 1,
    }
