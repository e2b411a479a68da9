"""Partition the cross product of a group's left and right rows into cells of bounded size.

Each side is salted into tiles, and a cell contains one tile from each side. Every left/right pair
in a group therefore shares exactly one cell, and no task has to hold an entire large group. This
module only assigns cells; pairing or otherwise processing their rows is up to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmine.runtime.sizing import lookup_join


def with_cells(
    df: DataFrame,
    is_left: Column,
    salt: Column,
    n_left: Column | int,
    n_right: Column | int,
) -> DataFrame:
    """Assign each row a tile by `salt` and replicate it to that tile's zero-based `cell` IDs."""
    tile = F.pmod(salt, F.when(is_left, n_left).otherwise(n_right))
    n_other = F.when(is_left, n_right).otherwise(n_left)
    other_tile = F.col("cell")
    replicated = df.withColumn("cell", F.explode(F.sequence(F.lit(0), n_other - 1)))
    cell = F.when(is_left, tile * n_right + other_tile).otherwise(
        other_tile * n_right + tile
    )
    return replicated.withColumn("cell", cell.cast("int"))


def split_into_cells(
    df: DataFrame,
    group_cols: Sequence[str],
    is_left: Column,
    salt: Column,
    row_weight: Column,
) -> DataFrame:
    """Apply `with_cells` per group, where `row_weight` is the fraction of a tile a row occupies.

    A group that fits in one tile per side gets a single cell. Groups missing either side are
    dropped. The input is scanned twice.
    """
    sides = {"_n_left": is_left, "_n_right": ~is_left}
    tile_counts = df.groupBy(*group_cols).agg(
        *(
            F.ceil(F.sum(F.when(side, row_weight).otherwise(0))).alias(name)
            for name, side in sides.items()
        )
    )
    n_left, n_right = (F.coalesce(name, F.lit(1)) for name in sides)
    with_tile_counts = lookup_join(
        df, tile_counts.where(n_left * n_right != 1), group_cols
    )
    two_sided = with_tile_counts.where(n_left * n_right > 0)
    return with_cells(two_sided, is_left, salt, n_left, n_right).drop(*sides)
