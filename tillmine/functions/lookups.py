"""Small static lookups and right-closed binning."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal, typed even when empty; `F.lit` would call the JVM per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def translate(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Map column values to the literals or expressions in `mapping`; unmapped values are null."""
    lookup_key = as_column(column)
    result = F.when(F.lit(False), None)
    for key, value in mapping.items():
        result = result.when(lookup_key == key, value)
    return result


def index_of(column: ColumnOrName, values: Sequence[str]) -> Column:
    """Return the zero-based index of the column's value in `values`, or null if not found."""
    position = F.array_position(array_literal(values, "string"), as_column(column))
    return (F.nullifzero(position) - 1).cast("int")


def bin_index(column: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return a value's right-closed bin index by counting the edges below it; edges may repeat."""
    value = as_column(column)
    return F.when(value.isNotNull(), sum((value > edge).cast("int") for edge in edges))


@dataclass(frozen=True)
class Bands:
    """Labelled right-closed bins: label i covers (edges[i], edges[i + 1]]."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bands need one more edge than labels")
        if any(low > high for low, high in pairwise(self.edges)):
            raise ValueError(f"Band edges must ascend, but are {self.edges}")

    def of(self, column: ColumnOrName) -> Column:
        """Return a value's band label, or null if the value is missing or out of range."""
        value = as_column(column)
        band = F.when(value <= self.edges[0], None)
        for upper, label in zip(self.edges[1:], self.labels):
            band = band.when(
                value < upper if upper == math.inf else value <= upper, label
            )
        return band
