"""Dense integer encoding of categorical values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.functions.lookups import index_of
from tillmine.operators.counting import RowsOrCounts, count_feature_values, count_rows
from tillmine.operators.ordering import with_rank
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure_with_aggregates

# Features up to this cardinality are encoded with an inline expression instead of a join.
MAX_INLINE_VALUES = 16


@dataclass(frozen=True)
class Codebook:
    """A lookup table `(feature, feature_value, code)` with zero-based codes for each feature.

    Codes follow the code-point order of the values as strings, so they are independent of row
    order and frequency. The table stays distributed and can be any size; `short` holds a
    driver-side copy of the values of low-cardinality features.
    """

    features: tuple[str, ...]
    table: SizedFrame
    short: Mapping[str, list[str]]

    @classmethod
    def fit(cls, table: RowsOrCounts, features: Sequence[str]) -> Codebook:
        """Build a codebook from the distinct values of each feature in `table`."""
        return cls._number(count_feature_values(table, features), features)

    @classmethod
    def of_contingency(
        cls, contingency: SizedFrame, features: Sequence[str]
    ) -> Codebook:
        """Build a codebook from a contingency table with `feature` and `feature_value` columns."""
        return cls._number(
            count_rows(contingency, "feature", "feature_value"), features
        )

    @classmethod
    def _number(cls, value_counts: SizedFrame, features: Sequence[str]) -> Codebook:
        ranked = with_rank(
            value_counts, "code", ["feature_value"], ["feature"], start=0
        )
        return cls.load(ranked.frame, features)

    @classmethod
    def load(cls, table: DataFrame, features: Sequence[str]) -> Codebook:
        """Load a codebook from an existing code table."""
        is_in_head = F.col("code") <= MAX_INLINE_VALUES
        codes, (head,) = measure_with_aggregates(
            table.select("feature", "feature_value", "code"),
            F.collect_list(F.when(is_in_head, F.array("feature", "feature_value"))),
        )
        values = {
            name: sorted(v for feature, v in head if feature == name)
            for name in features
        }
        inlined = {
            name: vals
            for name, vals in values.items()
            if len(vals) <= MAX_INLINE_VALUES
        }
        return cls(tuple(features), codes, inlined)

    def encode(self, df: DataFrame, into: Mapping[str, str] | None = None) -> DataFrame:
        """Replace each feature with its code, or write the code to the column mapped in `into`.

        Missing and unseen values are encoded as null.
        """
        code_cols = {}
        joined_df = df
        for feature in self.features:
            if feature in self.short:
                code = index_of(F.col(feature).cast("string"), self.short[feature])
            else:
                joined_df = look_up_feature(
                    joined_df, self.table, feature, "code", f"_{feature}"
                )
                code = F.col(f"_{feature}")
            code_cols[(into or {}).get(feature, feature)] = code
        return joined_df.withColumns(code_cols).select(
            *dict.fromkeys([*df.columns, *code_cols])
        )

    def codes_of(self, pairs: Iterable[tuple[str, str]]) -> dict[tuple[str, str], int]:
        """Look up codes for a small set of `(feature, value)` pairs; may return extra entries."""
        codes = {
            (f, v): code
            for f, values in self.short.items()
            for code, v in enumerate(values)
        }
        lookup_values = [value for feature, value in pairs if feature not in self.short]
        if lookup_values:
            rows = self.table.frame.where(
                F.col("feature_value").isin(lookup_values)
            ).collect()
            codes.update(((feature, value), code) for feature, value, code in rows)
        return codes


def look_up_feature(
    df: DataFrame, table: SizedFrame, feature: str, value_col: str, output_col: str
) -> DataFrame:
    """Join `value_col` as `output_col` from a lookup table keyed by `(feature, feature_value)`."""
    lookup_df = table.frame.where(F.col("feature") == feature).select(
        F.col("feature_value").alias("_value"), F.col(value_col).alias(output_col)
    )
    keyed_df = df.withColumn("_value", F.col(feature).cast("string"))
    return lookup_join(keyed_df, table.derive(lookup_df), ["_value"]).drop("_value")
