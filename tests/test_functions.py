"""Tests for column expressions, on boundary values and against Python's exact arithmetic."""

from __future__ import annotations

import csv
import io
import math
from contextlib import suppress
from datetime import date
from fractions import Fraction
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillmine.functions import csv_text, dates, numbers, retail
from tillmine.functions.impurity import impurity
from tillmine.functions.lookups import Bands, bin_index


def evaluate_expressions(spark, rows, schema, *columns):
    """Evaluate the column expressions for each row, preserving row order."""
    results = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in results]


@pytest.mark.parametrize("gap", [None, nan, inf])
def test_bands_are_right_closed_and_missing_values_compare_false(spark, gap):
    cases = {
        (0.0, 3.0, 2): (None, None, None, "Low", "Medium", 0, "Low"),
        (50.0, 2.9, 3): ("Low", "Low", "Low", "Low", "Low", 0, "Low"),
        (100.0, 3.5, 5): ("Low", "Low", "Medium", "Medium", "Medium", 1, "Low"),
        (500.0, 4.0, 6): ("Low", "Low", "Very high", "Medium", "High", 1, "Low"),
        (1000.0, 4.1, 8): ("Medium", "Low", "Very high", "High", "High", 1, "Low"),
        (1000.01, 4.0, 12): ("Medium", "Medium", None, "Medium", "High", 1, "High"),
        (2000.0, 5.0, 9): ("Medium", "Medium", None, "High", "High", 1, "Low"),
        (3000.0, gap, None): ("High", "Medium", None, None, "Low", 0, "Low"),
        (gap, 4.5, 1): (None, None, None, "High", "High", 0, "Low"),
    }
    period = dates.season_of_month("month", retail.TIME_PERIODS)
    assert list(cases.values()) == evaluate_expressions(
        spark,
        list(cases),
        "amount double, rating double, month int",
        retail.PRICE_RANGE.of("amount"),
        retail.PROFIT_MARGIN.of("amount"),
        retail.SPEND_BAND.of("amount"),
        retail.RATING_BAND.of("rating"),
        retail.demand_tier(),
        retail.will_buy(),
        retail.seasonal_trend("rating", retail.PRICE_LEVEL.of("amount"), period),
    )


def test_duplicate_edges_produce_empty_band(spark):
    band = Bands((0, 5, 5, inf), retail.LEVELS).of("x")
    index = bin_index("x", [5, 5])
    actual = evaluate_expressions(spark, [(5,), (6,), (None,)], "x int", band, index)
    assert actual == [("Low", 0), ("High", 2), (None, None)]


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1, 3)])
def test_invalid_band_edges_raise(edges):
    with pytest.raises(ValueError, match="edge"):
        Bands(edges, retail.LEVELS)


def test_segment_thresholds_are_inclusive_and_tolerate_float_error(spark):
    rows = [
        (79.99999999999999, 3.9999999999999996),
        (80.0, 3.9),
        (79.9, 4.0),
        (-5.0, 1.0),
    ]
    schema = "avg_amount double, avg_rating double"
    strategies = evaluate_expressions(
        spark, rows, schema, retail.segment_strategy(retail.segment_type())
    )
    assert strategies == ["premium_service", "improve_service", "retain", "engage"]


def test_parses_only_valid_dates(spark):
    valid = {"1-2-2023": date(2023, 2, 1), "29-02-2024": date(2024, 2, 29)}
    invalid = [
        "29-02-2023",
        "29-02-1500",
        "0-1-2023",
        "1-1-0000",
        "2023-02-01",
        "1-2-23",
    ]
    invalid += ["1-2-2023 ", "1-2-2023\n", "1/2/2023", "+1-2-2023", "", None]
    rows = [(text,) for text in (*valid, *invalid)]
    actual = evaluate_expressions(
        spark, rows, "text string", dates.parse_day_month_year("text")
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_calendar_month_matches_month_of_parsed_date(spark):
    days = ["00", "01", "1", " 1", "28", "29", "31"]
    months = ["00", "02", "2", "+2", "12", "13"]
    years = [
        "2024",
        "2025",
        "0999",
        "0000",
        "+999",
        "999 ",
        "1e03",
        "10.0",
        "20é",
        "02025",
        "２０２５",
    ]
    rows = [("-".join(parts),) for parts in product(days, months, years)]
    df = spark.createDataFrame([*rows, (None,), ("",)], "text string")
    parsed_date = dates.calendar_day(df, "text")
    actual = df.select(
        "text", dates.calendar_month(df, "text"), F.month(parsed_date)
    ).collect()
    assert [text for text, month, expected in actual if month != expected] == []
    assert {month for _, month, _ in actual} == {None, 2, 12}


def test_date_parsing_matches_python_calendar(spark):
    candidates = [
        *product(range(33), range(14), (2023, 2024)),
        *product([29], [2], range(10_000)),
    ]

    def date_or_none(day, month, year):
        with suppress(ValueError):
            return date(year, month, day)

    for date_format in ("{}-{}-{:04}", "{:02}-{:02}-{:04}"):
        rows = [(date_format.format(*parts),) for parts in candidates]
        actual = evaluate_expressions(
            spark, rows, "text string", dates.parse_day_month_year("text")
        )
        assert actual == [date_or_none(*parts) for parts in candidates]


def test_season_of_month_maps_months_and_preserves_null(spark):
    months = [(month,) for month in (12, 2, 3, 5, 6, 8, 9, 11, None)]
    actual = evaluate_expressions(
        spark, months, "m int", dates.season_of_month("m", retail.SEASONS)
    )
    assert actual == [*(season for season in retail.SEASONS for _ in range(2)), None]


def test_ratios_round_half_to_even_exactly(spark):
    rows = [(count, total) for total in (16, 80, 2000, 4000) for count in range(17)]
    rows += [(5 * 10**8 + 1, 10**12), (5 * 10**8, 10**12)]
    actual = evaluate_expressions(
        spark, rows, "a long, b long", numbers.rate("a", "b"), numbers.percent("a", "b")
    )
    ratios = [Fraction(*row) for row in rows]
    assert actual == [
        (float(round(ratio, 3)), float(round(100 * ratio, 1))) for ratio in ratios
    ]


def test_ratio_threshold_is_inclusive_and_exact(spark):
    rows = [(7, 100), (7 * 10**14 - 1, 10**16)]
    assert evaluate_expressions(
        spark, rows, "a long, b long", numbers.ratio_at_least("a", "b", 0.07)
    ) == [True, False]


def test_fraction_sort_key_exceeds_double_precision(spark):
    n = 10**11
    rows = [(n, n + 1, n), (n + 1, n + 2, n), (2 * n, 2 * n + 2, n)]
    assert n / (n + 1) == (n + 1) / (n + 2)
    for key in (
        numbers.fraction_sort_key("a", "b"),
        numbers.fraction_sort_key("a", "b", "c"),
    ):
        smaller, larger, equal = evaluate_expressions(
            spark, rows, "a long, b long, c long", key
        )
        assert smaller == equal < larger


def test_stable_sum_is_independent_of_order_and_partitioning(spark):
    terms_df = spark.range(1, 5000).select((1 / F.col("id")).alias("term"))
    variants = (terms_df, terms_df.repartition(7), terms_df.orderBy("term").coalesce(1))
    (total,) = {
        variant.agg(numbers.stable_sum(F.col("term"))).first()[0]
        for variant in variants
    }
    assert total == pytest.approx(math.fsum(1 / n for n in range(1, 5000)), rel=1e-15)


def test_digamma_matches_known_values(spark):
    euler_gamma = 0.5772156649015329
    actual = evaluate_expressions(
        spark, [(0.5,), (1.0,), (4.0,), (1e12,)], "x double", numbers.digamma("x")
    )
    expected = [
        -euler_gamma - math.log(4),
        -euler_gamma,
        11 / 6 - euler_gamma,
        math.log(1e12),
    ]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_entropy_and_gini_impurity(spark):
    measures = [impurity("counts", "n", name) for name in ("entropy", "gini")]
    mixed, pure = evaluate_expressions(
        spark, [([9, 5], 14), ([0, 3], 3)], "counts array<int>, n int", *measures
    )
    assert mixed == pytest.approx((0.940286, 0.459184), abs=1e-6)
    assert repr(pure) == "(0.0, 0.0)"


RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\r\n\xe9', max_size=5), min_size=1, max_size=4), max_size=5
)


@given(
    st.lists(
        st.tuples(RECORDS_STRATEGY, st.sampled_from(["\n", "\r\n"])),
        min_size=30,
        max_size=30,
    )
)
def test_csv_text_round_trips(spark, files):
    rows = []
    for records, line_terminator in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(records)
        rows.append(
            (f"{csv_text.BYTE_ORDER_MARK}{line_terminator}{buffer.getvalue()}",)
        )
    parsed = F.transform(csv_text.split_records("text"), csv_text.split_fields)
    assert evaluate_expressions(spark, rows, "text string", parsed) == [
        records for records, _ in files
    ]


def test_long_csv_fields_and_records_are_not_truncated(spark):
    long_field = 'a,"\n' * 100_000
    wide_record = ",".join(['"x"'] * 50_000)
    text = '"' + long_field.replace('"', '""') + '"\n' + wide_record
    parsed = F.transform(csv_text.split_records("text"), csv_text.split_fields)
    assert evaluate_expressions(spark, [(text,)], "text string", parsed) == [
        [[long_field], ["x"] * 50_000]
    ]
