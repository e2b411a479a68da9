"""Parse purchase dates, which tills write as day-month-year strings, and derive their seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tillmine.functions import ColumnOrName, as_column
from tillmine.functions.lookups import array_literal

# Matches valid dates such as `9-3-2025` or `09-03-2025`. This costs less than half as much as
# `try_to_date`, which also raises on dates that exist only in the Julian calendar.
VALID_DATE_PATTERN = r"""(?x) ^ (?:
    (?: (?:0?[1-9]|1[0-9]|2[0-8]) - (?:0?[1-9]|1[0-2])  # days that all months have
      | (?:29|30) - (?:0?[13-9]|1[0-2])                 # days that all but February have
      | 31 - (?:0?[13578]|1[02])                        # the last day of the long months
    ) - (?!0000) [0-9]{4}
  | 29 - 0?2 - (?: [0-9]{2} (?:0[48]|[2468][048]|[13579][26])  # leap years
                 | (?:0[48]|[2468][048]|[13579][26]) 00 )      # leap centuries
) \z"""
SECONDS_PER_DAY = 86_400


def _extract_date_parts(text: Column) -> list[Column]:
    """Extract the year, month and day from a string that matches `VALID_DATE_PATTERN`."""
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    parts = (F.substring_index(text, "-", -1), month, F.substring_index(text, "-", 1))
    return [part.try_cast("int") for part in parts]


def _is_fast_path_date(text: Column) -> Column:
    """Check for `dd-mm-yyyy` with a day from 1 to 28, which can skip `VALID_DATE_PATTERN`."""
    return (
        (F.octet_length(text) == 10)
        & F.substring(text, 3, 4).isin([f"-{month:02}-" for month in range(1, 13)])
        & F.substring(text, 1, 2).isin([f"{day:02}" for day in range(1, 29)])
        & (F.substring(text, 7, 4).try_cast("int") >= 1000)
    )


def parse_day_month_year(column: ColumnOrName) -> Column:
    """Parse a day-month-year string, returning null unless it is a valid calendar date."""
    text = as_column(column)
    return F.when(
        text.rlike(VALID_DATE_PATTERN), F.make_date(*_extract_date_parts(text))
    )


def calendar_day(df: DataFrame, col_name: str) -> Column:
    """Convert a day-month-year string, date or timestamp column to a date (timestamps in UTC)."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return parse_day_month_year(col_name)
    if isinstance(data_type, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(col_name) / SECONDS_PER_DAY).cast("int")
        )
    return F.col(col_name).cast("date")


def calendar_month(df: DataFrame, col_name: str) -> Column:
    """Return the month of `calendar_day`, extracting it from strings without building a date."""
    if isinstance(df.schema[col_name].dataType, StringType):
        text = F.col(col_name)
        month = F.when(
            _is_fast_path_date(text), F.substring(text, 4, 2).try_cast("int")
        )
        return month.when(text.rlike(VALID_DATE_PATTERN), _extract_date_parts(text)[1])
    return F.month(calendar_day(df, col_name))


def season_of_month(month: ColumnOrName, season_names: Sequence[str]) -> Column:
    """Map a month to its season, given four names in order starting with December-February."""
    season_by_month = [
        season_names[month_number % 12 // 3] for month_number in range(1, 13)
    ]
    return F.get(array_literal(season_by_month, "string"), as_column(month) - 1)
