"""Build the calendar dimension and the date windows used for refreshes."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from platebook.functions.dates import FISCAL_OFFSET_MONTHS, calendar_attributes
from platebook.schemas import CALENDAR

TRAILING_DAYS = 3
"""A routine daily refresh covers the current day and the two before it."""


class DateWindow(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date


def daily_window(
    as_of: date, start: date | None = None, end: date | None = None
) -> DateWindow:
    """Return the window from ``start`` to ``end`` if both are given, otherwise the trailing days up to ``as_of``."""
    if start and end:
        return DateWindow(start, end)
    return DateWindow(as_of - timedelta(days=TRAILING_DAYS - 1), as_of)


def monthly_window(as_of: date) -> DateWindow:
    """Return the window covering the full month of ``as_of`` and the previous month."""
    this_month = as_of.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    next_month = (this_month + timedelta(days=31)).replace(day=1)
    return DateWindow(last_month, next_month - timedelta(days=1))


def days_in_window(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Filter the calendar to rows whose ``full_date`` is within the window."""
    return calendar.filter(col("full_date").between(*window))


def date_keys_in_window(calendar: DataFrame, window: DateWindow) -> set[int]:
    """Return the date keys in the window, which identify its fact table partitions."""
    return {
        row.date_key
        for row in days_in_window(calendar, window).select("date_key").collect()
    }


def date_spine(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Generate one ``full_date`` row per day in the window, or no rows if it ends before it starts."""
    day_count = max((window.last - window.first).days + 1, 0)
    full_date = date_add(lit(window.first), col("id").cast("int"))
    return spark.range(day_count, numPartitions=day_count // 100_000 + 1).select(
        full_date.alias("full_date")
    )


def build_calendar(
    spark: SparkSession,
    window: DateWindow,
    fiscal_offset_months: int = FISCAL_OFFSET_MONTHS,
) -> DataFrame:
    """Build the calendar dimension rows for the window, with all attributes."""
    attributes = calendar_attributes(col("full_date"), fiscal_offset_months)
    return CALENDAR.conform(date_spine(spark, window).withColumns(attributes))


def build_date_key_lookup(calendar: DataFrame) -> DataFrame:
    """Map each ``full_date`` to its ``date_key``, using the lowest key for duplicate dates."""
    return calendar.groupBy("full_date").agg(F.min("date_key").alias("date_key"))
