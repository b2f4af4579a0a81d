"""Calendar and fiscal attributes of a date. Each attribute group maps column names to expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    dayofmonth,
    dayofweek,
    dayofyear,
    element_at,
    last_day,
    lit,
    month,
    quarter,
    split,
    substring_index,
    weekday,
    weekofyear,
    when,
    year,
)

FISCAL_OFFSET_MONTHS = 6
"""Months added to a date to derive its fiscal periods, so the next fiscal year starts on 1 July."""

# Field order for the calendar's three date formats: year first, US and European.
_LABEL_ORDERS = {
    "date_name": ("year", "month", "day"),
    "date_name_us": ("month", "day", "year"),
    "date_name_eu": ("day", "month", "year"),
}

# English names are hard-coded because Spark's date_format converts dates through the session time zone.
_DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
_MONTH_NAMES = "January February March April May June July August September October November December".split()


def day_number(day: Column) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return year(day).cast("long") * 10000 + month(day) * 100 + dayofmonth(day)


def month_label(day: Column) -> Column:
    """Format a date as year and month, such as ``2024-08``."""
    return substring_index(day.cast("date").cast("string"), "-", 2)


def quarter_label(day: Column) -> Column:
    """Format a date as year and quarter, such as ``2024Q3``."""
    return concat_ws("Q", year(day), quarter(day))


def month_index(day: Column) -> Column:
    """Return a sequential month index. Subtracting two gives the difference in calendar months."""
    return year(day) * 12 + month(day)


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def day_identity(day: Column) -> dict[str, Column]:
    """Return the date key and the full date."""
    return {"date_key": day_number(day), "full_date": day}


def date_labels(day: Column) -> dict[str, Column]:
    """Return the date in year-first, US and European formats."""
    date_parts = split(day.cast("string"), "-")
    fields = {"year": date_parts[0], "month": date_parts[1], "day": date_parts[2]}
    return {
        name: concat_ws("/", *(fields[field] for field in order))
        for name, order in _LABEL_ORDERS.items()
    }


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the day name and the day of the week (Sunday is 1), month and year."""
    return {
        "day_of_week": dayofweek(day),
        "day_name_of_week": element_at(lit(_DAY_NAMES), dayofweek(day)),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
    }


def week_attributes(day: Column) -> dict[str, Column]:
    """Return the weekday/weekend indicator and the ISO week number."""
    return {
        "weekday_weekend": when(is_weekend(day), "Weekend").otherwise("Weekday"),
        "week_of_year": weekofyear(day),
    }


def calendar_periods(day: Column) -> dict[str, Column]:
    """Return the calendar month, quarter and year."""
    return {
        "month_name": element_at(lit(_MONTH_NAMES), month(day)),
        "month_of_year": month(day),
        "calendar_quarter": quarter(day),
        "calendar_year": year(day),
        "calendar_year_month": month_label(day),
        "calendar_year_qtr": quarter_label(day),
    }


def month_end_flag(day: Column) -> dict[str, Column]:
    """Return a flag that is ``Y`` on the last day of a month and ``N`` otherwise."""
    return {"is_last_day_of_month": when(day == last_day(day), "Y").otherwise("N")}


def fiscal_periods(
    day: Column, offset_months: int = FISCAL_OFFSET_MONTHS
) -> dict[str, Column]:
    """Return the fiscal month, quarter and year."""
    fiscal_date = add_months(day, offset_months)
    return {
        "fiscal_month_of_year": month(fiscal_date),
        "fiscal_quarter": quarter(fiscal_date),
        "fiscal_year": year(fiscal_date),
        "fiscal_year_month": month_label(fiscal_date),
        "fiscal_year_qtr": quarter_label(fiscal_date),
    }


def calendar_attributes(
    day: Column, fiscal_offset_months: int = FISCAL_OFFSET_MONTHS
) -> dict[str, Column]:
    """Return all columns of the calendar dimension."""
    return (
        day_identity(day)
        | date_labels(day)
        | day_attributes(day)
        | week_attributes(day)
        | calendar_periods(day)
        | month_end_flag(day)
        | fiscal_periods(day, fiscal_offset_months)
    )
