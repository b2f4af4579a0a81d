"""Queries for the date dimension, date attributes and refresh windows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platebook.functions import dates
from platebook.functions.clock import Clock
from platebook.operators import days
from platebook.operators.days import DateWindow
from platebook.operators.facts import active_facts_in_window
from platebook.plans.days import extend_calendar
from platebook.queries.snapshot import (
    BACKFILL_WINDOW,
    LAST_LOAD_CLOCK,
    read_table,
    read_tables,
    create_working_copy,
)
from platebook.schemas import CALENDAR, FACTS, RAW_LOGS

_RAW_DAYS = "SELECT id, created_at::DATE AS day FROM raw_logs"
_RAW_SPAN = f"SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM ({_RAW_DAYS})"


def calendar_columns_sql(source_sql: str) -> str:
    """Build SQL that derives all date dimension columns from the source query's ``day`` column."""
    return f"""(
        SELECT * EXCLUDE (day, fiscal), strftime(day, '%Y%m%d')::BIGINT AS date_key, day AS full_date,
               strftime(day, '%Y/%m/%d') AS date_name, strftime(day, '%m/%d/%Y') AS date_name_us,
               strftime(day, '%d/%m/%Y') AS date_name_eu, (dayofweek(day) + 1)::INT AS day_of_week,
               dayname(day) AS day_name_of_week, day(day)::INT AS day_of_month,
               dayofyear(day)::INT AS day_of_year, if(isodow(day) > 5, 'Weekend', 'Weekday') AS weekday_weekend,
               week(day)::INT AS week_of_year, monthname(day) AS month_name, month(day)::INT AS month_of_year,
               if(day(day + 1) = 1, 'Y', 'N') AS is_last_day_of_month, quarter(day)::INT AS calendar_quarter,
               year(day)::INT AS calendar_year, strftime(day, '%Y-%m') AS calendar_year_month,
               printf('%dQ%d', year(day), quarter(day)) AS calendar_year_qtr,
               month(fiscal)::INT AS fiscal_month_of_year, quarter(fiscal)::INT AS fiscal_quarter,
               year(fiscal)::INT AS fiscal_year, strftime(fiscal, '%Y-%m') AS fiscal_year_month,
               printf('%dQ%d', year(fiscal), quarter(fiscal)) AS fiscal_year_qtr
        FROM (SELECT *, day + INTERVAL 6 MONTH AS fiscal FROM ({source_sql}))
    )"""


def extended_calendar_sql(start_date: str, end_date: str) -> str:
    """Build SQL that extends the date dimension over a range, flagging new dates as ``added``."""
    spine_sql = f"SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS day"
    return f"""(
        SELECT *, false AS added FROM dim_date
        UNION ALL BY NAME
        SELECT *, true AS added FROM {calendar_columns_sql(spine_sql)} ANTI JOIN dim_date USING (date_key)
    )"""


def extend_date_dimension(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Insert a range's missing dates into the date dimension and return it with new rows flagged."""
    warehouse = create_working_copy(spark, data_dir, CALENDAR)
    existing_keys = warehouse.read(CALENDAR).select(
        "date_key", lit(False).alias("added")
    )
    extend_calendar(warehouse, start_date, end_date)
    attribute_cols = (
        "day_of_week",
        "week_of_year",
        "is_last_day_of_month",
        "calendar_year_month",
        "fiscal_year_qtr",
    )
    calendar = warehouse.read(CALENDAR).select("date_key", "full_date", *attribute_cols)
    return calendar.join(existing_keys, "date_key", "left").fillna({"added": True})


EXTEND_DATE_DIMENSION_SQL = f"""
SELECT date_key, full_date, day_of_week, week_of_year, is_last_day_of_month, calendar_year_month,
       fiscal_year_qtr, added
FROM {extended_calendar_sql("2024-01-01", "2025-12-31")}
"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings for every day in the raw log's date range, filling gaps with 0."""
    raw = read_table(spark, data_dir, RAW_LOGS)
    counts = raw.groupBy(col("created_at").cast("date").alias("full_date")).agg(
        count("*").alias("sightings")
    )
    return (
        days.date_spine(spark, _get_date_range(raw))
        .join(counts, "full_date", "left")
        .fillna(0)
    )


DATE_SPINE_SQL = f"""
SELECT day AS full_date, count(id) AS sightings FROM ({_RAW_SPAN}) LEFT JOIN ({_RAW_DAYS}) USING (day) GROUP BY 1
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a new date dimension covering the raw log's date range."""
    warehouse = create_working_copy(spark, data_dir, RAW_LOGS)
    extend_calendar(warehouse, *_get_date_range(warehouse.read(RAW_LOGS)))
    return warehouse.read(CALENDAR)


DATE_DIMENSION_SQL = f"SELECT * FROM {calendar_columns_sql(_RAW_SPAN)}"


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's date and yyyymmdd date key."""
    return _get_sighting_date_attributes(spark, data_dir, dates.day_identity)


DATE_KEY_SQL = f"SELECT id, date_key, full_date FROM {calendar_columns_sql(_RAW_DAYS)}"


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's date in year-first, US and EU formats."""
    return _get_sighting_date_attributes(spark, data_dir, dates.date_labels)


DATE_LABELS_SQL = f"SELECT id, date_name, date_name_us, date_name_eu FROM {calendar_columns_sql(_RAW_DAYS)}"


def day_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's day of week, day of month and day of year."""
    return _get_sighting_date_attributes(spark, data_dir, dates.day_attributes)


DAY_ATTRIBUTES_SQL = f"""
SELECT id, day_of_week, day_name_of_week, day_of_month, day_of_year FROM {calendar_columns_sql(_RAW_DAYS)}
"""


def week_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's ISO week and weekday/weekend indicator."""
    return _get_sighting_date_attributes(spark, data_dir, dates.week_attributes)


WEEK_ATTRIBUTES_SQL = (
    f"SELECT id, weekday_weekend, week_of_year FROM {calendar_columns_sql(_RAW_DAYS)}"
)


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's calendar month, quarter and year."""
    return _get_sighting_date_attributes(spark, data_dir, dates.calendar_periods)


CALENDAR_PERIODS_SQL = f"""
SELECT id, month_name, month_of_year, calendar_quarter, calendar_year, calendar_year_month, calendar_year_qtr
FROM {calendar_columns_sql(_RAW_DAYS)}
"""


def month_end_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw sighting occurred on the last day of a month."""
    return _get_sighting_date_attributes(spark, data_dir, dates.month_end_flag)


MONTH_END_FLAG_SQL = (
    f"SELECT id, is_last_day_of_month FROM {calendar_columns_sql(_RAW_DAYS)}"
)


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sighting's fiscal month, quarter and year."""
    return _get_sighting_date_attributes(spark, data_dir, dates.fiscal_periods)


FISCAL_PERIODS_SQL = f"""
SELECT id, fiscal_month_of_year, fiscal_quarter, fiscal_year, fiscal_year_month, fiscal_year_qtr
FROM {calendar_columns_sql(_RAW_DAYS)}
"""

_FACTS_PER_DAY = """
SELECT date_key, full_date, count(log_id) AS facts
FROM dim_date LEFT JOIN (SELECT * FROM fct_logs WHERE is_active) USING (date_key) GROUP BY ALL
"""


def explicit_date_window(
    spark: SparkSession, data_dir: str, window: DateWindow = BACKFILL_WINDOW
) -> DataFrame:
    """Count active facts for each calendar day in the given refresh window."""
    return _count_facts_per_day(spark, data_dir, window)


EXPLICIT_DATE_WINDOW_SQL = (
    f"{_FACTS_PER_DAY} HAVING full_date BETWEEN '2024-01-15' AND '2024-06-30'"
)


def trailing_day_window(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Count active facts for each calendar day in the default daily refresh window."""
    return _count_facts_per_day(spark, data_dir, days.daily_window(clock.today()))


TRAILING_DAY_WINDOW_SQL = (
    f"{_FACTS_PER_DAY} HAVING full_date BETWEEN '2024-07-31' AND '2024-08-02'"
)


def trailing_month_window(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Count active facts for each calendar day in the monthly refresh window."""
    return _count_facts_per_day(spark, data_dir, days.monthly_window(clock.today()))


TRAILING_MONTH_WINDOW_SQL = (
    f"{_FACTS_PER_DAY} HAVING full_date BETWEEN '2024-07-01' AND '2024-08-31'"
)


def _get_date_range(raw: DataFrame) -> DateWindow:
    date_col = col("created_at").cast("date")
    min_date, max_date = raw.agg(F.min(date_col), F.max(date_col)).first()
    return (
        DateWindow(min_date, max_date)
        if min_date
        else DateWindow(date(1970, 1, 2), date(1970, 1, 1))
    )


def _get_sighting_date_attributes(
    spark: SparkSession,
    data_dir: str,
    build_attributes: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    attribute_cols = build_attributes(col("created_at").cast("date"))
    return (
        read_table(spark, data_dir, RAW_LOGS)
        .withColumns(attribute_cols)
        .select("id", *attribute_cols)
    )


def _count_facts_per_day(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> DataFrame:
    facts, calendar = read_tables(spark, data_dir, FACTS, CALENDAR)
    counts = (
        active_facts_in_window(facts, calendar, window)
        .groupBy("date_key")
        .agg(count("*").alias("facts"))
    )
    window_dates = days.days_in_window(calendar, window).select("date_key", "full_date")
    return window_dates.join(counts, "date_key", "left").fillna(0)
