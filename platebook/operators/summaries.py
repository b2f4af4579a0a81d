"""Aggregate sighting counts by period, plate and location.

Aggregation runs before the label join: rows are grouped, with partial aggregation before the shuffle, and only
the groups are joined to the plate dimension. A heavily skewed plate is by then one row per period and location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from platebook.functions.text import fold
from platebook.operators.days import build_date_key_lookup
from platebook.operators.dimensions import (
    LOCATION,
    PLATE,
    Dimension,
    canonical_spellings,
    distinct_spellings,
)

MONTH_COLUMNS = ("calendar_year_month", "calendar_year", "month_of_year")
DAILY_GROUP_KEYS = ("date_key", "plate_key", "location_key")
COUNT_COLUMNS = ("plate_key", "plate_number", "location_key", "counts")


def get_row_weight(facts: DataFrame) -> Column:
    """Return the number of facts each row represents: ``counts`` if the column exists, otherwise 1."""
    return col("counts") if "counts" in facts.columns else lit(1)


def count_by_day(facts: DataFrame, calendar: DataFrame, plates: DataFrame) -> DataFrame:
    """Count facts by day, plate and location. Labels are null for keys with no matching dimension member."""
    return (
        facts.groupBy(*DAILY_GROUP_KEYS)
        .agg(F.sum(get_row_weight(facts)).alias("counts"))
        .join(calendar.select("date_key", "full_date"), "date_key", "left")
        .join(plates, "plate_key", "left")
        .select("date_key", "full_date", *COUNT_COLUMNS)
    )


def with_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar month columns, dropping facts whose date is not in the calendar."""
    return facts.join(calendar.select("date_key", *MONTH_COLUMNS), "date_key")


def count_by_month(
    facts: DataFrame, calendar: DataFrame, plates: DataFrame
) -> DataFrame:
    """Count facts by calendar month, plate and location. Dates missing from the calendar are excluded."""
    return (
        with_month(facts, calendar)
        .groupBy(*MONTH_COLUMNS, "plate_key", "location_key")
        .agg(F.sum(get_row_weight(facts)).alias("counts"))
        .join(plates, "plate_key", "left")
        .select(*MONTH_COLUMNS, *COUNT_COLUMNS)
    )


def count_raw_by_day(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute daily counts directly from a raw log, using the first-seen spelling of each plate and location."""
    counts = raw.groupBy(
        col("created_at").cast("date").alias("full_date"),
        fold(col("plate")).alias("plate"),
        fold(col("location")).alias("location"),
    ).agg(count("*").alias("counts"))
    # Join locations last: by then Spark knows that side is small and can avoid shuffling the counts by location.
    for dimension in (PLATE, LOCATION):
        counts = counts.join(
            _get_label_overrides(raw, dimension), dimension.source, "left"
        )
        counts = counts.withColumn(
            dimension.label, coalesce(dimension.label, dimension.source)
        )
    return counts.join(build_date_key_lookup(calendar), "full_date").select(
        "date_key", "full_date", "plate_number", "location_id", "counts"
    )


def fingerprint(facts: DataFrame) -> DataFrame:
    """Return one row with the min and max log id and date key of the facts, or nulls if the input is empty."""
    return facts.agg(
        F.min("log_id").alias("start_log_id"),
        F.max("log_id").alias("end_log_id"),
        F.min("date_key").alias("start_date_key"),
        F.max("date_key").alias("end_date_key"),
    )


def get_months_per_run(monthly: DataFrame) -> DataFrame:
    """Return the distinct (run, month) pairs in a monthly summary."""
    return monthly.select("process_id", "calendar_year_month").dropna().distinct()


def union_summaries(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union both summaries into one table with ``grain``, ``period`` and their common columns."""
    common_columns = [name for name in daily.columns if name in monthly.columns]
    daily_rows = daily.select(
        lit("day"), col("date_key").cast("string"), *common_columns
    )
    monthly_rows = monthly.select(lit("month"), "calendar_year_month", *common_columns)
    return daily_rows.union(monthly_rows).toDF("grain", "period", *common_columns)


def _get_label_overrides(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return labels for the few normalized values that differ from their first-seen spelling."""
    return (
        canonical_spellings(distinct_spellings(raw, dimension), dimension)
        .filter(col(dimension.label) != col("folded"))
        .select(col("folded").alias(dimension.source), dimension.label)
    )
