"""Per-vehicle reports. ``sightings`` comes from ``operators.facts.identified_sightings``."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    isnotnull,
    min_by,
    struct,
    trunc,
    when,
)

from platebook.functions.clock import date_of, from_epoch_seconds, wall_clock_literal
from platebook.functions.dates import month_label, month_index
from platebook.functions.text import matches_wildcard
from platebook.operators.facts import filter_active
from platebook.operators.joins import lookup
from platebook.operators.sequences import aggregate_to_spans, with_session

REPEAT_READ_SECONDS = 60
"""Maximum gap between consecutive reads of a plate at one camera for them to count as a single passage."""

PLATE_LOCATION_KEYS = ("plate_key", "location_key")


def search(
    facts: DataFrame,
    plates: DataFrame,
    locations: DataFrame,
    pattern: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return sightings in ``[start, end)`` of plates matching a pattern with ``*`` and ``?`` wildcards."""
    matching_plates = plates.filter(matches_wildcard(col("plate_number"), pattern))
    in_range = (col("captured_at") >= wall_clock_literal(start)) & (
        col("captured_at") < wall_clock_literal(end)
    )
    matching_facts = lookup(
        filter_active(facts).filter(in_range), matching_plates, "plate_key", "inner"
    )
    return lookup(matching_facts, locations, "location_key").select(
        "log_id", "captured_at", "plate_number", "location_id", "image"
    )


def top_plates(sightings: DataFrame, plates: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` plates by sighting count per location and month, breaking ties by lowest key.

    Spark applies the limit within each partition before the ranking shuffle, so no single task
    has to process all of a busy location's plates.
    """
    rank_window = Window.partitionBy("month", "location_key").orderBy(
        desc("counts"), "plate_key"
    )
    return (
        sightings.groupBy(
            trunc(date_of(col("second")), "month").alias("month"), *PLATE_LOCATION_KEYS
        )
        .agg(count("*").alias("counts"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(plates, "plate_key")
        .withColumn("calendar_year_month", month_label(col("month")))
        .select(
            "calendar_year_month",
            "location_key",
            "place",
            "plate_key",
            "plate_number",
            "counts",
        )
    )


def profiles(sightings: DataFrame, plates: DataFrame) -> DataFrame:
    """Summarize each plate: first and last sighting, distinct days and locations, most frequent and latest location."""
    has_location = isnotnull("location_key")
    most_frequent_location = min_by(
        "location_key", struct(~has_location, -col("sightings"), "location_key")
    )
    return (
        sightings.withColumn("day", date_of(col("second")))
        .groupingSets(
            [PLATE_LOCATION_KEYS, ("plate_key", "day")], *PLATE_LOCATION_KEYS, "day"
        )
        .agg(
            count("*").alias("sightings"),
            F.min("second").alias("first_second"),
            F.max(struct("second", "log_id", "location_key")).alias("last"),
        )
        .groupBy("plate_key")
        .agg(
            F.sum(when(has_location, col("sightings"))).alias("sightings"),
            F.min("first_second").alias("first_second"),
            F.max("last").alias("last"),
            count("day").alias("days_seen"),
            count("location_key").alias("locations_seen"),
            most_frequent_location.alias("usual_location_key"),
        )
        .join(plates, "plate_key")
        .select(
            "plate_key",
            "plate_number",
            "sightings",
            from_epoch_seconds(col("first_second")).alias("first_seen"),
            from_epoch_seconds(col("last.second")).alias("last_seen"),
            "days_seen",
            "locations_seen",
            "usual_location_key",
            col("last.location_key").alias("last_location_key"),
        )
    )


def retention(sightings: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping plates by the month they were first seen."""
    month, cohort = col("month"), col("cohort")
    return (
        sightings.select(
            "plate_key", trunc(date_of(col("second")), "month").alias("month")
        )
        .distinct()
        .withColumn("cohort", F.min(month).over(Window.partitionBy("plate_key")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("plates"))
        .select(
            month_label(cohort).alias("cohort_month"),
            (month_index(month) - month_index(cohort)).alias("months_later"),
            "plates",
            (col("plates") / F.max("plates").over(Window.partitionBy("cohort"))).alias(
                "share"
            ),
        )
    )


def streaks(sightings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a plate was seen at the same location."""
    row_number = F.row_number().over(
        Window.partitionBy(*PLATE_LOCATION_KEYS).orderBy("day")
    )
    return (
        sightings.groupBy(*PLATE_LOCATION_KEYS, date_of(col("second")).alias("day"))
        .agg(count("*").alias("sightings"))
        # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
        .withColumn("streak", date_sub("day", row_number))
        .groupBy(*PLATE_LOCATION_KEYS, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            F.sum("sightings").alias("sightings"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def passages(sightings: DataFrame, gap_seconds: int = REPEAT_READ_SECONDS) -> DataFrame:
    """Sessionize reads by plate and camera into one row per passage, including single-read passages."""
    spans = aggregate_to_spans(
        sightings,
        PLATE_LOCATION_KEYS,
        gap_seconds,
        count("*").alias("reads"),
        F.min("log_id").alias("log_id"),
    )
    return (
        with_session(spans, PLATE_LOCATION_KEYS, gap_seconds)
        .groupBy(*PLATE_LOCATION_KEYS, "session")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("first_seen"),
            from_epoch_seconds(F.max("last_second")).alias("last_seen"),
            F.sum("reads").alias("sightings"),
            F.min("log_id").alias("min_log_id"),
        )
        .drop("session")
    )
