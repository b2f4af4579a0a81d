"""Traffic reports by location and time.

Each report pre-aggregates the facts by location and time unit. Subsequent window partitions therefore scale
with the length of the history, regardless of a camera's traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    weekday,
    weekofyear,
    when,
)

from platebook.functions.clock import (
    DAY,
    HOUR,
    date_of,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from platebook.operators.facts import filter_active
from platebook.operators.partitions import spread
from platebook.operators.sequences import aggregate_to_spans
from platebook.schemas import UNMATCHED_KEY
from platebook.sources.scratch import checkpoint


def daily_traffic(facts: DataFrame) -> DataFrame:
    """Count sightings, unknown-plate sightings, distinct plates and plates new to the location, by day and location."""
    is_known = col("plate_key") != UNMATCHED_KEY
    first_day = F.min("date_key").over(Window.partitionBy("plate_key", "location_key"))
    return (
        filter_active(facts, "date_key")
        .groupBy("date_key", "location_key", "plate_key")
        .agg(count("*").alias("sightings"))
        .withColumn("is_new", col("date_key") == first_day)
        .groupBy("date_key", "location_key")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum(when(is_known, 0).otherwise(col("sightings"))).alias(
                "unknown_plates"
            ),
            count_if(is_known).alias("plates"),
            count_if(is_known & col("is_new")).alias("new_plates"),
        )
    )


def fiscal_rollup(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count sightings and exact distinct plates per fiscal period and location; a null location means all locations."""
    periods = {
        "month": col("fiscal_year_month"),
        "quarter": col("fiscal_year_qtr"),
        "year": col("fiscal_year").cast("string"),
        "all": lit("all"),
    }
    grains = map_from_arrays(lit(list(periods)), array(*periods))
    group_cols = ("grain", "period", "location_key")
    return (
        filter_active(facts)
        .join(calendar.withColumns(periods).select("date_key", *periods), "date_key")
        .groupBy(*periods, "location_key", "plate_key")
        .agg(count("*").alias("sightings"))
        # Repartition by plate once, so its rows are aggregated at all eight rollup levels without a shuffle for each.
        .transform(spread, "plate_key")
        .select(
            explode(grains).alias("grain", "period"),
            "location_key",
            "plate_key",
            "sightings",
        )
        .withColumn("location_key", explode(array("location_key", lit(None))))
        .groupBy(*group_cols, "plate_key")
        .agg(F.sum("sightings").alias("sightings"))
        .groupBy(*group_cols)
        .agg(
            F.sum("sightings").alias("sightings"),
            count_if(col("plate_key") != UNMATCHED_KEY).alias("plates"),
        )
    )


def weekly_change(facts: DataFrame) -> DataFrame:
    """Compute week-over-week change per location, zero-filling gaps between its first and last week."""
    day = col("captured_at").cast("date")
    week_window = Window.partitionBy("location_key").orderBy("week_start")
    fill_end = coalesce(
        date_sub(lead("week_start").over(week_window), 7), col("week_start")
    )
    return (
        _active_facts_with_location(facts)
        .groupBy("location_key", date_sub(day, weekday(day)).alias("week_start"))
        .agg(count("*").alias("sightings"))
        .withColumn("weeks", sequence("week_start", fill_end, expr("INTERVAL 7 DAYS")))
        .select(
            "location_key",
            "sightings",
            posexplode("weeks").alias("weeks_later", "week_start"),
        )
        .select(
            "location_key",
            "week_start",
            weekofyear("week_start").alias("week_of_year"),
            when(col("weeks_later") == 0, col("sightings"))
            .otherwise(0)
            .alias("sightings"),
        )
        .withColumn("previous_sightings", lag("sightings").over(week_window))
        .withColumn("ratio", try_divide("sightings", "previous_sightings"))
    )


def hourly_profile(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each location's weekday and weekend traffic distribution over all 24 hours."""
    hour = F.hour("captured_at")
    return (
        filter_active(facts)
        .join(calendar.select("date_key", "weekday_weekend"), "date_key")
        .groupBy("location_key", "weekday_weekend")
        .agg(
            array(*(count_if(hour == h) for h in range(24))).alias("hours"),
            count("*").alias("total"),
        )
        .select(
            "location_key",
            "weekday_weekend",
            posexplode("hours").alias("hour_of_day", "sightings"),
            "total",
        )
        .withColumn("share", col("sightings") / col("total"))
        .drop("total")
    )


def peak_hours(facts: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window starting on each day at each location, breaking ties by earliest start.

    Each day's partition also includes the first hour of the next day. A window's count is the difference of
    two running totals, so its cost does not depend on the number of rows in the window.
    """
    second = col("second")
    event_day = time_bucket(second, DAY)
    day_window = Window.partitionBy("location_key", "day").orderBy("second")
    total_at_end, total_at_start = (
        F.sum("sightings").over(
            day_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for upper_bound in (HOUR - 1, 0)
    )
    return (
        _select_location_seconds(facts)
        .groupBy("location_key", "second")
        .agg(count("*").alias("sightings"))
        .withColumn(
            "day", explode(sequence(time_bucket(second - HOUR + 1, DAY), event_day))
        )
        .withColumn("in_span", total_at_end - total_at_start + col("sightings"))
        .filter(col("day") == event_day)
        .groupBy("location_key", "day")
        .agg(
            min_by("second", struct(-col("in_span"), "second")).alias("second"),
            F.max("in_span").alias("peak_sightings"),
            F.sum("sightings").alias("day_sightings"),
        )
        .select(
            "location_key",
            date_of(second).alias("full_date"),
            from_epoch_seconds(second).alias("peak_start"),
            "peak_sightings",
            "day_sightings",
        )
    )


def rolling_plates(
    facts: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct plates over each trailing window in ``window_days``, per location and day with traffic.

    Each visit emits an entry event on its day and an exit event when the window expires or the plate next
    visits. Running totals of these events give the counts without exploding each visit into one row per day.
    """
    day = col("full_date")
    count_cols = {days: f"plates_{days}d" for days in window_days}
    next_visit = lead(day).over(
        Window.partitionBy("plate_key", "location_key").orderBy(day)
    )
    entry_event = struct(day, lit(None).cast("int").alias("ends_span"))
    exit_events = [
        struct(
            least(date_add(day, days), "next_visit").alias("full_date"),
            lit(days).alias("ends_span"),
        )
        for days in window_days
    ]
    entry_count = count_if(col("ends_span").isNull())
    deltas = [
        (entry_count - count_if(col("ends_span") == days)).alias(name)
        for days, name in count_cols.items()
    ]
    running_window = Window.partitionBy("location_key").orderBy(day)
    return (
        filter_active(facts, "date_key", "plate_key", "location_key")
        .select(
            "location_key",
            "plate_key",
            col("captured_at").cast("date").alias("full_date"),
        )
        .distinct()
        .withColumn("next_visit", next_visit)
        .select("location_key", inline(array(entry_event, *exit_events)))
        .groupBy("location_key", "full_date")
        .agg(entry_count.alias("entries"), *deltas)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in count_cols.values()}
        )
        .filter(col("entries") > 0)
        .drop("entries")
    )


def silences(facts: DataFrame, gap_seconds: int = 6 * HOUR) -> DataFrame:
    """Find inactivity gaps longer than ``gap_seconds`` per location; ``resumed_at`` is null for an ongoing gap."""
    spans = checkpoint(
        aggregate_to_spans(
            _select_location_seconds(facts), ["location_key"], gap_seconds
        )
    )
    latest_second = spans.agg(F.max("last_second")).scalar()
    next_start = lead("first_second").over(
        Window.partitionBy("location_key").orderBy("cell")
    )
    return (
        spans.withColumn("resumed", next_start)
        .select(
            "location_key",
            from_epoch_seconds(col("last_second")).alias("silent_from"),
            from_epoch_seconds(col("resumed")).alias("resumed_at"),
            (coalesce("resumed", latest_second) - col("last_second")).alias("seconds"),
        )
        .filter(col("seconds") > gap_seconds)
    )


def _active_facts_with_location(facts: DataFrame) -> DataFrame:
    return filter_active(facts, "date_key", "location_key")


def _select_location_seconds(facts: DataFrame) -> DataFrame:
    return _active_facts_with_location(facts).select(
        "location_key", to_epoch_seconds(col("captured_at")).alias("second")
    )
