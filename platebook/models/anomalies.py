"""Detect per-camera traffic surges and drops.

Each location's baseline is estimated by hour of day and day type (weekday or weekend), as a share of the
seasonal network volume. Consecutive hours that deviate in the same direction are merged into one episode, so
a long enough outage at a low-traffic camera is detected even if no single hour is significant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    translate,
    unix_date,
    when,
)

from platebook.functions.clock import (
    HOUR,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from platebook.operators.facts import filter_active
from platebook.operators.partitions import spread
from platebook.session import preferring
from platebook.sources.scratch import checkpoint

SURGE_RATIO = 2.5
DROP_RATIO = 0.25

SEASON_DAYS = 14
"""Days on either side included in the rolling median of network volume, computed per day type."""

BUSY_DAY_THRESHOLD = 5
"""For cameras averaging at least this many sightings per active day, a day with none is treated as an outage."""

# Each window partition has one row per hour of a camera's history. Ten years fit without a spillable buffer.
_HOURS_IN_MEMORY = 10 * 365 * 24


def find_anomalies(
    facts: DataFrame, calendar: DataFrame, min_score: float = 6.0
) -> DataFrame:
    """Return one row per ``surge`` or ``drop``, from ``started_at`` (inclusive) to ``ended_at`` (exclusive).

    ``score`` is the deviation of the episode's ``sightings`` from ``expected``, in standard deviations.
    Days missing from the calendar are skipped, and duplicate facts are counted once.
    """
    with preferring(
        facts.sparkSession,
        "spark.sql.windowExec.buffer.in.memory.threshold",
        _HOURS_IN_MEMORY,
    ):
        episodes = checkpoint(
            _find_episodes(
                _with_expected_counts(_count_by_location_day(facts, calendar))
            )
        )
    sightings = col("sightings")
    expected = col("expected")
    deviance = 2 * (
        sightings * log(greatest(sightings, lit(1)) / expected) - sightings + expected
    )
    score = F.round(sqrt(deviance / _estimate_dispersion(episodes)), 2)
    return episodes.filter(col("kind").isNotNull() & (score >= min_score)).select(
        "location_key",
        "kind",
        from_epoch_seconds(col("first_hour") * HOUR).alias("started_at"),
        from_epoch_seconds((col("last_hour") + 1) * HOUR).alias("ended_at"),
        "sightings",
        F.round(expected, 2).alias("expected"),
        score.alias("score"),
    )


def _find_episodes(hourly_counts: DataFrame) -> DataFrame:
    """Group consecutive hours of the same ``kind`` (surge, drop, or null for normal) into episodes."""
    sightings = col("sightings")
    expected = col("expected")
    ratio = sightings / expected
    location_window = Window.partitionBy("location_key").orderBy("hour")
    return (
        hourly_counts.withColumn(
            "kind",
            when(ratio >= SURGE_RATIO, "surge").when(ratio <= DROP_RATIO, "drop"),
        )
        .withColumn(
            "is_turn", ~col("kind").eqNullSafe(lag("kind").over(location_window))
        )
        .withColumn("episode", count_if("is_turn").over(location_window))
        .groupBy("location_key", "kind", "episode")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.sum(sightings).alias("sightings"),
            F.sum(expected).alias("expected"),
            F.sum((sightings - expected) ** 2).alias("squared_error"),
        )
    )


def _estimate_dispersion(episodes: DataFrame) -> float:
    """Estimate the median per-camera overdispersion relative to Poisson counts, since traffic is bursty."""
    ratios = episodes.groupBy("location_key").agg(
        (F.sum("squared_error") / F.sum("expected")).alias("ratio")
    )
    return max(ratios.agg(median("ratio")).first()[0] or 1.0, 1.0)


def _count_by_location_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``hourly`` counts per location and calendar day, from the location's first day to the network's last."""
    hour = time_bucket(to_epoch_seconds(col("captured_at")), HOUR)
    daily_counts = checkpoint(
        filter_active(facts, "date_key", "location_key")
        .select("location_key", "log_id", hour.alias("hour"))
        .distinct()
        .groupBy("location_key", time_bucket(col("hour"), 24).alias("day"))
        .agg(
            array(*(count_if(pmod("hour", lit(24)) == h) for h in range(24))).alias(
                "hourly"
            ),
            F.count("*").alias("day_total"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    end_hour = lit(daily_counts.agg(F.max("last_hour")).first()[0]).cast("long")
    return (
        spread(daily_counts, "location_key")
        .groupBy("location_key")
        .agg(
            sequence(F.min("day"), time_bucket(end_hour, 24)).alias("day"),
            F.min("first_hour").alias("start_hour"),
            F.max("day").alias("last_day"),
            (avg("day_total") >= BUSY_DAY_THRESHOLD).alias("is_busy"),
        )
        .withColumns({"day": explode("day"), "end_hour": end_hour})
        .join(_baseline_volumes(daily_counts, calendar), "day")
        .join(
            daily_counts.select("location_key", "day", "hourly"),
            ["location_key", "day"],
            "left",
        )
    )


def _baseline_volumes(daily_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each calendar day's type and the median network ``volume`` over nearby days of that type."""
    day = unix_date(translate("date_name", "/", "-").try_cast("date")).cast("long")
    day_types = calendar.groupBy(day.alias("day")).agg(
        min_by("weekday_weekend", "date_key").alias("day_type")
    )
    nearby_days = explode(sequence(col("day") - SEASON_DAYS, col("day") + SEASON_DAYS))
    return (
        daily_counts.groupBy("day")
        .agg(F.sum("day_total").alias("total"))
        .join(day_types, "day")
        .withColumn("day", nearby_days)
        .groupBy("day", "day_type")
        .agg(median("total").alias("volume"))
        .join(day_types, ["day", "day_type"], "left_semi")
    )


def _with_expected_counts(daily_counts: DataFrame) -> DataFrame:
    """Return one row per location and hour, with observed ``sightings`` and the ``expected`` count."""
    baseline_window = Window.partitionBy("location_key", "day_type", "hour_of_day")

    def estimate_expected(count: Column) -> Column:
        """Estimate the expected count, with additive smoothing of 0.5 so that it is never zero."""
        observed, exposure = (
            F.sum(when(col("is_working"), value)) for value in (count, col("volume"))
        )
        return (
            col("volume")
            * (observed.over(baseline_window) + 0.5)
            / exposure.over(baseline_window)
        )

    is_working = col("hourly").isNotNull() | (
        ~col("is_busy") & (col("day") < col("last_day"))
    )
    hourly = coalesce("hourly", array_repeat(lit(0), 24))
    outlier_cap = ceil(col("expected") + 3 * sqrt("expected") + 1)
    return (
        spread(daily_counts, "location_key")
        .select(
            "*",
            is_working.alias("is_working"),
            posexplode(hourly).alias("hour_of_day", "sightings"),
        )
        .withColumn("hour", col("day") * 24 + col("hour_of_day"))
        # Exclude the network's latest hour, which may be only partially loaded.
        .filter((col("hour") >= col("start_hour")) & (col("hour") < col("end_hour")))
        .withColumn("expected", estimate_expected(col("sightings")))
        .withColumn("expected", estimate_expected(least("sightings", outlier_cap)))
    )
