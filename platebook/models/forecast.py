"""Forecast daily sightings per location.

The network's trend and weekly seasonality give each day a relative volume, which is multiplied by the
location's rate for that weekday. Trend and seasonality are estimated with medians and rates exclude outlier
days, so past holidays, surges, outages and decommissioned cameras do not bias the forecast. Training uses the
full history, weighted by recency.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    median,
    percentile,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from platebook.operators.facts import filter_active
from platebook.sources.scratch import checkpoint

HALF_LIFE_DAYS = 8 * 7
"""Half-life of the recency weights, in days."""

WEEKDAY_PRIOR = 100
"""Sightings a location needs on a weekday for its own seasonality to have the same weight as the network's."""

OUTAGE_SIGHTINGS = 20
"""A camera is considered down after missing more than this many consecutive expected sightings."""

UNUSUAL_DAY_RATIO = 1.4
"""Days with a network total more than this factor above or below the expected total are excluded as outliers."""

# Volumes and weights are scaled to integers so that their sums do not depend on summation order.
_VOLUME_SCALE = 1_000_000
_WEIGHT_SCALE = 1000

# Keeps the trend finite when a faulty clock produces timestamps that are off by decades.
_MAX_LOG_TREND = 10


def forecast_traffic(
    facts: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Train on the facts before ``start_date`` and forecast from that date onward.

    Each ``forecast`` is returned with the ``actual`` count, where facts are available, and a seasonal naive
    ``baseline``: the count on the same weekday of the last training week.
    """
    # Days are offsets from start_date, so training days are negative and day modulo 7 identifies the weekday.
    day = datediff(col("captured_at").cast("date"), lit(start_date))
    counts = checkpoint(
        filter_active(facts, "date_key", "location_key")
        .filter(col("captured_at") < lit(start_date + timedelta(days=horizon_days)))
        .groupBy("location_key", day.alias("day"))
        .agg(count("*").alias("sightings"))
    )
    training = counts.filter(col("day") < 0)
    last_week = _with_weekday(training.filter(col("day") >= -7)).drop("day")
    return (
        _build_forecasts(training, horizon_days)
        .join(
            counts.withColumnRenamed("sightings", "actual"),
            ["location_key", "day"],
            "left",
        )
        .join(
            last_week.withColumnRenamed("sightings", "baseline"),
            ["location_key", "weekday"],
            "left",
        )
        .withColumn("full_date", date_add(lit(start_date), "day"))
        .select("location_key", "full_date", "actual", "baseline", "forecast")
        .fillna(0)
    )


def _build_forecasts(training: DataFrame, horizon_days: int) -> DataFrame:
    daily_totals = checkpoint(
        _with_weekday(training.groupBy("day").agg(F.sum("sightings").alias("total")))
    )
    volume = _relative_volume(daily_totals, _estimate_growth(training))
    base_level = daily_totals.agg(
        percentile(col("total") / volume, 0.5, _recency_weight(col("day")))
    ).scalar()
    is_inlier = (col("total") / volume / base_level).between(
        1 / UNUSUAL_DAY_RATIO, UNUSUAL_DAY_RATIO
    )
    active_ranges = training.groupBy("location_key").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    history = checkpoint(
        active_ranges.withColumn("day", explode(sequence("first", lit(-1))))
        .join(daily_totals.filter(is_inlier).withColumn("volume", volume), "day")
        .join(training, ["location_key", "day"], "left")
        .fillna({"sightings": 0})
    )
    # Assume an ongoing outage will continue for as long as it has already lasted.
    is_down = (col("missed") > OUTAGE_SIGHTINGS) & (col("day") < -1 - col("last"))
    forecast = when(is_down, 0.0).otherwise(F.round(col("rate") * volume, 4))
    return (
        _with_weekday(
            active_ranges.withColumn(
                "day", explode(sequence(lit(0), lit(horizon_days - 1)))
            )
        )
        .join(_estimate_rates(history), ["location_key", "weekday"], "left")
        .select("location_key", "day", "weekday", forecast.alias("forecast"))
    )


def _estimate_growth(training: DataFrame) -> float:
    """Estimate the daily log growth rate of traffic.

    Each camera's rate is the median slope between its own weekly totals one to three months apart.
    The result is the median across cameras, weighted by their typical volume.
    """
    weekly_counts = training.groupBy(
        "location_key", floor(col("day") / 7).alias("week")
    ).sum("sightings")
    later, earlier = (
        weekly_counts.toDF("location_key", "week", name)
        for name in ("later", "earlier")
    )
    slope = log(col("later") / col("earlier")) / (7 * col("lag"))
    camera_slopes = (
        earlier.withColumn("lag", explode(sequence(lit(4), lit(12))))
        .withColumn("week", col("week") + col("lag"))
        .join(later, ["location_key", "week"])
        .groupBy("location_key")
        .agg(
            percentile(slope, 0.5, _recency_weight(7 * col("week"))),
            median("later").cast("long"),
        )
        .toDF("location_key", "slope", "size")
    )
    return camera_slopes.agg(percentile("slope", 0.5, col("size"))).first()[0] or 0.0


def _relative_volume(daily_totals: DataFrame, growth_rate: float) -> Column:
    """Return a relative volume expression combining the trend by ``day`` and seasonality by ``weekday``."""
    trend = exp(growth_rate * col("day"))
    detrended = col("total") / trend
    ratio = detrended / avg(detrended).over(Window.partitionBy(floor(col("day") / 7)))
    factors = dict(
        daily_totals.withColumn("relative", ratio)
        .groupBy("weekday")
        .agg(median("relative"))
        .collect()
    )
    seasonality = lit([round(factors.get(weekday, 1.0), 6) for weekday in range(7)])[
        col("weekday")
    ]
    return floor(_VOLUME_SCALE * seasonality * trend) + 1


def _estimate_rates(history: DataFrame) -> DataFrame:
    """Estimate sightings per unit volume by location and weekday, and the count ``missed`` since the last sighting."""
    initial_rates = (
        history.filter(col("day") <= col("last"))
        .groupBy("location_key", floor(col("day") / 7).alias("week"))
        .agg((F.sum("sightings") / F.sum("volume")).alias("rate"))
        .groupBy("location_key")
        .agg(
            percentile("rate", 0.5, _recency_weight(7 * col("week"))).alias(
                "rough_rate"
            )
        )
    )
    # The square root stabilizes the variance of counts; the tolerance's second term allows for seasonality.
    sqrt_expected = sqrt(col("rough_rate") * col("volume"))
    is_inlier = F.abs(sqrt("sightings") - sqrt_expected) < 2.5 + 0.2 * sqrt_expected
    location_window = Window.partitionBy("location_key")
    overall_rate = try_divide(
        F.sum("sightings").over(location_window), F.sum("volume").over(location_window)
    )
    prior = WEEKDAY_PRIOR * _WEIGHT_SCALE
    weight = _recency_weight(col("day"))
    lift = (col("sightings") + prior) / (overall_rate * col("volume") + prior)
    return (
        history.join(initial_rates, "location_key")
        .groupBy("location_key", "rough_rate", "weekday")
        .agg(
            _sum_where(is_inlier, weight * col("sightings")).alias("sightings"),
            _sum_where(is_inlier, weight * col("volume")).alias("volume"),
            _sum_where(col("day") > col("last"), col("volume")).alias("volume_since"),
        )
        .select(
            "location_key",
            "weekday",
            (overall_rate * lift).alias("rate"),
            (col("rough_rate") * F.sum("volume_since").over(location_window)).alias(
                "missed"
            ),
        )
    )


def _recency_weight(day: Column) -> Column:
    """Return the exponentially decaying weight of a training day, which is always at least 1."""
    return floor(_WEIGHT_SCALE * F.pow(2, day / HALF_LIFE_DAYS)) + 1


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", pmod("day", lit(7)))
