"""Queries for traffic metrics by location and time."""

from pyspark.sql import DataFrame, SparkSession

from platebook.queries.snapshot import read_table, read_tables
from platebook.queries.sql_parts import FACTS_WITH_DATE_AND_LOCATION
from platebook.reports import traffic
from platebook.schemas import CALENDAR, FACTS


def location_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings, distinct plates and first-time plates per location and day."""
    return traffic.daily_traffic(read_table(spark, data_dir, FACTS))


LOCATION_DAILY_TRAFFIC_SQL = """
SELECT date_key, location_key, count(*) AS sightings, count(*) FILTER (plate_key = -100) AS unknown_plates,
       count(DISTINCT nullif(plate_key, -100)) AS plates,
       count(DISTINCT nullif(plate_key, -100)) FILTER (date_key = first_key) AS new_plates
FROM (
    SELECT *, min(date_key) OVER (PARTITION BY location_key, plate_key) AS first_key
    FROM fct_logs WHERE is_active AND date_key <> -100
) GROUP BY ALL
"""


def fiscal_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sightings and distinct plates by fiscal month, quarter and year, per location and overall."""
    return traffic.fiscal_rollup(*read_tables(spark, data_dir, FACTS, CALENDAR))


FISCAL_TRAFFIC_ROLLUP_SQL = """
SELECT grain, period, location_key, count(*) AS sightings, count(DISTINCT nullif(plate_key, -100)) AS plates
FROM (
    SELECT unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([fiscal_year_month, fiscal_year_qtr, fiscal_year::VARCHAR, 'all']) AS period,
           location_key, plate_key
    FROM fct_logs JOIN dim_date USING (date_key) WHERE is_active
) GROUP BY grain, period, ROLLUP (location_key)
"""


def weekly_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week traffic change for each location."""
    return traffic.weekly_change(read_table(spark, data_dir, FACTS))


WEEKLY_TRAFFIC_CHANGE_SQL = f"""
WITH facts AS (SELECT location_key, log_id, date_trunc('week', captured_at)::DATE AS week_start FROM {FACTS_WITH_DATE_AND_LOCATION}),
weeks AS (
    SELECT location_key, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM facts GROUP BY location_key
)
SELECT location_key, week_start, week(week_start)::INT AS week_of_year, count(log_id) AS sightings,
       lag(sightings) OVER (PARTITION BY location_key ORDER BY week_start) AS previous_sightings,
       sightings / nullif(previous_sightings, 0) AS ratio
FROM weeks LEFT JOIN facts USING (location_key, week_start) GROUP BY location_key, week_start
"""


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly traffic distribution for weekdays and weekends."""
    return traffic.hourly_profile(*read_tables(spark, data_dir, FACTS, CALENDAR))


HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT location_key, weekday_weekend, hour_of_day, count(*) FILTER (hour(captured_at) = hour_of_day) AS sightings,
       sightings / count(*) AS share
FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM fct_logs JOIN dim_date USING (date_key) WHERE is_active)
GROUP BY location_key, weekday_weekend, hour_of_day
"""


def location_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute window per location and day."""
    return traffic.peak_hours(read_table(spark, data_dir, FACTS))


LOCATION_PEAK_HOUR_SQL = f"""
SELECT * FROM (
    SELECT location_key, captured_at::DATE AS full_date, captured_at AS peak_start,
           count(*) OVER (PARTITION BY location_key ORDER BY captured_at
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING) AS peak_sightings,
           count(*) OVER (PARTITION BY location_key, full_date) AS day_sightings
    FROM {FACTS_WITH_DATE_AND_LOCATION}
) QUALIFY row_number() OVER (PARTITION BY location_key, full_date ORDER BY peak_sightings DESC, peak_start) = 1
"""


def rolling_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct plates per location over rolling 1-, 7- and 30-day windows."""
    return traffic.rolling_plates(read_table(spark, data_dir, FACTS))


ROLLING_DISTINCT_PLATES_SQL = f"""
WITH visits AS (
    SELECT DISTINCT location_key, plate_key, captured_at::DATE AS day FROM {FACTS_WITH_DATE_AND_LOCATION} WHERE plate_key <> -100
)
SELECT d.location_key, full_date, count(DISTINCT plate_key) FILTER (day = full_date) AS plates_1d,
       count(DISTINCT plate_key) FILTER (day > full_date - 7) AS plates_7d, count(DISTINCT plate_key) AS plates_30d
FROM (SELECT DISTINCT location_key, day AS full_date FROM visits) d
JOIN visits v ON v.location_key = d.location_key AND day BETWEEN full_date - 29 AND full_date
GROUP BY ALL
"""


def location_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect camera outages: gaps of more than six hours with no sightings at a location."""
    return traffic.silences(read_table(spark, data_dir, FACTS))


LOCATION_SILENCES_SQL = f"""
SELECT location_key, captured_at AS silent_from,
       lead(captured_at) OVER (PARTITION BY location_key ORDER BY captured_at) AS resumed_at,
       date_diff('second', silent_from, coalesce(resumed_at, max(captured_at) OVER ())) AS seconds
FROM {FACTS_WITH_DATE_AND_LOCATION} QUALIFY seconds > 21600
"""
