"""Data quality and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from platebook.operators.ledger import get_load_watermark
from platebook.queries.snapshot import read_table, read_tables
from platebook.queries.sql_parts import LOAD_WATERMARK, folded
from platebook.reports import audits
from platebook.schemas import (
    CALENDAR,
    DAILY,
    FACTS,
    LEDGER,
    LOCATIONS,
    MONTHLY,
    PLATES,
    RAW_LOGS,
)


def raw_log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw log data quality by camera and month, for review before a load."""
    return audits.raw_log_quality(*read_tables(spark, data_dir, RAW_LOGS, CALENDAR))


RAW_LOG_QUALITY_PROFILE_SQL = f"""
SELECT {folded("location")} AS location, strftime(created_at, '%Y-%m') AS log_month, count(*) AS sightings,
       count(*) FILTER (plate IS NULL) AS null_plates, count(*) FILTER (trim(plate, ' ') = '') AS blank_plates,
       count(*) FILTER (image = '') AS without_image, count(*) FILTER (NOT is_dated) AS off_calendar,
       count(*) FILTER (copy > 1) AS resent
FROM (
    SELECT *, row_number() OVER (PARTITION BY plate, location, image, area, created_at ORDER BY id) AS copy,
           EXISTS (FROM dim_date WHERE full_date = created_at::DATE) AS is_dated
    FROM raw_logs
) GROUP BY 1, 2
"""


def image_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image names used by more than one sighting."""
    return audits.shared_image_names(read_table(spark, data_dir, RAW_LOGS))


IMAGE_NAME_COLLISIONS_SQL = """
SELECT image, count(*) AS sightings, min(id) AS first_id, max(id) AS surviving_id
FROM raw_logs WHERE image <> '' GROUP BY image HAVING count(*) > 1
"""


def reconcile_raw_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded raw rows whose active fact is missing, duplicated or differs from the source."""
    raw, facts, ledger = read_tables(spark, data_dir, RAW_LOGS, FACTS, LEDGER)
    return audits.reconcile_raw_with_facts(raw, facts, get_load_watermark(ledger))


RECONCILE_RAW_TO_FACTS_SQL = f"""
SELECT r.id AS log_id,
       CASE WHEN count(f.log_id) = 0 THEN 'missing' WHEN count(f.log_id) > 1 THEN 'repeated'
            WHEN bool_or(captured_at <> created_at OR f.image <> r.image OR f.area IS DISTINCT FROM r.area)
            THEN 'altered' END AS problem,
       count(f.log_id) AS fact_rows, count(DISTINCT process_id) AS runs
FROM raw_logs r LEFT JOIN fct_logs f ON f.log_id = r.id AND is_active
WHERE r.id <= {LOAD_WATERMARK} GROUP BY r.id HAVING problem IS NOT NULL
"""


def unresolved_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved, unresolved and dangling foreign keys in active facts, by load and dimension."""
    return audits.key_resolution(
        *read_tables(spark, data_dir, FACTS, CALENDAR, PLATES, LOCATIONS)
    )


UNRESOLVED_KEY_REPORT_SQL = """
SELECT process_id, dimension, count(*) FILTER (key <> -100 AND is_member) AS resolved,
       count(*) FILTER (key = -100) AS unresolved, count(*) FILTER (key <> -100 AND NOT is_member) AS dangling
FROM (
    SELECT *, 'date' AS dimension, date_key AS key, date_key IN (SELECT date_key FROM dim_date) AS is_member
    FROM fct_logs
    UNION ALL SELECT *, 'plate', plate_key, plate_key IN (SELECT plate_key FROM dim_plate) FROM fct_logs
    UNION ALL SELECT *, 'location', location_key, location_key IN (SELECT location_key FROM dim_location)
              FROM fct_logs
) WHERE is_active GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between capture and load for each location."""
    return audits.load_delays(*read_tables(spark, data_dir, FACTS, LEDGER))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT location_key, count(*) AS facts, max(delay)::INT AS max_delay_days,
       count(*) FILTER (delay = 0) AS same_day, count(*) FILTER (delay > 2) AS past_daily_window,
       count(*) FILTER (captured_at < date_trunc('month', created_at) - INTERVAL 1 MONTH) AS past_monthly_window
FROM (
    SELECT *, greatest(created_at::DATE - captured_at::DATE, 0) AS delay
    FROM fct_logs JOIN ctrl_process ON id = process_id WHERE is_active AND date_key <> -100
) GROUP BY location_key
"""


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift between stored daily counts and active facts for each day."""
    return audits.daily_drift(*read_tables(spark, data_dir, DAILY, FACTS))


AUDIT_DAILY_SUMMARY_SQL = """
WITH summary AS (
    SELECT date_key, plate_key, location_key, sum(counts) AS kept FROM agg_daily WHERE is_active GROUP BY ALL
), facts AS (
    SELECT date_key, plate_key, location_key, count(*) AS actual FROM fct_logs WHERE is_active GROUP BY ALL
)
SELECT date_key, coalesce(sum(kept), 0)::BIGINT AS stored_total, coalesce(sum(actual), 0)::BIGINT AS fact_total,
       count(*) FILTER (kept = actual) AS equal_groups, count(*) FILTER (kept <> actual) AS differing_groups,
       count(*) FILTER (kept IS NULL) AS missing_groups, count(*) FILTER (actual IS NULL) AS surplus_groups
FROM summary FULL JOIN facts USING (date_key, plate_key, location_key)
WHERE date_key <> -100 GROUP BY date_key
"""


def reconcile_daily_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups whose stored daily counts do not sum to the stored monthly count."""
    return audits.compare_daily_to_monthly(
        *read_tables(spark, data_dir, DAILY, MONTHLY)
    )


RECONCILE_DAILY_TO_MONTHLY_SQL = """
WITH days AS (
    SELECT strftime(full_date, '%Y-%m') AS calendar_year_month, plate_key, location_key, sum(counts) AS total
    FROM agg_daily WHERE is_active GROUP BY ALL
), months AS (
    SELECT calendar_year_month, plate_key, location_key, sum(counts) AS total
    FROM agg_monthly WHERE is_active GROUP BY ALL
)
SELECT calendar_year_month, plate_key, location_key, coalesce(days.total, 0)::BIGINT AS daily_counts,
       coalesce(months.total, 0)::BIGINT AS monthly_counts, monthly_counts - daily_counts AS difference
FROM days FULL JOIN months USING (calendar_year_month, plate_key, location_key)
WHERE calendar_year_month IS NOT NULL AND difference <> 0
"""
