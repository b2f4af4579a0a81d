"""Queries for per-vehicle activity and plate misreads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platebook.queries.snapshot import read_sightings, read_table, read_tables
from platebook.queries.sql_parts import SIGHTINGS, folded
from platebook.reports import misreads, vehicles
from platebook.schemas import FACTS, LOCATIONS, PLATES, RAW_LOGS

_NEIGHBOURS = f"""readings AS (
    SELECT {folded("plate")} AS plate, count(*) AS sightings FROM raw_logs WHERE {folded("plate")} <> '' GROUP BY 1
), shortened AS (
    SELECT DISTINCT *, unnest([plate[:cut] || plate[cut + 2:] FOR cut IN range(length(plate) + 1)]) AS rest
    FROM readings
), neighbours AS (
    SELECT DISTINCT a.plate, a.sightings, b.plate AS other, b.sightings AS other_sightings
    FROM shortened a JOIN shortened b USING (rest) WHERE levenshtein(a.plate, b.plate) = 1
)"""


def search_sightings(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "*a*-?????",
    start_time: datetime = datetime(2024, 3, 1),
    end_time: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Return sightings in ``[start_time, end_time)`` whose plate number matches a wildcard pattern."""
    return vehicles.search(
        *read_tables(spark, data_dir, FACTS, PLATES, LOCATIONS),
        pattern,
        start_time,
        end_time,
    )


SEARCH_SIGHTINGS_SQL = f"""
SELECT log_id, captured_at, plate_number, location_id, image
FROM fct_logs JOIN dim_plate USING (plate_key) LEFT JOIN dim_location USING (location_key)
WHERE is_active AND captured_at >= '2024-03-01' AND captured_at < '2024-07-01'
  AND regexp_full_match({folded("plate_number")}, '(?s).*A.*-.....')
"""


def top_plates_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten plates by sighting count per location and month."""
    return vehicles.top_plates(
        read_sightings(spark, data_dir), read_table(spark, data_dir, PLATES)
    )


TOP_PLATES_PER_LOCATION_SQL = f"""
WITH {SIGHTINGS}
SELECT strftime(captured_at, '%Y-%m') AS calendar_year_month, location_key,
       row_number() OVER (PARTITION BY calendar_year_month, location_key ORDER BY count(*) DESC, plate_key)::INT
           AS place,
       plate_key, plate_number, count(*) AS counts
FROM sightings GROUP BY calendar_year_month, location_key, plate_key, plate_number QUALIFY place <= 10
"""


def plate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sighting history into one row per plate."""
    return vehicles.profiles(
        read_sightings(spark, data_dir), read_table(spark, data_dir, PLATES)
    )


PLATE_PROFILE_SQL = f"""
WITH {SIGHTINGS}
SELECT plate_key, plate_number, count(*) AS sightings, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen, count(DISTINCT captured_at::DATE) AS days_seen,
       count(DISTINCT location_key) AS locations_seen,
       first(location_key ORDER BY visits DESC, location_key) AS usual_location_key,
       last(location_key ORDER BY captured_at, log_id, location_key) AS last_location_key
FROM (SELECT *, count(*) OVER (PARTITION BY plate_key, location_key) AS visits FROM sightings) GROUP BY ALL
"""


def plate_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for cohorts of plates first seen in the same month."""
    return vehicles.retention(read_sightings(spark, data_dir))


PLATE_RETENTION_COHORTS_SQL = f"""
WITH {SIGHTINGS}, cohorts AS (
    SELECT plate_key, date_trunc('month', min(captured_at)) AS cohort, count(*) OVER (PARTITION BY cohort) AS size
    FROM sightings GROUP BY plate_key
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, captured_at)::INT AS months_later,
       count(DISTINCT plate_key) AS plates, plates / any_value(size) AS share
FROM sightings JOIN cohorts USING (plate_key) GROUP BY 1, 2
"""


def regular_visitor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive days on which a plate was seen at the same location."""
    return vehicles.streaks(read_sightings(spark, data_dir))


REGULAR_VISITOR_STREAKS_SQL = f"""
WITH {SIGHTINGS}, days AS (
    SELECT plate_key, location_key, captured_at::DATE AS day,
           day - dense_rank() OVER (PARTITION BY plate_key, location_key ORDER BY day)::INT AS streak
    FROM sightings
)
SELECT plate_key, location_key, min(day) AS first_day, max(day) AS last_day,
       (max(day) - min(day) + 1)::INT AS streak_days, count(*) AS sightings
FROM days GROUP BY plate_key, location_key, streak HAVING streak_days >= 3
"""


def collapse_repeat_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated reads of a plate at the same location into one row per passage."""
    return vehicles.passages(read_sightings(spark, data_dir))


COLLAPSE_REPEAT_READS_SQL = f"""
WITH {SIGHTINGS}, reads AS (
    SELECT *, captured_at - lag(captured_at) OVER (PARTITION BY plate_key, location_key ORDER BY captured_at) AS gap
    FROM sightings
), passages AS (
    SELECT *, sum(if(gap > INTERVAL 60 SECOND, 1, 0))
              OVER (PARTITION BY plate_key, location_key ORDER BY captured_at) AS passage
    FROM reads
)
SELECT plate_key, location_key, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(*) AS sightings, min(log_id) AS min_log_id
FROM passages GROUP BY plate_key, location_key, passage
"""


def plate_misread_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each likely misread: a much more frequent plate at edit distance 1."""
    return misreads.corrections(read_table(spark, data_dir, RAW_LOGS))


PLATE_MISREAD_CORRECTIONS_SQL = f"""
WITH {_NEIGHBOURS}
SELECT plate, sightings, other AS suggested_plate, other_sightings AS suggested_sightings
FROM neighbours WHERE other_sightings >= 5 * sightings
QUALIFY row_number() OVER (PARTITION BY plate ORDER BY other_sightings DESC, other) = 1
"""


def plate_misread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings that likely belong to one vehicle, using connected components at edit distance 1."""
    return misreads.clusters(read_table(spark, data_dir, RAW_LOGS))


PLATE_MISREAD_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS}, reach (start, plate) AS (
    SELECT plate, plate FROM readings UNION SELECT start, other FROM reach JOIN neighbours USING (plate)
)
SELECT start AS plate, max(sightings) FILTER (reach.plate = start) AS sightings,
       first(reach.plate ORDER BY readings.sightings DESC, reach.plate) AS cluster_plate,
       count(*) AS cluster_size, sum(readings.sightings)::BIGINT AS cluster_sightings
FROM reach JOIN readings USING (plate) GROUP BY start
"""
