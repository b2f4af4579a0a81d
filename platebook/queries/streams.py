"""Queries that replay a stored table through a streaming job in three micro-batches, restarting after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platebook.functions.clock import Clock
from platebook.operators.summaries import DAILY_GROUP_KEYS, union_summaries
from platebook.plans.ingest import recorded_requests
from platebook.queries.load import get_labelled_facts
from platebook.queries.snapshot import (
    LAST_CAPTURE_CLOCK,
    read_table,
    create_working_copy,
)
from platebook.queries.sql_parts import folded
from platebook.schemas import (
    CALENDAR,
    CAPTURE_FILES,
    CAPTURES,
    DAILY,
    FACTS,
    LEDGER,
    LOCATIONS,
    MONTHLY,
    PLATES,
    RAW_LOGS,
    Table,
)
from platebook.streaming import counts, ingest, load, plates
from platebook.streaming.replay import split_into_batches, replay

_ARRIVAL_ORDER_COLUMNS = {
    CAPTURES: "received_at",
    CAPTURE_FILES: "uploaded_at",
    RAW_LOGS: "id",
    FACTS: "process_id",
}

_ROWS_WITH_PLATE = f"(SELECT * REPLACE ({folded('plate')} AS plate) FROM raw_logs WHERE {folded('plate')} <> '')"


def stream_ingest_captures(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Stream capture requests into an empty raw log, and return the log."""
    warehouse = create_working_copy(spark, data_dir)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, CAPTURES),
        partial(ingest.stream_requests, warehouse, clock=clock),
    )
    return recorded_requests(warehouse).drop("image")


def stream_attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the capture request and file streams, and return the attachment outcomes."""
    warehouse = create_working_copy(spark, data_dir)
    micro_batches = _build_micro_batches(spark, data_dir, CAPTURES, CAPTURE_FILES)
    replay(spark, micro_batches, partial(ingest.stream_attachments, warehouse))
    return ingest.attachment_outcomes(warehouse)


STREAM_ATTACH_IMAGES_SQL = """
SELECT capture_id,
       CASE WHEN r.capture_id IS NULL THEN 'orphan' WHEN path IS NULL THEN 'no_file' ELSE 'attached' END AS outcome,
       plate, location, count(path) OVER (PARTITION BY capture_id) AS file_count,
       path, octet_length(content) AS size_bytes
FROM (SELECT DISTINCT * FROM captures) r FULL JOIN capture_files USING (capture_id)
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY seq DESC, path DESC) = 1
"""


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a star schema that has dimensions but no facts yet, and return the facts."""
    warehouse = create_working_copy(spark, data_dir, CALENDAR, PLATES, LOCATIONS)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, RAW_LOGS),
        partial(load.stream_sightings, warehouse),
    )
    return get_labelled_facts(warehouse, warehouse.read(FACTS))


def stream_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts into empty daily and monthly summaries, and return their union."""
    warehouse = create_working_copy(spark, data_dir, CALENDAR, PLATES)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, FACTS),
        partial(counts.stream_summaries, warehouse),
    )
    summaries = union_summaries(warehouse.read(DAILY), warehouse.read(MONTHLY))
    return summaries.select(
        "grain", "period", "plate_key", "location_key", "plate_number", "counts"
    )


STREAM_PERIOD_COUNTS_SQL = """
SELECT grain, period, plate_key, location_key, plate_number, count(*) AS counts
FROM (
    SELECT *, unnest(['day', 'month']) AS grain, unnest([date_key::VARCHAR, calendar_year_month]) AS period
    FROM fct_logs JOIN dim_date USING (date_key) LEFT JOIN dim_plate USING (plate_key) WHERE is_active
) GROUP BY ALL
"""


def stream_trailing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts in load order, and return on-time and deferred counts per day, plate and location."""
    warehouse = create_working_copy(spark, data_dir, CALENDAR, PLATES, LEDGER)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, FACTS),
        partial(counts.stream_recent_days, warehouse),
    )
    on_time = warehouse.read(DAILY).select(
        *DAILY_GROUP_KEYS, "counts", lit(0).alias("deferred")
    )
    deferred = warehouse.read(counts.DEFERRED_FACTS).select(
        *DAILY_GROUP_KEYS, lit(0), lit(1)
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("counts", "deferred"))
    return on_time.union(deferred).groupBy(*DAILY_GROUP_KEYS).agg(*agg_exprs)


STREAM_TRAILING_RESTATEMENT_SQL = """
SELECT date_key, plate_key, location_key, count(*) FILTER (created_at::DATE - full_date IN (0, 1, 2)) AS counts,
       count(*) - counts AS deferred
FROM fct_logs JOIN ctrl_process ON id = process_id JOIN dim_date USING (date_key)
WHERE is_active AND full_date IS NOT NULL GROUP BY date_key, plate_key, location_key
"""


def stream_location_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log, and return sighting counts per location over a one-hour sliding window."""
    warehouse = create_working_copy(spark, data_dir)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, RAW_LOGS),
        partial(counts.stream_volume, warehouse),
    )
    return warehouse.read(counts.LOCATION_VOLUME).drop("month")


STREAM_LOCATION_VOLUME_SQL = f"""
SELECT {folded("location")} AS location,
       time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(back) AS window_start,
       count(*) AS sightings, count(*) FILTER (coalesce(trim(plate, ' '), '') = '') AS unread
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM raw_logs) GROUP BY 1, 2
"""


def stream_plate_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log, and return when and where each plate was last seen."""
    warehouse = create_working_copy(spark, data_dir)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, RAW_LOGS),
        partial(plates.stream_last_seen, warehouse),
    )
    return warehouse.read(plates.LAST_SEEN)


STREAM_PLATE_LAST_SEEN_SQL = f"""
SELECT plate, count(*) OVER same AS sightings, min(created_at) OVER same AS first_seen,
       created_at AS last_seen, id AS last_id, location AS last_location
FROM {_ROWS_WITH_PLATE} WINDOW same AS (PARTITION BY plate)
QUALIFY row_number() OVER (PARTITION BY plate ORDER BY created_at DESC, id DESC) = 1
"""


def stream_plate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log, and return each plate's sightings sessionized into visits across all cameras."""
    warehouse = create_working_copy(spark, data_dir)
    replay(
        spark,
        _build_micro_batches(spark, data_dir, RAW_LOGS),
        partial(plates.stream_visits, warehouse),
    )
    return warehouse.read(plates.VISITS).drop("started_day")


STREAM_PLATE_VISITS_SQL = f"""
WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY plate ORDER BY created_at) AS gap
    FROM {_ROWS_WITH_PLATE}
), visits AS (
    SELECT *, sum(if(gap > INTERVAL 1800 SECOND, 1, 0)) OVER (PARTITION BY plate ORDER BY created_at) AS visit
    FROM gaps
)
SELECT plate, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS sightings
FROM visits GROUP BY plate, visit
"""


def _build_micro_batches(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, list[DataFrame]]:
    return {
        table: split_into_batches(
            read_table(spark, data_dir, table),
            col(_ARRIVAL_ORDER_COLUMNS[table]).cast("long"),
        )
        for table in tables
    }
