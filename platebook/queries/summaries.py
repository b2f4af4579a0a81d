"""Queries that aggregate sightings by day and month and refresh the summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platebook.functions.clock import Clock
from platebook.operators import summaries
from platebook.operators.days import DateWindow, monthly_window
from platebook.operators.dimensions import DIMENSIONS, resolve_surviving_members
from platebook.operators.facts import (
    filter_active,
    active_in_range,
    active_facts_in_window,
)
from platebook.operators.joins import lookup
from platebook.plans import refresh
from platebook.plans.cycle import run_cycle
from platebook.plans.runs import Run, filter_by_run
from platebook.queries.days import extended_calendar_sql
from platebook.queries.ingest import REQUESTS
from platebook.queries.snapshot import (
    BACKFILL_WINDOW,
    LAST_CAPTURE_CLOCK,
    LAST_LOAD_CLOCK,
    read_table,
    read_tables,
    create_working_copy,
)
from platebook.queries.sql_parts import (
    NEXT_RUN_ID,
    PENDING_ROWS,
    folded,
    loaded_facts_sql,
)
from platebook.schemas import (
    CALENDAR,
    CAPTURE_FILES,
    CAPTURES,
    CORE_TABLES,
    DAILY,
    FACTS,
    MONTHLY,
    PLATES,
    RAW_LOGS,
)
from platebook.sources.scratch import checkpoint

_AUDIT_COLUMNS = ("dt_last_changed", "process_id", "is_active")
_NEW_AUDIT_VALUES = f"TIMESTAMP '2024-08-02 23:59:59' AS dt_last_changed, {NEXT_RUN_ID} AS process_id, true AS is_active"


def window_facts_sql(start_date: str, end_date: str) -> str:
    """Return SQL for the active facts in an inclusive date range."""
    return f"""(
        SELECT * FROM fct_logs WHERE is_active
        AND date_key IN (SELECT date_key FROM dim_date WHERE full_date BETWEEN '{start_date}' AND '{end_date}')
    )"""


def refreshed_daily_sql(facts_sql: str) -> str:
    """Return SQL for the daily summary with the given facts' date range recomputed and flagged ``refreshed``."""
    in_range = f"date_key BETWEEN (SELECT min(date_key) FROM {facts_sql}) AND (SELECT max(date_key) FROM {facts_sql})"
    return f"""(
        SELECT *, false AS refreshed FROM agg_daily WHERE ({in_range}) IS NOT true
        UNION ALL BY NAME
        SELECT *, {_NEW_AUDIT_VALUES}, true AS refreshed FROM (
            SELECT date_key, full_date, plate_key, plate_number, location_key, count(*) AS counts
            FROM fct_logs LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_plate USING (plate_key)
            WHERE is_active AND {in_range} GROUP BY ALL)
    )"""


def refreshed_monthly_sql(facts_sql: str) -> str:
    """Return SQL for the monthly summary with the given facts' months recomputed and flagged ``refreshed``."""
    return f"""(
        SELECT *, false AS refreshed FROM agg_monthly ANTI JOIN ({_count_by_month_sql(facts_sql)}) USING (calendar_year_month)
        UNION ALL BY NAME
        SELECT *, {_NEW_AUDIT_VALUES}, true AS refreshed FROM ({_count_by_month_sql(facts_sql)})
    )"""


def _count_by_month_sql(facts_sql: str) -> str:
    return f"""
        SELECT calendar_year_month, calendar_year, month_of_year, plate_key, plate_number, location_key,
               count(*) AS counts
        FROM {facts_sql} JOIN dim_date USING (date_key) LEFT JOIN dim_plate USING (plate_key)
        WHERE is_active GROUP BY ALL"""


def _facts_if_changed_sql(facts_sql: str, kind: int) -> str:
    return f"""(
        SELECT * FROM {facts_sql}
        WHERE (SELECT [min(log_id), max(log_id), min(date_key), max(date_key)] FROM {facts_sql}) IS DISTINCT FROM
              (SELECT [start_log_id, end_log_id, start_date_key, end_date_key] FROM ctrl_process
               WHERE process_config_id = {kind} AND status = 'SU' ORDER BY id DESC LIMIT 1)
    )"""


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per day, plate and location directly from the raw log."""
    return summaries.count_raw_by_day(*read_tables(spark, data_dir, RAW_LOGS, CALENDAR))


DAILY_COUNTS_SQL = f"""
WITH spelled AS (
    SELECT created_at::DATE AS full_date,
           first(plate) OVER (PARTITION BY {folded("plate")} ORDER BY id) AS plate_number,
           first(location) OVER (PARTITION BY {folded("location")} ORDER BY id) AS location_id
    FROM raw_logs
)
SELECT date_key, full_date, plate_number, location_id, count(*) AS counts
FROM spelled JOIN (SELECT full_date, min(date_key) AS date_key FROM dim_date GROUP BY 1) USING (full_date)
GROUP BY ALL
"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new monthly summary from the full fact history, and return its counts."""
    warehouse = create_working_copy(spark, data_dir, FACTS, CALENDAR, PLATES)
    refresh.rebuild_monthly(warehouse)
    return warehouse.read(MONTHLY).drop(*_AUDIT_COLUMNS)


MONTHLY_COUNTS_SQL = _count_by_month_sql("fct_logs")


def refresh_daily(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Refresh the last three days, and return the active daily summary rows with a ``refreshed`` flag."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    run = refresh.refresh_daily(warehouse, clock=clock)
    return _flag_refreshed_rows(warehouse.read(DAILY), run)


REFRESH_DAILY_SQL = f"""
SELECT * EXCLUDE (dt_last_changed, process_id, is_active)
FROM {refreshed_daily_sql(_facts_if_changed_sql(window_facts_sql("2024-07-31", "2024-08-02"), kind=2))} WHERE is_active
"""


def refresh_daily_range(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = BACKFILL_WINDOW,
    clock: Clock = LAST_LOAD_CLOCK,
) -> DataFrame:
    """Refresh a date range, and return the active daily summary rows with a ``refreshed`` flag."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    run = refresh.refresh_daily(warehouse, *window, clock=clock)
    return _flag_refreshed_rows(warehouse.read(DAILY), run)


REFRESH_DAILY_RANGE_SQL = f"""
SELECT * EXCLUDE (dt_last_changed, process_id, is_active)
FROM {refreshed_daily_sql(_facts_if_changed_sql(window_facts_sql("2024-01-15", "2024-06-30"), kind=2))} WHERE is_active
"""


def refresh_monthly(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Refresh the current and previous months, and return the active monthly rows with a ``refreshed`` flag."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    run = refresh.refresh_monthly(warehouse, clock=clock)
    return _flag_refreshed_rows(warehouse.read(MONTHLY), run)


REFRESH_MONTHLY_SQL = f"""
SELECT * EXCLUDE (dt_last_changed, process_id, is_active)
FROM {refreshed_monthly_sql(_facts_if_changed_sql(window_facts_sql("2024-07-01", "2024-08-31"), kind=3))} WHERE is_active
"""


def replace_daily_range(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Force a full refresh of the daily summary, and return the table including inactive rows."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    start_date, end_date = (
        warehouse.read(CALENDAR).agg(F.min("full_date"), F.max("full_date")).first()
    )
    refresh.refresh_daily(warehouse, start_date, end_date, clock=clock, force=True)
    return warehouse.read(DAILY)


REPLACE_DAILY_RANGE_SQL = f"""
SELECT * EXCLUDE (refreshed) FROM {refreshed_daily_sql(window_facts_sql("0001-01-01", "9999-12-31"))}
"""


def replace_months(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Recompute every month with facts, and return the full monthly table. Other months are unchanged."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    refresh.rebuild_monthly(warehouse, clock)
    return warehouse.read(MONTHLY)


REPLACE_MONTHS_SQL = (
    f"SELECT * EXCLUDE (refreshed) FROM {refreshed_monthly_sql('fct_logs')}"
)


def _restatement_sql(summary_table: str, facts_sql: str, period_col: str) -> str:
    group_keys = f"{period_col}, plate_key, location_key"
    return f"""
        WITH stored AS (SELECT * FROM {summary_table} WHERE is_active), facts AS (SELECT * FROM {facts_sql} WHERE is_active),
        outdated AS (
            SELECT {period_col} FROM facts f
            WHERE process_id > (SELECT max(process_id) FROM stored s WHERE s.{period_col} = f.{period_col})
        )
        SELECT {group_keys}, coalesce(s.counts, 0)::BIGINT AS old_counts, coalesce(f.counts, 0) AS new_counts
        FROM (SELECT {group_keys}, sum(counts) AS counts FROM stored GROUP BY ALL) s
        FULL JOIN (SELECT {group_keys}, count(*) AS counts FROM facts GROUP BY ALL) f USING ({group_keys})
        WHERE {period_col} IN (FROM outdated) AND old_counts <> new_counts"""


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate summarised days with late-arriving facts since their last refresh, and return the changed counts."""
    return refresh.restate_late_days(create_working_copy(spark, data_dir, *CORE_TABLES))


LATE_DATA_RESTATEMENT_SQL = _restatement_sql(
    "agg_daily", "(FROM fct_logs WHERE date_key <> -100)", "date_key"
)


def late_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate summarised months with late-arriving facts since their last refresh, and return the changed counts."""
    return refresh.restate_late_months(
        create_working_copy(spark, data_dir, *CORE_TABLES)
    )


LATE_MONTH_RESTATEMENT_SQL = _restatement_sql(
    "agg_monthly", "fct_logs JOIN dim_date USING (date_key)", "calendar_year_month"
)


def warehouse_cycle(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Run a full ETL cycle on the pending requests, and return the counts it published by dimension label."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    runs = run_cycle(
        spark,
        warehouse.root.uri,
        *read_tables(spark, data_dir, CAPTURES, CAPTURE_FILES),
        clock,
    )
    counts = summaries.union_summaries(
        filter_by_run(warehouse.read(DAILY), runs.daily),
        filter_by_run(warehouse.read(MONTHLY), runs.monthly),
    ).drop("plate_number")
    for dimension in DIMENSIONS:
        labels = resolve_surviving_members(
            warehouse.read(dimension.table), dimension
        ).drop("survivor")
        counts = lookup(counts, checkpoint(labels), dimension.key)
    return counts.groupBy("grain", "period", "plate_number", "location_id").agg(
        F.sum("counts").alias("counts")
    )


WAREHOUSE_CYCLE_SQL = f"""
WITH {REQUESTS},
calendar AS {extended_calendar_sql("2025-01-01", "2025-12-31")},
batch AS (SELECT * FROM {PENDING_ROWS} UNION ALL BY NAME SELECT * EXCLUDE (capture_id) FROM requests),
plates AS (
    SELECT plate_key, first(plate_number) OVER (PARTITION BY {folded("plate_number")} ORDER BY plate_key) AS label
    FROM dim_plate
), locations AS (
    SELECT location_key, first(location_id) OVER (PARTITION BY {folded("location_id")} ORDER BY location_key) AS label
    FROM dim_location
), facts AS (
    SELECT date_key, plate_number, location_id FROM ({loaded_facts_sql("batch", "calendar")})
    UNION ALL
    SELECT date_key, plates.label, locations.label
    FROM fct_logs LEFT JOIN plates USING (plate_key) LEFT JOIN locations USING (location_key)
    WHERE is_active AND process_id NOT IN (SELECT id FROM ctrl_process WHERE status NOT IN ('SU', 'ER'))
)
SELECT 'day' AS grain, date_key::VARCHAR AS period, plate_number, location_id, count(*) AS counts
FROM facts JOIN calendar USING (date_key) WHERE full_date BETWEEN '2025-01-10' AND '2025-01-12' GROUP BY ALL
UNION ALL
SELECT 'month', calendar_year_month, plate_number, location_id, count(*)
FROM facts JOIN calendar USING (date_key) WHERE full_date BETWEEN '2024-12-01' AND '2025-01-31' GROUP BY ALL
"""


def active_facts_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active facts between the calendar's minimum and maximum date keys."""
    facts, calendar = read_tables(spark, data_dir, FACTS, CALENDAR)
    return active_in_range(
        facts, *calendar.agg(F.min("date_key"), F.max("date_key")).first()
    )


ACTIVE_FACTS_IN_RANGE_SQL = """
SELECT * FROM fct_logs
WHERE is_active AND date_key BETWEEN (SELECT min(date_key) FROM dim_date) AND (SELECT max(date_key) FROM dim_date)
"""


def facts_in_calendar_window(
    spark: SparkSession, data_dir: str, window: DateWindow = BACKFILL_WINDOW
) -> DataFrame:
    """Return the active facts whose calendar date falls within ``window``."""
    return active_facts_in_window(
        *read_tables(spark, data_dir, FACTS, CALENDAR), window
    )


FACTS_IN_CALENDAR_WINDOW_SQL = (
    f"SELECT * FROM {window_facts_sql('2024-01-15', '2024-06-30')}"
)


def window_fingerprint(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LOAD_CLOCK
) -> DataFrame:
    """Return the min and max log ID and date key used to detect changes in the monthly refresh window."""
    return summaries.fingerprint(
        facts_in_calendar_window(spark, data_dir, monthly_window(clock.today()))
    )


WINDOW_FINGERPRINT_SQL = f"""
SELECT min(log_id) AS start_log_id, max(log_id) AS end_log_id,
       min(date_key) AS start_date_key, max(date_key) AS end_date_key
FROM {window_facts_sql("2024-07-01", "2024-08-31")}
"""


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months per run in the monthly summary."""
    return summaries.get_months_per_run(read_table(spark, data_dir, MONTHLY))


TOUCHED_MONTHS_SQL = """
SELECT DISTINCT process_id, calendar_year_month FROM agg_monthly WHERE calendar_year_month IS NOT NULL
"""


def _flag_refreshed_rows(summary: DataFrame, run: Run | None) -> DataFrame:
    is_refreshed = col("process_id") == run.id if run else lit(False)
    return (
        filter_active(summary)
        .withColumn("refreshed", is_refreshed)
        .drop(*_AUDIT_COLUMNS)
    )
