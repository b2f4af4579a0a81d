"""Run status and lineage queries over the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from platebook.operators import ledger
from platebook.queries.snapshot import read_table, read_tables
from platebook.queries.sql_parts import LOAD_WATERMARK, PENDING_ROWS
from platebook.reports import runs
from platebook.schemas import CALENDAR, FACTS, LEDGER, RAW_LOGS, RUN_TRACKED_TABLES


def next_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next load's ID range, with counts of unfinished runs and leftover facts."""
    return runs.next_load(*read_tables(spark, data_dir, RAW_LOGS, LEDGER, FACTS))


NEXT_ID_RANGE_SQL = f"""
SELECT (SELECT min(id) FROM raw_logs) AS min_id, (SELECT max(id) FROM raw_logs) AS max_id,
       (SELECT max(id) FROM ctrl_process WHERE process_config_id = 1 AND status = 'SU') AS last_run_id,
       CASE WHEN count(*) > 0 THEN coalesce({LOAD_WATERMARK} + 1, min(id)) END AS start_log_id,
       max(id) AS end_log_id, count(*) AS pending_rows,
       (SELECT count(*) FROM ctrl_process
        WHERE process_config_id = 1 AND status NOT IN ('SU', 'ER')) AS unfinished_runs,
       (SELECT count(*) FROM fct_logs
        WHERE process_id NOT IN (SELECT id FROM ctrl_process WHERE status = 'SU')) AS leftover_facts
FROM {PENDING_ROWS}
"""


def leftover_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts that were not written by a successful run."""
    return ledger.count_leftover_rows(*read_tables(spark, data_dir, FACTS, LEDGER))


LEFTOVER_ROW_COUNT_SQL = """
SELECT count(*) AS leftover_rows FROM fct_logs
WHERE process_id NOT IN (SELECT id FROM ctrl_process WHERE status = 'SU')
"""


def detect_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful refreshes whose recorded bounds no longer match the facts in their window."""
    return runs.changed_windows(*read_tables(spark, data_dir, LEDGER, FACTS, CALENDAR))


DETECT_WINDOW_CHANGE_SQL = """
SELECT id AS process_id, process_config_id, min(log_id) AS min_log_id, max(log_id) AS max_log_id,
       min(date_key) AS min_date_key, max(date_key) AS max_date_key,
       count(log_id) > 0 AND [min_log_id, max_log_id, min_date_key, max_date_key]
           IS DISTINCT FROM [start_log_id, end_log_id, start_date_key, end_date_key] AS changed,
       id = max(id) OVER (PARTITION BY process_config_id) AS is_latest
FROM ctrl_process
LEFT JOIN (SELECT log_id, date_key FROM fct_logs JOIN dim_date USING (date_key) WHERE is_active)
    ON date_key BETWEEN start_date_key AND end_date_key
WHERE status = 'SU' AND process_config_id IN (2, 3)
GROUP BY id, process_config_id, start_log_id, end_log_id, start_date_key, end_date_key
"""


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's lineage: counts of raw rows in its range and of its rows in each target table."""
    return runs.lineage(
        *read_tables(spark, data_dir, LEDGER, RAW_LOGS, *RUN_TRACKED_TABLES)
    )


RUN_LINEAGE_SQL = """
WITH written AS (
    SELECT 'fact' AS target, process_id AS id, is_active, NULL AS month FROM fct_logs
    UNION ALL SELECT 'daily', process_id, is_active, NULL FROM agg_daily
    UNION ALL SELECT 'monthly', process_id, is_active, calendar_year_month FROM agg_monthly
), runs AS (
    SELECT id, process_config_id, status, date_diff('second', created_at, updated_at) AS seconds,
           (SELECT count(*) FROM raw_logs r WHERE r.id BETWEEN start_log_id AND end_log_id) AS raw_rows
    FROM ctrl_process
)
SELECT id AS process_id, process_config_id, status, seconds, raw_rows,
       count(*) FILTER (target = 'fact') AS fact_rows, count(*) FILTER (target = 'daily') AS daily_rows,
       count(*) FILTER (target = 'monthly') AS monthly_rows, count(*) FILTER (is_active) AS active_rows,
       count(DISTINCT month) AS months_written
FROM runs LEFT JOIN written USING (id) GROUP BY ALL
"""


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage for runs that neither succeeded nor failed, showing what a rollback would remove."""
    return _get_run_lineage(
        spark, data_dir, ledger.unfinished(read_table(spark, data_dir, LEDGER))
    )


UNFINISHED_RUNS_SQL = (
    f"SELECT * FROM ({RUN_LINEAGE_SQL}) WHERE status NOT IN ('SU', 'ER')"
)


def last_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage for the latest successful run of each process type."""
    return _get_run_lineage(
        spark,
        data_dir,
        ledger.get_latest_successful_runs(read_table(spark, data_dir, LEDGER)),
    )


LAST_SUCCESSFUL_RUN_SQL = f"""
SELECT * FROM ({RUN_LINEAGE_SQL}) WHERE status = 'SU'
QUALIFY process_id = max(process_id) OVER (PARTITION BY process_config_id)
"""


def _get_run_lineage(
    spark: SparkSession, data_dir: str, selected_runs: DataFrame
) -> DataFrame:
    return runs.lineage_for_runs(
        selected_runs, *read_tables(spark, data_dir, RAW_LOGS, *RUN_TRACKED_TABLES)
    )
