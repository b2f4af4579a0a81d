"""SQL fragments shared by multiple queries."""

LOAD_WATERMARK = """(
    SELECT end_log_id FROM ctrl_process WHERE process_config_id = 1 AND status = 'SU' ORDER BY id DESC LIMIT 1
)"""

PENDING_ROWS = f"(SELECT * FROM raw_logs WHERE coalesce(id > {LOAD_WATERMARK}, true))"

NEXT_RUN_ID = """(
    SELECT coalesce(max(id), 0) + 1
    FROM (SELECT id FROM ctrl_process UNION SELECT process_id FROM fct_logs
          UNION SELECT process_id FROM agg_daily UNION SELECT process_id FROM agg_monthly)
)"""

SUMMARY_ROWS = """(
    SELECT 'day' AS grain, date_key::VARCHAR AS period, * EXCLUDE (date_key, full_date) FROM agg_daily
    UNION ALL
    SELECT 'month', * EXCLUDE (calendar_year, month_of_year) FROM agg_monthly
)"""

FACTS_WITH_DATE_AND_LOCATION = (
    "(SELECT * FROM fct_logs WHERE is_active AND -100 NOT IN (date_key, location_key))"
)

SIGHTINGS = """sightings AS (
    SELECT * FROM fct_logs JOIN dim_plate USING (plate_key)
    WHERE is_active AND -100 NOT IN (date_key, plate_key, location_key) AND trim(plate_number, ' ') <> ''
)"""

STEPS = f"""{SIGHTINGS}, steps AS (
    SELECT *, row_number() OVER in_order AS step, lag(location_key) OVER in_order AS from_key,
           lag(log_id) OVER in_order AS from_log_id, lag(captured_at) OVER in_order AS left_at,
           date_diff('second', lag(captured_at) OVER in_order, captured_at) AS seconds
    FROM sightings WINDOW in_order AS (PARTITION BY plate_key ORDER BY captured_at, log_id, location_key)
)"""

MOVES = f"""{STEPS}, moves AS (
    SELECT plate_key, from_log_id, log_id AS to_log_id, left_at, from_key, location_key AS to_key, seconds
    FROM steps WHERE from_key <> location_key AND seconds <= 1800
)"""

TRIPS = f"""{STEPS}, trip_steps AS (
    SELECT *, sum(if(seconds <= 1800, 0, 1)) OVER (PARTITION BY plate_key ORDER BY step)::BIGINT AS trip_number
    FROM steps
), trips AS (
    SELECT plate_key, trip_number, min(captured_at) AS started_at, max(captured_at) AS ended_at,
           arg_min(location_key, step) AS origin_key, arg_max(location_key, step) AS destination_key,
           count(*) AS sightings, count(DISTINCT location_key) AS locations
    FROM trip_steps GROUP BY ALL
)"""


def folded(text_expr: str) -> str:
    """Return SQL that normalizes text for matching: strip accents, uppercase and trim trailing spaces."""
    return f"rtrim(upper(strip_accents({text_expr})), ' ')"


def date_key_lookup_sql(timestamp_expr: str, calendar_table: str = "dim_date") -> str:
    """Return SQL that looks up the date key of a local timestamp, defaulting to -100 if unmatched."""
    return f"coalesce((SELECT min(c.date_key) FROM {calendar_table} c WHERE c.full_date = {timestamp_expr}::DATE), -100)"


def arrival_time_sql(timestamp_expr: str, clock: str) -> str:
    """Return SQL that converts a timestamp to local time truncated to seconds, or to ``clock`` if null."""
    return f"coalesce(date_trunc('second', timezone('Asia/Ho_Chi_Minh', {timestamp_expr})), TIMESTAMP '{clock}')"


def nth_lowest_sql(value_expr: str, rank_expr: str) -> str:
    """Return a SQL aggregate for a group's nth lowest value, where n is ``rank_expr`` rounded up."""
    return f"list({value_expr} ORDER BY {value_expr})[ceil({rank_expr})::BIGINT]"


def new_members_sql(source_col: str, label_col: str, raw_logs_sql: str) -> str:
    """Return SQL for the ``source_col`` values missing from its dimension, keeping the first spelling of each."""
    return f"""
        SELECT arg_min({source_col}, id) AS {label_col}, min(id) AS first_id
        FROM {raw_logs_sql} r ANTI JOIN dim_{source_col} d ON {folded(f"r.{source_col}")} = {folded(f"d.{label_col}")}
        WHERE {source_col} IS NOT NULL GROUP BY {folded(source_col)}"""


def extended_dimension_sql(source_col: str, label_col: str, raw_logs_sql: str) -> str:
    """Return SQL for a dimension with new members from the given raw rows appended."""
    return f"""
        SELECT {source_col}_key, {label_col} FROM dim_{source_col}
        UNION ALL
        SELECT (SELECT greatest(max({source_col}_key), 0) FROM dim_{source_col})
               + row_number() OVER (ORDER BY {label_col}), {label_col}
        FROM ({new_members_sql(source_col, label_col, raw_logs_sql)})"""


def loaded_facts_sql(raw_logs_sql: str, calendar_table: str = "dim_date") -> str:
    """Return SQL that builds labelled facts from raw rows after extending the plate and location dimensions."""
    return f"""
        SELECT id AS log_id, created_at AS captured_at, image, area,
               {date_key_lookup_sql("r.created_at", calendar_table)} AS date_key,
               coalesce(p.key, -100) AS plate_key, p.label AS plate_number,
               coalesce(l.key, -100) AS location_key, l.label AS location_id
        FROM {raw_logs_sql} r
        LEFT JOIN ({_deduplicated_members_sql("plate", "plate_number", raw_logs_sql)}) p ON p.text = {folded("r.plate")}
        LEFT JOIN ({_deduplicated_members_sql("location", "location_id", raw_logs_sql)}) l ON l.text = {folded("r.location")}"""


def _deduplicated_members_sql(
    source_col: str, label_col: str, raw_logs_sql: str
) -> str:
    return f"""
        SELECT {folded(label_col)} AS text, min({source_col}_key) AS key, arg_min({label_col}, {source_col}_key) AS label
        FROM ({extended_dimension_sql(source_col, label_col, raw_logs_sql)}) GROUP BY 1"""
