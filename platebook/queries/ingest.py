"""Queries for ingesting camera capture requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from platebook.functions.clock import DEFAULT_ZONE, Clock, local_time
from platebook.operators.captures import to_sightings
from platebook.operators.facts import filter_active
from platebook.plans import images, ingest
from platebook.plans.load import load_new_sightings
from platebook.queries.snapshot import (
    LAST_CAPTURE_CLOCK,
    LAST_LINE_CLOCK,
    read_table,
    read_tables,
    create_working_copy,
)
from platebook.queries.sql_parts import LOAD_WATERMARK, arrival_time_sql
from platebook.schemas import (
    CALENDAR,
    CAPTURE_FILES,
    CAPTURE_LINES,
    CAPTURES,
    FACTS,
    LEDGER,
    RAW_LOGS,
)

REQUESTS = f"""requests AS (
    SELECT capture_id, plate, location, area, {arrival_time_sql("received_at", "2025-01-12 23:59:59")} AS created_at,
           CASE WHEN capture_id IN (SELECT capture_id FROM capture_files)
                THEN concat(location, '-', plate, '-', strftime(created_at, '%Y%m%d%H%M%S'), '.jpg')
                ELSE '' END AS image,
           coalesce(greatest((SELECT max(id) FROM raw_logs), {LOAD_WATERMARK}), 0)
               + row_number() OVER (ORDER BY created_at, capture_id) AS id
    FROM (SELECT DISTINCT * FROM captures)
)"""


def ingest_captures(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Append pending requests to the raw log and return the inserted rows."""
    warehouse = create_working_copy(spark, data_dir, RAW_LOGS, LEDGER)
    ingest.ingest_captures(
        warehouse, *read_tables(spark, data_dir, CAPTURES, CAPTURE_FILES), clock
    )
    return ingest.recorded_requests(warehouse)


INGEST_CAPTURES_SQL = f"""
WITH {REQUESTS} SELECT capture_id, id, plate, location, image, area, created_at FROM requests
"""


def ingest_capture_lines(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_LINE_CLOCK
) -> DataFrame:
    """Ingest JSON lines into a raw log, quarantine invalid records and return each line's outcome."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.ingest_lines(warehouse, read_table(spark, data_dir, CAPTURE_LINES), clock)
    outcomes = ingest.line_outcomes(warehouse)
    return outcomes.select(
        "line_id", "outcome", "plate", "location", "area", "created_at"
    )


INGEST_CAPTURE_LINES_SQL = rf"""
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS request
    FROM capture_lines
), judged AS (
    SELECT *, request ->> 'received_at' AS sent_at,
           CASE WHEN regexp_full_match(sent_at, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(sent_at AS TIMESTAMPTZ) END AS instant,
           CASE WHEN request IS NULL THEN 'malformed'
                WHEN sent_at IS NOT NULL AND instant IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome
    FROM objects
)
SELECT line_id, outcome, request ->> 'plate' AS plate, request ->> 'location' AS location,
       request ->> 'area' AS area, {arrival_time_sql("instant", "2025-01-19 23:59:59")} AS created_at
FROM judged WHERE outcome = 'accepted'
UNION ALL
SELECT line_id, outcome, NULL, NULL, NULL, NULL FROM judged WHERE outcome <> 'accepted'
"""


def attach_images(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Store each request's last file and return the stored image's name, size and SHA-256 digest."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.store_images(
        warehouse, *read_tables(spark, data_dir, CAPTURES, CAPTURE_FILES), clock
    )
    return warehouse.read(images.IMAGES).select(
        "capture_id",
        "image",
        "path",
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


ATTACH_IMAGES_SQL = f"""
WITH {REQUESTS}
SELECT capture_id, image, path, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM requests JOIN capture_files USING (capture_id)
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY seq DESC, path DESC) = 1
"""


def sighting_images(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Ingest and load requests into an empty warehouse, then return each fact with its stored image."""
    warehouse = create_working_copy(spark, data_dir, CALENDAR)
    ingest.ingest_captures(
        warehouse, *read_tables(spark, data_dir, CAPTURES, CAPTURE_FILES), clock
    )
    load_new_sightings(warehouse, clock)
    facts = filter_active(warehouse.read(FACTS)).select(
        "log_id", "captured_at", "image"
    )
    return images.with_images(warehouse, facts).select(
        "capture_id", *facts.columns, "path", "content"
    )


SIGHTING_IMAGES_SQL = f"""
WITH {REQUESTS}
SELECT capture_id, dense_rank() OVER (ORDER BY id) AS log_id, created_at AS captured_at, image, path, content
FROM requests LEFT JOIN capture_files USING (capture_id)
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY seq DESC, path DESC) = 1
"""


def image_file_name(
    spark: SparkSession, data_dir: str, clock: Clock = LAST_CAPTURE_CLOCK
) -> DataFrame:
    """Return the image name for each delivered request, or '' if it has no file."""
    captures, files = read_tables(spark, data_dir, CAPTURES, CAPTURE_FILES)
    return to_sightings(captures, files, clock).select("capture_id", "image")


IMAGE_FILE_NAME_SQL = f"WITH {REQUESTS} SELECT capture_id, image FROM captures JOIN requests USING (capture_id)"


def local_capture_time(
    spark: SparkSession, data_dir: str, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the local wall-clock time and date at which each delivered request was received."""
    local_timestamp = local_time(col("received_at"), time_zone)
    return read_table(spark, data_dir, CAPTURES).select(
        "capture_id",
        local_timestamp.alias("local_time"),
        local_timestamp.cast("date").alias("local_date"),
    )


LOCAL_CAPTURE_TIME_SQL = """
SELECT capture_id, date_trunc('second', timezone('Asia/Ho_Chi_Minh', received_at)) AS local_time,
       local_time::DATE AS local_date
FROM captures
"""
