"""Queries for the end-to-end star schema load and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platebook.operators import dimensions, ledger
from platebook.operators.dimensions import DIMENSIONS, LOCATION, PLATE, Dimension
from platebook.operators.facts import (
    filter_active,
    raw_rows_in_range,
    with_member_labels,
)
from platebook.plans import load
from platebook.plans.runs import filter_by_run
from platebook.queries.snapshot import read_table, read_tables, create_working_copy
from platebook.queries.sql_parts import (
    PENDING_ROWS,
    date_key_lookup_sql,
    folded,
    extended_dimension_sql,
    loaded_facts_sql,
    new_members_sql,
)
from platebook.schemas import (
    CALENDAR,
    CORE_TABLES,
    FACTS,
    LEDGER,
    LOCATIONS,
    PLATES,
    RAW_LOGS,
)
from platebook.sources.warehouse import Warehouse

_KEYED_ROWS = f"""(
    SELECT *, {date_key_lookup_sql("r.created_at")} AS date_key,
           coalesce((SELECT min(plate_key) FROM dim_plate
                     WHERE {folded("plate_number")} = {folded("r.plate")}), -100) AS plate_key,
           coalesce((SELECT min(location_key) FROM dim_location
                     WHERE {folded("location_id")} = {folded("r.location")}), -100) AS location_key
    FROM raw_logs r
)"""


def get_labelled_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return the active rows of ``facts`` with plate and location labels from the warehouse's dimensions."""
    labelled_facts = with_member_labels(
        filter_active(facts), warehouse.read(PLATES), warehouse.read(LOCATIONS)
    )
    key_cols = ("date_key", "plate_key", "plate_number", "location_key", "location_id")
    return labelled_facts.select("log_id", "captured_at", "image", "area", *key_cols)


def initial_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from only the raw log and date dimension, and return its facts."""
    warehouse = create_working_copy(spark, data_dir, RAW_LOGS, CALENDAR)
    load.load_new_sightings(warehouse)
    return get_labelled_facts(warehouse, warehouse.read(FACTS))


INITIAL_STAR_LOAD_SQL = f"""
WITH dim_plate AS (SELECT 0::BIGINT AS plate_key, '' AS plate_number WHERE false),
     dim_location AS (SELECT 0::BIGINT AS location_key, '' AS location_id WHERE false)
{loaded_facts_sql("raw_logs")}
"""


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sightings above the watermark into the star schema and return the new facts."""
    warehouse = create_working_copy(spark, data_dir, *CORE_TABLES)
    run = load.load_new_sightings(warehouse)
    return get_labelled_facts(warehouse, filter_by_run(warehouse.read(FACTS), run))


INCREMENTAL_STAR_LOAD_SQL = loaded_facts_sql(PENDING_ROWS)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending sightings into an empty fact table and return it, including the run metadata columns."""
    warehouse = create_working_copy(
        spark, data_dir, RAW_LOGS, CALENDAR, PLATES, LOCATIONS, LEDGER
    )
    load.load_new_sightings(warehouse)
    return warehouse.read(FACTS)


LOAD_FACTS_SQL = f"""
SELECT captured_at, log_id, image, area, date_key, plate_key, location_key,
       (SELECT coalesce(max(id), 0) + 1 FROM ctrl_process) AS process_id, true AS is_active
FROM ({loaded_facts_sql(PENDING_ROWS)})
"""


def raw_id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum raw log IDs."""
    return ledger.get_id_bounds(read_table(spark, data_dir, RAW_LOGS))


RAW_ID_BOUNDS_SQL = "SELECT min(id) AS min_id, max(id) AS max_id FROM raw_logs"


def extract_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that the next load would process."""
    raw, runs = read_tables(spark, data_dir, RAW_LOGS, LEDGER)
    bounds = ledger.get_pending_range(raw, ledger.get_load_watermark(runs))
    return raw_rows_in_range(raw, bounds.start_log_id, bounds.end_log_id)


EXTRACT_ID_RANGE_SQL = f"SELECT * FROM {PENDING_ROWS}"


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw sighting's date key, using -100 if unmatched."""
    raw, calendar = read_tables(spark, data_dir, RAW_LOGS, CALENDAR)
    return dimensions.with_date_key(raw, calendar).select(
        "id", "created_at", "date_key"
    )


LOOKUP_DATE_KEY_SQL = f"SELECT id, created_at, date_key FROM {_KEYED_ROWS}"


def lookup_plate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw sighting's key in the current plate dimension, using -100 if unmatched."""
    return _lookup_dimension_keys(spark, data_dir, PLATE).select(
        "id", "plate", "plate_key"
    )


LOOKUP_PLATE_KEY_SQL = f"SELECT id, plate, plate_key FROM {_KEYED_ROWS}"


def lookup_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw sighting's key in the current location dimension, using -100 if unmatched."""
    return _lookup_dimension_keys(spark, data_dir, LOCATION).select(
        "id", "location", "location_key"
    )


LOOKUP_LOCATION_KEY_SQL = f"SELECT id, location, location_key FROM {_KEYED_ROWS}"


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sightings whose date, plate or location has no matching dimension row."""
    key_cols = ("date_key", "plate_key", "location_key")
    calendar = read_table(spark, data_dir, CALENDAR)
    raw_with_keys = dimensions.with_date_key(
        _lookup_dimension_keys(spark, data_dir, *DIMENSIONS), calendar
    )
    return dimensions.unresolved(raw_with_keys, *key_cols).select(
        "id", "created_at", "plate", "location", *key_cols
    )


UNRESOLVED_ROWS_SQL = f"""
SELECT id, created_at, plate, location, date_key, plate_key, location_key
FROM {_KEYED_ROWS} WHERE -100 IN (date_key, plate_key, location_key)
"""


def new_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw log plates missing from the dimension, each with its first log ID."""
    return _find_new_members(spark, data_dir, PLATE)


NEW_PLATES_SQL = new_members_sql("plate", "plate_number", "raw_logs")


def new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw log locations missing from the dimension, each with its first log ID."""
    return _find_new_members(spark, data_dir, LOCATION)


NEW_LOCATIONS_SQL = new_members_sql("location", "location_id", "raw_logs")


def grow_plate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new plates from the raw log and return the full dimension."""
    return _build_extended_warehouse(spark, data_dir, PLATE).read(PLATES)


GROW_PLATE_DIMENSION_SQL = extended_dimension_sql("plate", "plate_number", "raw_logs")


def grow_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the raw log and return the full dimension."""
    return _build_extended_warehouse(spark, data_dir, LOCATION).read(LOCATIONS)


GROW_LOCATION_DIMENSION_SQL = extended_dimension_sql(
    "location", "location_id", "raw_logs"
)


def grow_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the plate and location dimensions and return every member with its previous key, if any."""
    warehouse = _build_extended_warehouse(spark, data_dir, *DIMENSIONS)

    def get_members(dimension: Dimension) -> DataFrame:
        previous_keys = read_table(spark, data_dir, dimension.table).select(
            col(dimension.key).alias("previous_key")
        )
        return (
            warehouse.read(dimension.table)
            .join(previous_keys, col(dimension.key) == col("previous_key"), "left")
            .select(
                lit(dimension.source), dimension.key, dimension.label, "previous_key"
            )
        )

    return (
        get_members(PLATE)
        .union(get_members(LOCATION))
        .toDF("dimension", "member_key", "member", "previous_key")
    )


GROW_DIMENSIONS_SQL = f"""
SELECT 'plate' AS dimension, g.plate_key AS member_key, g.plate_number AS member, d.plate_key AS previous_key
FROM ({GROW_PLATE_DIMENSION_SQL}) g LEFT JOIN dim_plate d ON d.plate_key = g.plate_key
UNION ALL
SELECT 'location', g.location_key, g.location_id, d.location_key
FROM ({GROW_LOCATION_DIMENSION_SQL}) g LEFT JOIN dim_location d ON d.location_key = g.location_key
"""


def _lookup_dimension_keys(
    spark: SparkSession, data_dir: str, *target_dimensions: Dimension
) -> DataFrame:
    raw = raw_with_keys = read_table(spark, data_dir, RAW_LOGS)
    for dimension in target_dimensions:
        key_lookup = dimensions.match_spellings(
            raw, read_table(spark, data_dir, dimension.table), dimension
        )
        raw_with_keys = dimensions.with_member_key(raw_with_keys, key_lookup, dimension)
    return raw_with_keys


def _find_new_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    key_lookup = dimensions.match_spellings(
        *read_tables(spark, data_dir, RAW_LOGS, dimension.table), dimension
    )
    return dimensions.canonical_spellings(
        dimensions.filter_unmatched(key_lookup, dimension), dimension
    ).drop("folded")


def _build_extended_warehouse(
    spark: SparkSession, data_dir: str, *target_dimensions: Dimension
) -> Warehouse:
    warehouse = create_working_copy(spark, data_dir, RAW_LOGS, PLATES, LOCATIONS)
    load.extend_dimensions(warehouse, warehouse.read(RAW_LOGS), target_dimensions)
    return warehouse
