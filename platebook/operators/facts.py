"""Build and filter fact rows, and enrich them with dimension labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from platebook.functions.clock import to_epoch_seconds
from platebook.functions.text import is_unread
from platebook.operators.days import DateWindow, date_keys_in_window
from platebook.operators.joins import semi_join, lookup
from platebook.schemas import FACTS, UNMATCHED_KEY

CALENDAR_LABELS = (
    "full_date",
    "weekday_weekend",
    "calendar_year_month",
    "fiscal_year_qtr",
)


def raw_rows_in_range(raw: DataFrame, first_id: int, last_id: int) -> DataFrame:
    """Filter raw rows to an inclusive id range. The predicate is pushed down to the Parquet reader."""
    return raw.filter(col("id").between(first_id, last_id))


def to_facts(keyed_df: DataFrame, run_id: int) -> DataFrame:
    """Conform raw rows with dimension keys to the fact schema, as active rows of the given run."""
    renamed = keyed_df.withColumnsRenamed({"id": "log_id", "created_at": "captured_at"})
    return FACTS.conform(
        renamed.withColumns({"process_id": lit(run_id), "is_active": lit(True)})
    )


def filter_active(df: DataFrame, *required_keys: str) -> DataFrame:
    """Return active fact or summary rows, excluding those where any of ``required_keys`` is unmatched."""
    condition: Column = col("is_active")
    for key in required_keys:
        condition &= col(key) != UNMATCHED_KEY
    return df.filter(condition)


def active_in_range(facts: DataFrame, first_key: int, last_key: int) -> DataFrame:
    """Return the active facts in an inclusive range of date keys."""
    return filter_active(facts).filter(col("date_key").between(first_key, last_key))


def active_facts_in_window(
    facts: DataFrame, calendar: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the active facts whose calendar date falls within ``window``."""
    return filter_active(facts).filter(
        FACTS.in_partitions(date_keys_in_window(calendar, window))
    )


def with_member_labels(
    facts: DataFrame, plates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``plate_number`` and ``location_id`` from the dimensions; null for unmatched keys."""
    return lookup(lookup(facts, locations, "location_key"), plates, "plate_key")


def with_labels(
    facts: DataFrame, calendar: DataFrame, plates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replace dimension keys with calendar, plate and location labels; null for unmatched keys."""
    dated_facts = facts.join(
        calendar.select("date_key", *CALENDAR_LABELS), "date_key", "left"
    )
    return with_member_labels(dated_facts, plates, locations).select(
        "log_id",
        "captured_at",
        "image",
        "area",
        *CALENDAR_LABELS,
        "plate_number",
        "location_id"
    )


def identified_sightings(facts: DataFrame, plates: DataFrame) -> DataFrame:
    """Return the active facts attributable to a vehicle: those with a known date and location and a readable plate.

    Columns: ``plate_key``, ``location_key``, ``log_id`` and the wall-clock ``second``.
    """
    readable_plates = plates.filter(~is_unread(col("plate_number"))).select("plate_key")
    sightings = filter_active(facts, "date_key", "plate_key", "location_key").select(
        "plate_key",
        "location_key",
        "log_id",
        to_epoch_seconds(col("captured_at")).alias("second"),
    )
    return semi_join(sightings, readable_plates, "plate_key")
