"""Explicit schemas and storage layout of the warehouse tables. Schemas are never inferred on read."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

UNMATCHED_KEY = -100
"""Sentinel foreign key for a fact whose date, plate or location has no matching dimension row."""

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``partition_by`` is an integer or string partition column and ``sort_by`` orders the rows within each
    file, so filters on either can skip data. ``identity`` names a column whose values increase
    monotonically and are never reused. ``combine`` merges partial rows into one row per key, regardless of
    their order, which lets a job append to the table instead of rewriting it.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    identity: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        casts = (
            f"`{field.name}`::{field.dataType.simpleString()} AS `{field.name}`"
            for field in self.schema
        )
        return df.selectExpr(*casts)

    def in_partitions(self, values: Collection) -> Column:
        """Build a predicate for rows in the given partitions. A ``None`` value matches the null partition."""
        partition_col = col(self.partition_by)
        if isinstance(values, range):
            return partition_col.between(values.start, values.stop - 1)
        is_listed = partition_col.isin([value for value in values if value is not None])
        return is_listed | partition_col.isNull() if None in values else is_listed


CAPTURES = Table(
    "captures",
    columns(
        capture_id=STRING,
        plate=STRING,
        area=STRING,
        location=STRING,
        received_at=TIMESTAMP,
    ),
)

CAPTURE_FILES = Table(
    "capture_files",
    columns(
        path=STRING, capture_id=STRING, seq=INT, uploaded_at=TIMESTAMP, content=BINARY
    ),
)

CAPTURE_LINES = Table(
    "capture_lines", columns(line_id=LONG, spool_file=STRING, body=STRING)
)

RAW_LOGS = Table(
    "raw_logs",
    columns(
        id=LONG,
        plate=STRING,
        location=STRING,
        image=STRING,
        area=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    sort_by=("id",),
    identity="id",
)

CALENDAR = Table(
    "dim_date",
    columns(
        date_key=LONG,
        full_date=DATE,
        date_name=STRING,
        date_name_us=STRING,
        date_name_eu=STRING,
        day_of_week=INT,
        day_name_of_week=STRING,
        day_of_month=INT,
        day_of_year=INT,
        weekday_weekend=STRING,
        week_of_year=INT,
        month_name=STRING,
        month_of_year=INT,
        is_last_day_of_month=STRING,
        calendar_quarter=INT,
        calendar_year=INT,
        calendar_year_month=STRING,
        calendar_year_qtr=STRING,
        fiscal_month_of_year=INT,
        fiscal_quarter=INT,
        fiscal_year=INT,
        fiscal_year_month=STRING,
        fiscal_year_qtr=STRING,
    ),
)

PLATES = Table(
    "dim_plate", columns(plate_key=LONG, plate_number=STRING), identity="plate_key"
)

LOCATIONS = Table(
    "dim_location",
    columns(location_key=LONG, location_id=STRING),
    identity="location_key",
)

FACTS = Table(
    "fct_logs",
    columns(
        captured_at=TIMESTAMP_NTZ,
        log_id=LONG,
        image=STRING,
        area=STRING,
        date_key=LONG,
        plate_key=LONG,
        location_key=LONG,
        process_id=LONG,
        is_active=BOOLEAN,
    ),
    partition_by="date_key",
    sort_by=("log_id",),
)

_SUMMARY_COLUMNS = {
    "plate_key": LONG,
    "plate_number": STRING,
    "location_key": LONG,
    "counts": LONG,
    "dt_last_changed": TIMESTAMP_NTZ,
    "process_id": LONG,
    "is_active": BOOLEAN,
}


def _sum_counts(counts: DataFrame) -> DataFrame:
    max_cols = ("plate_number", "dt_last_changed", "process_id")
    keys = [name for name in counts.columns if name not in ("counts", *max_cols)]
    return counts.groupBy(*keys).agg(
        F.sum("counts").alias("counts"), *(F.max(name).alias(name) for name in max_cols)
    )


DAILY = Table(
    "agg_daily",
    columns(date_key=LONG, full_date=DATE, **_SUMMARY_COLUMNS),
    partition_by="date_key",
    sort_by=("plate_key",),
    combine=_sum_counts,
)

MONTHLY = Table(
    "agg_monthly",
    columns(
        calendar_year_month=STRING,
        calendar_year=INT,
        month_of_year=INT,
        **_SUMMARY_COLUMNS,
    ),
    partition_by="calendar_year_month",
    sort_by=("plate_key",),
    combine=_sum_counts,
)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each run's end entry, or its start entry if unfinished. Filtering to finished runs skips the join."""
    is_finished = (col("status") == "SU") | (col("status") == "ER")
    finished_df = entries.filter(is_finished)
    return finished_df.unionByName(
        entries.filter(~is_finished).join(finished_df, "id", "left_anti")
    )


LEDGER = Table(
    "ctrl_process",
    columns(
        id=LONG,
        process_config_id=INT,
        status=STRING,
        start_log_id=LONG,
        end_log_id=LONG,
        start_date_key=LONG,
        end_date_key=LONG,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    combine=_get_latest_entries,
)

RUN_TRACKED_TABLES = (FACTS, DAILY, MONTHLY)
"""Tables whose rows record the ID of the run that wrote them."""

CORE_TABLES = (RAW_LOGS, CALENDAR, PLATES, LOCATIONS, *RUN_TRACKED_TABLES, LEDGER)
