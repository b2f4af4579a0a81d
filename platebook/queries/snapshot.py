"""Helpers for reading and copying a snapshot of the tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from platebook.functions.clock import Clock
from platebook.operators.days import DateWindow
from platebook.operators.facts import identified_sightings
from platebook.plans.periods import copy_period_state
from platebook.schemas import FACTS, PLATES, Table
from platebook.sources.scratch import new_scratch_path
from platebook.sources.tables import read_plain_table
from platebook.sources.warehouse import Change, Warehouse

LAST_LOAD_CLOCK = Clock(datetime(2024, 8, 2, 23, 59, 59))
"""Clock fixed at the end of the day of the snapshot's last load."""

LAST_CAPTURE_CLOCK = Clock(datetime(2025, 1, 12, 23, 59, 59))
"""Clock fixed at the end of the last day of the snapshot's pending requests."""

LAST_LINE_CLOCK = Clock(datetime(2025, 1, 19, 23, 59, 59))
"""Clock fixed at the end of the last day of the snapshot's JSON lines."""

BACKFILL_WINDOW = DateWindow(date(2024, 1, 15), date(2024, 6, 30))
"""Default window for queries that take an explicit date range."""


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a snapshot stored as either a warehouse or a directory of plain Parquet tables."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(table)
        if warehouse.exists()
        else read_plain_table(spark, data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple snapshot tables in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given snapshot tables. All other tables start empty."""
    root = new_scratch_path(spark, "warehouse")
    source = Warehouse(spark, data_dir)
    if not source.exists():
        return Warehouse.adopt(spark, root, data_dir, tables)
    working_copy = Warehouse(spark, root)
    with working_copy.change() as change:
        source_snapshot = Change(source)
        copy_period_state(source_snapshot, change)
        for table in tables:
            change.append(table, source_snapshot.read(table))
    return working_copy


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's active sightings of identified vehicles."""
    return identified_sightings(*read_tables(spark, data_dir, FACTS, PLATES))
