"""Query the run ledger, which records the processed range and status of each load and refresh."""

from enum import IntEnum, StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, struct


class RunKind(IntEnum):
    """The values of ``process_config_id``."""

    LOAD = 1
    DAILY_REFRESH = 2
    MONTHLY_REFRESH = 3
    RESTATEMENT = 4
    STREAMED_COUNTS = 5
    REPAIR = 6


class Status(StrEnum):
    """The ``status`` values written by jobs. Any other value is also treated as unfinished."""

    STARTED = "PS"
    SUCCEEDED = "SU"
    FAILED = "ER"


class Bounds(NamedTuple):
    """The inclusive ranges of log ids and date keys that a run covers. Loads have no date keys."""

    start_log_id: int | None
    end_log_id: int | None
    start_date_key: int | None = None
    end_date_key: int | None = None

    @property
    def is_empty(self) -> bool:
        """Whether the log id range is empty."""
        return self.end_log_id is None


def filter_by_kind(ledger: DataFrame, *kinds: RunKind) -> DataFrame:
    """Return the runs of the given kinds."""
    return ledger.filter(col("process_config_id").isin([kind.value for kind in kinds]))


def get_successful_runs(ledger: DataFrame) -> DataFrame:
    """Return the runs that succeeded."""
    return ledger.filter(col("status") == Status.SUCCEEDED.value)


def get_unsuccessful_runs(ledger: DataFrame) -> DataFrame:
    """Return the runs that failed or never finished."""
    return ledger.filter(col("status") != Status.SUCCEEDED.value)


def unfinished(ledger: DataFrame) -> DataFrame:
    """Return the runs that neither succeeded nor failed."""
    return get_unsuccessful_runs(ledger).filter(col("status") != Status.FAILED.value)


def get_latest_successful_runs(ledger: DataFrame) -> DataFrame:
    """Return the successful run with the highest id for each kind."""
    latest_run = max_by(struct(*ledger.columns), "id").alias("run")
    return (
        get_successful_runs(ledger)
        .groupBy("process_config_id")
        .agg(latest_run)
        .select("run.*")
    )


def get_latest_bounds(ledger: DataFrame, kind: RunKind) -> Bounds:
    """Return the bounds of the latest successful run of a kind, or empty bounds if there is none."""
    run = (
        get_successful_runs(filter_by_kind(ledger, kind))
        .orderBy(desc("id"))
        .select(*Bounds._fields)
        .first()
    )
    return Bounds(*run) if run else Bounds(None, None)


def get_load_watermark(ledger: DataFrame) -> int | None:
    """Return the id up to which the raw log has been loaded, or ``None`` if unknown."""
    return get_latest_bounds(ledger, RunKind.LOAD).end_log_id


def filter_above_watermark(raw: DataFrame, watermark: int | None) -> DataFrame:
    """Return the raw rows that have not been loaded yet."""
    return raw if watermark is None else raw.filter(col("id") > watermark)


def get_id_bounds(raw: DataFrame) -> DataFrame:
    """Return one row with the raw log's ``min_id`` and ``max_id``; both are null if the log is empty."""
    return raw.agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def get_pending_range(raw: DataFrame, watermark: int | None) -> Bounds:
    """Return the id range for the next load. It starts right after the watermark, so loads leave no gaps."""
    min_id, max_id = get_id_bounds(filter_above_watermark(raw, watermark)).first()
    return Bounds(
        min_id if watermark is None or min_id is None else watermark + 1, max_id
    )


def get_load_dates(ledger: DataFrame) -> DataFrame:
    """Return each ``process_id`` with the ``load_date`` on which its rows were loaded into the warehouse."""
    return ledger.select(
        col("id").alias("process_id"), col("created_at").cast("date").alias("load_date")
    )


def count_rows_per_run(df: DataFrame, output_col: str) -> DataFrame:
    """Count fact or summary rows per ``process_id``, as ``output_col``."""
    return df.groupBy("process_id").agg(count("*").alias(output_col))


def count_leftover_rows(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row with ``leftover_rows``, the number of rows not written by a successful run."""
    successful_runs = get_successful_runs(ledger).select(col("id").alias("process_id"))
    return (
        count_rows_per_run(df, "rows")
        .join(successful_runs, "process_id", "left_anti")
        .agg(coalesce(F.sum("rows"), lit(0)).alias("leftover_rows"))
    )
