"""Scheduler entry points: the pipeline from camera requests to published counts, and the maintenance job."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.plans.days import extend_calendar
from platebook.plans.images import RECEIPTS
from platebook.plans.ingest import ingest_captures
from platebook.plans.load import load_new_sightings
from platebook.plans.maintenance import (
    expire_facts,
    compact_recent_writes,
    purge_raw_log,
)
from platebook.plans.recovery import roll_back_unfinished
from platebook.plans.refresh import (
    rebuild_daily,
    rebuild_monthly,
    refresh_daily,
    refresh_monthly,
)
from platebook.plans.repairs import rekey_undated_facts, repair_facts
from platebook.plans.runs import Run
from platebook.schemas import FACTS, LOCATIONS, PLATES, RAW_LOGS
from platebook.sources.warehouse import Warehouse


class CycleRuns(NamedTuple):
    """The runs recorded by a cycle; ``None`` for a stage that had nothing to process."""

    load: Run | None
    daily: Run | None
    monthly: Run | None


def run_cycle(
    spark: SparkSession,
    folder: str,
    captures: DataFrame | None = None,
    files: DataFrame | None = None,
    clock: Clock = SYSTEM_CLOCK,
) -> CycleRuns:
    """Update the warehouse in ``folder``, ingesting a batch of requests if one is given.

    Rolls back unfinished runs, compacts recent writes and extends the calendar to cover the current year.
    Then ingests and loads the requests, and refreshes the recent days and months. Each stage skips completed
    work, so the cycle can be rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, folder)
    today = clock.today()
    roll_back_unfinished(warehouse, clock)
    compact_recent_writes(warehouse, (RAW_LOGS, RECEIPTS, PLATES, LOCATIONS, FACTS))
    extend_calendar(warehouse, date(today.year, 1, 1), date(today.year, 12, 31))
    if captures is not None:
        ingest_captures(warehouse, captures, files, clock)
    return CycleRuns(
        load=load_new_sightings(warehouse, clock),
        daily=refresh_daily(warehouse, as_of=today, clock=clock),
        monthly=refresh_monthly(warehouse, as_of=today, clock=clock),
    )


def run_maintenance(
    spark: SparkSession,
    folder: str,
    begin: date,
    end: date,
    cutoff: datetime,
    clock: Clock = SYSTEM_CLOCK,
) -> None:
    """Rekey and repair facts, rebuild both summaries, expire facts before ``cutoff`` and purge the raw log.

    The calendar is first extended to cover ``begin`` to ``end``. Expired facts are still counted and are never
    repaired, so a rerun after an interruption at any point produces the same counts.
    """
    warehouse = Warehouse(spark, folder)
    rekey_undated_facts(warehouse, begin, end)
    repair_facts(warehouse, clock)
    rebuild_daily(warehouse, clock)
    rebuild_monthly(warehouse, clock)
    expire_facts(warehouse, cutoff)
    purge_raw_log(warehouse)
