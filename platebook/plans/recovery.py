"""Roll back failed or unfinished runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from platebook.functions.clock import SYSTEM_CLOCK, Clock, wall_clock_literal
from platebook.operators.ledger import (
    Status,
    count_rows_per_run,
    unfinished,
    get_unsuccessful_runs,
)
from platebook.plans.runs import is_external_run
from platebook.schemas import DAILY, FACTS, LEDGER, MONTHLY, RUN_TRACKED_TABLES, Table
from platebook.session import run_concurrently
from platebook.sources.warehouse import Change, Warehouse

_REMOVED_METRIC_TABLES = {
    "facts_removed": FACTS,
    "daily_removed": DAILY,
    "monthly_removed": MONTHLY,
}


def recover(warehouse: Warehouse, clock: Clock = SYSTEM_CLOCK) -> DataFrame:
    """Roll back every unsuccessful run and report the number of rows removed for each.

    Rows from successful runs, or from runs missing from the ledger, are kept. The load watermark is unchanged.
    """
    with warehouse.change() as change:
        runs = get_unsuccessful_runs(change.read(LEDGER))
        report = runs.select(
            col("id").alias("process_id"),
            "process_config_id",
            col("status").alias("status_before"),
            (col("status") != Status.FAILED.value).alias("unfinished"),
        )
        before = {
            metric: change.read(table)
            for metric, table in _REMOVED_METRIC_TABLES.items()
        }
        if not roll_back(change, runs, RUN_TRACKED_TABLES, clock):
            return report.withColumns(
                dict.fromkeys(_REMOVED_METRIC_TABLES, lit(0).cast("long"))
            )
    for metric, rows in before.items():
        report = report.join(count_rows_per_run(rows, metric), "process_id", "left")
    return report.fillna(0, list(_REMOVED_METRIC_TABLES))


def roll_back_unfinished(warehouse: Warehouse, clock: Clock = SYSTEM_CLOCK) -> int:
    """Roll back interrupted runs and return the number of rows removed."""
    with warehouse.change() as change:
        return roll_back(
            change, unfinished(change.read(LEDGER)), RUN_TRACKED_TABLES, clock
        )


def roll_back(
    change: Change, runs: DataFrame, tables: Sequence[Table], clock: Clock
) -> int:
    """Delete the rows that ledger ``runs`` wrote to ``tables``, mark the runs as failed and return the row count.

    This library's own runs publish nothing unless they succeed, so the tables are scanned only for external runs.
    """
    is_external = is_external_run(change)
    removed_count = 0
    any_external, any_unfinished = runs.agg(
        bool_or(is_external), bool_or(col("status") != Status.FAILED.value)
    ).first()
    if any_external:
        external_run_ids = runs.filter(is_external).select(
            col("id").alias("process_id")
        )
        removed_count = sum(
            run_concurrently(
                change.spark,
                partial(change.delete_matching, keys=external_run_ids),
                tables,
            )
        )
    if any_unfinished:
        failure_columns = {
            "status": lit(Status.FAILED.value),
            "updated_at": wall_clock_literal(clock.now()),
        }
        change.accumulate(LEDGER, unfinished(runs).withColumns(failure_columns))
    return removed_count
