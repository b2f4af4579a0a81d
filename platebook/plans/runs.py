"""Track job runs and their status in the ledger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platebook.functions.clock import Clock, wall_clock_literal
from platebook.operators.ledger import Bounds, RunKind, Status
from platebook.operators.summaries import fingerprint
from platebook.schemas import LEDGER, RUN_TRACKED_TABLES
from platebook.sources.warehouse import Change

Audit = Callable[[DataFrame], None]
"""A callback that validates the rows a run has written but not yet published. It raises to reject them."""

_FIRST_RUN_KEY = "first run"
_LAST_RUN_KEY = "last run"


@dataclass(frozen=True)
class Run:
    """A single job attempt. A retry is a new run, so rows from different attempts are always distinguishable."""

    id: int
    kind: RunKind
    bounds: Bounds
    started_at: datetime

    def __str__(self) -> str:
        kind = self.kind.name.replace("_", " ").lower()
        return f"Run {self.id} ({kind}) covered log ids {self.bounds.start_log_id} to {self.bounds.end_log_id}."

    @property
    def stamps(self) -> dict[str, Column]:
        """The audit columns that attribute a summary row to this run."""
        return {
            "dt_last_changed": wall_clock_literal(self.started_at),
            "process_id": lit(self.id),
            "is_active": lit(True),
        }


def compute_bounds(facts: DataFrame) -> Bounds:
    """Return the log id and date key bounds to record for a run over ``facts``; empty if there are no facts."""
    return Bounds(*fingerprint(facts).first())


def filter_by_run(rows: DataFrame, run: Run | None) -> DataFrame:
    """Return the fact or summary rows written by ``run``, or an empty DataFrame if ``run`` is ``None``."""
    return rows.filter(col("process_id") == run.id) if run else rows.limit(0)


@contextmanager
def recorded_run(
    change: Change, kind: RunKind, bounds: Bounds, clock: Clock
) -> Iterator[Run]:
    """Record the enclosed block as a new run in the ledger.

    The started status is published immediately. The success status is staged in ``change`` with the block's
    writes, so both are published atomically. If the block raises, its unpublished writes are discarded and
    the run is recorded as failed.
    """
    run = Run(_next_run_id(change), kind, bounds, clock.now())
    _record_run_status(change, run, Status.STARTED, clock)
    change.publish()
    try:
        yield run
    except Exception:
        change.discard()
        _record_run_status(change, run, Status.FAILED, clock)
        change.publish()
        raise
    _record_run_status(change, run, Status.SUCCEEDED, clock)


def is_external_run(change: Change) -> Column:
    """Return a predicate for runs recorded by another system. Only those can leave rows behind without succeeding."""
    return (
        col("id") < change.notes[_FIRST_RUN_KEY]
        if _FIRST_RUN_KEY in change.notes
        else lit(True)
    )


def _next_run_id(change: Change) -> int:
    """Allocate an unused run id. Adopted tables may hold ids missing from their ledger, so they are checked too."""
    if _LAST_RUN_KEY not in change.notes:
        used_ids = change.read(LEDGER).select("id")
        for table in RUN_TRACKED_TABLES:
            used_ids = used_ids.union(change.read(table).select("process_id"))
        change.notes[_LAST_RUN_KEY] = used_ids.agg(F.max("id")).first()[0] or 0
    change.notes[_LAST_RUN_KEY] += 1
    change.notes.setdefault(_FIRST_RUN_KEY, change.notes[_LAST_RUN_KEY])
    return change.notes[_LAST_RUN_KEY]


def _record_run_status(change: Change, run: Run, status: Status, clock: Clock) -> None:
    values = {"id": run.id, "process_config_id": run.kind.value, "status": status.value}
    entry = change.spark.range(1, numPartitions=1).select(
        *(
            lit(value).alias(name)
            for name, value in (values | run.bounds._asdict()).items()
        ),
        wall_clock_literal(run.started_at).alias("created_at"),
        wall_clock_literal(clock.now()).alias("updated_at"),
    )
    change.accumulate(LEDGER, entry)
