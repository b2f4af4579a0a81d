"""State shared between maintenance jobs so that they do not undo or miss each other's changes."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from platebook.functions.clock import wall_clock_literal
from platebook.operators.facts import filter_active
from platebook.operators.summaries import DAILY_GROUP_KEYS
from platebook.schemas import (
    DAILY,
    FACTS,
    LONG,
    MONTHLY,
    UNMATCHED_KEY,
    RAW_LOGS,
    Table,
    columns,
)
from platebook.sources.warehouse import Change

EXPIRED_COUNTS = Table(
    "expired_counts",
    columns(date_key=LONG, plate_key=LONG, location_key=LONG, counts=LONG),
    sort_by=("date_key",),
)
"""The number of published facts expired from each daily group, added back whenever a summary is recomputed."""

_RETENTION_CUTOFF_KEY = "retention cutoff"


def record_expiry(
    change: Change, cutoff: datetime, expired_facts: DataFrame | None
) -> None:
    """Store the latest retention cutoff so far, and the counts of any newly expired facts."""
    change.notes[_RETENTION_CUTOFF_KEY] = max(
        cutoff.isoformat(), change.notes.get(_RETENTION_CUTOFF_KEY, "")
    )
    if expired_facts is not None:
        groups = filter_active(expired_facts, "date_key").groupBy(*DAILY_GROUP_KEYS)
        change.append(EXPIRED_COUNTS, groups.agg(count("*").alias("counts")))


def get_countable_facts(change: Change, days: Collection[int]) -> DataFrame:
    """Return the keys of published facts for ``days``, including expired ones. Rows are weighted by ``counts``."""
    facts = filter_active(change.read(FACTS, days)).select(
        *DAILY_GROUP_KEYS, lit(1).alias("counts")
    )
    if change.was_written(EXPIRED_COUNTS):
        facts = facts.unionByName(
            change.read(EXPIRED_COUNTS).filter(FACTS.in_partitions(days))
        )
    return facts.withColumn("is_active", lit(True))


def get_unexpired_raw_rows(change: Change) -> DataFrame:
    """Return the raw rows within the retention period, which should each have a fact once loaded."""
    raw = change.read(RAW_LOGS)
    cutoff = change.notes.get(_RETENTION_CUTOFF_KEY)
    return (
        raw.filter(
            col("created_at") >= wall_clock_literal(datetime.fromisoformat(cutoff))
        )
        if cutoff
        else raw
    )


def mark_days_stale(change: Change, days: Collection[int]) -> None:
    """Mark ``days`` as stale in both summaries, for fact changes that cannot be detected from run ids."""
    for summary in (DAILY, MONTHLY):
        change.notes[_stale_days_key(summary)] = sorted(
            (get_stale_days(change, summary) | set(days)) - {UNMATCHED_KEY}
        )


def get_stale_days(change: Change, summary: Table) -> set[int]:
    """Return the days marked by :func:`mark_days_stale` that have not since been recomputed for ``summary``."""
    return set(change.notes.get(_stale_days_key(summary), []))


def clear_stale_days(change: Change, summary: Table, days: Collection[int]) -> None:
    """Mark ``summary`` as up to date for ``days``."""
    if stale_days := get_stale_days(change, summary):
        change.notes[_stale_days_key(summary)] = sorted(
            day for day in stale_days if day not in days
        )


def copy_period_state(source: Change, target: Change) -> None:
    """Copy the retention cutoff, stale days and expired counts to another warehouse."""
    state_keys = (
        _RETENTION_CUTOFF_KEY,
        _stale_days_key(DAILY),
        _stale_days_key(MONTHLY),
    )
    target.notes.update(
        {key: value for key, value in source.notes.items() if key in state_keys}
    )
    if source.was_written(EXPIRED_COUNTS):
        target.append(EXPIRED_COUNTS, source.read(EXPIRED_COUNTS))


def _stale_days_key(summary: Table) -> str:
    return f"stale days of {summary.name}"
