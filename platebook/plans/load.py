"""Incrementally load raw sightings into the star schema."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.operators.dimensions import (
    DIMENSIONS,
    Dimension,
    match_spellings,
    build_new_members,
    filter_unmatched,
    with_date_key,
    with_member_key,
    with_new_keys,
)
from platebook.operators.facts import to_facts
from platebook.operators.ledger import (
    RunKind,
    get_load_watermark,
    filter_by_kind,
    get_pending_range,
    unfinished,
)
from platebook.plans.recovery import roll_back
from platebook.plans.runs import Audit, Run, recorded_run
from platebook.schemas import CALENDAR, FACTS, LEDGER, RAW_LOGS
from platebook.session import run_concurrently
from platebook.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)


def load_new_sightings(
    warehouse: Warehouse, clock: Clock = SYSTEM_CLOCK, audit: Audit | None = None
) -> Run | None:
    """Load the raw rows that arrived since the last successful load. Return ``None`` if there are none.

    Unfinished loads are rolled back first. A load that fails, or that ``audit`` rejects, publishes no
    facts and does not advance the watermark, so the next load retries the same rows.
    """
    with warehouse.change() as change:
        clear_unfinished_loads(change, clock)
        watermark = get_load_watermark(change.read(LEDGER))
        batch = change.read_above(RAW_LOGS, watermark)
        bounds = get_pending_range(batch, watermark)
        if bounds.is_empty:
            return None
        with recorded_run(change, RunKind.LOAD, bounds, clock) as run:
            change.append(FACTS, to_facts(resolve_keys(change, batch), run.id))
            if audit:
                audit(change.unpublished(FACTS))
        return run


def clear_unfinished_loads(change: Change, clock: Clock) -> None:
    """Delete the facts written by unfinished loads and mark those loads as failed."""
    unfinished_loads = unfinished(filter_by_kind(change.read(LEDGER), RunKind.LOAD))
    if removed_count := roll_back(change, unfinished_loads, [FACTS], clock):
        log.info("Removed %d facts that unfinished loads had left.", removed_count)


def resolve_keys(change: Change, batch: DataFrame) -> DataFrame:
    """Add the three dimension keys to raw rows, inserting dimension members for new plates and locations.

    New members are published before any fact can reference them, so a retry resolves to the same keys.
    """
    keyed_rows = with_date_key(batch, change.read(CALENDAR))
    key_lookups = run_concurrently(
        change.spark, partial(_extend_dimension, change, batch), DIMENSIONS
    )
    change.publish()
    for dimension, key_lookup in zip(DIMENSIONS, key_lookups, strict=True):
        keyed_rows = with_member_key(keyed_rows, key_lookup, dimension)
    return keyed_rows


def extend_dimensions(
    warehouse: Warehouse, raw: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Assign a surrogate key to each new plate and location in ``raw``. Existing members never change."""
    with warehouse.change() as change:
        run_concurrently(
            change.spark, partial(_extend_dimension, change, raw), dimensions
        )


def _extend_dimension(
    change: Change, raw: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append any missing dimension members and return the key for every spelling in ``raw``."""
    key_lookup = match_spellings(raw, change.read(dimension.table), dimension)
    if filter_unmatched(key_lookup, dimension).isEmpty():
        return key_lookup
    new_members = build_new_members(
        key_lookup, dimension, after_key=max(change.highest(dimension.table) or 0, 0)
    )
    change.append(dimension.table, new_members)
    return with_new_keys(key_lookup, new_members, dimension)
