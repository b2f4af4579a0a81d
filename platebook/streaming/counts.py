"""Streaming jobs that update aggregate counts incrementally.

Each micro-batch is read once, aggregated independently and added to the stored counts, without reading
existing counts or historical facts. A summary maintained this way should not also be refreshed by the batch jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, window
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.functions.dates import month_label
from platebook.functions.text import fold, is_unread
from platebook.operators.days import TRAILING_DAYS
from platebook.operators.facts import filter_active
from platebook.operators.joins import lookup
from platebook.operators.ledger import Bounds, RunKind, get_load_dates
from platebook.operators.summaries import DAILY_GROUP_KEYS, MONTH_COLUMNS
from platebook.plans.runs import Run, compute_bounds, recorded_run
from platebook.schemas import (
    CALENDAR,
    DAILY,
    FACTS,
    LEDGER,
    LONG,
    MONTHLY,
    PLATES,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    columns,
)
from platebook.session import run_concurrently
from platebook.sources.scratch import checkpoint
from platebook.sources.warehouse import Change, Warehouse
from platebook.streaming.batches import start_stream

DEFERRED_FACTS = Table("deferred_facts", FACTS.schema)
"""Facts that arrived outside the trailing window and are not in the daily counts yet."""

LOCATION_VOLUME = Table(
    "location_volume",
    columns(
        location=STRING,
        window_start=TIMESTAMP_NTZ,
        sightings=LONG,
        unread=LONG,
        month=STRING,
    ),
    partition_by="month",
    sort_by=("window_start",),
    combine=lambda df: df.groupBy("location", "window_start", "month").agg(
        F.sum("sightings").alias("sightings"), F.sum("unread").alias("unread")
    ),
)
"""Sighting counts per camera over one-hour windows that slide every 15 minutes."""

_VOLUME_WINDOW_DURATION = "1 hour"
_VOLUME_SLIDE_DURATION = "15 minutes"


def stream_summaries(
    warehouse: Warehouse,
    facts: DataFrame,
    clock: Clock = SYSTEM_CLOCK,
    every: str | None = None,
) -> StreamingQuery:
    """Update the daily and monthly summaries from a stream of facts, with no limit on lateness."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        counts_df = count_groups(change, batch_df)
        bound_exprs = (
            F.min("first_id"),
            F.max("last_id"),
            F.min("date_key"),
            F.max("date_key"),
        )
        bounds = Bounds(*counts_df.agg(*bound_exprs).first())
        if not bounds.is_empty:
            with recorded_run(change, RunKind.STREAMED_COUNTS, bounds, clock) as run:
                add_to_summaries(change, counts_df, run)

    return start_stream(
        warehouse, "summaries", facts.drop("image", "area"), process_batch, every
    )


def count_groups(change: Change, facts: DataFrame) -> DataFrame:
    """Count active facts by the daily grouping keys and add the dimension attributes both summaries need.

    Facts whose date is not in the calendar are dropped. The plate dimension is first semi-joined to the
    batch's keys, so a small batch never shuffles the whole dimension.
    """
    counts_df = checkpoint(
        filter_active(facts)
        .groupBy(*DAILY_GROUP_KEYS)
        .agg(
            count("*").alias("counts"),
            F.min("log_id").alias("first_id"),
            F.max("log_id").alias("last_id"),
        )
        .join(
            change.read(CALENDAR).select("date_key", "full_date", *MONTH_COLUMNS),
            "date_key",
        )
    )
    plates_df = lookup(
        change.read(PLATES), counts_df.select("plate_key"), "plate_key", "left_semi"
    )
    return checkpoint(counts_df.join(plates_df, "plate_key", "left"))


def add_to_summaries(
    change: Change,
    counts_df: DataFrame,
    run: Run,
    tables: Sequence[Table] = (DAILY, MONTHLY),
) -> None:
    """Add the output of :func:`count_groups` to the given summary tables."""
    stamped_df = counts_df.withColumns(run.stamps)
    run_concurrently(
        change.spark,
        lambda table: change.accumulate(
            table, table.combine(table.conform(stamped_df))
        ),
        tables,
    )


def stream_recent_days(
    warehouse: Warehouse,
    facts: DataFrame,
    clock: Clock = SYSTEM_CLOCK,
    every: str | None = None,
) -> StreamingQuery:
    """Update the daily counts with facts loaded within the trailing window of their event date.

    Other facts are staged in ``DEFERRED_FACTS`` until :func:`count_deferred_facts` is run, so finalized days
    do not change unexpectedly for readers. A fact's load date comes from its run in the ledger.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        runs_df = change.read(LEDGER).filter(
            col("process_config_id") != RunKind.STREAMED_COUNTS.value
        )
        calendar_df = change.read(CALENDAR).select("date_key", "full_date").dropna()
        dated_df = lookup(
            filter_active(batch_df), get_load_dates(runs_df), "process_id", "inner"
        ).join(calendar_df, "date_key")
        is_on_time = datediff("load_date", "full_date").between(0, TRAILING_DAYS - 1)
        bounds = compute_bounds(dated_df)
        if not bounds.is_empty:
            with recorded_run(change, RunKind.STREAMED_COUNTS, bounds, clock) as run:
                add_to_summaries(
                    change,
                    count_groups(change, dated_df.filter(is_on_time)),
                    run,
                    [DAILY],
                )
                change.append(DEFERRED_FACTS, dated_df.filter(~is_on_time))

    return start_stream(warehouse, "recent_days", facts, process_batch, every)


def deferred_days(warehouse: Warehouse) -> DataFrame:
    """Return the days that need an explicit refresh, each with its count of ``deferred`` facts."""
    return (
        warehouse.read(DEFERRED_FACTS)
        .groupBy("date_key")
        .agg(count("*").alias("deferred"))
    )


def count_deferred_facts(
    warehouse: Warehouse, clock: Clock = SYSTEM_CLOCK
) -> Run | None:
    """Add deferred facts to the daily counts and truncate ``DEFERRED_FACTS``. Return ``None`` if there are none."""
    with warehouse.change() as change:
        deferred_df = change.read(DEFERRED_FACTS)
        bounds = compute_bounds(deferred_df)
        if bounds.is_empty:
            return None
        with recorded_run(change, RunKind.RESTATEMENT, bounds, clock) as run:
            add_to_summaries(change, count_groups(change, deferred_df), run, [DAILY])
            change.overwrite(DEFERRED_FACTS, deferred_df.limit(0))
        return run


def stream_volume(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``LOCATION_VOLUME`` from a stream of raw rows. Late rows are counted in their event-time windows.

    Rows are pre-aggregated into 15-minute buckets, so only those counts are replicated across the four windows.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        buckets_df = checkpoint(
            batch_df.groupBy(
                fold(col("location")),
                window("created_at", _VOLUME_SLIDE_DURATION)["start"],
            )
            .agg(count("*"), count_if(is_unread(col("plate"))))
            .toDF("location", "quarter", "sightings", "unread")
        )
        windows_df = buckets_df.withColumn(
            "window_start",
            window("quarter", _VOLUME_WINDOW_DURATION, _VOLUME_SLIDE_DURATION)["start"],
        )
        with_month_df = windows_df.withColumn("month", month_label(col("window_start")))
        change.accumulate(LOCATION_VOLUME, LOCATION_VOLUME.combine(with_month_df))

    return start_stream(
        warehouse,
        "location_volume",
        raw.select("location", "plate", "created_at"),
        process_batch,
        every,
    )
