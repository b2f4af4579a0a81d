"""Streaming load of sightings into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.operators.facts import filter_active, to_facts
from platebook.operators.ledger import (
    Bounds,
    RunKind,
    get_id_bounds,
    get_load_watermark,
)
from platebook.plans.load import clear_unfinished_loads, resolve_keys
from platebook.plans.runs import recorded_run
from platebook.schemas import FACTS, LEDGER
from platebook.sources.scratch import checkpoint
from platebook.sources.warehouse import Change, Warehouse
from platebook.streaming.batches import start_stream
from platebook.streaming.counts import add_to_summaries, count_groups


def stream_sightings(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: Clock = SYSTEM_CLOCK,
    every: str | None = None,
    with_counts: bool = False,
) -> StreamingQuery:
    """Load a stream of raw rows, recording one run per micro-batch. Redelivered rows are ignored.

    ``with_counts`` also adds each batch to the daily and monthly summaries, published together with its facts.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        clear_unfinished_loads(change, clock)
        watermark = get_load_watermark(change.read(LEDGER))
        batch_df, min_id, max_id = _get_unloaded_rows(change, batch_df, watermark)
        if min_id is None:
            return
        # Out-of-order rows must not move the watermark backwards.
        bounds = Bounds(min_id, max_id if watermark is None else max(max_id, watermark))
        with recorded_run(change, RunKind.LOAD, bounds, clock) as run:
            change.append(FACTS, to_facts(resolve_keys(change, batch_df), run.id))
            if with_counts:
                add_to_summaries(
                    change, count_groups(change, change.unpublished(FACTS)), run
                )

    return start_stream(warehouse, "sightings", raw, process_batch, every)


def _get_unloaded_rows(
    change: Change, batch_df: DataFrame, watermark: int | None
) -> tuple[DataFrame, int | None, int | None]:
    """Return the batch's rows that have no active fact yet, deduplicated by id, with their min and max id.

    Most batches contain only new, unique rows. This is detected from the ids alone, which avoids the
    deduplication shuffle and the anti-join against the fact table.
    """
    min_id, max_id, has_duplicates = batch_df.agg(
        F.min("id"), F.max("id"), count("*") > count_distinct("id")
    ).first()
    overlaps_loaded = None not in (min_id, watermark) and min_id <= watermark
    if not has_duplicates and not overlaps_loaded:
        return batch_df, min_id, max_id
    new_rows_df = batch_df.dropDuplicates(["id"])
    if overlaps_loaded:
        loaded_df = filter_active(change.read(FACTS)).filter(
            col("log_id").between(min_id, max_id)
        )
        new_rows_df = new_rows_df.join(
            loaded_df.select(col("log_id").alias("id")).distinct(), "id", "left_anti"
        )
    new_rows_df = checkpoint(new_rows_df)
    return new_rows_df, *get_id_bounds(new_rows_df).first()
