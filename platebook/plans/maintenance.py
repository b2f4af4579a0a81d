"""Compaction and retention jobs that keep tables small and fast to read."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, count, count_if

from platebook.functions.clock import wall_clock_literal
from platebook.functions.images import NO_IMAGE
from platebook.operators.facts import filter_active
from platebook.operators.joins import lookup
from platebook.operators.ledger import get_load_watermark
from platebook.plans.periods import record_expiry, get_unexpired_raw_rows
from platebook.reports.audits import reconcile_raw_with_facts
from platebook.schemas import FACTS, LEDGER, LONG, RAW_LOGS, STRING, Table, columns
from platebook.sources.scratch import checkpoint, materialize
from platebook.sources.tables import RowCountError
from platebook.sources.warehouse import Change, Warehouse

RELEASED_IMAGES = Table("released_images", columns(image=STRING, date_key=LONG))
"""Image names referenced only by expired facts, one row per image and day. Their files can be deleted."""


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's folders so that its file count depends on partition size, not on the number of writes.

    Folders that are large, or alone in their partition, are skipped, so the cost scales with the data written
    since the last compaction. The row count is validated against the original table before publishing.
    """
    with warehouse.change() as change:
        _compact_and_validate(change, table, change.read(table))


def compact_facts(warehouse: Warehouse) -> None:
    """Compact the fact table like :func:`compact`, and also delete rows that were never published."""
    with warehouse.change() as change:
        active_facts = filter_active(change.read(FACTS))
        change.delete(FACTS, ~col("is_active").eqNullSafe(True))
        _compact_and_validate(change, FACTS, active_facts)


def compact_recent_writes(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact folders where many writes have accumulated. Unlike :func:`compact`, this is usually a no-op."""
    with warehouse.change() as change:
        for table in tables:
            change.merge_crowded(table)


def expire_facts(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete facts captured before ``cutoff`` and add the image names left unreferenced to ``RELEASED_IMAGES``.

    The cutoff is stored so that repairs do not restore the facts, and their counts are stored so that recomputed
    summaries still include them. Returns per-day counts of expired rows, kept rows and released images.
    """
    is_expired = col("captured_at") < wall_clock_literal(cutoff)
    with warehouse.change() as change:
        facts = change.read(FACTS)
        released_images = materialize(
            facts.filter(col("image") != NO_IMAGE)
            .groupBy("image", "date_key")
            .agg(bool_and(is_expired).alias("is_free"))
            .withColumn(
                "is_free", bool_and("is_free").over(Window.partitionBy("image"))
            )
            .filter("is_free")
        )
        if deleted_count := change.delete(FACTS, is_expired):
            change.append(RELEASED_IMAGES, released_images)
        record_expiry(
            change, cutoff, facts.filter(is_expired) if deleted_count else None
        )
    return (
        facts.groupBy("date_key")
        .agg(
            count_if(is_expired).alias("expired_rows"),
            count_if(~is_expired).alias("kept_rows"),
        )
        .join(
            released_images.groupBy("date_key").agg(
                count("*").alias("images_released")
            ),
            "date_key",
            "left",
        )
        .fillna({"images_released": 0})
    )


def purge_raw_log(warehouse: Warehouse) -> int:
    """Delete raw rows that reconcile with exactly one published fact, or whose fact expired, and return the count.

    Rows that are not loaded yet are kept, as are those that :func:`.repairs.repair_facts` would need.
    """
    with warehouse.change() as change:
        watermark = get_load_watermark(change.read(LEDGER))
        if watermark is None:
            return 0
        mismatches = reconcile_raw_with_facts(
            get_unexpired_raw_rows(change), change.read(FACTS), watermark
        )
        mismatches = checkpoint(mismatches.select(col("log_id").alias("id"), "problem"))
        is_loaded = col("id") <= watermark
        return change.rewrite(
            RAW_LOGS,
            find=lambda raw: lookup(
                raw.filter(is_loaded), mismatches, "id", "left_anti"
            ),
            edit=lambda raw: lookup(raw, mismatches, "id").filter(
                ~is_loaded | col("problem").isNotNull()
            ),
        )


def _compact_and_validate(change: Change, table: Table, expected: DataFrame) -> None:
    change.merge_parts(table)
    expected_count = expected.count()
    actual_count = change.read(table).count()
    if actual_count != expected_count:
        raise RowCountError(
            f"{table.name} was rewritten with {actual_count} rows instead of {expected_count}"
        )
