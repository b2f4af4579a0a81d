"""Delete all data for given vehicles to fulfil a privacy erasure request."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from platebook.functions.images import NO_IMAGE
from platebook.functions.text import fold
from platebook.operators.joins import lookup
from platebook.plans.images import IMAGES, RECEIPTS
from platebook.plans.periods import EXPIRED_COUNTS
from platebook.plans.transfer import WIDE_FACTS
from platebook.schemas import (
    DAILY,
    FACTS,
    MONTHLY,
    PLATES,
    RAW_LOGS,
    STRING,
    Table,
    columns,
)
from platebook.session import run_concurrently
from platebook.sources.scratch import checkpoint
from platebook.sources.warehouse import Change, Warehouse
from platebook.streaming.counts import DEFERRED_FACTS
from platebook.streaming.ingest import ATTACHMENTS, LAST_FILES
from platebook.streaming.plates import LAST_SEEN, VISITS

ERASED_IMAGES = Table("erased_images", columns(image=STRING))
"""Image names from erased rows, for deleting images that are stored externally."""

REPORTED_TABLES = (RAW_LOGS, PLATES, FACTS, DAILY, MONTHLY)

ErasureKeys = dict[str, DataFrame]
"""Maps a column name to the values that identify rows to erase. Plate columns are normalized before matching."""

_PLATE_COLUMNS = ("plate", "plate_number")


def erase_plates(warehouse: Warehouse, plates: DataFrame) -> DataFrame:
    """Atomically delete ``plates``, a one-column DataFrame of any size, from all tables, including stored images.

    Rows are deleted whether or not they are loaded or published, and deleting a raw row cascades to its fact.
    Malformed lines in the quarantine are not searched. The files that held the rows are dropped from the
    warehouse; to complete the erasure, delete the folders listed by :meth:`Warehouse.unused_folders`, and any
    adopted source once it has been compacted.

    Returns, for each of ``REPORTED_TABLES``, the counts of removed rows, kept rows and image names on removed rows.
    """
    normalized_plates = checkpoint(
        plates.toDF("plate").select(fold(col("plate"))).dropna().distinct()
    )
    with warehouse.change() as change:
        before = {table: change.read(table) for table in REPORTED_TABLES}
        by_plate = {"plate": normalized_plates}
        by_label = {"plate_number": normalized_plates}
        by_key = {
            "plate_key": _get_matching_values(before[PLATES], by_label, "plate_key")
        }
        by_fact = by_key | {
            "log_id": _get_matching_values(before[RAW_LOGS], by_plate, "id")
        }
        keys_by_table = {
            **dict.fromkeys((RAW_LOGS, LAST_SEEN, VISITS), by_plate),
            **dict.fromkeys((FACTS, DEFERRED_FACTS), by_fact),
            **dict.fromkeys((DAILY, MONTHLY), by_key | by_label),
            PLATES: by_label,
            EXPIRED_COUNTS: by_key,
            WIDE_FACTS: by_label | {"log_id": by_fact["log_id"]},
        }
        if change.was_written(ATTACHMENTS):
            by_request = {
                "capture_id": _get_matching_values(
                    change.read(ATTACHMENTS), by_plate, "capture_id"
                )
            }
            keys_by_table |= dict.fromkeys((ATTACHMENTS, LAST_FILES), by_request)
        if change.was_written(RECEIPTS):
            log_ids = checkpoint(
                by_fact["log_id"]
                .union(_get_matching_values(before[FACTS], by_fact, "log_id"))
                .distinct()
            )
            keys_by_table[IMAGES] = {
                "capture_id": _get_matching_values(
                    change.read(RECEIPTS), {"id": log_ids}, "capture_id"
                )
            }
            _clear_receipt_image_names(change, {"id": log_ids})
        rows_with_images = {
            table: before[table].filter(col("image") != NO_IMAGE)
            for table in (RAW_LOGS, FACTS)
        }
        images = {
            table: _get_matching_values(rows, keys_by_table[table], "image")
            for table, rows in rows_with_images.items()
        }
        counts = run_concurrently(
            change.spark,
            lambda table: _delete_matching_rows(change, table, keys_by_table[table]),
            keys_by_table,
        )
        removed_counts = dict(zip(keys_by_table, counts, strict=True))
        if removed_counts[RAW_LOGS] or removed_counts[FACTS]:
            change.append(
                ERASED_IMAGES, images[RAW_LOGS].union(images[FACTS]).distinct()
            )
    report = [
        (
            table.name,
            removed_counts[table],
            warehouse.read(table).count(),
            images[table].count() if table in images else 0,
        )
        for table in REPORTED_TABLES
    ]
    return warehouse.spark.createDataFrame(
        report, "table_name string, removed_rows long, kept_rows long, images long"
    )


def _delete_matching_rows(change: Change, table: Table, traces: ErasureKeys) -> int:
    find_matches = partial(_filter_matching_rows, traces=traces)
    return change.rewrite(
        table,
        find_matches,
        edit=lambda rows: _flag_matching_rows(rows, traces).filter("NOT traced"),
    )


def _clear_receipt_image_names(change: Change, traces: ErasureKeys) -> None:
    """Null out ``image_name``, which contains the plate. Receipts are kept so their requests are not re-ingested."""
    redacted_name = when(~col("traced"), col("image_name"))
    change.rewrite(
        RECEIPTS,
        find=lambda rows: _filter_matching_rows(
            rows.dropna(subset="image_name"), traces
        ),
        edit=lambda rows: _flag_matching_rows(rows, traces).withColumn(
            "image_name", redacted_name
        ),
    )


def _get_matching_values(
    rows: DataFrame, traces: ErasureKeys, column: str
) -> DataFrame:
    return checkpoint(_filter_matching_rows(rows, traces).select(column).distinct())


def _filter_matching_rows(rows: DataFrame, traces: ErasureKeys) -> DataFrame:
    return _flag_matching_rows(rows, traces).filter("traced")


def _flag_matching_rows(rows: DataFrame, traces: ErasureKeys) -> DataFrame:
    """Add a boolean ``traced`` column that is true when any column matches its erasure keys."""
    rows = rows.withColumn("traced", lit(False))
    for column, values in traces.items():
        keyed_rows = rows.withColumn(
            "trace", fold(col(column)) if column in _PLATE_COLUMNS else col(column)
        )
        joined = lookup(
            keyed_rows, values.toDF("trace").withColumn("found", lit(True)), "trace"
        )
        rows = joined.withColumn("traced", col("traced") | isnotnull("found")).drop(
            "trace", "found"
        )
    return rows
