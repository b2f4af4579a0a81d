"""Store the files that cameras upload and look up the image for a sighting.

A request's image is its latest file, ordered by ``seq`` and then by path. Files may arrive before, with or any
time after their request, and a later file in that order replaces the current image.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from platebook.functions.clock import date_of
from platebook.functions.dates import day_number
from platebook.functions.images import NO_IMAGE
from platebook.operators.captures import only_last_files
from platebook.operators.joins import lookup
from platebook.operators.partitions import collect_distinct_periods
from platebook.schemas import (
    BINARY,
    CAPTURE_FILES,
    FACTS,
    INT,
    LONG,
    UNMATCHED_KEY,
    RAW_LOGS,
    STRING,
    Table,
    columns,
)
from platebook.sources.scratch import checkpoint
from platebook.sources.warehouse import Change, Warehouse

RECEIPTS = Table(
    "capture_receipts",
    columns(
        capture_id=STRING,
        id=LONG,
        image_name=STRING,
        captured_day=LONG,
        received_day=LONG,
    ),
    partition_by="received_day",
    sort_by=("id",),
)
"""The raw log id assigned to each request, and the name reserved for its image (null after erasure).

Receipts are used to deduplicate redelivered requests, and are retained after the raw row is deleted.
"""

IMAGES = Table(
    "capture_images",
    columns(
        log_id=LONG,
        capture_id=STRING,
        image=STRING,
        seq=INT,
        path=STRING,
        content=BINARY,
        received_day=LONG,
    ),
    partition_by="received_day",
    sort_by=("log_id",),
    combine=lambda images: only_last_files(images, "received_day"),
)
"""The binary content of each request's latest file, stored outside the raw log so aggregations never read it."""

PENDING_FILES = Table("waiting_files", CAPTURE_FILES.schema, combine=only_last_files)
"""The latest file for each request that has not arrived yet."""


def received_day() -> Column:
    """Return a request's partition value: the UTC day of ``received_at``, which is stable across redeliveries."""
    return coalesce(
        day_number(date_of(unix_seconds("received_at"))), lit(UNMATCHED_KEY)
    )


def with_images(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add ``capture_id``, ``path`` and ``content`` to rows with a ``log_id`` and ``captured_at``; null if unmatched.

    Reads are pruned to partitions around the capture dates, and only the content of matching images is shuffled.
    """
    facts = checkpoint(facts)
    capture_date = col("captured_at").cast("date")
    nearby_dates = facts.select(
        explode(sequence(capture_date - 1, capture_date + 1)).alias("day")
    )
    days = collect_distinct_periods(nearby_dates, day_number(col("day"))) | {
        UNMATCHED_KEY
    }
    receipts = warehouse.read(RECEIPTS, days).select(
        col("id").alias("log_id"), "capture_id"
    )
    requests = checkpoint(
        lookup(receipts, facts.select("log_id"), "log_id", "left_semi")
    )
    images = warehouse.read(IMAGES, days).select("capture_id", "path", "content")
    matched_images = lookup(
        images, requests.select("capture_id"), "capture_id", "left_semi"
    )
    joined = facts.join(requests, "log_id", "left").join(
        matched_images, "capture_id", "left"
    )
    return joined.select(*facts.columns, *matched_images.columns)


def get_newer_images(
    change: Change, receipts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``IMAGES`` rows for each receipt's latest file, unless the same or a later file is already stored.

    The file is selected on metadata alone, so the binary content goes through a single join on a unique key.
    """
    latest_files = files.groupBy("capture_id").agg(
        F.max(struct("seq", "path")).alias("last")
    )
    candidates = receipts.filter(isnotnull("image_name")).join(
        latest_files, "capture_id"
    )
    if change.was_written(IMAGES):
        stored = change.read(IMAGES, collect_distinct_periods(receipts, "received_day"))
        candidates = candidates.join(
            stored.select("capture_id", struct("seq", "path").alias("stored")),
            "capture_id",
            "left",
        )
        candidates = candidates.filter(isnull("stored") | (col("last") > col("stored")))
    metadata = candidates.select(
        col("id").alias("log_id"),
        col("image_name").alias("image"),
        "last.path",
        "received_day",
    )
    return metadata.join(files, "path")


def claim_pending_files(
    change: Change, requests: DataFrame, files: DataFrame | None
) -> DataFrame | None:
    """Remove the files for ``requests`` from ``PENDING_FILES`` and return them unioned with the batch's ``files``."""
    if not change.was_written(PENDING_FILES):
        return files
    pending_files = change.read(PENDING_FILES)
    capture_ids = checkpoint(requests.select("capture_id"))
    if not change.delete_matching(PENDING_FILES, capture_ids):
        return files
    claimed_files = lookup(pending_files, capture_ids, "capture_id", "left_semi")
    return (
        claimed_files
        if files is None
        else files.unionByName(claimed_files.join(files, "path", "left_anti"))
    )


def link_files_to_receipts(
    change: Change, files: DataFrame, batch_requests: DataFrame
) -> DataFrame:
    """Return the existing receipts that match ``files`` and backfill the image names on their sightings.

    Only the partitions of ``batch_requests`` are scanned, unless a file arrived without its request.
    """
    if not change.was_written(RECEIPTS):
        return change.read(RECEIPTS)
    lookup_keys = checkpoint(
        files.select("capture_id").distinct().join(batch_requests, "capture_id", "left")
    )
    days = collect_distinct_periods(lookup_keys, "received_day")
    receipts = change.read(RECEIPTS, None if None in days else days)
    matched_receipts = checkpoint(
        lookup(receipts, lookup_keys.select("capture_id"), "capture_id", "left_semi")
    )
    stored_images = change.read(
        IMAGES, collect_distinct_periods(matched_receipts, "received_day")
    )
    _backfill_image_names(
        change,
        checkpoint(
            matched_receipts.dropna(subset="image_name").join(
                stored_images, "capture_id", "left_anti"
            )
        ),
    )
    return matched_receipts


def _backfill_image_names(change: Change, receipts: DataFrame) -> None:
    """Set the image name on the raw rows and facts of requests that have received their first image."""
    min_id, max_id = receipts.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return

    def find_rows_without_image(key: str, rows: DataFrame) -> DataFrame:
        candidates = rows.filter(
            col(key).between(min_id, max_id) & (col("image") == NO_IMAGE)
        )
        return lookup(candidates, receipts.select("id").toDF(key), key, "left_semi")

    def fill_image_names(key: str, rows: DataFrame) -> DataFrame:
        image_names = receipts.select(col("id").alias(key), "image_name")
        return lookup(rows, image_names, key).withColumn(
            "image", coalesce("image_name", "image")
        )

    days = collect_distinct_periods(receipts, "captured_day") | {UNMATCHED_KEY}
    for table, key, partitions in ((RAW_LOGS, "id", None), (FACTS, "log_id", days)):
        change.rewrite(
            table,
            partial(find_rows_without_image, key),
            partial(fill_image_names, key),
            partitions,
        )
