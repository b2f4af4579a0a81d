"""Streaming ingestion of camera requests and their attached files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, when
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.clock import SYSTEM_CLOCK, Clock
from platebook.operators.captures import only_last_files
from platebook.plans.ingest import record_requests
from platebook.schemas import BINARY, BOOLEAN, INT, LONG, STRING, Table, columns
from platebook.sources.warehouse import Change, Warehouse
from platebook.streaming.batches import start_stream


def _aggregate_by_request(attachments: DataFrame) -> DataFrame:
    aggregated_df = attachments.groupBy("capture_id").agg(
        F.max(struct("has_request", "plate", "location")).alias("request"),
        F.max(struct("seq", "path", "size_bytes")).alias("last_file"),
        F.sum("file_count").alias("file_count"),
    )
    return aggregated_df.select("*", "request.*", "last_file.*")


ATTACHMENTS = Table(
    "capture_attachments",
    columns(
        capture_id=STRING,
        has_request=BOOLEAN,
        plate=STRING,
        location=STRING,
        file_count=LONG,
        seq=INT,
        path=STRING,
        size_bytes=LONG,
    ),
    sort_by=("capture_id",),
    combine=_aggregate_by_request,
)
"""Request and file metadata received so far for each capture."""

LAST_FILES = Table(
    "capture_last_files",
    columns(capture_id=STRING, seq=INT, path=STRING, content=BINARY),
    combine=only_last_files,
)
"""The content of each request's last file so far, stored even if the request itself has not arrived yet."""


def stream_requests(
    warehouse: Warehouse,
    captures: DataFrame,
    clock: Clock = SYSTEM_CLOCK,
    every: str | None = None,
) -> StreamingQuery:
    """Append each streamed request to the raw log exactly once, regardless of duplicate or late delivery."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        record_requests(change, batch_df, None, clock)

    return start_stream(warehouse, "requests", captures, process_batch, every)


def stream_attachments(
    warehouse: Warehouse,
    captures: DataFrame,
    files: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Match the request and file streams on ``capture_id``, regardless of arrival order or delay."""
    is_file = col("path").isNotNull()
    derived_columns = {
        "has_request": ~is_file,
        "file_count": is_file.cast("long"),
        "size_bytes": octet_length("content"),
    }

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.accumulate(
            ATTACHMENTS, _aggregate_by_request(batch_df.withColumns(derived_columns))
        )
        change.accumulate(
            LAST_FILES, only_last_files(LAST_FILES.conform(batch_df.filter(is_file)))
        )

    events_df = captures.unionByName(files, allowMissingColumns=True)
    return start_stream(warehouse, "attachments", events_df, process_batch, every)


def attachment_outcomes(warehouse: Warehouse) -> DataFrame:
    """Classify each capture seen so far as ``attached``, ``no_file`` or ``orphan`` (files without a request)."""
    outcome = (
        when(~col("has_request"), "orphan")
        .when(col("file_count") == 0, "no_file")
        .otherwise("attached")
    )
    return warehouse.read(ATTACHMENTS).select(
        "capture_id",
        outcome.alias("outcome"),
        "plate",
        "location",
        "file_count",
        "path",
        "size_bytes",
    )
