"""Exactly-once writes of streaming micro-batches to a warehouse.

Sightings can arrive weeks late and must not be dropped, so no watermark could bound Spark's state store.
The streams therefore keep their state in the warehouse tables. Most only append each batch's rows,
which are merged with earlier rows on read or during compaction.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platebook.schemas import Table
from platebook.sources.warehouse import Change, Warehouse


class StaleCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is lost or behind its target tables, so batch IDs no longer match."""


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Change, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch to ``apply_batch``.

    It runs every ``trigger_interval`` (e.g. ``"1 minute"``) or, if unset, until all available data is processed.
    Each batch ID is committed atomically with its writes, so a batch replayed after a restart is skipped.
    """
    last_batch_key = f"last batch of {name}"
    query_id_key = f"checkpoint of {name}"

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.change() as change:
            last_batch_id = change.notes.get(last_batch_key, -1)
            if (
                batch_id < last_batch_id
                or change.notes.setdefault(query_id_key, query_id) != query_id
            ):
                raise StaleCheckpointError(
                    f"{name} offers batch {batch_id} anew, but {last_batch_id} is already applied"
                )
            if batch_id > last_batch_id:
                apply_batch(change, batch_df)
                change.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{warehouse.root.uri}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
