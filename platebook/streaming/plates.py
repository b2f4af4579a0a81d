"""Streaming jobs that track per-plate state. Plates are normalized; null and empty plates are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.clock import DAY, date_of, from_epoch_seconds, to_epoch_seconds
from platebook.functions.dates import day_number
from platebook.functions.text import fold
from platebook.operators.partitions import collect_distinct_periods
from platebook.operators.sequences import aggregate_to_spans, with_session
from platebook.reports.journeys import TRIP_GAP_SECONDS
from platebook.schemas import LONG, STRING, TIMESTAMP_NTZ, Table, columns
from platebook.sources.scratch import checkpoint
from platebook.sources.warehouse import Change, Warehouse
from platebook.streaming.batches import start_stream


def _aggregate_by_plate(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "last_id", "last_location")).alias("latest")
    agg_exprs = (
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        latest,
    )
    return sightings.groupBy("plate").agg(*agg_exprs).select("*", "latest.*")


LAST_SEEN = Table(
    "plate_last_seen",
    columns(
        plate=STRING,
        sightings=LONG,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
        last_id=LONG,
        last_location=STRING,
    ),
    sort_by=("plate",),
    combine=_aggregate_by_plate,
)
"""When and where each plate was last seen."""

VISITS = Table(
    "plate_visits",
    columns(
        plate=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        sightings=LONG,
        started_day=LONG,
    ),
    partition_by="started_day",
    sort_by=("plate",),
)
"""Each plate's visits (sessions) to the camera network, including those that may still be open.

The few visits longer than a day have a null ``started_day``. A sighting can therefore only belong to one of
those or to a visit that started within about a day of it, so a batch leaves all other partitions untouched.
"""


def stream_last_seen(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``LAST_SEEN`` from a stream. A late row is counted but never overwrites a more recent sighting."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.accumulate(LAST_SEEN, _aggregate_by_plate(batch_df))

    sightings = _normalize_and_filter_plates(raw).select(
        "plate", lit(1), "created_at", "created_at", "id", "location"
    )
    return start_stream(
        warehouse, "last_seen", sightings.toDF(*LAST_SEEN.columns), process_batch, every
    )


def stream_visits(
    warehouse: Warehouse,
    raw: DataFrame,
    gap: int = TRIP_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize a stream of sightings into ``VISITS``. More than ``gap`` seconds of inactivity ends a visit.

    A late sighting extends the visit it belongs to, or merges two visits if it closes the gap between them.
    """
    span_start = col("first_second")
    span_end = col("last_second")

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        spans_df = checkpoint(
            aggregate_to_spans(
                batch_df, ["plate"], gap, count("*").alias("sightings")
            ).drop("cell")
        )
        affected_days_df = spans_df.select(
            explode(
                sequence(date_of(span_start - gap - DAY), date_of(span_end + gap))
            ).alias("day")
        )
        partitions = collect_distinct_periods(
            affected_days_df, day_number(col("day"))
        ) | {None}
        existing_df = change.read(VISITS, partitions).select(
            "plate",
            to_epoch_seconds(col("started_at")),
            to_epoch_seconds(col("ended_at")),
            "sightings",
        )
        visits_df = (
            with_session(spans_df.union(existing_df), ["plate"], gap)
            .groupBy("plate", "session")
            .agg(
                from_epoch_seconds(F.min(span_start)).alias("started_at"),
                from_epoch_seconds(F.max(span_end)).alias("ended_at"),
                F.sum("sightings").alias("sightings"),
                when(
                    F.max(span_end) - F.min(span_start) <= DAY,
                    day_number(date_of(F.min(span_start))),
                ).alias("started_day"),
            )
        )
        change.replace_partitions(VISITS, partitions, visits_df)

    sightings = _normalize_and_filter_plates(raw).select(
        "plate", to_epoch_seconds(col("created_at")).alias("second")
    )
    return start_stream(warehouse, "visits", sightings, process_batch, every)


def _normalize_and_filter_plates(raw: DataFrame) -> DataFrame:
    return raw.withColumn("plate", fold(col("plate"))).filter(col("plate") != "")
