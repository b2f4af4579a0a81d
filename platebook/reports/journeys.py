"""Trip and move reports. ``sightings`` comes from ``operators.facts.identified_sightings``.

Each plate's sightings are ordered by time, log id and location, then sessionized into trips at gaps of more
than 30 minutes. A move is two consecutive sightings within a trip at different locations.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from platebook.functions.clock import (
    from_epoch_seconds,
    hour_of,
    time_bucket,
    to_epoch_seconds,
    wall_clock_literal,
)
from platebook.operators.joins import lookup
from platebook.operators.quantiles import MEDIAN, exact_quantiles
from platebook.operators.sequences import (
    aggregate_to_spans,
    with_history,
    with_previous,
    with_session,
)
from platebook.sources.scratch import checkpoint, materialize

TRIP_GAP_SECONDS = 1800

LINK_KEYS = ("from_key", "to_key")

_ORDER_COLUMNS = ("second", "log_id", "location_key")


def trips(sightings: DataFrame) -> DataFrame:
    """Return one row per trip, numbered from 1 per plate, with times, endpoints and sighting and location counts."""
    agg_exprs = (
        F.min(struct(*_ORDER_COLUMNS)).alias("first"),
        F.max(struct(*_ORDER_COLUMNS)).alias("last"),
        count("*").alias("sightings"),
        collect_set("location_key").alias("locations"),
    )
    is_first_in_bucket = col("position") == 0
    return (
        _aggregate_trips(sightings, *agg_exprs)
        .select("*", posexplode("locations").alias("position", "location_key"))
        .groupBy("plate_key", "trip_number")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("started_at"),
            from_epoch_seconds(F.max("last_second")).alias("ended_at"),
            min_by("first.location_key", "cell").alias("origin_key"),
            max_by("last.location_key", "cell").alias("destination_key"),
            F.sum(when(is_first_in_bucket, col("sightings"))).alias("sightings"),
            count_distinct("location_key").alias("locations"),
        )
    )


def moves(sightings: DataFrame) -> DataFrame:
    """Return one row per move with its plate, log ids, locations, start ``second`` and duration in ``seconds``."""
    return (
        with_previous(sightings, ["plate_key"], _ORDER_COLUMNS[1:], TRIP_GAP_SECONDS)
        .filter(col("previous.location_key") != col("location_key"))
        .select(
            "plate_key",
            col("previous.log_id").alias("from_log_id"),
            col("log_id").alias("to_log_id"),
            col("previous.location_key").alias("from_key"),
            col("location_key").alias("to_key"),
            (col("second") - col("previous.second")).alias("seconds"),
            col("previous.second").alias("second"),
        )
    )


def ends_before(cutoff: datetime) -> Column:
    """Return whether a move ended before the wall-clock time ``cutoff``."""
    return col("second") + col("seconds") < to_epoch_seconds(wall_clock_literal(cutoff))


def link_medians(all_moves: DataFrame) -> DataFrame:
    """Compute the ``moves`` count and ``median_seconds`` for each link (ordered pair of locations)."""
    return exact_quantiles(
        all_moves, LINK_KEYS, "seconds", {"median_seconds": MEDIAN}, count_as="moves"
    )


def origins_and_destinations(sightings: DataFrame) -> DataFrame:
    """Aggregate trips, plates and mean duration per origin-destination pair, excluding single-location trips."""
    duration = (col("ended_at") - col("started_at")).cast("long")
    return (
        trips(sightings)
        .filter(col("locations") > 1)
        .groupBy("origin_key", "destination_key")
        .agg(
            count("*").alias("trips"),
            count_distinct("plate_key").alias("plates"),
            avg(duration).alias("mean_seconds"),
        )
    )


def hourly_travel_times(sightings: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile travel time per link and hour of departure."""
    hourly = moves(sightings).withColumn("hour_of_day", hour_of(col("second")))
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        hourly, [*LINK_KEYS, "hour_of_day"], "seconds", quantiles, count_as="moves"
    )


def too_fast_moves(
    sightings: DataFrame, speedup: int = 4, min_moves: int = 10
) -> DataFrame:
    """Find moves more than ``speedup`` times as fast as their link's median, which may indicate a cloned plate."""
    all_moves = materialize(moves(sightings))
    medians = checkpoint(link_medians(all_moves).filter(col("moves") >= min_moves))
    return (
        lookup(all_moves, medians, LINK_KEYS, "inner")
        .filter(col("seconds") * speedup < col("median_seconds"))
        .withColumn("left_at", from_epoch_seconds(col("second")))
        .select(
            "plate_key",
            "from_log_id",
            "to_log_id",
            "left_at",
            *LINK_KEYS,
            "seconds",
            "median_seconds"
        )
    )


def common_routes(
    sightings: DataFrame, min_stops: int = 3, max_stops: int = 5, one_in: int = 5000
) -> DataFrame:
    """Find contiguous camera sequences that occur in at least two trips and at least ``1 / one_in`` of all trips."""
    trip_buckets = materialize(
        _aggregate_trips(sightings).select("plate_key", "cell", "trip_number")
    )
    trip_count = (
        trip_buckets.groupBy("plate_key")
        .agg(F.max("trip_number").alias("trips"))
        .agg(F.sum("trips"))
    )
    trip_keys = ["plate_key", "trip_number"]
    all_moves = materialize(
        moves(sightings).select("plate_key", "second", "from_log_id", *LINK_KEYS)
    )
    bucketed_moves = all_moves.withColumn(
        "cell", time_bucket(col("second"), TRIP_GAP_SECONDS)
    )
    trip_moves = materialize(
        lookup(bucketed_moves, trip_buckets, ["plate_key", "cell"], "inner").drop(
            "cell"
        )
    )
    stops = col("stops")
    return (
        with_history(
            trip_moves,
            trip_keys,
            ["from_log_id", "from_key"],
            "from_key",
            max_stops - 2,
        )
        .withColumn("path", concat("history", array(*LINK_KEYS)))
        .withColumn("stops", explode(sequence(lit(min_stops), lit(max_stops))))
        .filter(stops <= array_size("path"))
        .withColumn("route", array_join(F.slice("path", -stops, stops), ">"))
        .groupBy("route", "stops", "plate_key")
        .agg(count_distinct("trip_number").alias("trips"))
        .groupBy("route", "stops")
        .agg(F.sum("trips").alias("trips"), count("*").alias("plates"))
        .filter((col("trips") >= 2) & (col("trips") * one_in >= trip_count.scalar()))
    )


def _aggregate_trips(sightings: DataFrame, *agg_exprs: Column) -> DataFrame:
    spans = aggregate_to_spans(sightings, ["plate_key"], TRIP_GAP_SECONDS, *agg_exprs)
    return with_session(spans, ["plate_key"], TRIP_GAP_SECONDS).withColumnRenamed(
        "session", "trip_number"
    )
