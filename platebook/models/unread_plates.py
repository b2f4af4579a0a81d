"""Infer the most likely plate for sightings that the camera could not read.

An unread sighting leaves a gap in some vehicle's trip: between two sightings, before the first or after the
last. The road network's links and their median travel times determine which cameras and times could fill each
gap. Each gap is scored against every reachable time bucket (``moment``) that contains an unread sighting,
using travel time likelihood and link frequency, and each unread sighting is assigned the highest-scoring
plate.

Candidate matches grow quadratically with traffic, so they are never shuffled or materialized. Instead, gaps are
sharded by day and plate hash (``tile``), and each shard is cogrouped with its day's buckets and links and scored
locally. Per bucket, a shard emits the total weight and the top N plates, where N is the number of unread sightings.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platebook.functions.clock import DAY, time_bucket, to_epoch_seconds
from platebook.functions.text import is_unread
from platebook.operators.facts import filter_active, identified_sightings
from platebook.operators.joins import lookup
from platebook.operators.numbering import with_group_row_number
from platebook.operators.partitions import spread
from platebook.operators.sequences import with_neighbours
from platebook.reports.journeys import LINK_KEYS, TRIP_GAP_SECONDS, link_medians
from platebook.schemas import UNMATCHED_KEY
from platebook.sources.scratch import Materializer, materialize, working_tables

TIME_SPREAD = 0.35
"""Standard deviation of a link's log travel time."""

TIME_FACTOR = 2.5
"""A travel time is plausible if it is within this factor of the link's median."""

UNSEEN_WEIGHT = 0.0002
"""Weight of the hypothesis that the vehicle was not identified anywhere else."""

_TIME_BUCKET_SECONDS = 5
_TIME_BUCKET_KEYS = ["location_key", "moment"]
_TILE_HOLES = 200_000
_MATCH_BATCH_SIZE = 1 << 15
_SHORTLIST_SCHEMA = (
    "location_key long, moment long, plate_key long, weight double, subtotal double"
)


def suggest_plates(facts: DataFrame, plates: DataFrame) -> DataFrame:
    """Return each unread sighting with a ``suggested_plate`` and a ``confidence`` from 0 to 1, or nulls if unmatched.

    Sightings in the same time bucket at one camera get distinct suggestions, assigned in ``log_id`` order.
    """
    with working_tables(facts.sparkSession) as materializer:
        unread = materializer(_unread_sightings(facts, plates))
        buckets = (
            unread.groupBy(*_TIME_BUCKET_KEYS)
            .agg(F.max("place").alias("places"))
            .dropna()
        )
        ends = materializer(_find_trip_endpoints(identified_sightings(facts, plates)))
        candidates = materializer(
            _find_candidates(
                ends, materializer(_compute_link_stats(ends)), buckets, materializer
            )
        )
        order_by = [desc("weight"), "plate_key"]
        ranked = with_group_row_number(
            candidates,
            _TIME_BUCKET_KEYS,
            order_by,
            "place",
            F.sum("subtotal").alias("total"),
        )
        suggestions = materialize(
            unread.join(ranked, [*_TIME_BUCKET_KEYS, "place"], "left")
        )
    return lookup(suggestions, plates, "plate_key").select(
        "log_id",
        "captured_at",
        "location_key",
        col("plate_key").alias("suggested_plate_key"),
        col("plate_number").alias("suggested_plate"),
        F.round(col("weight") / (col("total") + UNSEEN_WEIGHT), 4).alias("confidence"),
    )


def _unread_sightings(facts: DataFrame, plates: DataFrame) -> DataFrame:
    """Return distinct unread sightings with their time bucket (``moment``) and row number within it (``place``)."""
    blank_plates = plates.where(is_unread(col("plate_number"))).select(
        "plate_key", lit(True).alias("is_blank")
    )
    midpoint = (
        time_bucket(to_epoch_seconds(col("captured_at")), _TIME_BUCKET_SECONDS)
        * _TIME_BUCKET_SECONDS
        + _TIME_BUCKET_SECONDS // 2
    )
    unread = (
        lookup(
            filter_active(facts, "date_key", "location_key"), blank_plates, "plate_key"
        )
        .where(col("is_blank") | (col("plate_key") == UNMATCHED_KEY))
        .select("log_id", "captured_at", "location_key", midpoint.alias("moment"))
        .distinct()
    )
    return with_group_row_number(
        unread, _TIME_BUCKET_KEYS, ["log_id", "captured_at"], "place"
    )


def _compute_link_stats(ends: DataFrame) -> DataFrame:
    """Compute each link's median seconds (``usual``) and share of moves out of its origin and into its destination."""
    moves = ends.select(
        "seen_key", "onward_key", col("onward_second") - col("second")
    ).dropna()
    links = link_medians(moves.toDF(*LINK_KEYS, "seconds")).withColumn(
        "usual", greatest("median_seconds", lit(1))
    )
    for name, partition_key in (("share_out", "from_key"), ("share_in", "to_key")):
        links = links.withColumn(
            name, col("moves") / F.sum("moves").over(Window.partitionBy(partition_key))
        )
    return links.select(*LINK_KEYS, "usual", "share_out", "share_in")


def _find_trip_endpoints(sightings: DataFrame) -> DataFrame:
    """Return the sightings that start a trip (``direction`` -1) or after which the vehicle leaves the camera (1)."""
    is_trip_start = col("previous").isNull()
    is_departure = ~col("location_key").eqNullSafe(col("next.location_key"))
    next_sighting = when(col("direction") == 1, col("next"))
    return (
        with_neighbours(
            sightings, ["plate_key"], ["log_id", "location_key"], TRIP_GAP_SECONDS
        )
        .withColumn(
            "direction", explode(array(when(is_trip_start, -1), when(is_departure, 1)))
        )
        .where(col("direction").isNotNull())
        .select(
            "plate_key",
            "second",
            "log_id",
            "direction",
            col("location_key").alias("seen_key"),
            next_sighting["location_key"].alias("onward_key"),
            next_sighting["second"].alias("onward_second"),
        )
    )


def _find_candidates(
    ends: DataFrame, links: DataFrame, buckets: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the top candidate plates from every shard.

    Each gap is replicated to every day it can reach. Each day also receives the buckets within ``TRIP_GAP_SECONDS``
    of it, which are all its gaps can match, and the outgoing links of every camera with one of those gaps or buckets.
    """

    def explode_days(start: Column, stop: Column) -> Column:
        return explode(sequence(time_bucket(start, DAY), time_bucket(stop, DAY)))

    second = col("second")
    midpoint = col("moment")
    gaps = ends.withColumn(
        "day", explode_days(second, second + col("direction") * TRIP_GAP_SECONDS)
    )
    day_buckets = buckets.withColumn(
        "day", explode_days(midpoint - TRIP_GAP_SECONDS, midpoint + TRIP_GAP_SECONDS)
    )
    cameras = gaps.select("day", col("seen_key").alias("from_key")).union(
        day_buckets.select("day", "location_key")
    )
    cameras = materializer(cameras.groupBy("day", "from_key").count())
    shard_counts = cameras.groupBy("day").agg(
        ceil(F.sum("count") / _TILE_HOLES).alias("tiles")
    )
    shard_counts = materializer(
        shard_counts.join(
            buckets.select(time_bucket(midpoint, DAY).alias("day")).distinct(),
            "day",
            "left_semi",
        )
    )
    day_links = spread(cameras.drop("count"), "from_key").join(links, "from_key")
    context = lookup(
        day_links.unionByName(day_buckets, allowMissingColumns=True),
        shard_counts,
        "day",
        "inner",
    )
    replicated = context.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    sharded = lookup(gaps, shard_counts, "day", "inner").withColumn(
        "tile", pmod(xxhash64("plate_key"), "tiles")
    )
    sharded, replicated = (
        df.drop("tiles").groupBy("day", "tile") for df in (sharded, replicated)
    )
    return sharded.cogroup(replicated).applyInArrow(_build_shortlist, _SHORTLIST_SCHEMA)


def _build_shortlist(ends: pa.Table, context: pa.Table) -> pa.Table:
    """Return a shard's top plates per bucket of its day. Each bucket's first row has the weight ``subtotal``."""
    ends = _sort_table(ends, "seen_key", "direction", "second", "plate_key", "log_id")
    buckets = _sort_table(
        context.filter(pc.is_valid(context["moment"])), *_TIME_BUCKET_KEYS
    )
    links = _sort_table(context.filter(pc.is_null(context["moment"])), *LINK_KEYS)
    plates, plate_codes = np.unique(ends["plate_key"].to_numpy(), return_inverse=True)
    gap_keys = ends.select(["plate_key", "second", "direction"]).to_pandas(
        use_threads=False
    )
    gap_keys["log_id"] = pc.rank(ends["log_id"], tiebreaker="dense").to_numpy()
    gap_codes = gap_keys.groupby(list(gap_keys), sort=False).ngroup().to_numpy()
    gap_totals = np.zeros(len(ends))
    for _, endpoint_idx, weight in _iter_candidate_matches(ends, links, buckets):
        np.add.at(gap_totals, gap_codes[endpoint_idx], weight)
    buckets = buckets.filter(
        pa.array(buckets["moment"].to_numpy() // DAY == buckets["day"].to_numpy())
    )
    limits = buckets["places"].to_numpy()
    batches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0))]
    for bucket_idx, endpoint_idx, weight in _iter_candidate_matches(
        ends, links, buckets
    ):
        pair_codes, pairs = pd.factorize(bucket_idx << 32 | plate_codes[endpoint_idx])
        pair_max = np.zeros(len(pairs))
        # A gap can explain only one bucket, so split its weight across all the buckets it matches.
        np.maximum.at(
            pair_max, pair_codes, weight * weight / gap_totals[gap_codes[endpoint_idx]]
        )
        batches.append(
            _top_candidates(
                pairs >> 32,
                pairs & 0xFFFFFFFF,
                np.floor(pair_max * 1e12 + 0.5) / 1e12,
                limits,
            )
        )
    bucket_idx, plate_idx, weight, subtotal = map(
        np.concatenate, zip(*batches, strict=True)
    )
    keys = {name: buckets[name].take(bucket_idx) for name in _TIME_BUCKET_KEYS}
    return pa.table(
        keys | {"plate_key": plates[plate_idx], "weight": weight, "subtotal": subtotal}
    )


def _iter_candidate_matches(
    ends: pa.Table, links: pa.Table, buckets: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (``buckets`` index, ``ends`` index, weight) for plausible matches, in batches that never split a bucket.

    A leg is a link into the bucket's camera after a sighting, or out of it before one. ``ends`` must be sorted by
    camera, direction and time, so that the gaps matching a given leg and bucket form a contiguous range.
    """
    if not (len(ends) and len(links) and len(buckets)):
        return
    keys = [
        ends["seen_key"],
        ends["onward_key"].fill_null(0),
        links["from_key"],
        links["to_key"],
    ]
    keys = [column.to_numpy() for column in (*keys, buckets["location_key"])]
    cameras = pd.Index(np.concatenate(keys)).unique().sort_values()
    seen_camera, next_camera, src, dst, bucket_camera = map(cameras.get_indexer, keys)
    median, share_out, share_in = (
        links[name].to_numpy() for name in ("usual", "share_out", "share_in")
    )
    find_link = pd.Index(src << 32 | dst).get_indexer
    has_next = pc.is_valid(ends["onward_key"]).to_numpy()
    direct_share = share_out[find_link(seen_camera << 32 | next_camera)]
    next_times = ends["onward_second"].fill_null(1 << 62).to_numpy()
    bucket_times = buckets["moment"].to_numpy()
    # Pack camera, direction and time into one sort key. Offsets exceed a shard's time span, so groups cannot overlap.
    sort_key = (4 * seen_camera + ends["direction"].to_numpy()) * DAY + ends[
        "second"
    ].to_numpy()
    order = np.argsort(np.r_[dst, src], kind="stable")
    leg_camera = np.r_[dst, src][order]
    leg_offset = np.r_[4 * src + 1, 4 * dst - 1][order] * DAY
    leg_median = np.r_[median, median][order]
    leg_prior = np.r_[share_out / median, share_in / median][order]
    min_seconds = np.ceil(median / TIME_FACTOR).astype(int)
    max_seconds = np.minimum(median * TIME_FACTOR, TRIP_GAP_SECONDS).astype(int)
    leg_lower = np.r_[-max_seconds, min_seconds][order]
    leg_upper = np.r_[-min_seconds, max_seconds][order]
    leg_starts = np.searchsorted(leg_camera, bucket_camera)
    leg_stops = np.searchsorted(leg_camera, bucket_camera, "right")
    for probe_buckets, probe_legs in _expand_ranges(
        leg_starts, leg_stops, np.arange(len(bucket_times))
    ):
        probe_key = leg_offset[probe_legs] + bucket_times[probe_buckets]
        starts = np.searchsorted(sort_key, probe_key + leg_lower[probe_legs])
        for probe_idx, endpoint_idx in _expand_ranges(
            starts,
            np.searchsorted(sort_key, probe_key + leg_upper[probe_legs], "right"),
            probe_buckets,
        ):
            before_next = np.flatnonzero(
                next_times[endpoint_idx] > bucket_times[probe_buckets[probe_idx]]
            )
            probe_idx = probe_idx[before_next]
            endpoint_idx = endpoint_idx[before_next]
            bucket_idx = probe_buckets[probe_idx]
            leg_idx = probe_legs[probe_idx]
            weight = leg_prior[leg_idx] * _travel_time_likelihood(
                np.abs(probe_key[probe_idx] - sort_key[endpoint_idx]),
                leg_median[leg_idx],
            )
            # Mid-trip, the vehicle must also reach its next sighting, so weight the detour against the direct link.
            mid_trip = np.flatnonzero(has_next[endpoint_idx])
            gap_idx = endpoint_idx[mid_trip]
            via_idx = bucket_idx[mid_trip]
            link_idx = find_link(bucket_camera[via_idx] << 32 | next_camera[gap_idx])
            next_likelihood = (link_idx >= 0) * _travel_time_likelihood(
                next_times[gap_idx] - bucket_times[via_idx], median[link_idx]
            )
            weight[mid_trip] *= (
                share_out[link_idx] / direct_share[gap_idx] * next_likelihood
            )
            if len(matches := np.flatnonzero(weight > 0)):
                yield bucket_idx[matches], endpoint_idx[matches], weight[matches]


def _top_candidates(
    bucket_idx: np.ndarray,
    plate_idx: np.ndarray,
    weight: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Select each bucket's top ``limits`` candidates from bucket-sorted input; its first row has the total weight."""
    starts = np.flatnonzero(np.diff(bucket_idx, prepend=-1))
    sizes = np.diff(starts, append=len(bucket_idx))
    top_n = limits[bucket_idx[starts]]
    thresholds = np.maximum.reduceat(weight, starts)
    for i in np.flatnonzero(top_n > 1):
        thresholds[i] = np.sort(weight[starts[i] :][: sizes[i]])[-top_n[i] :][0]
    rows = np.flatnonzero(weight >= np.repeat(thresholds, sizes))
    rows = rows[np.lexsort((plate_idx[rows], -weight[rows], bucket_idx[rows]))]
    rank = np.arange(len(rows)) - np.searchsorted(bucket_idx[rows], bucket_idx[rows])
    subtotal = np.zeros(len(rows))
    subtotal[rank == 0] = np.add.reduceat(weight, starts)
    within_limit = rank < limits[bucket_idx[rows]]
    return tuple(
        column[within_limit]
        for column in (bucket_idx[rows], plate_idx[rows], weight[rows], subtotal)
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand half-open ranges into (range index, value) batches, never splitting a group. ``group_ids`` is sorted."""
    sizes = stops - starts
    offsets = np.cumsum(sizes) - sizes
    boundaries = (
        np.flatnonzero(
            np.diff(offsets[np.searchsorted(group_ids, group_ids)] // _MATCH_BATCH_SIZE)
        )
        + 1
    )
    for batch_start, batch_stop in pairwise([0, *boundaries, len(sizes)]):
        range_idx = np.repeat(
            np.arange(batch_start, batch_stop), sizes[batch_start:batch_stop]
        )
        if len(range_idx):
            yield range_idx, np.arange(len(range_idx)) + offsets[batch_start] + (
                starts[range_idx] - offsets[range_idx]
            )


def _sort_table(table: pa.Table, *sort_cols: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in sort_cols])


def _travel_time_likelihood(elapsed: np.ndarray, median: np.ndarray) -> np.ndarray:
    """Score travel times on a log-normal curve that peaks at 1 at the median. Implausible times score 0."""
    ratio = elapsed / median
    return ((1 / TIME_FACTOR <= ratio) & (ratio <= TIME_FACTOR)) * np.exp(
        -((np.log(ratio) / TIME_SPREAD) ** 2) / 2
    )
