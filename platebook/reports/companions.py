"""Reports on associated vehicles. ``sightings`` comes from ``operators.facts.identified_sightings``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    stack,
    struct,
)

from platebook.functions.clock import DAY, HOUR, from_epoch_seconds, time_bucket
from platebook.operators.joins import lookup, tiled_join
from platebook.operators.similarity import similar_sets
from platebook.sources.scratch import checkpoint, materialize

MEETING_SECONDS = 10
MIN_MEETING_LOCATIONS = 2

_TIME_BUCKET_SECONDS = 3 * MEETING_SECONDS
_TIME_BUCKET_KEYS = ["location_key", "cell"]
_LOCATION_DAY_KEYS = ["location_key", "day"]


def find_similar_plates(
    sightings: DataFrame, min_size: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find plate pairs whose (location, hour) sets have high Jaccard similarity, such as fleet vehicles.

    Repeated reads of a plate at the same camera within the same hour are deduplicated.
    """
    location_hour = struct(
        "location_key", time_bucket(col("second"), HOUR).alias("hour")
    )
    plate_sets = sightings.select(
        col("plate_key").alias("set_id"), location_hour.alias("element")
    ).distinct()
    pairs = similar_sets(materialize(plate_sets), min_jaccard, min_size)
    return pairs.withColumnsRenamed({"set_a": "plate_a", "set_b": "plate_b"})


def find_co_travelling_plates(
    sightings: DataFrame, min_days: int = 3, crowd: int = 200
) -> DataFrame:
    """Find plate pairs seen within seconds of each other at two or more cameras, on at least ``min_days`` days.

    Sightings are self-joined on camera and time bucket. That is still too expensive for skewed buckets with
    more than ``crowd`` rows, caused for example by a stuck clock. Each plate therefore defers its most skewed
    buckets, as long as they could not qualify a pair on their own: they cover one camera, or fewer than
    ``min_days`` days. Every qualifying pair still has a meeting in the remaining rows, so deferred sightings
    are checked only for the candidate pairs found there. ``crowd`` affects performance, never the result.
    """
    candidates = materialize(_get_candidate_sightings(sightings, min_days))
    tile_size = crowd + 1
    skewed_buckets = candidates.groupBy(*_TIME_BUCKET_KEYS, "day").agg(
        count("*").alias("size"), count_if(_is_in_original_bucket()).alias("at_home")
    )
    skewed_buckets = checkpoint(skewed_buckets.filter(col("size") > crowd))
    if skewed_buckets.isEmpty():
        meetings = _find_meetings(candidates.withColumn("tiles", lit(1)))
    else:
        flagged = materialize(
            _flag_deferred_sightings(
                candidates, skewed_buckets.filter(col("at_home") > crowd), min_days
            )
        )
        remaining = flagged.filter(~col("is_postponed"))
        initial_meetings = materialize(
            _find_meetings(
                _with_tile_counts(
                    remaining,
                    _compute_tile_counts(remaining, _TIME_BUCKET_KEYS, tile_size),
                    _TIME_BUCKET_KEYS,
                )
            )
        )
        meetings = initial_meetings.union(
            _find_deferred_meetings(
                flagged.filter("is_postponed"), candidates, initial_meetings, tile_size
            )
        )
    return (
        meetings.groupBy("plate_a", "plate_b")
        .agg(
            count_distinct("location_key").alias("locations"),
            count_distinct(time_bucket(col("second"), DAY)).alias("meeting_days"),
            from_epoch_seconds(F.min("second")).alias("first_met"),
            from_epoch_seconds(F.max("second")).alias("last_met"),
        )
        .filter(
            (col("locations") >= MIN_MEETING_LOCATIONS)
            & (col("meeting_days") >= min_days)
        )
    )


def _get_candidate_sightings(sightings: DataFrame, min_days: int) -> DataFrame:
    """Return distinct, time-bucketed sightings of plates with enough locations and days to qualify.

    A meeting is assigned to the bucket (``cell``), and hence the ``day``, of its earlier sighting. Sightings
    near the start of a bucket are therefore replicated into the previous bucket.
    """
    second = col("second")
    buckets = sequence(
        time_bucket(second - MEETING_SECONDS, _TIME_BUCKET_SECONDS),
        time_bucket(second, _TIME_BUCKET_SECONDS),
    )
    bucketed = sightings.select(
        "plate_key", "location_key", "second", explode(buckets).alias("cell")
    )
    bucketed = bucketed.withColumn(
        "day", time_bucket(col("cell") * _TIME_BUCKET_SECONDS, DAY)
    )
    is_eligible = (F.min("location_key") < F.max("location_key")) & (
        count_distinct("day") >= min_days
    )
    eligible_plates = (
        bucketed.groupBy("plate_key")
        .agg(is_eligible.alias("gets_about"))
        .filter("gets_about")
    )
    return lookup(
        bucketed,
        checkpoint(eligible_plates.select("plate_key")),
        "plate_key",
        "left_semi",
    ).distinct()


def _is_in_original_bucket() -> Column:
    """Return whether a sighting is in its own time bucket rather than replicated from the next one."""
    return time_bucket(col("second"), _TIME_BUCKET_SECONDS) == col("cell")


def _flag_deferred_sightings(
    sightings: DataFrame, skewed_buckets: DataFrame, min_days: int
) -> DataFrame:
    """Flag each plate's sightings in skewed buckets as deferred, stopping before they could qualify a pair.

    All plates rank (location, day) groups in the same order, highest load first. By the last group in which a
    qualifying pair meets, both plates have reached the thresholds, so neither defers it.
    """
    daily_loads = checkpoint(
        skewed_buckets.groupBy(*_LOCATION_DAY_KEYS).agg(
            F.sum(col("size") * col("at_home")).alias("load")
        )
    )
    with_load = lookup(
        sightings,
        checkpoint(
            lookup(skewed_buckets, daily_loads, _LOCATION_DAY_KEYS).select(
                *_TIME_BUCKET_KEYS, "load"
            )
        ),
        _TIME_BUCKET_KEYS,
    )
    load_order = (desc("load"), *_LOCATION_DAY_KEYS)

    def running_distinct_count(col_name: str) -> Column:
        is_first = (
            row_number().over(
                Window.partitionBy("plate_key", col_name).orderBy(*load_order)
            )
            == 1
        )
        return count_if(is_first).over(
            Window.partitionBy("plate_key").orderBy(*load_order)
        )

    is_below_threshold = (
        running_distinct_count("location_key") < MIN_MEETING_LOCATIONS
    ) | (running_distinct_count("day") < min_days)
    location_days = (
        with_load.select("plate_key", *_LOCATION_DAY_KEYS, "load")
        .dropna()
        .distinct()
        .withColumn("too_few", is_below_threshold)
    )
    flagged = lookup(
        with_load,
        checkpoint(location_days.drop("load")),
        ["plate_key", *_LOCATION_DAY_KEYS],
    )
    return flagged.select(
        *sightings.columns, (isnotnull("load") & col("too_few")).alias("is_postponed")
    )


def _compute_tile_counts(
    sightings: DataFrame, keys: list[str], tile_size: int
) -> DataFrame:
    """Return the keys with more than ``tile_size`` rows and the number of ``tiles`` each needs."""
    return checkpoint(
        sightings.groupBy(*keys)
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )


def _with_tile_counts(
    df: DataFrame, tile_counts: DataFrame, keys: list[str]
) -> DataFrame:
    return lookup(df, tile_counts, keys).fillna({"tiles": 1})


def _find_meetings(sightings: DataFrame) -> DataFrame:
    """Find meetings by self-joining sightings on location and time bucket."""
    sightings = sightings.select(*_TIME_BUCKET_KEYS, "plate_key", "second", "tiles")
    pairs = tiled_join(
        _rename_as_partner(sightings),
        sightings.filter(_is_in_original_bucket()),
        _TIME_BUCKET_KEYS,
    )
    is_earlier = array("second", "plate_key") < array("partner_second", "partner_key")
    return _select_meetings(
        pairs.filter(is_earlier & (col("plate_key") != col("partner_key")))
    )


def _find_deferred_meetings(
    deferred: DataFrame,
    sightings: DataFrame,
    initial_meetings: DataFrame,
    tile_size: int,
) -> DataFrame:
    """Find meetings in the deferred sightings, only for the pairs in ``initial_meetings``."""
    symmetric_pairs = stack(lit(2), "plate_a", "plate_b", "plate_b", "plate_a").alias(
        "plate_key", "partner_key"
    )
    partners = materialize(initial_meetings.select(symmetric_pairs).distinct())
    join_keys = ["plate_key"]
    tile_counts = _compute_tile_counts(deferred, join_keys, tile_size)
    candidates = tiled_join(
        _with_tile_counts(deferred, tile_counts, join_keys),
        _with_tile_counts(partners, tile_counts, join_keys),
        join_keys,
    )
    return _select_meetings(
        candidates.join(
            _rename_as_partner(sightings), [*_TIME_BUCKET_KEYS, "partner_key"]
        )
    )


def _rename_as_partner(sightings: DataFrame) -> DataFrame:
    return sightings.withColumnsRenamed(
        {"plate_key": "partner_key", "second": "partner_second"}
    )


def _select_meetings(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        F.abs(col("second") - col("partner_second")) <= MEETING_SECONDS
    ).select(
        least("plate_key", "partner_key").alias("plate_a"),
        greatest("plate_key", "partner_key").alias("plate_b"),
        "location_key",
        least("second", "partner_second").alias("second"),
    )
