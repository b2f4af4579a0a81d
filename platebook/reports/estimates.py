"""Reports that use bounded-size sketches where exact aggregation would shuffle every plate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from platebook.functions.dates import day_number, month_label
from platebook.functions.text import fold
from platebook.operators.facts import filter_active
from platebook.operators.joins import lookup
from platebook.operators.sequences import aggregate_to_spans, with_inactivity_gap
from platebook.reports.vehicles import REPEAT_READ_SECONDS, PLATE_LOCATION_KEYS
from platebook.sources.scratch import checkpoint

SKETCH_BITS = 14
"""A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%."""

_RETURN_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_plate_sketches(facts: DataFrame) -> DataFrame:
    """Compute the ``sightings`` count and a mergeable HyperLogLog ``sketch`` of plates per day and location."""
    return (
        filter_active(facts, "date_key", "plate_key")
        .groupBy(col("captured_at").cast("date").alias("full_date"), "location_key")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("plate_key", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_plates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct plates from daily sketches; a null location means all locations."""
    day = col("full_date")
    periods = {
        "day": day_number(day).cast("string"),
        "month": month_label(day),
        "all": lit("all"),
    }
    grains = map_from_arrays(lit(list(periods)), array(*periods.values()))
    group_cols = ("grain", "period", "location_key")
    return (
        sketches.select("*", explode(grains).alias("grain", "period"))
        .groupingSets([group_cols, group_cols[:2]], *group_cols)
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("plates"),
        )
    )


def find_heavy_hitters(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return sighting counts for normalized plates that make up at least ``1 / one_in`` of all readings.

    The first pass keeps ``2 * one_in`` counters per task, which guarantees no false negatives. The second
    counts those candidates exactly and aggregates all other readings into a single group.
    """
    plates = raw.filter(col("plate").isNotNull()).select(
        fold(col("plate")).alias("plate")
    )
    frequent = plates.freqItems(["plate"], 1 / (2 * one_in)).select(
        explode("plate_freqItems").alias("plate")
    )
    candidates = checkpoint(frequent.withColumn("candidate", col("plate")))
    counts = checkpoint(
        lookup(plates, candidates, "plate")
        .groupBy("candidate")
        .count()
        .toDF("plate", "sightings")
    )
    total = counts.agg(F.sum("sightings")).scalar()
    return counts.filter(
        col("plate").isNotNull() & (col("sightings") * one_in >= total)
    )


def estimate_return_time_quantiles(
    sightings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Count return visits per location and estimate quantiles of the time between visits.

    Each quantile is an observed gap with a relative rank error of at most ``1 / accuracy`` within its location.
    """
    spans = with_inactivity_gap(
        aggregate_to_spans(sightings, PLATE_LOCATION_KEYS, REPEAT_READ_SECONDS),
        PLATE_LOCATION_KEYS,
    )
    quantiles = percentile_approx("pause", list(_RETURN_QUANTILES.values()), accuracy)
    return (
        spans.filter(col("pause") > REPEAT_READ_SECONDS)
        .groupBy("location_key")
        .agg(
            count("*").alias("return_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_RETURN_QUANTILES)
            ),
        )
    )
