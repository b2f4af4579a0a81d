"""Predict the travel time between two cameras by time of day.

A prediction is the link's baseline travel time multiplied by the network's congestion factor for that half
hour. The two are fitted alternately using exact medians, which minimize absolute error and are robust to
vehicles that stopped en route.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from platebook.functions.clock import DAY, from_epoch_seconds, time_bucket
from platebook.operators.joins import lookup
from platebook.operators.quantiles import MEDIAN, exact_quantiles
from platebook.reports.journeys import LINK_KEYS, ends_before, moves
from platebook.sources.scratch import checkpoint, materialize

SLOT_SECONDS = 1800

SLOT_PRIOR = 20
"""Moves a time slot needs for its observed congestion to have the same weight as the prior of no congestion."""


@dataclass(frozen=True)
class TravelTimeModel:
    """``links`` holds each link's ``base_seconds``; ``slots`` holds each time slot's ``congestion`` factor."""

    links: DataFrame
    slots: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "TravelTimeModel":
        """Fit the model on materialized moves."""
        baselines = _baseline_travel_times(
            training.withColumn("congestion", lit(1.0))
        ).filter(col("base_seconds") > 0)
        relative_times = _with_slot(
            lookup(training, baselines, LINK_KEYS, "inner")
        ).withColumn("percent", F.round(100 * col("seconds") / col("base_seconds")))
        medians = exact_quantiles(
            relative_times, ["slot"], "percent", {"median": MEDIAN}, count_as="moves"
        )
        congestion = (col("moves") * col("median") / 100 + SLOT_PRIOR) / (
            col("moves") + SLOT_PRIOR
        )
        slots = checkpoint(medians.select("slot", congestion.alias("congestion")))
        return cls(_baseline_travel_times(_with_congestion(training, slots)), slots)

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` based on each row's link and ``second``, dropping rows with unknown links."""
        matched = _with_congestion(
            lookup(departures, self.links, LINK_KEYS, "inner"), self.slots
        )
        predicted = col("base_seconds") * col("congestion")
        return matched.select(*departures.columns, predicted.alias("predicted_seconds"))


def backtest_travel_times(sightings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on moves that end before ``cutoff`` and predict travel times for later moves on the same links."""
    all_moves = materialize(moves(sightings))
    model = TravelTimeModel.fit(all_moves.filter(ends_before(cutoff)))
    return model.predict(all_moves.filter(~ends_before(cutoff))).select(
        "plate_key",
        from_epoch_seconds(col("second")).alias("left_at"),
        *LINK_KEYS,
        col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def _baseline_travel_times(moves_with_congestion: DataFrame) -> DataFrame:
    adjusted = moves_with_congestion.withColumn(
        "free_seconds", F.round(col("seconds") / col("congestion"))
    )
    medians = exact_quantiles(
        adjusted, LINK_KEYS, "free_seconds", {"base_seconds": MEDIAN}, count_as="moves"
    )
    return checkpoint(medians.drop("moves"))


def _with_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", time_bucket(pmod("second", lit(DAY)), SLOT_SECONDS))


def _with_congestion(df: DataFrame, slots: DataFrame) -> DataFrame:
    return lookup(_with_slot(df), slots, "slot").fillna({"congestion": 1.0})
