"""Predict the next camera a vehicle will pass.

The model counts transitions in several contexts, from plate and route down to the current location alone.
Each context predicts its most frequent destination, and the highest-confidence prediction is used.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, min_by, struct

from platebook.functions.clock import from_epoch_seconds, hour_of
from platebook.operators.joins import lookup
from platebook.operators.sequences import with_previous
from platebook.reports.journeys import TRIP_GAP_SECONDS, ends_before, moves
from platebook.schemas import UNMATCHED_KEY
from platebook.sources.scratch import checkpoint, materialize

CONTEXTS = (
    ("plate_key", "came_from", "from_key", "is_afternoon"),
    ("plate_key", "came_from", "from_key"),
    ("came_from", "from_key"),
    ("from_key",),
)

CONFIDENCE_SMOOTHING = 0.5
"""Pseudocount added to each context's total moves, to lower the confidence of sparse contexts."""


@dataclass(frozen=True)
class NextLocationModel:
    """``votes`` maps each context to a ``choice`` and ``confidence`` table; ``fallback`` is the default prediction."""

    votes: dict[tuple[str, ...], DataFrame]
    fallback: int | None

    @classmethod
    def fit(cls, training: DataFrame) -> "NextLocationModel":
        """Fit the model on materialized moves with the columns added by :func:`with_context`."""
        counts = checkpoint(
            training.groupBy(*CONTEXTS[0], "to_key").agg(count("*").alias("moves"))
        )
        context_predictions = {
            context: materialize(_predict_by_context(counts, context))
            for context in CONTEXTS
        }
        return cls(
            context_predictions, _predict_by_context(counts, ()).first()["choice"]
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``predicted_key`` to the departures, which must have the context columns."""
        context_cols = CONTEXTS[0]
        fallback = _prediction_struct(lit(0.0), lit(self.fallback).cast("long"))
        choices = (
            departures.select(*context_cols).distinct().withColumn("best", fallback)
        )
        for context, candidates in self.votes.items():
            best = greatest(
                "best", _prediction_struct(col("confidence"), col("choice"))
            )
            choices = choices.join(candidates, list(context), "left").select(
                *context_cols, best.alias("best")
            )
        predictions = choices.select(
            *context_cols, col("best.choice").alias("predicted_key")
        )
        return lookup(departures, checkpoint(predictions), context_cols)


def with_context(all_moves: DataFrame) -> DataFrame:
    """Add features known at departure to materialized moves: time of day and the previous move's origin."""
    return (
        with_previous(
            all_moves, ["plate_key"], ["from_log_id", "from_key"], TRIP_GAP_SECONDS
        )
        .withColumn("came_from", coalesce("previous.from_key", lit(UNMATCHED_KEY)))
        .withColumn("is_afternoon", hour_of(col("second")) >= 12)
        .drop("previous")
    )


def backtest_next_locations(sightings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on moves that end before ``cutoff`` and predict the destinations of the remaining moves."""
    all_moves = materialize(with_context(materialize(moves(sightings))))
    model = NextLocationModel.fit(all_moves.filter(ends_before(cutoff)))
    return model.predict(all_moves.filter(~ends_before(cutoff))).select(
        "plate_key",
        from_epoch_seconds(col("second")).alias("left_at"),
        "from_key",
        col("to_key").alias("actual_key"),
        "predicted_key",
    )


def _predict_by_context(counts: DataFrame, context: tuple[str, ...]) -> DataFrame:
    return (
        counts.groupBy(*context, "to_key")
        .agg(F.sum("moves").alias("moves"))
        .groupBy(*context)
        .agg(
            min_by("to_key", struct(-col("moves"), "to_key")).alias("choice"),
            (F.max("moves") / (F.sum("moves") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def _prediction_struct(confidence: Column, choice: Column) -> Column:
    return struct(confidence.alias("confidence"), choice.alias("choice"))
