"""Predict the probability that a known vehicle is seen again next month.

A logistic regression is trained on recency and frequency features as of one month earlier, with labels
from the month that followed. It then scores features computed from the full history.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    trunc,
    when,
)

from platebook.functions.clock import date_of
from platebook.sources.scratch import checkpoint

# Round coefficients to this many digits so that floating-point summation order does not affect scores.
_WEIGHT_DIGITS = 5


def score_returns(sightings: DataFrame, month: date) -> DataFrame:
    """Score each previously seen plate with its probability of returning in the month containing ``month``.

    ``came_back`` is the actual outcome according to the available sightings. It never affects the score.
    """
    month_start = month.replace(day=1)
    daily_counts = checkpoint(
        sightings.groupBy("plate_key", date_of(col("second")).alias("day")).agg(
            count("*").alias("reads")
        )
    )
    training = checkpoint(
        _build_features(daily_counts, (month_start - timedelta(days=1)).replace(day=1))
    )
    score = _fit_return_model(training).alias("score")
    return _build_features(daily_counts, month_start).select(
        "plate_key", "past_sightings", "came_back", score
    )


def _build_features(daily_counts: DataFrame, month_start: date) -> DataFrame:
    """Build ``features`` for plates seen before ``month_start``, and the ``came_back`` label for that month."""
    days_ago = datediff(lit(month_start), "day")
    past_days_ago = when(days_ago > 0, days_ago)
    past_sightings = F.sum(when(days_ago > 0, col("reads")))
    feature_exprs = (
        past_sightings,
        count(past_days_ago),
        count_if(past_days_ago <= 7),
        count_if(past_days_ago <= 30),
        F.min(past_days_ago),
        F.max(past_days_ago) - F.min(past_days_ago),
    )
    return (
        daily_counts.groupBy("plate_key")
        .agg(
            past_sightings.alias("past_sightings"),
            bool_or(trunc("day", "month") == month_start).alias("came_back"),
            array(*map(log1p, feature_exprs)).alias("features"),
        )
        .filter(col("past_sightings") > 0)
    )


def _fit_return_model(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    plate_count, returned_count = training.agg(
        count("*"), count_if("came_back")
    ).first()
    if returned_count in (0, plate_count):
        return lit((returned_count + 1) / (plate_count + 2))
    examples = training.select(
        array_to_vector("features").alias("features"),
        col("came_back").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001).fit(examples)
    log_odds = lit(round(model.intercept, _WEIGHT_DIGITS))
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        log_odds += round(weight, _WEIGHT_DIGITS) * col("features")[index]
    return 1 / (1 + exp(-log_odds))
