"""Queries that train models on earlier facts and compare predictions with later actuals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from platebook.models.anomalies import find_anomalies
from platebook.models.forecast import forecast_traffic
from platebook.models.habits import cluster_by_hourly_profile
from platebook.models.next_location import backtest_next_locations
from platebook.models.plate_return import score_returns
from platebook.models.travel_time import backtest_travel_times
from platebook.models.unread_plates import suggest_plates
from platebook.queries.snapshot import read_sightings, read_table, read_tables
from platebook.schemas import CALENDAR, FACTS, PLATES

_CUTOFF = datetime(2024, 7, 1)


def forecast_location_traffic(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 7, 18)
) -> DataFrame:
    """Forecast each location's daily sightings over a two-week horizon."""
    return forecast_traffic(read_table(spark, data_dir, FACTS), first_day)


def predict_travel_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each move after the cutoff."""
    return backtest_travel_times(read_sightings(spark, data_dir), cutoff)


def predict_next_location(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Return the predicted and actual destination of each move after the cutoff."""
    return backtest_next_locations(read_sightings(spark, data_dir), cutoff)


def predict_plate_return(
    spark: SparkSession, data_dir: str, month: date = date(2024, 7, 1)
) -> DataFrame:
    """Return each known plate's probability of being seen in the given month, with the actual outcome."""
    return score_returns(read_sightings(spark, data_dir), month)


def cluster_plate_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles into four clusters by their hourly sighting profiles."""
    return cluster_by_hourly_profile(read_sightings(spark, data_dir))


def detect_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in hourly traffic that may indicate events or camera faults."""
    return find_anomalies(*read_tables(spark, data_dir, FACTS, CALENDAR))


def infer_unread_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely plate for each sighting with a null or empty plate."""
    return suggest_plates(*read_tables(spark, data_dir, FACTS, PLATES))
