"""Approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from platebook.plans.sketches import PLATE_SKETCHES, refresh_sketches
from platebook.queries.snapshot import read_sightings, read_table, create_working_copy
from platebook.reports import companions, estimates
from platebook.schemas import FACTS, RAW_LOGS


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and location, then estimate distinct plates per period from the sketches alone."""
    warehouse = create_working_copy(spark, data_dir, FACTS)
    refresh_sketches(warehouse)
    return estimates.estimate_distinct_plates(warehouse.read(PLATE_SKETCHES))


def approx_heavy_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among raw plate readings, such as a parked vehicle or empty reads."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, RAW_LOGS))


def approx_return_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time vehicles take to return to each location."""
    return estimates.estimate_return_time_quantiles(read_sightings(spark, data_dir))


def approx_similar_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of plates seen at mostly the same locations and hours."""
    return companions.find_similar_plates(read_sightings(spark, data_dir))
