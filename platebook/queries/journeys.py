"""Queries for trips, moves between cameras and the road network derived from them."""

from pyspark.sql import DataFrame, SparkSession

from platebook.queries.snapshot import read_sightings
from platebook.queries.sql_parts import MOVES, SIGHTINGS, TRIPS, nth_lowest_sql
from platebook.reports import companions, journeys, network

_MEDIAN_SECONDS = nth_lowest_sql("seconds", "count(*) / 2")


def plate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's sightings into trips."""
    return journeys.trips(read_sightings(spark, data_dir))


PLATE_TRIPS_SQL = f"WITH {TRIPS} SELECT * FROM trips"


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination."""
    return journeys.origins_and_destinations(read_sightings(spark, data_dir))


ORIGIN_DESTINATION_MATRIX_SQL = f"""
WITH {TRIPS}
SELECT origin_key, destination_key, count(*) AS trips, count(DISTINCT plate_key) AS plates,
       avg(date_diff('second', started_at, ended_at)) AS mean_seconds
FROM trips WHERE locations > 1 GROUP BY ALL
"""


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 travel times between consecutive cameras by hour of day."""
    return journeys.hourly_travel_times(read_sightings(spark, data_dir))


LINK_TRAVEL_TIMES_SQL = f"""
WITH {MOVES}
SELECT from_key, to_key, hour(left_at)::INT AS hour_of_day, count(*) AS moves,
       {_MEDIAN_SECONDS} AS median_seconds, {nth_lowest_sql("seconds", "9 * count(*) / 10")} AS p90_seconds
FROM moves GROUP BY ALL
"""


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three to five cameras that occur frequently across trips."""
    return journeys.common_routes(read_sightings(spark, data_dir))


FREQUENT_ROUTES_SQL = f"""
WITH {TRIPS}, paths AS (
    SELECT plate_key, trip_number, list(location_key ORDER BY step) AS path, unnest([3, 4, 5]) AS stops
    FROM trip_steps WHERE coalesce(seconds > 1800 OR from_key <> location_key, true)
    GROUP BY plate_key, trip_number
), starts AS (
    SELECT *, unnest(range(1, len(path) - stops + 2)) AS start FROM paths
)
SELECT array_to_string(path[start : start + stops - 1], '>') AS route, stops,
       count(DISTINCT (plate_key, trip_number)) AS trips, count(DISTINCT plate_key) AS plates
FROM starts GROUP BY route, stops
HAVING count(DISTINCT (plate_key, trip_number)) >= greatest(2, (SELECT count(*) / 5000 FROM trips))
"""


def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves far faster than other traffic on the same link, which may indicate cloned plates."""
    return journeys.too_fast_moves(read_sightings(spark, data_dir))


IMPLAUSIBLE_MOVES_SQL = f"""
WITH {MOVES}, links AS (
    SELECT from_key, to_key, {_MEDIAN_SECONDS} AS median_seconds FROM moves GROUP BY ALL HAVING count(*) >= 10
)
SELECT * FROM moves JOIN links USING (from_key, to_key) WHERE seconds * 4 < median_seconds
"""


def co_travelling_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that repeatedly pass cameras together."""
    return companions.find_co_travelling_plates(read_sightings(spark, data_dir))


CO_TRAVELLING_PLATES_SQL = f"""
WITH {SIGHTINGS}, meetings AS (
    SELECT a.plate_key AS plate_a, b.plate_key AS plate_b, a.location_key,
           least(a.captured_at, b.captured_at) AS met_at
    FROM sightings a JOIN sightings b ON a.location_key = b.location_key AND a.plate_key < b.plate_key
     AND b.captured_at BETWEEN a.captured_at - INTERVAL 10 SECOND AND a.captured_at + INTERVAL 10 SECOND
)
SELECT plate_a, plate_b, count(DISTINCT location_key) AS locations, count(DISTINCT met_at::DATE) AS meeting_days,
       min(met_at) AS first_met, max(met_at) AS last_met
FROM meetings GROUP BY ALL HAVING locations >= 2 AND meeting_days >= 3
"""


def location_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared plate count and Jaccard similarity for each pair of locations."""
    return network.shared_plates(read_sightings(spark, data_dir))


LOCATION_OVERLAP_SQL = f"""
WITH {SIGHTINGS}, visitors AS (
    SELECT location_key, plate_key, count(*) OVER (PARTITION BY location_key) AS plates
    FROM sightings GROUP BY location_key, plate_key
)
SELECT a.location_key AS location_a, b.location_key AS location_b, a.plates AS plates_a, b.plates AS plates_b,
       count(*) AS shared_plates, shared_plates / (plates_a + plates_b - shared_plates) AS jaccard
FROM visitors a JOIN visitors b ON a.plate_key = b.plate_key AND a.location_key < b.location_key
GROUP BY 1, 2, 3, 4
"""


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between locations, weighted by median travel time."""
    return network.quickest_paths(read_sightings(spark, data_dir))


FASTEST_ROUTES_SQL = f"""
WITH RECURSIVE {MOVES}, roads AS (
    SELECT from_key, to_key, {_MEDIAN_SECONDS} AS cost FROM moves GROUP BY from_key, to_key
    QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY from_key)
), best (from_key, to_key, length) USING KEY (from_key, to_key) AS (
    SELECT from_key, to_key, [cost, 1] FROM roads
    UNION ALL
    SELECT b.from_key, r.to_key, min([b.length[1] + r.cost, b.length[2] + 1]) AS shortest
    FROM best b JOIN roads r ON r.from_key = b.to_key AND r.to_key <> b.from_key
    LEFT JOIN recurring.best known ON known.from_key = b.from_key AND known.to_key = r.to_key
    GROUP BY b.from_key, r.to_key HAVING coalesce(shortest < min(known.length), true)
)
SELECT from_key, to_key, length[1] AS seconds, length[2]::INT AS links FROM best
"""


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by their centrality in the traffic flow graph."""
    return network.flow_rank(read_sightings(spark, data_dir))


def traffic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into zones whose traffic is mostly internal."""
    return network.zones(read_sightings(spark, data_dir))
