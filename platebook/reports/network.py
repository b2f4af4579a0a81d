"""Graph reports on the camera network. ``sightings`` comes from ``operators.facts.identified_sightings``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platebook.operators.graphs import communities, page_rank, shortest_paths
from platebook.operators.similarity import intersection_sizes
from platebook.reports.journeys import LINK_KEYS, link_medians, moves
from platebook.sources.scratch import checkpoint, materialize


def shared_plates(sightings: DataFrame) -> DataFrame:
    """Compute the shared plate count and Jaccard index for each pair of locations with a plate in common."""
    location_sets = sightings.select(
        col("location_key").alias("set_id"), col("plate_key").alias("element")
    )
    overlaps = checkpoint(
        intersection_sizes(location_sets).toDF(
            "location_a", "location_b", "shared_plates"
        )
    )
    is_self_pair = col("location_a") == col("location_b")
    set_sizes = overlaps.filter(is_self_pair).drop("location_b")
    shared_count = col("shared_plates")
    return (
        overlaps.filter(~is_self_pair)
        .join(set_sizes.toDF("location_a", "plates_a"), "location_a")
        .join(set_sizes.toDF("location_b", "plates_b"), "location_b")
        .select("location_a", "location_b", "plates_a", "plates_b", shared_count)
        .withColumn(
            "jaccard", shared_count / (col("plates_a") + col("plates_b") - shared_count)
        )
    )


def flow_rank(sightings: DataFrame) -> DataFrame:
    """Compute each location's inbound and outbound move counts and its PageRank in the move graph."""
    flows = _build_flow_edges(sightings)
    arrivals = flows.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    departures = flows.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        page_rank(flows)
        .join(arrivals, "node", "left")
        .join(departures, "node", "left")
        .select(col("node").alias("location_key"), "moves_in", "moves_out", "score")
        .fillna(0)
    )


def quickest_paths(sightings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Compute all-pairs shortest paths by median travel time, returning the total seconds and links used.

    A link is included only if it carries at least ``min_percent`` percent of its source's outbound moves,
    which filters out spurious shortcuts caused by misreads and cloned plates.
    """
    links = (
        link_medians(moves(sightings))
        .withColumn("departures", F.sum("moves").over(Window.partitionBy("from_key")))
        .filter(col("moves") * 100 >= col("departures") * min_percent)
    )
    edges = links.select(*LINK_KEYS, "median_seconds").toDF("source", "target", "cost")
    return shortest_paths(edges).toDF(*LINK_KEYS, "seconds", "links")


def zones(sightings: DataFrame) -> DataFrame:
    """Return each location's move count and zone, a graph community that traffic mostly stays within."""
    return communities(_build_flow_edges(sightings)).toDF(
        "location_key", "moves", "zone_key"
    )


def _build_flow_edges(sightings: DataFrame) -> DataFrame:
    return materialize(
        moves(sightings).groupBy(*LINK_KEYS).count().toDF("source", "target", "weight")
    )
