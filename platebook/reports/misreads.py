"""Misread detection: plate readings at edit distance 1 probably belong to the same vehicle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from platebook.functions.text import fold
from platebook.operators.graphs import connected_components
from platebook.operators.joins import lookup
from platebook.operators.partitions import spread
from platebook.operators.similarity import with_edit_groups
from platebook.sources.scratch import checkpoint

_EDIT_GROUP_KEYS = ("rest", "place")


def readings(raw: DataFrame) -> DataFrame:
    """Count ``sightings`` for each normalized, non-empty ``plate`` in the raw log."""
    return (
        raw.select(fold(col("plate")).alias("plate"))
        .groupBy("plate")
        .agg(count("*").alias("sightings"))
        .filter(col("plate") != "")
    )


def corrections(raw: DataFrame, min_ratio: int = 5) -> DataFrame:
    """Suggest each plate's most frequent neighbour at edit distance 1, if at least ``min_ratio`` times as frequent."""
    return (
        _link_to_most_frequent_neighbours(readings(raw))
        .filter(col("best.sightings") >= min_ratio * col("sightings"))
        .groupBy("plate", "sightings")
        .agg(F.min("best").alias("best"))
        .select(
            "plate",
            "sightings",
            col("best.plate").alias("suggested_plate"),
            col("best.sightings").alias("suggested_sightings"),
        )
    )


def clusters(raw: DataFrame) -> DataFrame:
    """Cluster plates connected by single edits, adding each cluster's most frequent plate, size and total sightings."""
    plates = checkpoint(readings(raw))
    edges = (
        _link_to_most_frequent_neighbours(plates)
        .select("plate", "best.plate")
        .toDF("source", "target")
    )
    components = connected_components(edges).toDF("plate", "cluster")
    members = checkpoint(
        plates.join(components, "plate", "left").withColumn(
            "cluster", coalesce("cluster", "plate")
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min(_frequency_sort_key())["plate"].alias("cluster_plate"),
        count("*").alias("cluster_size"),
        F.sum("sightings").alias("cluster_sightings"),
    )
    return lookup(members, checkpoint(cluster_stats), "cluster").drop("cluster")


def _link_to_most_frequent_neighbours(plates: DataFrame) -> DataFrame:
    """Link each plate to the most frequent plate (``best``) in each of its edit groups, excluding self-links.

    All members of a group are neighbours, so these links give the same connected components as all pairs
    would. Members differ in one character, so group size is bounded by the alphabet size.
    """
    return (
        with_edit_groups(spread(plates), "plate")
        .withColumn(
            "best",
            F.min(_frequency_sort_key()).over(Window.partitionBy(*_EDIT_GROUP_KEYS)),
        )
        .filter(col("best.plate") != col("plate"))
        .drop(*_EDIT_GROUP_KEYS)
    )


def _frequency_sort_key() -> Column:
    """Build a key that sorts by sightings descending, then by plate in code point order."""
    return struct((-col("sightings")).alias("rarity"), "plate", "sightings")
