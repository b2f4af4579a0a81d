"""Cluster vehicles by hourly activity profile, e.g. into commuters and night freight."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from platebook.functions.clock import hour_of
from platebook.sources.scratch import checkpoint

_PLATES_PER_PARTITION = 200_000
_MAX_STEPS = 10_000


def cluster_by_hourly_profile(
    sightings: DataFrame, k: int = 4, min_sightings: int = 10, seed: int = 1
) -> DataFrame:
    """Assign a ``cluster_id`` to each plate with at least ``min_sightings``, using k-means on its 24 hourly shares.

    K-means runs to convergence. Clusters are numbered in order of peak hour.
    """
    hour = hour_of(col("second"))
    shares = array(*(count_if(hour == h) / count("*") for h in range(24)))
    profiles = checkpoint(
        sightings.groupBy("plate_key")
        .agg(count("*").alias("sightings"), shares.alias("shares"))
        .filter(col("sightings") >= min_sightings)
    )
    plate_count = profiles.count()
    if not plate_count:
        return profiles.select("plate_key", "sightings", lit(0).alias("cluster_id"))
    # Initial centroids are sampled per partition, so partition and sort deterministically for reproducibility.
    training = checkpoint(
        profiles.repartition(plate_count // _PLATES_PER_PARTITION + 8, "plate_key")
        .sortWithinPartitions("plate_key")
        .withColumn("features", array_to_vector("shares"))
    )
    model = KMeans(k=k, seed=seed, maxIter=_MAX_STEPS).fit(training)
    if model.summary.numIter >= _MAX_STEPS:
        raise RuntimeError(f"The groups had not settled after {_MAX_STEPS} steps.")
    centroids = model.clusterCenters()
    peak_order = sorted(
        range(len(centroids)),
        key=lambda index: (centroids[index].argmax(), centroids[index].max()),
    )
    cluster_id = array_position(lit(peak_order), col("prediction")).cast("int") - 1
    return model.transform(training).select(
        "plate_key", "sightings", cluster_id.alias("cluster_id")
    )
