"""Connected components for similarity graphs with many clusters, most of them small or dense."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from platebook.llm.steps import store
from platebook.operators.joins import lookup

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Large-star and small-star steps alternate until the graph is a star forest
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Between rounds, each task contracts
    its own bounded partition of edges into stars, which immediately sparsifies dense clusters and saves most
    iterations.
    """
    edges = store(edges.toDF("node", "root"))
    while True:
        partitioned = edges.repartition(edges.count() // links_per_task + 1)
        edges = store(
            partitioned.mapInArrow(_find_local_components, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("node", "root"))).groupBy("col")
    return (
        endpoints.agg(((F.min("pos") == 0) & (count("*") > 1)).alias("inner"))
        .filter("`inner`")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = store(edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest"))
    return store(
        lookup(edges, min_roots, "root")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = store(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    rewired_edges = (
        lookup(edges, min_roots, "node")
        .filter(col("root") != col("lowest"))
        .select("root", "lowest")
    )
    return store(min_roots.union(rewired_edges).distinct().toDF("node", "root"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, emitting an edge from each non-root node to its component's smallest node."""
    edge_arrays = [
        np.array([batch["node"], batch["root"]], np.int64) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edge_index := edge_index[:, edge_index[0] != edge_index[1]]).size:
        np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edge_index = parent[edge_index]
    is_non_root = nodes != nodes[parent]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent][is_non_root]}
    )
