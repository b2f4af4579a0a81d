"""Iterative graph algorithms built on joins and aggregations.

Edges have ``source`` and ``target`` columns. Each algorithm runs to convergence and materializes its state
to shared storage after every iteration, which truncates lineage and tolerates executor loss.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from platebook.operators.joins import lookup
from platebook.sources.scratch import checkpoint, materialize

_RANK_STEPS_PER_PASS = 10
_HOPS_PER_PASS = 3

# Paths are compared by one packed integer: cost in the high bits, hop count in this many low bits.
_HOP_BITS = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component``, identified by one of its nodes, to each ``node`` connected to another node.

    Uses randomized contraction: each iteration draws a new pseudo-random order and maps every node to the
    first among itself and its neighbours. The graph shrinks geometrically even if it is one long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    edges = materialize(_to_undirected_edges(edges))
    while not contractions or not edges.isEmpty():
        rank = {
            end: struct(
                xxhash64(end, lit(len(contractions))).alias("draw"),
                col(end).alias("node"),
            )
            for end in ("source", "target")
        }
        min_node = least(F.min(rank["target"]), rank["source"])["node"]
        mapping = materialize(
            _add_reverse_edges(edges)
            .groupBy("source")
            .agg(min_node)
            .toDF("node", "component")
        )
        edges = materialize(_to_undirected_edges(_remap_edge_endpoints(edges, mapping)))
        contractions.append(mapping)
    components = contractions.pop()
    for mapping in reversed(contractions):
        components = _remap_column(mapping, "component", checkpoint(components))
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    A dangling node (no outgoing edges) distributes its score uniformly, just as teleportation does. Its
    contribution is therefore dropped during iteration, and the final scores are normalized to sum to 1.

    Iteration stops once the L1 change in scores is within ``tolerance`` of their total.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = damping * col("weight") / col("outflow")
    transitions = materialize(
        edges.join(out_weights, "source")
        .select("source", "target", share)
        .toDF("node", "next", "share")
    )
    teleport_scores = materialize(
        _get_nodes(edges).withColumn("score", lit(1 - damping))
    )
    scores = teleport_scores.withColumn("score", lit(1.0))
    while True:
        previous_scores = scores.toDF("node", "before")
        for _ in range(_RANK_STEPS_PER_PASS):
            contributions = scores.join(transitions, "node").select(
                "next", col("score") * col("share")
            )
            scores = (
                teleport_scores.union(contributions)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores)
        delta = F.abs(col("score") - col("before"))
        total_score, total_delta = (
            scores.join(previous_scores, "node")
            .agg(F.sum("score"), F.sum(delta))
            .first()
        )
        if total_score is None or total_delta <= tolerance * total_score:
            return scores.withColumn("score", col("score") / total_score)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum integer ``cost``, and the fewest ``hops`` at that cost, for all reachable node pairs.

    Each iteration extends only the frontier: the paths that improved in the previous iteration.
    """
    packed_length = shiftleft(col("cost").cast("long"), _HOP_BITS) + 1
    direct_paths = materialize(
        edges.select("source", "target", packed_length.alias("length"))
    )
    # Zero-cost self-loops let a single join both extend paths and retain the existing ones.
    self_loops = _get_nodes(direct_paths).select("node", "node", lit(0))
    steps = materialize(direct_paths.union(self_loops).toDF("target", "next", "step"))
    best_paths = frontier = direct_paths
    while not frontier.isEmpty():
        for _ in range(_HOPS_PER_PASS):
            frontier = (
                frontier.join(steps, "target")
                .filter(col("source") != col("next"))
                .groupBy("source", col("next").alias("target"))
                .agg(F.min(col("length") + col("step")).alias("length"))
            )
        best_paths = materialize(
            best_paths.withColumn("before", col("length"))
            .unionByName(frontier, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"), F.min("before").alias("before"))
        )
        frontier = best_paths.filter(~col("length").eqNullSafe(col("before")))
    return best_paths.select(
        "source",
        "target",
        shiftright("length", _HOP_BITS).alias("cost"),
        col("length").bitwiseAND((1 << _HOP_BITS) - 1).cast("int").alias("hops"),
    )


def communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and its ``community``, identified by its lowest node.

    Edges are undirected and weighted by ``weight``. Communities start as single nodes and are merged in
    parallel until no merge would increase modularity. The result is deterministic for a given graph.
    """
    community_edges = materialize(_sum_edge_weights(_add_reverse_edges(edges)))
    assignments = community_edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = assignments.withColumn("community", col("node"))
    total_weight = float(community_edges.agg(F.sum("weight")).first()[0] or 0)
    while not (
        merges := checkpoint(_select_community_merges(community_edges, total_weight))
    ).isEmpty():
        assignments = checkpoint(_remap_column(assignments, "community", merges))
        community_edges = materialize(
            _sum_edge_weights(_remap_edge_endpoints(community_edges, merges))
        )
    min_nodes = checkpoint(assignments.groupBy("community").agg(F.min("node")))
    return _remap_column(assignments, "community", min_nodes)


def _select_community_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    """Select ``(source, target)`` merges that are guaranteed to increase modularity when applied together.

    Each community picks the neighbour with the highest modularity gain, and is a merge candidate if that
    neighbour is larger and not a candidate itself. Candidates for the same target are ranked by gain, and
    each is accepted only if its gain stays positive assuming all higher-ranked candidates have merged.
    """

    def modularity_gain(other_degree: Column) -> Column:
        return (
            col("weight") * total_weight - col("degree").cast("double") * other_degree
        )

    scored_edges = (
        edges.withColumn(
            "target_degree", F.sum("weight").over(Window.partitionBy("target"))
        )
        .withColumn("degree", F.sum("weight").over(Window.partitionBy("source")))
        .filter(col("source") != col("target"))
        .withColumn("gain", modularity_gain(col("target_degree")))
        .filter(col("gain") > 0)
    )
    candidates = checkpoint(
        scored_edges.groupBy("source", "degree")
        .agg(F.max(struct("gain", "target_degree", "target", "weight")).alias("best"))
        .select("source", "degree", "best.*")
        .filter(array("target_degree", "target") > array("degree", "source"))
    )
    gain_window = Window.partitionBy("target").orderBy(desc("gain"), "source")
    return (
        candidates.join(
            candidates.select(col("source").alias("target")), "target", "left_anti"
        )
        .withColumn("ahead", F.sum("degree").over(gain_window) - col("degree"))
        .filter(modularity_gain(col("target_degree") + col("ahead")) > 0)
        .select("source", "target")
    )


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns({"source": col("target"), "target": col("source")})
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a materialized (old, new) mapping. Unmapped values are unchanged."""
    joined = lookup(df, mapping.toDF(column, "_new"), column)
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _remap_edge_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _remap_column(_remap_column(edges, "source", mapping), "target", mapping)
