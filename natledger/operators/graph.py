"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.operators.joins import prepare_lookup_table
from natledger.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and the component ``size``.

    ``edges`` must have two columns. Nodes that only have self-loops are excluded.

    Each iteration contracts every node into the neighbour with the lowest hash, counting the node
    itself. This removes a constant fraction of the nodes on average, so even a long chain converges
    in O(log n) iterations, and the neighbours of a high-degree node are never collected.
    """
    edges = checkpoint(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = checkpoint(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = edges.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        edges = checkpoint(
            _normalize_edges(contracted.select("leader_a", "leader_b").toDF("a", "b"))
        )

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(labels.toDF("leader", "final"), "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    labels = checkpoint(labels) if leader_mappings else labels
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(prepare_lookup_table(components), "leader").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")), F.least(*ranked_endpoints)
    ).toDF("node", "best")
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))
