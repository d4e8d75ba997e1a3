"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its representative the node with the smallest hash among itself and its
neighbours, and the graph is contracted to the edges between representatives. The graph shrinks by a constant
factor regardless of its shape, so long chains need only a logarithmic number of iterations, and no adjacency
list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. Each component is identified by one of its nodes.

    Nodes that only have self-loops are omitted.
    """
    edges = materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    mappings = []
    while True:
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, representatives))
        release(previous_edges)
        if edges.isEmpty():
            break

    components = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        joined = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("leader")
        )
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = edges.join(representatives.toDF("a", "leader_a"), "a").join(
        representatives.toDF("b", "leader_b"), "b"
    )
    endpoints = ("leader_a", "leader_b")
    cross_edges = joined.filter(F.col("leader_a") != F.col("leader_b"))
    return cross_edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()
