"""Graph reachability and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.sources.scratch import materialize


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes` by following `edges`.

    Uses pointer jumping: each iteration doubles the hops an edge spans, and so the depth reached.

    Args:
        start_nodes: a single column `node`. Paths must be disjoint.
        edges: columns `node` and `next`, with at most one row per node and no cycles.
    """
    reached = [start_nodes]
    while True:
        # Encode reached nodes as edges with a null source, so one join advances nodes and edges.
        first_hops = union_by_name([edges, union_by_name(reached).toDF("next")])
        second_hops = edges.selectExpr("node AS next", "next AS beyond")
        jumps = materialize(
            first_hops.join(second_hops, "next").selectExpr("node", "beyond AS next")
        )
        new_nodes = jumps.filter("node IS NULL").selectExpr("next AS node")
        edges = jumps.dropna()
        if new_nodes.isEmpty():
            return union_by_name(reached)
        reached.append(new_nodes)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with its `component`, the id of an arbitrary member.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. Ranking
    by a reseeded hash shrinks any graph, including long paths, by a constant factor on average, and
    converged components drop out (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). The first iteration ranks by id, so a star centred on its lowest id
    converges immediately.
    """
    contractions = []
    edges = materialize(edges.filter("a <> b"))
    while not contractions or not edges.isEmpty():
        contraction = materialize(_lowest_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = materialize(
            edges.join(contraction.toDF("a", "new_a"), "a")
            .join(contraction.toDF("b", "new_b"), "b")
            .filter("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint_col) if seed else F.col(endpoint_col)
        return F.struct(rank.alias("rank"), F.col(endpoint_col).alias("id"))

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("component"))
    )
