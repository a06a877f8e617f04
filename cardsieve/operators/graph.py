"""Connected components and shortest distances over an edge table with columns `a` and `b`.

Each task holds at most about one slice of edges. Larger graphs are processed with iterative
joins. Each iteration is materialized to the shared scratch directory, so losing an executor
requires recomputing at most one iteration.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit, struct

from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import join_summary
from cardsieve.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, labelled by minimum node ID. Self-loops are ignored.

    Each partition of edges is first contracted to stars. Large-star and small-star steps then
    alternate until every component is a single star. The number of iterations is logarithmic in
    path length (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges.where("a != b").select("a", "b"))
    star_edges = materialize(
        edges.repartition(TableScale(edges).slices).mapInPandas(
            _contract_to_stars, edges.schema
        )
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges.selectExpr(
        "explode(array(a, b)) AS node", "b AS component"
    ).distinct()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the `distance` to it.

    `sources` has columns `node` and `source`. Ties are broken by the smallest source ID.

    Edges are partitioned into blocks, with each component spanning as few as its size allows.
    Each iteration fully searches every block with updated nodes, regardless of path length, then
    propagates the results to other blocks through shared nodes.
    """
    edges = materialize(_partition_edges(edges))
    node_blocks = materialize(
        edges.selectExpr("explode(array(a, b)) AS node", "block").distinct()
    )
    shortest_paths = materialize(
        _select_shortest_paths(
            sources.selectExpr("node", "0 AS distance", "source", "-1L AS finder")
        )
    )
    while not (
        frontier := materialize(
            join_summary(node_blocks, shortest_paths, "node").where("block != finder")
        )
    ).isEmpty():
        candidate_paths = (
            join_summary(
                edges, frontier.select("block").distinct(), "block", "left_semi"
            )
            .unionByName(frontier, allowMissingColumns=True)
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "block")
            .groupBy("block")
            .applyInPandas(_run_dijkstra, shortest_paths.schema)
        )
        shortest_paths = materialize(
            _select_shortest_paths(
                shortest_paths.withColumn("finder", lit(None)).unionByName(
                    candidate_paths
                )
            )
        )
    return shortest_paths.drop("finder")


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge to a `block` holding at most about one slice of edges."""
    edges = materialize(
        join_summary(edges, connected_components(edges), expr("a = node")).drop("node")
    )
    edge_facts = Facts(edges)
    salt_counts = edges.groupBy("component").agg(
        ceil(count("*") / edge_facts.scale.slice_rows).alias("ways")
    )
    num_blocks = (
        edge_facts.scale.slices + 4 * edges.sparkSession.sparkContext.defaultParallelism
    )
    block_expr = (
        f"pmod(hash(component) + pmod(hash(a, b), ways), {num_blocks}) AS block"
    )
    return edge_facts.join(salt_counts, "component", spread_by="b").rows.selectExpr(
        "a", "b", block_expr
    )


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Use union-find to connect each node to its component's minimum node within a partition."""
    parents = {}

    def find_root(node: str) -> str:
        while (parent := parents.get(node, node)) != node:
            parents[node], node = parents.get(parent, parent), parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            if min_root != max_root:
                parents[max_root] = min_root
    yield pd.DataFrame(
        [(node, find_root(node)) for node in parents], columns=["a", "b"]
    )


def _run_dijkstra(block: pd.DataFrame) -> pd.DataFrame:
    """Compute shortest paths within a block from its frontier nodes using Dijkstra's algorithm."""
    edges = block[block["node"].isna()]
    frontier = block[block["node"].notna()]
    neighbours = defaultdict(list)
    shortest_paths = {}
    block_id = block["block"].iloc[0]
    for a, b in zip(edges["a"], edges["b"]):
        neighbours[a].append(b)
        neighbours[b].append(a)
    queue = sorted(
        zip(frontier["distance"].astype(int), frontier["source"], frontier["node"])
    )
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (node, distance, source, block_id)
            for neighbour in neighbours[node]:
                heapq.heappush(queue, (distance + 1, source, neighbour))
    return pd.DataFrame(
        shortest_paths.values(), columns=["node", "distance", "source", "finder"]
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Select the shortest path per node.

    Ties go to the smallest source, then to a previously known path (null `finder`).
    """
    shortest_path = F.min(struct("distance", "source", "finder")).alias("best")
    return paths.groupBy("node").agg(shortest_path).select("node", "best.*")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges must satisfy `a` > `b`.
    """
    min_neighbours = edges.groupBy(col("a").alias("node")).agg(
        F.min("b").alias("least")
    )
    return join_summary(
        edges, min_neighbours, col("b") == col("node"), "left"
    ).selectExpr("a", "coalesce(least, b) AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    rewired_edges = join_summary(edges, min_neighbours, "a").selectExpr(
        "if(b = least, a, b) AS a", "least AS b"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("links"), count_if(col("b") < col("a")).alias("downward"))
        .where("downward > 0 AND links > 1")
        .isEmpty()
    )
