"""Graph traversal to any depth, over edges such as manager to employee or group to member.

Edges are rows of `source` and `target`; duplicates and cycles are allowed. Each search pass runs
several steps in one query and materializes its result to shared storage, so query plans stay short
and a lost executor costs at most one pass. Only ids are written. The edges of high-degree nodes
are salted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.operators.joins import join, make_inner_join, lookup_join
from sealframe.session import run_concurrently
from sealframe.sources.scratch import materialize, materialize_and_measure

STEPS_PER_PASS = 4

# Try doubling the stride once the search depth reaches this many strides.
_STEPS_BEFORE_DOUBLING = 16


def build_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Build an edge list from two columns, dropping rows in which either is null."""
    edges = df.select(
        F.col(source_col).alias("source"), F.col(target_col).alias("target")
    )
    return edges.where("source IS NOT NULL AND target IS NOT NULL")


def filter_nonterminal_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges whose target has outgoing edges."""
    return lookup_join(
        edges, edges.selectExpr("source AS target").distinct(), "target", "semi"
    )


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from multiple origins at once.

    `start_nodes` holds the `origin` and `node` pairs at distance 0. The result has every `node`
    reachable from each `origin`, with the minimum `hops`. Leaf nodes, which include most employees
    and users, are excluded from the loop and added by one final join.
    """
    step_edges, visited = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            filter_nonterminal_edges(edges).where("source != target").distinct()
        ),
        lambda: materialize(
            start_nodes.selectExpr("origin", "node", "0 AS hops").distinct()
        ),
    )
    # Invariant: `visited` is complete up to `depth` hops; `step_edges` span exactly `stride` hops.
    depth, stride, max_hops = 0, 1, 0
    while max_hops == depth:
        if depth >= _STEPS_BEFORE_DOUBLING * stride and _doubling_is_cheap(step_edges):
            step_edges = materialize(_build_two_hop_edges(step_edges))
            stride = 2 * stride
        frontier = visited.where(F.col("hops") > depth - stride)
        unvisited = _expand_frontier(frontier, step_edges, stride).join(
            visited, ["origin", "node"], "anti"
        )
        discovered, max_hops = materialize_and_measure(unvisited, F.max("hops"))
        visited = visited.unionByName(discovered)
        depth = depth + STEPS_PER_PASS * stride
    outgoing = join(visited, edges.withColumnRenamed("source", "node"), "node")
    last_hop = outgoing.selectExpr("origin", "target AS node", "hops + 1 AS hops")
    return _aggregate_min_hops(visited.unionByName(last_hop))


def _expand_frontier(frontier: DataFrame, edges: DataFrame, stride: int) -> DataFrame:
    """Return the nodes reachable from the frontier within one pass."""
    join_edges = make_inner_join(edges.withColumnRenamed("source", "node"), "node")
    step_exprs = ("origin", "target AS node", f"hops + {stride} AS hops")
    visited = []
    for _ in range(STEPS_PER_PASS):
        frontier = _aggregate_min_hops(join_edges(frontier).selectExpr(*step_exprs))
        visited.append(frontier)
    return _aggregate_min_hops(reduce(DataFrame.unionByName, visited))


def _aggregate_min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy("origin", "node").agg(F.min("hops").alias("hops"))


def _doubling_is_cheap(edges: DataFrame) -> bool:
    """Return whether there are at most twice as many two-hop paths as edges, as in a chain."""
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("ways_in")
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("ways_out")
    )
    two_hop_count = (
        in_degrees.join(out_degrees, "node")
        .selectExpr("sum(double(ways_in) * ways_out)")
        .first()[0]
    )
    return (two_hop_count or 0) <= 2 * edges.count()


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    first_hop = edges.withColumnRenamed("target", "via")
    second_hop = edges.withColumnRenamed("source", "via")
    return join(first_hop, second_hop, "via").select("source", "target").distinct()
