"""Rollups over each node's descendants in a hierarchy with multiple parents and cycles.

With secondary managers and cycles, adding up the children's sums would double count people, and the
transitive closure would be quadratic in the size of a cycle. So each strongly connected component
is first collapsed into one node (the `*_unit` columns). Components with one parent form trees,
which are aggregated bottom-up by pointer doubling in O(log depth) joins. Only the subtree totals of
components with multiple parents are then propagated to each of their ancestors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.operators.graph import breadth_first_search
from sealframe.operators.joins import lookup_join
from sealframe.operators.rings import find_cycles
from sealframe.session import run_concurrently
from sealframe.sources.scratch import materialize, materialize_and_measure


def sum_descendants(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each source `node` with its descendant count (`people`) and their total `amount`.

    `amounts` has rows of `node` and `amount`, and is computed once. Each descendant counts once,
    and the node itself is excluded. Only the graph structure is written to shared storage, never
    the amounts.
    """
    cycle_ids = materialize(find_cycles(edges).select("node", "ring_id"))
    component_edges = _with_component_id(
        _with_component_id(edges, "target", cycle_ids), "source", cycle_ids
    )
    parent_edges = materialize(
        component_edges.where("source_unit != target_unit")
        .selectExpr("target_unit AS source", "source_unit AS target")
        .distinct()
    )
    parents = parent_edges.groupBy("source").agg(
        F.count("*").alias("n"), F.min("target").alias("target")
    )
    multi_parent_nodes = parents.where("n > 1").selectExpr(
        "source AS origin", "source AS node"
    )
    tree_edges = parents.where("n = 1").drop("n")
    non_leaves = component_edges.selectExpr("source_unit AS source").distinct()
    ancestors, jumps, leaf_edges = run_concurrently(
        edges.sparkSession,
        lambda: breadth_first_search(multi_parent_nodes, parent_edges).selectExpr(
            "origin AS source", "node AS target"
        ),
        lambda: _build_ancestor_jumps(tree_edges.join(non_leaves, "source", "semi")),
        lambda: materialize(tree_edges.join(non_leaves, "source", "anti")),
    )

    nodes = _with_component_id(_get_node_amounts(edges, amounts), "node", cycle_ids)
    subtree_sums = _propagate_sums(_sum_by_keys(nodes, "node_unit"), leaf_edges)
    for jump in jumps:
        self_and_ancestor_sql = (
            "stack(2, source, source, source, target) AS (source, target)"
        )
        subtree_sums = _propagate_sums(
            subtree_sums, jump.selectExpr(self_and_ancestor_sql)
        )
    subtree_sums = _propagate_sums(subtree_sums, ancestors)

    sources = nodes.where("is_source").selectExpr(
        "node", "node_unit", "amount AS own_amount"
    )
    # Only a large cycle makes a component a hot key, so sample the cycles instead of the amounts.
    cycle_components = cycle_ids.withColumnRenamed("ring_id", "node_unit")
    return lookup_join(
        sources, subtree_sums, "node_unit", "inner", source=cycle_components
    ).selectExpr("node", "people - 1 AS people", "amount - own_amount AS amount")


def _build_ancestor_jumps(ancestor_edges: DataFrame) -> list[DataFrame]:
    """Return the edges from each component to its ancestors at distances 1, 2, 4 and so on."""
    jumps = []
    while True:
        jump, edge_count = materialize_and_measure(ancestor_edges, F.count("*"))
        if not edge_count:
            return jumps
        jumps.append(jump)
        next_hop = jump.selectExpr("source AS target", "target AS further")
        doubled = lookup_join(jump, next_hop, "target", "inner")
        ancestor_edges = doubled.selectExpr("source", "further AS target")


def _propagate_sums(sums: DataFrame, edges: DataFrame) -> DataFrame:
    """Move each component's sums along all its outgoing edges, or keep them if it has none."""
    joined = sums.join(
        edges.withColumnRenamed("source", "node_unit"), "node_unit", "left"
    )
    return _sum_by_keys(
        joined.withColumn("node_unit", F.coalesce("target", "node_unit")), "node_unit"
    )


def _get_node_amounts(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return each `node` in the graph with its own `amount` and an `is_source` flag."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)"
    )
    # Filter nulls here. Later joins would do so in only some branches, preventing shuffle reuse.
    return (
        endpoints.unionByName(amounts, allowMissingColumns=True)
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.max("is_source").alias("is_source"),
            F.expr("coalesce(sum(amount), 0) AS amount"),
        )
        .where("is_source IS NOT NULL")
        .withColumn("people", F.lit(1))
    )


def _with_component_id(df: DataFrame, node_col: str, cycle_ids: DataFrame) -> DataFrame:
    """Add `<node_col>_unit`: the node's cycle id, or its own id if it is not on a cycle."""
    joined = lookup_join(df, cycle_ids.withColumnRenamed("node", node_col), node_col)
    return joined.withColumn(f"{node_col}_unit", F.coalesce("ring_id", node_col)).drop(
        "ring_id"
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("people").alias("people"), F.sum("amount").alias("amount")
    )
