"""Cycle detection via strongly connected components (SCCs), for graphs with bigint node ids.

Label propagation gives each node its minimum upstream and downstream labels. If the two are equal,
the node is in the same SCC as the node that the label came from. Other nodes can share an SCC only
if both their labels match, so all other edges are pruned and the search repeats on the rest. No
step holds more than a few rows per edge, regardless of component size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.operators.graph import STEPS_PER_PASS, filter_nonterminal_edges
from sealframe.operators.joins import make_inner_join, lookup_join
from sealframe.sources.scratch import materialize, materialize_and_measure

# A node's initial label. Hashing a bigint is collision-free and spreads low labels along a chain.
_INITIAL_LABEL_SQL = "xxhash64(node)"

# Below this edge count, label propagation is as fast as another round of trimming.
_MIN_EDGES_TO_TRIM = 10_000


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its SCC's smallest id (`ring_id`) and `ring_size`."""
    self_loops = edges.where("source = target").selectExpr("source AS node")
    members = self_loops.selectExpr(
        "node", f"{_INITIAL_LABEL_SQL} AS label", "true AS loops"
    )
    active_edges, edge_count = _trim_dangling_edges(edges.where("source != target"))
    while edge_count:
        labels = _compute_min_labels(active_edges)
        resolved = labels.where("above = below")
        members = members.union(
            resolved.selectExpr("node", "above AS label", "false AS loops")
        )
        unresolved_edges = _filter_same_label_edges(
            active_edges, labels.where("above != below")
        )
        active_edges, edge_count = _trim_dangling_edges(unresolved_edges)
    return _assign_cycle_ids(members)


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges that start at a root or end at a leaf, and return the rest with their count.

    Trimming is far cheaper than label propagation, so it repeats while it halves the edge count.
    """
    previous_count = math.inf
    while True:
        non_roots = edges.selectExpr("target AS source").distinct()
        trimmed = lookup_join(
            filter_nonterminal_edges(edges), non_roots, "source", "semi", source=edges
        )
        edges, edge_count = materialize_and_measure(trimmed.distinct(), F.count("*"))
        if edge_count < _MIN_EDGES_TO_TRIM or edge_count > previous_count / 2:
            return edges, edge_count
        previous_count = edge_count


def _compute_min_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum label upstream (`above`) and downstream (`below`), inclusive."""
    # In each direction, a node sends its label to its neighbors and to itself.
    message_edges = materialize(edges.selectExpr("""stack(6,
                true, source, target,  true, source, source,  true, target, target,
                false, target, source, false, source, source, false, target, target
            ) AS (downward, node, receiver)""").distinct())
    labels = message_edges.where("node = receiver").selectExpr(
        "downward", "node", f"{_INITIAL_LABEL_SQL} label"
    )
    join_edges = make_inner_join(message_edges, ["downward", "node"])
    while True:
        for _ in range(STEPS_PER_PASS):
            labels = _propagate_labels(join_edges(labels))
        labels, labels_changed = materialize_and_measure(labels, F.bool_or("fell"))
        if not labels_changed:
            break
        labels = _shortcut_labels(labels)
    return labels.groupBy("node").agg(
        F.expr("min(if(downward, label, NULL)) AS above"),
        F.expr("min(if(downward, NULL, label)) AS below"),
    )


def _propagate_labels(messages: DataFrame) -> DataFrame:
    """Assign each node the minimum label it received; `fell` flags labels that decreased."""
    return (
        messages.groupBy("downward", "receiver")
        .agg(
            F.expr("min(label) AS label"),
            F.expr("min(label) < min(if(node = receiver, label, NULL)) AS fell"),
        )
        .withColumnRenamed("receiver", "node")
    )


def _shortcut_labels(labels: DataFrame) -> DataFrame:
    """Replace each label with its origin node's current label, so long chains converge quickly."""
    origin_labels = labels.selectExpr(
        "downward", f"{_INITIAL_LABEL_SQL} AS label", "label AS lower"
    )
    joined = lookup_join(labels, origin_labels, ["downward", "label"], "inner")
    return joined.selectExpr("downward", "node", "lower AS label")


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints are both in `labels` and match on both labels."""
    labeled_edges = lookup_join(
        edges, labels.withColumnRenamed("node", "source"), "source", "inner"
    )
    targets = labels.withColumnRenamed("node", "target")
    return lookup_join(labeled_edges, targets, targets.columns, "semi").select(
        "source", "target"
    )


def _assign_cycle_ids(members: DataFrame) -> DataFrame:
    """Assign each component an id and size. A single node is a cycle only if it has a self-loop."""
    has_self_loop = F.bool_or("loops").alias("loops")
    members = members.groupBy("node").agg(F.min("label").alias("label"), has_self_loop)
    components = members.groupBy("label").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size"), has_self_loop
    )
    cycle_members = lookup_join(
        members, components.where("ring_size > 1 OR loops"), "label", "inner"
    )
    return cycle_members.select("node", "ring_id", "ring_size")
