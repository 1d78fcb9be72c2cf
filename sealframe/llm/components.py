"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into local components and labels each with a randomly
chosen member node. When a node receives several labels, edges between those labels form a much
smaller graph for the next iteration. The result is independent of edge partitioning, so Spark can
split a high-degree node across many tasks. Each iteration is checkpointed to shared storage.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.llm.batches import mix64
from sealframe.llm.frames import checkpoint_to_storage
from sealframe.operators.joins import counted_lookup, lookup_join
from sealframe.sources.scratch import materialize_and_measure

# Number of edges that a task merges at a time.
LINKS_PER_MERGE = 1_000_000


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Add the `minimum` of `column` over each node's component, or null for nodes without edges."""
    members = nodes.select("node", column).join(connected_components(edges), "node")
    minima = members.groupBy("component").agg(
        F.min(column).alias("minimum"), F.count("*").alias("size")
    )
    node_minima = counted_lookup(
        members, checkpoint_to_storage(minima), "component", "size"
    )
    return nodes.join(node_minima.select("node", "minimum"), "node", "left")


def connected_components(
    edges: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Return a `component` label for each bigint `node` that appears as a `source` or `target`."""
    label_maps, remaining_edges = [], None
    while remaining_edges != 0:
        symmetric = edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)"
        )
        rebalanced = symmetric.hint("rebalance", "source")
        if remaining_edges:
            # Merging more edges per task reduces the number of iterations.
            rebalanced = rebalanced.coalesce(
                math.ceil(2 * remaining_edges / links_per_merge)
            )
        merge = partial(_merge_links, seed=len(label_maps), limit=links_per_merge)
        # A retried task may produce different labels, so checkpoint before the shuffle.
        merged = checkpoint_to_storage(
            rebalanced.mapInArrow(merge, "node long, name long")
        )
        labeled, remaining_edges = materialize_and_measure(
            merged.groupBy("node").agg(
                F.expr("sort_array(collect_set(name)) AS names")
            ),
            F.expr("zeroifnull(sum(size(names) - 1))"),
        )
        label_maps.append(labeled.selectExpr("node", "names[0] AS component"))
        edges = labeled.selectExpr("names[0] AS source", "explode(names) AS target")
        edges = edges.where("source != target").distinct()

    components = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = lookup_join(label_map, final_labels, "component")
        components = checkpoint_to_storage(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to `n_nodes - 1`."""
    parents = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        sources = parents[sources]
        targets = parents[targets]
        roots_differ = sources != targets
        sources = sources[roots_differ]
        targets = targets[roots_differ]
    return parents


def _merge_links(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches, limit):
        endpoints = np.concatenate(
            [edges["source"].to_numpy(), edges["target"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + seed)
        _, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        labels = nodes[find_component_roots(len(nodes), *np.split(local_ids, 2))]
        yield pa.record_batch({"node": nodes, "name": labels})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `limit` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
