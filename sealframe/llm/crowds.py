"""Detect dense clusters of mutually similar vectors without an all-pairs comparison.

Vectors within half the threshold angle of a centroid are within the full angle of each other. Such
a cluster makes the filters near its centroid oversized. Each oversized filter is therefore searched
for centroids among the vectors that pass no larger filter, which finds a cluster however small a
fraction of the table it is. If several filters find the same cluster, each vector is assigned to
its largest candidate.

Centroids are computed from a sample of each filter. Sampling only affects performance: a cluster's
members share a filter, so they would otherwise be compared pairwise there.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sealframe.llm.cap_filters import normalize_vectors
from sealframe.llm.frames import checkpoint_to_storage, checkpoint_and_observe
from sealframe.operators.joins import counted_lookup

# Approximate sample size per filter, and the number of sampled members needed to form a cluster.
_SAMPLE_SIZE = 256
_MIN_SAMPLED_MEMBERS = 8

_CENTROIDS_SCHEMA = (
    "filter long, count long, centres array<struct<crowd: long, centre: array<double>>>"
)


def assign_dense_clusters(
    nodes: DataFrame, min_cosine: float, max_filter_size: int
) -> DataFrame:
    """Add a cluster id (`crowd`, or -1) to materialized rows of `node`, `vector` and `filters`.

    `node` must be unique. Only filters with more than `max_filter_size` vectors are searched.
    """
    # Cosine of half the threshold angle, with a margin for floating-point error.
    cluster_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    vectors = nodes.select("node", "vector")
    node_filters = nodes.select("node", F.explode("filters").alias("filter"))

    schema = to_arrow_schema(StructType.fromDDL(_CENTROIDS_SCHEMA))
    samples = (
        checkpoint_to_storage(_sample_oversized_filters(node_filters, max_filter_size))
        .join(vectors, "node")
        .groupBy("filter")
    )
    detected = samples.applyInArrow(
        lambda sample: _compute_centroids(sample, cluster_cosine, schema),
        _CENTROIDS_SCHEMA,
    )
    centroids, n_filters_with_centroids = checkpoint_and_observe(detected, F.count("*"))
    if not n_filters_with_centroids:
        return nodes.withColumn("crowd", F.lit(-1).cast("long"))

    # Semi-join the ids first, so that vectors are only sent to filters that have a centroid.
    candidates = counted_lookup(
        node_filters, centroids.drop("centres"), "filter", "count", "semi"
    )
    matches = checkpoint_to_storage(
        counted_lookup(
            candidates.join(vectors, "node"), centroids, "filter", "count", "inner"
        )
        .select("node", "vector", F.inline("centres"))
        .where(_cosine_similarity("vector", "centre") >= cluster_cosine)
        .select("node", "crowd")
    )
    with_sizes = counted_lookup(
        matches,
        checkpoint_to_storage(matches.groupBy("crowd").count()),
        "crowd",
        "count",
    )
    assignments = with_sizes.groupBy("node").agg(
        F.expr("max_by(crowd, (count, crowd)) AS crowd")
    )
    return nodes.join(assignments, "node", "left").fillna({"crowd": -1})


def count_intra_cluster_links(nodes: DataFrame) -> DataFrame:
    """Return each clustered `node`, its `root` and `links`, the other members' total `copies`."""
    members = nodes.where("crowd >= 0").select("node", "copies", "crowd")
    cluster_stats = members.groupBy("crowd").agg(
        F.count("*").alias("members"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    with_stats = counted_lookup(
        members, checkpoint_to_storage(cluster_stats), "crowd", "members"
    )
    return with_stats.selectExpr("node", "rows - copies AS links", "root")


def _sample_oversized_filters(
    node_filters: DataFrame, max_filter_size: int
) -> DataFrame:
    """Return a sample of nodes, each with its largest oversized `filter` and its `count`."""
    oversized = checkpoint_to_storage(
        node_filters.groupBy("filter").count().where(F.col("count") > max_filter_size)
    )
    by_node = counted_lookup(
        node_filters, oversized, "filter", "count", "inner"
    ).groupBy("node")
    largest = by_node.agg(F.max(F.struct("count", "filter")).alias("fullest"))
    return largest.select("node", "fullest.*").where(
        f"pmod(xxhash64(node), count) < {_SAMPLE_SIZE}"
    )


def _compute_centroids(
    sample: pa.Table, cluster_cosine: float, schema: pa.Schema
) -> pa.Table:
    """Return the centroids of dense clusters in a filter's sample, keyed by a member's node id."""
    unit_vectors = normalize_vectors(sample["vector"])
    adjacency = unit_vectors @ unit_vectors.T >= cluster_cosine
    neighbor_counts = adjacency.sum(axis=1)
    centroids = []
    while neighbor_counts[densest := neighbor_counts.argmax()] >= _MIN_SAMPLED_MEMBERS:
        members = np.flatnonzero(adjacency[densest])
        centroids.append(
            (sample["node"][densest].as_py(), unit_vectors[members].mean(axis=0))
        )
        neighbor_counts -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    row = {name: sample[name][0].as_py() for name in ("filter", "count")} | {
        "centres": centroids
    }
    return pa.Table.from_pylist([row] if centroids else [], schema)


def _cosine_similarity(left_column: str, right_column: str) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        dimensions = left.value_lengths().to_numpy()
        cosines = np.empty(len(left))
        for rows in (
            np.flatnonzero(dimensions == dim) for dim in np.unique(dimensions)
        ):
            cosines[rows] = np.vecdot(
                *(normalize_vectors(side.take(rows)) for side in (left, right))
            )
        return pa.array(cosines)

    return cosine(left_column, right_column)
