"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is list-decoded to the filters it passes (see `cap_filters`). Vectors are
joined on these filters, and candidate pairs are verified by exact cosine similarity in one matrix
multiplication. Oversized filters are split into tiles of bounded size and verified in parallel.
A vector is shuffled once per filter, so the join runs in several passes, each of which releases
its shuffle files before the next.

Tiles do not emit pairs, only each vector's link count and local connected component. A pair that
shares several filters is counted only in the first.

A dense cluster of near-duplicates (a `crowd`) would still take quadratic time. Its internal links
are therefore only counted, and its members are compared only with outside vectors; see `crowds`.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sealframe.llm.batches import lengths_to_offsets, iter_equal_runs
from sealframe.llm.cap_filters import CapFilters, normalize_vectors
from sealframe.llm.components import find_component_roots, with_component_minimum
from sealframe.llm.crowds import count_intra_cluster_links, assign_dense_clusters
from sealframe.llm.frames import releasing_shuffles, checkpoint_to_storage
from sealframe.operators.joins import counted_lookup
from sealframe.sources.scratch import temporary_folder

MIN_COSINE = 0.9
RECALL = 0.995
TILE_VECTORS = 1024
FILTERS_PER_PASS = 3

# Caps are sized so that each holds about this many unrelated vectors.
_VECTORS_PER_CAP = 256

_VECTORS_PER_DECODING = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_vectors: int = TILE_VECTORS,
    filters_per_pass: float = FILTERS_PER_PASS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, `n_links` to other rows, and `component_id` (its component's min id).

    Every link has a cosine similarity of at least `min_cosine`, in double precision. Pairs at the
    threshold are found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. Each pass joins about `filters_per_pass` filters per vector, which
    bounds disk usage without affecting the result.

    Vectors of different dimensions are never linked, nor are vectors that are null, empty, zero,
    or contain a null or non-finite element. Duplicate rows and ids are treated like any other
    vector. `component_id` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    if filters_per_pass <= 0:
        raise ValueError("a pass must join some filters")
    vector = F.col(vector_column)
    is_valid = F.forall(vector, lambda x: F.abs(x) < np.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"), F.when(is_valid, vector).alias("vector")
    )
    rows = rows.withColumn(
        "content", F.expr("struct(xxhash64(vector) AS a, hash(vector) AS b)")
    )
    nodes = _build_vector_nodes(rows, min_cosine, recall, tile_vectors, seed)
    decoded = nodes.drop("content", "first_id")

    filters_per_vector = decoded.agg(F.avg(F.size("filters"))).first()[0] or 1
    num_passes = math.ceil(filters_per_vector / filters_per_pass)
    tile_results = _verify_tiles(
        _assign_tiles(decoded, tile_vectors), num_passes, min_cosine
    )
    verified = tile_results.union(
        checkpoint_to_storage(count_intra_cluster_links(decoded))
    )

    edges = verified.where("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    node_stats = (
        with_component_minimum(nodes.drop("vector", "filters"), edges, "first_id")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "content",
            "copies",
            "zeroifnull(links) + copies - 1 AS n_links",
            "coalesce(minimum, first_id) AS component_id",
        )
    )
    duplicates = checkpoint_to_storage(node_stats.where("n_links > 0"))
    return counted_lookup(rows.drop("vector"), duplicates, "content", "copies").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _build_vector_nodes(
    df: DataFrame, min_cosine: float, recall: float, tile_vectors: int, seed: int
) -> DataFrame:
    """Materialize one `node` per distinct vector, with its `copies`, `filters` and `crowd`."""
    spark = df.sparkSession
    distinct_vectors = (
        df.where("vector IS NOT NULL")
        .groupBy("content", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with temporary_folder(spark, "vectors") as temp_dir, releasing_shuffles(spark):

        def stage_to_parquet(stage_df: DataFrame, name: str) -> DataFrame:
            stage_df.write.parquet(f"{temp_dir}/{name}")
            return spark.read.schema(stage_df.schema).parquet(f"{temp_dir}/{name}")

        nodes = stage_to_parquet(distinct_vectors, "distinct")
        cap_fraction = _VECTORS_PER_CAP / max(nodes.count(), 1)
        filters = CapFilters.design(cap_fraction, min_cosine, recall, seed)
        schema = StructType([*nodes.schema, *StructType.fromDDL("filters array<long>")])
        decoded = nodes.mapInArrow(partial(_list_decode, filters=filters), schema)
        return checkpoint_to_storage(
            assign_dense_clusters(
                stage_to_parquet(decoded, "decoded"), min_cosine, tile_vectors
            )
        )


def _list_decode(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    """Append the sorted ids of the `filters` each vector passes. Each vector length has its own."""
    get_matrices = cache(filters.word_matrices)
    filters_per_dimension = filters.codes * filters.words**filters.books
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch["vector"].value_lengths()))
        for dimension_group in (
            batch[rows]
            for rows in iter_equal_runs(batch["vector"].value_lengths().to_numpy())
        ):
            for start in range(0, len(dimension_group), _VECTORS_PER_DECODING):
                chunk = dimension_group.slice(start, _VECTORS_PER_DECODING)
                unit_vectors = normalize_vectors(chunk["vector"])
                counts, local_ids = filters.passed(
                    unit_vectors, get_matrices(unit_vectors.shape[1])
                )
                filter_ids = unit_vectors.shape[1] * filters_per_dimension + local_ids
                filter_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), filter_ids
                )
                yield chunk.append_column("filters", filter_lists)


def _assign_tiles(decoded: DataFrame, tile_vectors: int) -> DataFrame:
    """Hash each filter's vectors into blocks and replicate each to its (`low`, `high`) tiles.

    The filter's largest dense cluster gets the last blocks, which aren't paired with one another.
    Each row keeps only the vector's lower-numbered filters, in `earlier`.
    """
    members = (
        decoded.select("*", F.posexplode("filters").alias("place", "filter"))
        .withColumn("earlier", F.slice("filters", 1, "place"))
        .drop("filters", "place")
    )
    largest_cluster = F.expr("max(if(crowd >= 0, (count, crowd), NULL)) AS largest")
    cluster_sizes = members.groupBy("filter", "crowd").count()
    filter_sizes = cluster_sizes.groupBy("filter").agg(
        F.sum("count").alias("count"), largest_cluster
    )
    oversized_filters = filter_sizes.where(F.col("count") > tile_vectors).selectExpr(
        "filter",
        "count",
        "largest.crowd AS largest",
        f"(count - zeroifnull(largest.count)) div {tile_vectors} + 1 AS plain_blocks",
        f"largest.count div {tile_vectors} + 1 AS crowd_blocks",
    )
    block_sql = """if(crowd = largest, plain_blocks + pmod(hash(vector), crowd_blocks),
                  pmod(hash(vector), plain_blocks))"""
    last_paired_block_sql = "plain_blocks - 1 + if(crowd = largest, 0, crowd_blocks)"
    return (
        counted_lookup(
            members, checkpoint_to_storage(oversized_filters), "filter", "count"
        )
        .fillna({"plain_blocks": 1, "crowd_blocks": 0})
        .withColumn("block", F.expr(block_sql))
        .withColumn("other", F.expr(f"explode(sequence(0, {last_paired_block_sql}))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def _verify_tiles(tiles: DataFrame, num_passes: int, min_cosine: float) -> DataFrame:
    """Verify all tiles in `num_passes` passes, each covering a subset of the filters."""
    schema = "node long, links long, root long"
    results = []
    for pass_index in range(num_passes):
        pass_tiles = tiles.where(F.col("filter") % num_passes == pass_index).groupBy(
            "filter", "low", "high"
        )
        results.append(
            checkpoint_to_storage(
                pass_tiles.applyInArrow(
                    lambda tile: _verify_tile(tile, min_cosine), schema
                )
            )
        )
    return reduce(DataFrame.union, results)


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked `node` in a tile with its `links` count and its component's `root`."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    unit_vectors = normalize_vectors(tile["vector"])
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    cluster_ids = tile["crowd"].to_numpy()
    is_candidate = (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] < 0
    )
    is_linked = is_candidate & (
        unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    )
    sources, targets = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    sources, targets = _deduplicate_candidate_pairs(tile, left[sources], right[targets])

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, sources, copies[targets])
    np.add.at(link_counts, targets, copies[sources])
    roots = nodes[find_component_roots(len(tile), sources, targets)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _deduplicate_candidate_pairs(
    tile: pa.Table, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share a filter with a lower id than this tile's, so each is counted once."""
    is_paired = np.zeros(len(tile), bool)
    is_paired[sources] = is_paired[targets] = True
    compact_indices = np.cumsum(is_paired) - 1
    filter_lists = tile["earlier"].filter(is_paired).combine_chunks()

    earlier_filters, column_indices = np.unique(
        filter_lists.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(filter_lists), len(earlier_filters)), np.float32)
    membership[filter_lists.value_parent_indices().to_numpy(), column_indices] = 1
    is_first = (membership @ membership.T)[
        compact_indices[sources], compact_indices[targets]
    ] == 0
    return sources[is_first], targets[is_first]
