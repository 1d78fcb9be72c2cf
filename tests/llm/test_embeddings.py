"""Tests for spherical-cap filters against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sealframe.llm import queries
from sealframe.llm.cap_filters import CapFilters
from sealframe.llm.embeddings import (
    _build_vector_nodes,
    _assign_tiles,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import sort_rows, get_component_min_ids, stored, table

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(ids, matrix):
    adjacency = (
        normalize_vectors(matrix) @ normalize_vectors(matrix).T >= 0.9
    ) & ~np.eye(len(matrix), dtype=bool)
    return list(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            get_component_min_ids(ids, np.argwhere(adjacency)),
        )
    )


def run_near_duplicate_search(spark, matrix, **options):
    vectors_df = table(spark, enumerate(matrix.tolist()), SCHEMA)
    return sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df, **options).collect())
    )


def test_list_decoding_finds_all_directions_above_threshold():
    products = np.random.default_rng(0).standard_normal((50, 3, 6))
    sums = np.array([np.add.outer(np.add.outer(a, b), c) for a, b, c in products])
    decoded = CapFilters(1, 3, 6, 2.5, 0).decode(products)
    assert np.array_equal(decoded, np.nonzero(sums.reshape(50, -1) >= 2.5))


@pytest.mark.parametrize(
    ("cap_share", "dimension"), [(1e-2, 3), (1e-4, 64), (1e-7, 64)]
)
def test_filters_maintain_recall_for_small_caps(cap_share, dimension):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(cap_share, 0.9, 0.995, 0)
    base_vectors = normalize_vectors(rng.standard_normal((1000, dimension)))

    def get_filter_hits(vectors):
        counts, filter_ids = filters.passed(vectors, filters.word_matrices(dimension))
        return set(zip(np.repeat(np.arange(1000), counts), filter_ids))

    assert (
        len(
            {
                row
                for row, _ in get_filter_hits(base_vectors)
                & get_filter_hits(rotate_to_cosine(base_vectors, 0.9, rng))
            }
        )
        >= 980
    )
    assert len(get_filter_hits(base_vectors)) < 100 * 1000


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.standard_normal((1000, 64)))
    matrix = np.vstack(
        [
            centres,
            rotate_to_cosine(centres, 0.9001, rng),
            rotate_to_cosine(centres, 0.8999, rng),
        ]
    )
    actual = np.array(run_near_duplicate_search(spark, matrix))
    expected = np.array(brute_force_near_duplicates(range(3000), matrix))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.98 * expected[:, 1].sum()


def test_pairs_in_dense_clusters_duplicates_and_chains_are_counted_once(
    spark, no_broadcast
):
    rng = np.random.default_rng(3)
    chain = [normalize_vectors(rng.standard_normal((1, 32)))]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    centres = np.repeat(-chain[0], 100, axis=0)
    cluster = np.vstack(
        [rotate_to_cosine(centres, cosine, rng) for cosine in (0.999, 0.97, 0.95)]
    )
    matrix = np.vstack(
        [*chain, cluster, 3 * cluster[:5], np.repeat(cluster[:1], 100, axis=0)]
    )
    actual = run_near_duplicate_search(spark, matrix, recall=0.99999, tile_vectors=64)
    assert actual == brute_force_near_duplicates(range(len(matrix)), matrix)


def test_results_are_independent_of_pass_count(spark):
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.standard_normal((200, 64)))
    matrix = np.vstack([centres, rotate_to_cosine(centres, 0.91, rng)])
    # At this low recall most pairs share only one filter, so skipping one would change the result.
    single_pass = run_near_duplicate_search(
        spark, matrix, recall=0.5, filters_per_pass=100
    )
    assert 0 < sum(degree for _, degree, _ in single_pass) < len(matrix)
    assert (
        run_near_duplicate_search(spark, matrix, recall=0.5, filters_per_pass=0.6)
        == single_pass
    )


def test_tiling_avoids_self_join_of_large_dense_cluster(spark):
    decoded_df = spark.range(30_000).selectExpr(
        "array(id) AS vector",
        "if(id % 3 = 0, 0, -1) AS crowd",
        "array(if(id % 3 = 0, 0, id % 1000)) AS filters",
    )
    tile_counts_df = (
        _assign_tiles(decoded_df, 64).groupBy("filter", "low", "high").count()
    )
    sizes = [tile["count"] for tile in tile_counts_df.collect()]
    assert max(sizes) < 2 * 64 and sum(sizes) < 35_000


def test_detects_dense_clusters_with_small_fraction_of_rows(spark):
    rng = np.random.default_rng(5)
    centres = np.repeat(normalize_vectors(rng.standard_normal((600, 64))), 300, axis=0)
    vectors = pa.table(
        {
            "id": range(len(centres)),
            "vector": list(rotate_to_cosine(centres, 0.999, rng)),
        }
    )
    vectors_df = spark.createDataFrame(vectors).selectExpr("*", "id AS content")
    members_df = _build_vector_nodes(vectors_df, 0.9, 0.995, 256, 0).where("crowd >= 0")
    clusters_df = members_df.groupBy("crowd").agg(
        F.count("*"), F.expr("count(DISTINCT first_id div 300)")
    )
    _, sizes, centre_counts = np.array(clusters_df.collect()).T
    assert (centre_counts == 1).all() and (sizes >= 270).sum() >= 0.95 * 600


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(i, 0, i) for i, _ in rows]
    rows += [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (3, [1e-300, -0.0]),
    ]
    expected += [(2, 3, 2), (2, 3, 2), (None, 3, 2), (3, 3, 2)]
    rows += [
        (3, [0.0, 1.0]),
        (None, [1.0, 0.0, 0.0]),
        (5, [1.0] * 5000),
        (4, [2.0] * 5000),
    ]
    expected += [(3, 0, 3), (None, 0, None), (5, 1, 4), (4, 1, 4)]
    actual = find_near_duplicate_vectors(table(spark, rows, SCHEMA)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_report_on_stored_embeddings(spark, tables):
    ids, vectors = zip(*stored(tables, "embeddings", "vec_id", "embedding"))
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_near_duplicates(ids, np.array(vectors))
    ]
    assert sort_rows(queries.embedding_groups(spark, tables).collect()) == sort_rows(
        expected
    )
