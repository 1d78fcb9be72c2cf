"""Tests for SimHash and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from sealframe.llm import queries, simhash
from sealframe.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    find_components,
    sort_rows,
    get_component_min_ids,
    stored,
    table,
    split_words,
)


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    ids = [i for i, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            get_component_min_ids(ids, find_close_pairs(fingerprints, 2)),
        )
    )


def test_edge_case_rows(odd_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs).collect()
    actual = [(i, value % 2**64, min_id) for i, value, min_id in groups]
    assert sort_rows(actual) == sort_rows(expected_groups(EDGE_CASE_DOCUMENTS))


def test_deduplication_keeps_one_row_per_group(odd_docs, no_broadcast):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    actual = [(row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()]
    expected = {
        (i, value)
        for i, value, min_id in expected_groups(EDGE_CASE_DOCUMENTS)
        if i == min_id
    }
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_ball_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 5))]
    fingerprints = list(
        {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(90)}
    )
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = simhash.link_similar_fingerprints(fingerprints_df, distance).collect()
    edges = [sorted(map(fingerprints.index, edge)) for edge in actual]
    expected = find_close_pairs(fingerprints, distance)
    assert set(map(tuple, edges)) <= set(expected)
    assert find_components(len(fingerprints), edges) == find_components(
        len(fingerprints), expected
    )


def test_chains_and_hubs_are_connected_across_partitions(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(1500)] + [(2000, 2001 + i) for i in range(1000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(500)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    edges_df = table(session, edges, "source long, target long")
    labels = dict(connected_components(edges_df, links_per_merge=50).collect())

    expected = find_components(5000, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    label_pairs = {(label, expected[node]) for node, label in labels.items()}
    assert (
        len(label_pairs)
        == len(set(labels.values()))
        == len({expected[node] for node in labels})
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []


def test_report_on_stored_documents(spark, tables):
    groups = expected_groups(stored(tables, "documents", "doc_id", "text"))
    expected = [(i, f"{value:016x}", min_id) for i, value, min_id in groups]
    assert sort_rows(queries.simhash_groups(spark, tables).collect()) == sort_rows(
        expected
    )
