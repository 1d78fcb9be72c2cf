"""Tests for k-d tree sharding: balanced sizes, narrow value ranges and contiguous slots."""

import math
import zlib
from collections import defaultdict

import pytest

from sealframe.llm import queries
from sealframe.llm.sharding import assign_shards
from tests.llm.corpus import sort_rows, stored, table

SCHEMA = "doc_id long, x double, source string, size long, copy_of long"


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for members in shards.values():
        assert sorted(row.slot for row in members) == list(range(len(members)))
    return shards


def test_splits_grid_at_weighted_medians_of_widest_dimension(spark):
    grid_df = spark.range(64).selectExpr("id AS doc_id", "id % 8 AS x", "id div 8 AS y")
    weighted_df = grid_df.selectExpr("*", "if(x < 2, 3, 1) AS size")
    sharded = assign_shards(weighted_df, ["x", "y"], "size", target_bytes=24).collect()
    assert all(row.shard == 2 * (row.x >= 2) + (row.y >= 4) for row in sharded)
    assert len(group_by_shard(sharded)) == 4


def test_splits_skewed_source_and_oversized_group_but_not_small_groups(
    spark, no_broadcast
):
    rows = [
        (
            (i, 1.0, "hot", 10, -1)
            if i < 1000
            else (i, float(i % 17), f"s{i % 5}", 10, i // 2)
        )
        for i in range(3000)
    ]
    dimensions = ["source", "x"]
    docs_df = table(spark, rows, SCHEMA)
    sharded = assign_shards(
        docs_df, dimensions, "size", shards=5, group_column="copy_of"
    ).collect()
    assert all(
        abs(len(members) - 600) <= 2 for members in group_by_shard(sharded).values()
    )
    assert (
        len({(row.copy_of, row.shard) for row in sharded if row.copy_of >= 0}) == 1000
    )


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None),
        (1, math.nan, "", 0, None),
        (2, math.inf, "a", 5, 7),
        (2, math.inf, "a", 5, 7),
        (3, -1e308, "b", 10**12, None),
        (4, 1e308, None, 5, None),
    ]
    docs_df = table(spark, rows, SCHEMA)
    sharded = assign_shards(
        docs_df, ["x", "source"], "size", shards=4, group_column="copy_of"
    )
    assert sharded.columns == docs_df.columns
    sharded = sharded.collect()
    assert repr(sort_rows(row[:5] for row in sharded)) == repr(sort_rows(rows))
    assert set(group_by_shard(sharded)) <= set(range(4))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(table(spark, [], SCHEMA), ["x"], "size", shards=3).collect() == []
    )


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(spark.range(1), ["id"], "id", shards=2, target_bytes=2)


def test_report_on_stored_documents(spark, tables):
    texts = {
        i: text.encode() for i, text in stored(tables, "documents", "doc_id", "text")
    }
    sharded = queries.document_shards(spark, tables).collect()
    expected = [
        (i, len(text) + 8, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in sharded) == sort_rows(expected)

    sizes = {
        shard: sum(row.size for row in rows)
        for shard, rows in group_by_shard(sharded).items()
    }
    mean_shard_size = sum(sizes.values()) / 24
    max_row_size = max(row.size for row in sharded)
    assert sorted(sizes) == list(range(24))
    assert all(abs(size - mean_shard_size) <= max_row_size for size in sizes.values())
    assert len({(texts[row.doc_id], row.shard) for row in sharded}) == len(
        set(texts.values())
    )
