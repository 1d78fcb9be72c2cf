"""Skew-aware equi-joins for tables dominated by one tenant, manager or null key.

The right side is broadcast if it passes a size check. Otherwise both sides are shuffled and each
hot key is salted: its rows are spread across salt buckets, and the matching rows on the other side
are replicated to every bucket. Hot key detection only affects partition balance; the result always
equals that of the plain join.

Hot keys are detected by sampling, which computes the input one extra time. If that is expensive,
pass the upstream table as `source` to sample it instead.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from sealframe.operators.tuning import (
    estimate_size_bytes,
    fits_broadcast,
    is_broadcastable,
)

Keys = str | Sequence[str]
LookupType = Literal["left", "inner", "semi", "anti"]

# Fraction of rows sampled to detect hot keys.
_PROBE_FRACTION = 0.02

# Salt buckets are hash partitioned, so the load only evens out with several per partition.
_SALT_BUCKETS_PER_PARTITION = 32

# A stream can't be sampled ahead of time, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16

# Up to this many stored bytes per partition, use a shuffle hash join to avoid a sort.
_MAX_HASH_JOIN_BYTES_PER_PARTITION = 16 << 20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: LookupType = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or only a few rows per key."""
    source = rows if source is None else source
    if fits_broadcast(table, beside=source):
        return rows.join(F.broadcast(table), _as_list(on), how)
    if is_broadcastable(source):
        return rows.join(table, _as_list(on), how)
    return shuffle_lookup_join(rows, table, on, how, source)


def shuffle_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: LookupType = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a table that is known to be too large to broadcast."""
    keys = _as_list(on)
    num_buckets = _compute_salt_buckets(
        rows if source is None else source, _key_hash(rows, table, keys)
    )
    return _salted_join(
        rows, _hint_shuffle_hash_if_fits(table), keys, how, num_buckets, None
    )


def counted_lookup(
    rows: DataFrame, table: DataFrame, on: Keys, count: str, how: LookupType = "left"
) -> DataFrame:
    """Like `lookup_join`, for a materialized table whose `count` column holds row counts per key.

    The counts identify hot keys exactly, so `rows` is computed only once.
    """
    keys = _as_list(on)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)
    key_hash = _key_hash(rows, table, keys)
    counts = table.select(key_hash.alias("key"), F.col(count).alias("count"))
    total = counts.select(F.lit(None).alias("key"), F.sum("count"))
    num_buckets = _salt_buckets_from_counts(counts.union(total), key_hash)
    return _salted_join(
        rows, _hint_shuffle_hash_if_fits(table), keys, how, num_buckets, None
    )


def join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: Literal["inner", "left"] = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join two tables that may both be skewed. `source` is sized and sampled in place of `left`."""
    keys = _as_list(on)
    source = left if source is None else source
    if fits_broadcast(right, beside=source):
        return left.join(F.broadcast(right), keys, how)
    right = right.dropna(subset=keys)
    key_hash = _key_hash(left, right, keys)
    left_buckets = (
        None if is_broadcastable(source) else _compute_salt_buckets(source, key_hash)
    )
    right_buckets = _compute_salt_buckets(right, key_hash)
    if how == "inner" or right_buckets is None:
        return _salted_join(left, right, keys, how, left_buckets, right_buckets)
    # Each replica of a left row sees only some of its matches, so unmatched rows need an anti join.
    matched = _salted_join(left, right, keys, "inner", left_buckets, right_buckets)
    unmatched = _salted_join(
        left, right.select(keys).distinct(), keys, "anti", left_buckets, None
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def make_inner_join(table: DataFrame, on: Keys) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner join to a materialized table, detecting its hot keys only once."""
    keys = _as_list(on)
    num_buckets = (
        None
        if is_broadcastable(table)
        else _compute_salt_buckets(table, _key_hash(table, table, keys))
    )
    return lambda rows: _salted_join(rows, table, keys, "inner", None, num_buckets)


def join_common_neighbors(
    rows: DataFrame, first: DataFrame, second: DataFrame, neighbor_col: str
) -> DataFrame:
    """Join each row to every `neighbor_col` value that it matches in both tables.

    Each table holds distinct (key, neighbor) pairs, keyed by a column of `rows`. A row is joined to
    the table in which it has fewer neighbors and semi-joined to the other, so a high-degree key in
    one table doesn't cause a row explosion.
    """
    first_key, second_key = (
        table.drop(neighbor_col).columns for table in (first, second)
    )
    with_degrees = rows
    for table, key, name in (
        (first, first_key, "_in_first"),
        (second, second_key, "_in_second"),
    ):
        degrees = table.groupBy(key).agg(F.count("*").alias(name))
        with_degrees = lookup_join(with_degrees, degrees, key, "inner", source=rows)

    def join_and_filter(
        subset: DataFrame, join_df: DataFrame, key: Keys, filter_df: DataFrame
    ) -> DataFrame:
        candidates = join(subset, join_df, key, source=rows)
        return lookup_join(candidates, filter_df, filter_df.columns, "semi").select(
            *rows.columns, neighbor_col
        )

    via_first = join_and_filter(
        with_degrees.where("_in_first <= _in_second"), first, first_key, second
    )
    via_second = join_and_filter(
        with_degrees.where("_in_first > _in_second"), second, second_key, first
    )
    return via_first.union(via_second)


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _hint_shuffle_hash_if_fits(table: DataFrame) -> DataFrame:
    fits_hash_join = (
        estimate_size_bytes(table)
        <= _get_shuffle_partitions(table) * _MAX_HASH_JOIN_BYTES_PER_PARTITION
    )
    return table.hint("shuffle_hash") if fits_hash_join else table


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    left_buckets: Column | None,
    right_buckets: Column | None,
) -> DataFrame:
    salt_cols = []
    if left_buckets is not None:
        salt_cols.append("_left_slice")
        left, right = _add_salt(left, right, left_buckets, "_left_slice")
    if right_buckets is not None:
        salt_cols.append("_right_slice")
        right, left = _add_salt(right, left, right_buckets, "_right_slice")
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def _add_salt(
    skewed: DataFrame, replicated: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # The salt must be deterministic across task retries. That rules out random numbers, and string
    # columns, which may contain a random IV. The input partition id spreads out duplicate rows.
    stable_cols = [
        f.name
        for f in skewed.schema
        if isinstance(f.dataType, (IntegralType, DateType))
    ]
    return (
        skewed.withColumn(
            salt_col, F.pmod(F.hash(F.spark_partition_id(), *stable_cols), num_buckets)
        ),
        replicated.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
    )


def _key_hash(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys after casting to their common types, so both sides hash identically."""
    common_schema = left.select(keys).union(right.select(keys)).schema
    return F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in common_schema))


def _compute_salt_buckets(rows: DataFrame, key_hash: Column) -> Column | None:
    """Return the salt bucket count for each row's key, or None if `rows` has no hot keys."""
    if rows.isStreaming:
        return F.lit(_STREAM_SALT_BUCKETS)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(_PROBE_FRACTION, 0)
        .rollup("key")
        .count()
    )
    return _salt_buckets_from_counts(counts, key_hash)


def _salt_buckets_from_counts(counts: DataFrame, key_hash: Column) -> Column | None:
    """Derive salt bucket counts from the `count` per hashed `key`; a null key holds the total.

    A key is hot if it alone would fill half an average partition, so there are at most twice as
    many hot keys as partitions. Keys are collected only as hashes. Each gets buckets in proportion
    to its share of the rows, capped at its row count, to limit replication of the other side.
    """
    num_partitions = _get_shuffle_partitions(counts)
    max_hot_keys = 2 * num_partitions
    top_counts = dict(
        counts.orderBy(F.desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    total = top_counts.pop(None, 0)

    keys_by_bucket_count = defaultdict(list)
    for key, count in top_counts.items():
        if count > 1 and count * max_hot_keys >= total:
            num_buckets = min(
                count, count / total * num_partitions * _SALT_BUCKETS_PER_PARTITION
            )
            keys_by_bucket_count[2 ** math.floor(math.log2(num_buckets))].append(key)
    cases = [
        F.when(key_hash.isin(keys), num_buckets)
        for num_buckets, keys in keys_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None
