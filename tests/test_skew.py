"""Tests for joins and window operations on skewed data, where one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sealframe import Keyring, decrypt
from sealframe.keys.keyring import BROADCAST_KEYS_SETTING
from sealframe.operators.joins import (
    join,
    make_inner_join,
    lookup_join,
    join_common_neighbors,
)
from sealframe.operators.timeline import (
    assign_segments,
    with_previous,
    with_running_sum,
)
from sealframe.operators.tuning import fits_broadcast, is_broadcastable
from sealframe.sources.inputs import read_key_tables, read_table
from tests.support.books import as_rows, assert_same_rows


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing, which would merge the partitions of these small tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, num_rows, id_col):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(num_rows, numPartitions=16).selectExpr(
        key_expr, f"id AS {id_col}"
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, 30_000, "row")
    lookup_df = spark.range(1, 600, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), as_rows(df.join(lookup_df, "key", how))
    )


def test_lookup_join_balances_hot_keys_null_keys_and_duplicates(
    spark, no_broadcast, fixed_partitions
):
    duplicates_df = make_skewed_df(spark, 60_000, "row").select("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    assert max_partition_fraction(duplicates_df.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(duplicates_df, lookup_df, "key")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_skew_on_both_sides_matches_plain_join(spark, no_broadcast, how):
    left = make_skewed_df(spark, 1500, "a")
    right = make_skewed_df(spark, 900, "b")
    assert_same_rows(
        join(left, right, "key", how), as_rows(left.join(right, "key", how))
    )


def test_salted_join_is_correct_after_shuffle_output_loss(
    spark, no_broadcast, fixed_partitions
):
    df = make_skewed_df(spark, 30_000, "row")
    lookup_df = spark.range(1000).selectExpr("id AS key")
    counts_df = lookup_join(df, lookup_df, "key").groupBy("row").count()
    expected = [(row_id, 1) for row_id in range(30_000)]
    assert_same_rows(counts_df.collect(), expected)

    # Simulate executor loss by unregistering the first map task's output for each shuffle.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    )[-3:]:
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) == num_outputs - 1
    assert_same_rows(counts_df.collect(), expected)


def test_common_neighbors_join_expands_lower_degree_side(spark, no_broadcast):
    # Expanding the neighbors of member 0 or scope 0 would produce 800 million pairs.
    ids_df = spark.range(20_000)
    pairs_df = ids_df.selectExpr("stack(2, 0L, id + 1, id + 1, 0L) AS (member, scope)")
    member_edges = ids_df.selectExpr(
        "stack(2, 0L, id, id + 1, id) AS (member, partner)"
    )
    scope_edges = ids_df.selectExpr(
        "stack(2, 0L, 2 * id, id + 1, 2 * id) AS (scope, partner)"
    )
    expected = [(0, n + 1, 2 * n) for n in range(10_000)]
    expected += [(n + 1, 0, n) for n in range(0, 20_000, 2)]
    assert_same_rows(
        join_common_neighbors(pairs_df, member_edges, scope_edges, "partner"), expected
    )


def test_fits_broadcast_checks_actual_table_size(spark):
    large_df = spark.range(10**12)
    lookup_df = spark.range(3_000_000).selectExpr("id", "id % 1000 AS owner")
    assert not fits_broadcast(lookup_df, beside=large_df)
    assert fits_broadcast(lookup_df.where("owner = 1"), beside=large_df)


def test_decrypt_broadcasts_by_key_count_and_never_sorts_data(spark, odd, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    keyring = Keyring.unwrap(*read_key_tables(session, odd.folder))
    assert not is_broadcastable(keyring.keys)

    def get_plan_above_archive_scan():
        decrypt(
            read_table(session, odd.folder, "payroll_archive"), ["salary"], keyring
        ).explain()
        return capsys.readouterr().out.partition("FileScan")[0]

    plan = get_plan_above_archive_scan()
    assert "BroadcastHashJoin" in plan and "Exchange" not in plan
    session.conf.set(BROADCAST_KEYS_SETTING, "5")
    plan = get_plan_above_archive_scan()
    assert "ShuffledHashJoin" in plan and "_left_slice" in plan and "Sort" not in plan


def test_inner_join_balances_edges_of_high_degree_node(
    spark, no_broadcast, fixed_partitions
):
    edges = make_skewed_df(spark, 60_000, "target")
    frontier = spark.range(1000).selectExpr("id AS key")
    joined_df = make_inner_join(edges, "key")(frontier)
    assert max_partition_fraction(joined_df) < 0.2
    assert_same_rows(joined_df, as_rows(frontier.join(edges, "key")))


def test_streaming_lookup_join_balances_hot_key(
    spark, no_broadcast, fixed_partitions, out
):
    df = make_skewed_df(spark, 30_000, "row").dropna()
    df.write.parquet(out)
    lookup_df = spark.range(1000).selectExpr("id AS key")
    joined_df = lookup_join(
        spark.readStream.schema(df.schema).parquet(out), lookup_df, "key", "inner"
    )
    batch_stats = []
    (
        joined_df.writeStream.foreachBatch(
            lambda batch, _: batch_stats.append(
                (batch.count(), max_partition_fraction(batch))
            )
        )
        .option("checkpointLocation", f"{out}-progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert [(count, fraction < 0.25) for count, fraction in batch_stats] == [
        (df.count(), True)
    ]


def test_segmented_windows_match_plain_windows(spark, fixed_partitions):
    df = make_skewed_df(spark, 9000, "id").dropna().withColumn("time", F.expr("id % 4"))
    df = df.withColumn("value", F.expr("if(id % 700 < 3, id, NULL)"))
    order_cols = ["time", "id"]
    segmented_df = assign_segments(df, ["key"], order_cols)
    assert segmented_df.where("key = 7").select("_segment").distinct().count() > 2

    actual_df = with_previous(
        segmented_df, "previous", F.col("value"), ["key"], order_cols
    )
    actual_df = with_running_sum(actual_df, "total", F.col("time"), ["key"], order_cols)
    window = Window.partitionBy("key").orderBy(order_cols)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id", F.last("value", True).over(preceding), F.sum("time").over(window)
    )
    assert_same_rows(actual_df.select("id", "previous", "total"), expected_df.collect())
