"""Tests for table storage and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sealframe.sources import files
from sealframe.sources.scratch import new_scratch_path, get_scratch_root
from sealframe.sources.tables import BatchLog, MergedTable, Table


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, out):
    table = Table(spark, out)
    snapshot_df = table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert collect_sorted_ids(Table(spark, out).read()) == [0, 10, 50]
    assert collect_sorted_ids(snapshot_df) == [0, 1]
    assert len(table.obsolete_folders()) == 2


def test_failed_write_preserves_existing_data(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(99).selectExpr("if(id < 98, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_ids(table.read()) == [0, 1]
    table.append(spark.range(7, 8))
    assert collect_sorted_ids(table.read()) == [0, 1, 7]


def test_reading_missing_table(spark, out):
    table = Table(spark, out, "id bigint")
    assert not table.exists() and collect_sorted_ids(table.read_or_empty()) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_replay_is_idempotent_across_compactions(spark, out):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(Table(spark, out), sum_by_id, max_deliveries=2)
    batch_df = spark.range(1).selectExpr("id", "1L AS n")
    for batch_id in (0, 0, 1, 1, 2, 2, 3, 4):
        table.merge(batch_df, batch_id)
    assert table.read().collect() == [(0, 5)]
    assert len(table.table.folders()) <= 2
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.merge(batch_df, 0)


def test_staged_rows_become_visible_when_releasing_write_commits(
    spark, out, monkeypatch
):
    keys_table = Table(spark, f"{out}/keys")
    data_table = Table(spark, f"{out}/data")
    keys_table.replace(spark.range(1))
    keys_table.stage(spark.range(1, 2), awaiting=data_table)
    staged = keys_table.stage(spark.range(2, 3), awaiting=data_table)
    data_table.replace(spark.range(1))
    assert collect_sorted_ids(keys_table.read()) == [0] and collect_sorted_ids(
        staged.rows
    ) == [2]

    with monkeypatch.context() as crash_before_marker:
        crash_before_marker.setattr(files, "touch", lambda *_: None)
        data_table.replace(spark.range(1), releasing=staged)
    assert collect_sorted_ids(keys_table.read()) == [0, 2]
    data_table.replace(spark.range(1))
    assert all(
        files.exists(spark, f"{folder}/_SUCCESS") for folder in keys_table.folders()
    )


def test_batch_log_compaction_limits_folder_count(spark, out, monkeypatch):
    monkeypatch.setattr("sealframe.sources.tables._FOLDERS_PER_TIER", 2)
    log = BatchLog(spark, out)
    for batch_id in sorted([*range(18), 4, 16]):
        assert collect_sorted_ids(
            log.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
        ) == [batch_id]
        assert len(log.folders()) == batch_id.bit_count() + 1
    assert collect_sorted_ids(log.read()) == list(range(18))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
