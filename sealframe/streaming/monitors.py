"""Streaming feeds and alerts over new payroll records and access log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.values import utc_day, utc_hour
from sealframe.keys.keyring import read_keyring
from sealframe.operators.changes import get_latest_records
from sealframe.plans.access_audits import ROW_READ_DECISIONS_SQL
from sealframe.protection.columns import decrypt
from sealframe.protection.governed import managed_by, mask, with_allowed
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import BatchLog, MergedTable, Table
from sealframe.streaming.runner import (
    FILES_PER_BATCH,
    StreamConsumer,
    accept_rewrite,
    get_new_records,
    in_batch_range,
)

_FEED_SCHEMA = "record_id bigint, employee_id bigint, pay_date date, salary string"
_DAILY_CHECKS_SCHEMA = """
    written_day date, secret_scope string, checked bigint, failures bigint, first_failed_id bigint
"""
_ALERTS_SCHEMA = (
    "principal string, hour_start timestamp, requests bigint, denied bigint"
)


def stream_governed_read(
    spark: SparkSession,
    data_dir: Folders,
    *,
    reader: str | None = defaults.READER,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream new payroll records for a manager's current employees into a decrypted feed.

    `feed` contains plaintext salaries, so only this manager should have read access to `out_dir`.
    """
    out_dir = out_dir or new_scratch_path(spark, "manager-feed")
    feed_table = BatchLog(spark, f"{out_dir}/feed", _FEED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.select(
            "record_id", "employee_id", "pay_date", "salary", "secret_scope"
        )
        authorized_df = managed_by(
            records_df, read_table(spark, data_dir, "employee_upn"), reader
        )
        decrypted_df = mask(
            authorized_df,
            ["salary"],
            read_keyring(spark, data_dir).balanced_on(batch_df),
        )
        feed_table.append_batch(decrypted_df.drop("secret_scope"), batch_id)

    consumer = StreamConsumer(spark, "governed_read", out_dir, files_per_batch)
    consumer.catch_up(data_dir, "payroll_archive", process_batch)
    return feed_table.read_or_empty()


def stream_decrypt_failures(
    spark: SparkSession,
    data_dir: Folders,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count salary decryption failures per UTC day and tenant.

    A column mask would pass these values through silently. Returns groups with at least one failure.
    """
    out_dir = out_dir or new_scratch_path(spark, "decrypt-failures")

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("written_day", "secret_scope").agg(
            F.sum("checked").alias("checked"),
            F.sum("failures").alias("failures"),
            F.min("first_failed_id").alias("first_failed_id"),
        )

    checks_table = MergedTable(
        Table(spark, f"{out_dir}/daily_checks", _DAILY_CHECKS_SCHEMA), aggregate_counts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_day = utc_day("written_at").alias("written_day")
        non_null_df = batch_df.where("salary IS NOT NULL")
        records_df = non_null_df.select(
            "record_id", "secret_scope", "salary", written_day
        )
        counts_df = decrypt(
            records_df, ["salary"], read_keyring(spark, data_dir)
        ).selectExpr(
            "written_day",
            "secret_scope",
            "1L AS checked",
            "if(salary IS NULL, 1L, 0L) AS failures",
            "if(salary IS NULL, record_id, NULL) AS first_failed_id",
        )
        checks_table.merge(counts_df, batch_id)

    consumer = StreamConsumer(spark, "decrypt_failures", out_dir, files_per_batch)
    consumer.catch_up(data_dir, "payroll_archive", process_batch)
    return checks_table.read().where("failures > 0")


def stream_denied_reads(
    spark: SparkSession,
    data_dir: Folders,
    *,
    min_denied: int = 5,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on principals with at least `min_denied` denied reads in one UTC hour.

    A read is denied if the principal doesn't manage the employee. Each request is evaluated once
    and stored in `decisions`. The hourly windows affected by a batch are then recomputed from that
    table, so late-arriving requests still count toward their window.
    """
    out_dir = out_dir or new_scratch_path(spark, "denied-reads")
    group_keys = ["principal", "hour_start"]
    decisions_table = BatchLog(spark, f"{out_dir}/decisions")
    # A window's request count only increases, so its latest alert has the highest count.
    alerts_table = MergedTable(
        Table(spark, f"{out_dir}/alerts", _ALERTS_SCHEMA),
        lambda df: get_latest_records(df, group_keys, ["requests"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.where(
            "action_name = 'read_row' AND principal IS NOT NULL"
        ).select(
            "log_id",
            "principal",
            "employee_id",
            utc_hour("logged_at").alias("hour_start"),
        )
        new_requests_df = get_new_records(
            requests_df, decisions_table, "log_id", "hour_start"
        )
        manager_map_df = read_table(spark, data_dir, "employee_upn")
        decisions_df = decisions_table.append_batch(
            with_allowed(new_requests_df, manager_map_df), batch_id
        )
        alerts_df = (
            decisions_table.read()
            .where(in_batch_range(decisions_df, "hour_start"))
            .groupBy(group_keys)
            .agg(
                F.count("*").alias("requests"),
                F.expr("count_if(NOT allowed) AS denied"),
            )
            .where(F.col("denied") >= min_denied)
        )
        alerts_table.merge(
            alerts_df.join(
                decisions_df.select(group_keys).distinct(), group_keys, "semi"
            ),
            batch_id,
        )

    consumer = StreamConsumer(
        spark, "denied_reads", out_dir, files_per_batch, accept_rewrite
    )
    consumer.catch_up(data_dir, "access_log", process_batch)
    return alerts_table.read()


DENIED_READS_SQL = f"""
SELECT principal, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
       count(*) AS requests, count(*) FILTER (NOT allowed) AS denied
FROM ({ROW_READ_DECISIONS_SQL})
JOIN (SELECT DISTINCT log_id, logged_at FROM access_log) USING (log_id)
WHERE principal IS NOT NULL
GROUP BY ALL
HAVING denied >= 5
"""
