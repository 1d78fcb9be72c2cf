"""Decrypt the archive with passthrough, quarantine or strict handling of decryption failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.values import to_amount
from sealframe.keys.keyring import KEY_COLUMN, opened, read_keyring
from sealframe.operators.joins import lookup_join
from sealframe.operators.tuning import evaluate_once
from sealframe.protection.columns import OnError, decrypt
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.schemas import PROTECTED_COLUMNS
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table

_PAY_RUN_KEYS = ["secret_scope", "pay_date"]


def decrypt_passthrough(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Decrypt all protected columns, leaving values that fail to decrypt unchanged."""
    columns = ("record_id", "secret_scope", *PROTECTED_COLUMNS)
    archive = read_table(spark, data_dir, "payroll_archive", *columns)
    keyring = read_keyring(spark, data_dir)
    return decrypt(archive, PROTECTED_COLUMNS, keyring, OnError.PASSTHROUGH).drop(
        "secret_scope"
    )


def decrypt_typed_quarantine(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Decrypt salaries to numbers, returning null and a `status` instead of ciphertext on failure.

    Records with status 'no_key', 'not_opened' or 'not_a_number' are also written to
    `salary_quarantine`, without their salary.
    """
    out_dir = out_dir or new_scratch_path(spark, "typed-salaries")
    archive = read_table(
        spark, data_dir, "payroll_archive", "record_id", "secret_scope", "salary"
    )
    status_sql = f"""CASE WHEN salary IS NULL THEN 'missing'
                      WHEN {KEY_COLUMN} IS NULL THEN 'no_key'
                      WHEN text IS NULL THEN 'not_opened'
                      WHEN amount IS NULL THEN 'not_a_number'
                      ELSE 'ok' END"""
    validated = (
        read_keyring(spark, data_dir)
        .attach(archive)
        .withColumn("text", opened("salary"))
        .withColumn("amount", to_amount(F.col("text")))
        .selectExpr("record_id", "secret_scope", f"{status_sql} AS status", "amount")
    )
    statuses = evaluate_once(validated.drop("amount"), "status")
    failed_records = statuses.where("status NOT IN ('ok', 'missing')")
    Table(spark, f"{out_dir}/salary_quarantine").replace(failed_records)
    return validated.drop("secret_scope")


def strict_decrypt_export(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Export only the pay runs that decrypt completely, and return each run's export status.

    A run is the set of records for one scope and pay date. Any salary or account that fails to
    decrypt blocks the whole run. Exported runs are written to `payments` as plaintext. They are
    decrypted again for that write, so plaintext from a blocked run is never cached or shuffled.
    """
    out_dir = out_dir or new_scratch_path(spark, "payments")
    encrypted_cols = ["salary", "bank_account"]
    archive = read_table(
        spark, data_dir, "payroll_archive", "record_id", *_PAY_RUN_KEYS, *encrypted_cols
    )
    keyring = read_keyring(spark, data_dir).balanced_on(archive)
    pay_runs = (
        decrypt(archive, encrypted_cols, keyring)
        .selectExpr(
            "*",
            "if(salary IS NULL OR bank_account IS NULL, record_id, NULL) AS failed_id",
        )
        .groupBy(_PAY_RUN_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.count("failed_id").alias("failed_records"),
            F.min("failed_id").alias("first_failed_id"),
        )
        .withColumn("exported", F.expr("failed_records = 0"))
    )
    pay_runs = Table(spark, f"{out_dir}/pay_runs").replace(pay_runs)
    exportable = lookup_join(
        archive, pay_runs.where("exported").select(_PAY_RUN_KEYS), _PAY_RUN_KEYS, "semi"
    )
    payments = decrypt(
        exportable.select(archive.columns), encrypted_cols, keyring, OnError.FAIL
    )
    Table(spark, f"{out_dir}/payments").replace(payments)
    return pay_runs
