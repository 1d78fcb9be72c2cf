"""Statistics over decrypted pay. Amounts are decrypted at query time, never stored in plaintext."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.keyring import read_keyring
from sealframe.operators.changes import get_latest_records
from sealframe.protection.amounts import with_amount, with_decrypted_number
from sealframe.protection.columns import encrypt
from sealframe.protection.governed import owned_by
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def team_salary_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute yearly pay statistics per manager over exactly the records visible to them."""
    records = _read_salaries(spark, data_dir, "manager_email").where(
        "manager_email IS NOT NULL"
    )
    return (
        with_amount(records, read_keyring(spark, data_dir))
        .groupBy("manager_email", F.year("pay_date").alias("pay_year"))
        .agg(
            F.count("*").alias("records"),
            F.count("amount").alias("with_amount"),
            F.sum("amount").alias("total_paid"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
        .withColumn("mean_paid", F.try_divide("total_paid", "with_amount"))
    )


def latest_pay_per_employee(
    spark: SparkSession, data_dir: Folders, *, reader: str | None = defaults.READER
) -> DataFrame:
    """Return each employee's latest payment and its change from the previous payment.

    Payments on the same date are deduplicated, keeping the last one stored. Only records visible
    to the reader are considered.
    """
    records = _read_salaries(
        spark, data_dir, "employee_id", "record_id", "manager_email"
    )
    visible = (
        owned_by(records, reader).where("employee_id IS NOT NULL").drop("manager_email")
    )
    payments = with_amount(visible, read_keyring(spark, data_dir)).where(
        "amount IS NOT NULL"
    )
    # Keeping one row per date bounds each window partition by the number of pay dates.
    deduplicated = get_latest_records(
        payments.drop("secret_scope"), ["employee_id", "pay_date"], ["record_id"]
    )
    employee_window = Window.partitionBy("employee_id").orderBy(F.desc("pay_date"))
    return (
        deduplicated.withColumn(
            "pay_change", F.col("amount") - F.lead("amount").over(employee_window)
        )
        .withColumn("position", F.row_number().over(employee_window))
        .where("position = 1")
        .select("employee_id", "record_id", "pay_date", "amount", "pay_change")
    )


def monthly_totals_encrypted(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Sum pay per tenant and pay date, write the encrypted totals, and read them back."""
    out_dir = out_dir or new_scratch_path(spark, "monthly-totals")
    keyring = read_keyring(spark, data_dir)
    records = _read_salaries(spark, data_dir)
    totals = (
        with_amount(records, keyring, drop_keyless=True)
        .where("amount IS NOT NULL")
        .groupBy("secret_scope", "pay_date")
        .agg(F.count("*").alias("records"), F.sum("amount").alias("sealed_total"))
    )
    encrypted = encrypt(totals, ["sealed_total"], keyring.balanced_on(records))
    stored = Table(spark, f"{out_dir}/monthly_totals").replace(encrypted)
    return with_decrypted_number(
        stored, "sealed_total", "total_paid", "bigint", keyring
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median, the 90th and the 99th percentile of pay per date, across all tenants."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        with_amount(_read_salaries(spark, data_dir), read_keyring(spark, data_dir))
        .where("amount IS NOT NULL")
        .groupBy("pay_date")
        .agg(F.count("*").alias("amounts"), quantiles.alias("q"))
        .selectExpr("pay_date", "amounts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def _read_salaries(spark: SparkSession, data_dir: Folders, *columns: str) -> DataFrame:
    required_columns = ("secret_scope", "pay_date", "salary")
    return read_table(spark, data_dir, "payroll_archive", *required_columns, *columns)
