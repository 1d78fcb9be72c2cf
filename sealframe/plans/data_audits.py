"""Verify that stored values decrypt with the expected keys and no others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.cipher import is_well_formed, decrypt_from_base64
from sealframe.keys.keyring import KEY_COLUMN, Keyring, opened, read_keyring
from sealframe.plans.ciphertext import unpivot_protected_columns
from sealframe.plans.encryption import BOUND_ACCOUNT
from sealframe.protection.columns import decrypt
from sealframe.sources.inputs import Folders, read_table

_PROTECTION_STATUSES = ("missing", "decrypted", "not_sealed", "no_key", "failed")


def protection_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count null, decryptable, plaintext, missing-key and failed values per tenant and column.

    Values are pre-aggregated so that each distinct value is decrypted only once.
    """
    archive = read_table(spark, data_dir, "payroll_archive")
    value_counts = (
        unpivot_protected_columns(archive, "secret_scope")
        .groupBy("secret_scope", "column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    status_expr = (
        F.when(F.isnull("value"), "missing")
        .when(F.isnotnull(opened("value")), "decrypted")
        .when(~is_well_formed("value"), "not_sealed")
        .when(F.isnull(KEY_COLUMN), "no_key")
        .otherwise("failed")
    )
    return (
        read_keyring(spark, data_dir)
        .balanced_on(archive)
        .attach(value_counts)
        .withColumn("class", status_expr)
        .groupBy("secret_scope", "column_name")
        .agg(
            *(
                F.expr(f"sum(if(class = '{name}', copies, 0)) AS {name}")
                for name in _PROTECTION_STATUSES
            )
        )
    )


def scope_isolation_check(
    spark: SparkSession, data_dir: Folders, *, probing_scope: str = defaults.SCOPE
) -> DataFrame:
    """Check tenant isolation by counting successful salary decryptions per tenant.

    Each salary is tried with the tenant's own secrets, without its AAD, and with the secrets of
    `probing_scope`. For any other scope, `probe_keys` above 0 is a breach of tenant isolation.
    """
    archive = read_table(spark, data_dir, "payroll_archive")
    salary_counts = (
        archive.where("secret_scope IS NOT NULL")
        .groupBy("secret_scope", "salary")
        .agg(F.count("salary").alias("copies"))
    )
    decrypt_exprs = {
        "own_keys": opened("salary"),
        "without_aad": decrypt_from_base64("salary", f"{KEY_COLUMN}.dek"),
        "probe_keys": opened("salary", "_probe"),
    }
    success_counts = (
        F.expr(f"sum(nvl2({name}, copies, 0)) AS {name}") for name in decrypt_exprs
    )
    return (
        read_keyring(spark, data_dir)
        .balanced_on(archive)
        .attach(salary_counts)
        .withColumn("_probe", read_keyring(spark, data_dir, probing_scope).fixed_key())
        .withColumns(decrypt_exprs)
        .groupBy("secret_scope")
        .agg(F.sum("copies").alias("tried"), *success_counts)
    )


def check_bound_accounts(accounts: DataFrame, keyring: Keyring) -> DataFrame:
    """Verify the integrity of each account written by `encrypt_bound_accounts`.

    If a value was altered or copied from another row, `intact` is false and the account is null.
    """
    with_ciphertext = accounts.withColumn("sealed_account", F.col("bank_account"))
    return decrypt(with_ciphertext, [BOUND_ACCOUNT], keyring).selectExpr(
        "employee_id",
        "sealed_account",
        "bank_account IS NOT NULL AS intact",
        "bank_account",
    )
