"""Search, aggregate, join and convert the archive directly on ciphertext.

The standard format is deterministic within a scope: equal plaintexts produce equal ciphertexts. A
search can therefore encrypt its value once per scope instead of decrypting the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.cipher import decode_well_formed, is_well_formed
from sealframe.keys.keyring import read_keyring, encrypt_standard_format
from sealframe.operators.joins import join, lookup_join
from sealframe.operators.tuning import evaluate_once
from sealframe.protection.columns import NoKey, Nonce, decrypt, encrypt
from sealframe.session import run_concurrently
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.schemas import PROTECTED_COLUMNS
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table


def unpivot_protected_columns(archive: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per record and protected column, with its `column_name` and stored `value`."""
    return archive.unpivot(
        list(id_cols), list(PROTECTED_COLUMNS), "column_name", "value"
    )


def ciphertext_equality_search(
    spark: SparkSession,
    data_dir: Folders,
    *,
    search_value: str = "G4",
    column: str = "pay_grade",
) -> DataFrame:
    """Find records across all tenants where a protected column matches `search_value`."""
    ciphertext = encrypt_standard_format(F.lit(search_value)).alias(column)
    lookup = evaluate_once(
        read_keyring(spark, data_dir).keys.select("secret_scope", ciphertext), column
    )
    output_cols = ("record_id", "employee_id", "secret_scope", "pay_date")
    archive = read_table(spark, data_dir, "payroll_archive", *output_cols, column)
    return lookup_join(archive, lookup, ["secret_scope", column], "semi").select(
        *output_cols
    )


def ciphertext_group_count(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count records and employees per tenant and pay grade, decrypting only the grade labels.

    Records are pre-aggregated on ciphertext, so each grade is decrypted once per employee.
    """
    group_cols = ["secret_scope", "pay_grade"]
    archive = read_table(spark, data_dir, "payroll_archive", *group_cols, "employee_id")
    counts = archive.dropna(subset=group_cols).groupBy(archive.columns).count()
    decrypted = decrypt(
        counts, ["pay_grade"], read_keyring(spark, data_dir).balanced_on(archive)
    )
    return (
        evaluate_once(decrypted, "pay_grade")
        .where("pay_grade IS NOT NULL")
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def ciphertext_account_join(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join payments to account owners on ciphertext to detect pay sent to another employee."""
    join_keys = ["secret_scope", "bank_account"]
    profiles = read_table(
        spark, data_dir, "employee_profiles", "employee_id", *join_keys
    ).dropna()
    keyring = read_keyring(spark, data_dir)
    encrypted = encrypt(profiles, ["bank_account"], keyring, Nonce.STORED, NoKey.DROP)
    owners = evaluate_once(encrypted, "bank_account")
    payments = read_table(
        spark, data_dir, "payroll_archive", "record_id", "employee_id", *join_keys
    )
    return join(
        payments, owners.withColumnRenamed("employee_id", "owner_id"), join_keys
    ).selectExpr(
        "record_id",
        "owner_id",
        "employee_id AS paid_id",
        "owner_id <=> employee_id AS same_employee",
    )


def shared_account_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find bank accounts shared by multiple employees of a tenant, without encryption keys."""
    return (
        read_table(spark, data_dir, "payroll_archive")
        .where(F.isnotnull("secret_scope") & is_well_formed("bank_account"))
        .groupBy("secret_scope", "bank_account")
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            F.count("*").alias("records"),
            F.min("pay_date").alias("first_paid"),
            F.max("pay_date").alias("last_paid"),
        )
        .where("employees >= 2")
    )


def ciphertext_to_binary(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write the archive with binary instead of base64 ciphertext, and report the bytes saved.

    No key is needed, and `decrypt` handles `binary_archive` the same way as base64 text. Malformed
    values become null in `binary_archive` and are quarantined unchanged in `set_aside`. The added
    `text_bytes` column holds each value's original length.
    """
    out_dir = out_dir or new_scratch_path(spark, "binary-archive")
    archive = read_table(spark, data_dir, "payroll_archive")
    binary_exprs = {
        name: F.when(is_well_formed(name), decode_well_formed(name))
        for name in PROTECTED_COLUMNS
    }
    text_lengths = F.struct(
        *(F.octet_length(name).alias(name) for name in PROTECTED_COLUMNS)
    )
    converted = archive.withColumns({**binary_exprs, "text_bytes": text_lengths})
    malformed = unpivot_protected_columns(archive, "record_id").where(
        ~is_well_formed("value")
    )
    stored, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/binary_archive").replace(converted),
        lambda: Table(spark, f"{out_dir}/set_aside").replace(malformed),
    )
    stack_args = ", ".join(
        f"'{c}', text_bytes.{c}, octet_length({c})" for c in PROTECTED_COLUMNS
    )
    stack_sql = (
        f"stack({len(PROTECTED_COLUMNS)}, {stack_args}) AS (column_name, before, after)"
    )
    return (
        stored.selectExpr("pay_date", stack_sql)
        .groupBy("pay_date", "column_name")
        .agg(
            F.expr("count(after) AS converted"),
            F.expr("count(before) - count(after) AS set_aside"),
            F.expr("sum(nvl2(after, before, 0)) AS text_bytes"),
            F.expr("sum(nvl(after, 0)) AS binary_bytes"),
        )
    )


# Shared CTEs that expose all stored values and the subset that is well-formed ciphertext.
STORED_VALUES_SQL = """
WITH stored_values AS (
    SELECT *, replace(replace(value, chr(13), ''), chr(10), '') AS line
    FROM payroll_archive
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (salary, pay_grade, bank_account, pay_note))
), decoded_values AS (
    SELECT *, CASE WHEN length(line) >= 40 AND regexp_full_match(
        line, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
    ) THEN from_base64(line) END AS bytes
    FROM stored_values
), sealed_values AS (
    SELECT * FROM decoded_values WHERE bytes IS NOT NULL
)"""

SHARED_ACCOUNT_GROUPS_SQL = f"""{STORED_VALUES_SQL}
SELECT secret_scope, value AS bank_account, count(DISTINCT employee_id) AS employees,
       count(*) AS records, min(pay_date) AS first_paid, max(pay_date) AS last_paid
FROM sealed_values
WHERE column_name = 'bank_account' AND secret_scope IS NOT NULL
GROUP BY secret_scope, value
HAVING count(DISTINCT employee_id) >= 2
"""

BINARY_SAVINGS_SQL = f"""{STORED_VALUES_SQL}
SELECT pay_date, column_name, count(bytes) AS converted, count(value) - count(bytes) AS set_aside,
       coalesce(sum(length(value)) FILTER (bytes IS NOT NULL), 0)::BIGINT AS text_bytes,
       coalesce(sum(octet_length(bytes)), 0)::BIGINT AS binary_bytes
FROM decoded_values
GROUP BY pay_date, column_name
"""
