"""Key audits: vault health, key reuse and age, blast radius, and leak detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealframe.functions.cipher import fingerprint
from sealframe.keys.keyring import Keyring, read_keyring
from sealframe.keys.leaks import find_leaks, redact_statement
from sealframe.keys.secrets import UNWRAPPED_COLUMN, current_secrets, unwrap_with_any
from sealframe.keys.vault import keks_in_force
from sealframe.operators.joins import join, lookup_join
from sealframe.plans.key_admin import ACTIVE_KEKS_SQL, CURRENT_SECRETS_SQL
from sealframe.session import run_concurrently
from sealframe.sources.inputs import Folders, read_key_tables, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table


def key_vault_health(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Validate the vault against the current secrets, without unwrapping any.

    For each key name, reports missing or multiple enabled rows, duplicate versions, key material
    shared with another row, and secrets left `off_version` by an incomplete rotation.
    """
    secret_history, vault = read_key_tables(spark, data_dir)
    vault = vault.withColumn("key", fingerprint("key"))
    vault_stats = (
        vault.withColumn("uses", F.count("*").over(Window.partitionBy("key")))
        .groupBy("key_name")
        .agg(
            F.count("*").alias("vault_rows"),
            F.count_if("key_enabled").alias("enabled_rows"),
            F.expr("count(DISTINCT key_version) < count(*) AS repeated_version"),
            F.expr("max(uses) > 1 AS shared_key"),
        )
    )
    secret_stats = (
        current_secrets(secret_history.drop("string_value"))
        .groupBy(F.col("kek_name").alias("key_name"), "kek_version")
        .agg(F.count("*").alias("secrets"))
        .join(
            keks_in_force(vault).select("key_name", "key_version"), "key_name", "left"
        )
        .groupBy("key_name")
        .agg(
            F.sum("secrets").alias("secrets"),
            F.expr("sum(if(kek_version = key_version, 0, secrets)) AS off_version"),
        )
    )
    return vault_stats.join(secret_stats, "key_name", "full").fillna(0).fillna(False)


def shared_dek_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find tenants that share a data key, even when their wrapped copies of it differ."""
    deks = read_keyring(spark, data_dir).dek_fingerprints()
    groups = deks.groupBy("fingerprint").agg(
        F.min("secret_scope").alias("first_scope"), F.count("*").alias("group_size")
    )
    return lookup_join(
        deks, groups.where("group_size > 1"), "fingerprint", "inner"
    ).drop("fingerprint")


def data_key_ages(
    spark: SparkSession, data_dir: Folders, *, max_age_days: int = 730
) -> DataFrame:
    """Report when each usable scope's data key was first written and whether rotation is `overdue`.

    The latest write time doesn't give the key's age, because KEK rotation rewrites the same data
    key. The full history is therefore unwrapped to find the earliest write of the current key.
    """
    secret_history, vault = read_key_tables(spark, data_dir)
    dek_cols = ["secret_scope", "fingerprint"]
    dek_history = (
        unwrap_with_any(secret_history.where("secret_key = 'dek'"), vault)
        .withColumn("fingerprint", fingerprint(UNWRAPPED_COLUMN))
        .groupBy(dek_cols)
        .agg(F.min("put_time").alias("in_use_since"), F.count("*").alias("puts"))
    )
    current_deks = Keyring.unwrap(secret_history, vault).dek_fingerprints()
    cutoff = F.current_timestamp() - F.make_dt_interval(hours=F.lit(24 * max_age_days))
    is_overdue = F.col("in_use_since") < cutoff
    return (
        current_deks.join(dek_history, dek_cols)
        .drop("fingerprint")
        .withColumn("overdue", is_overdue)
    )


def kek_impact_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the tenants, records and employees that a leak of each KEK version would expose.

    KEK rotation leaves data keys unchanged, so this includes every scope the version ever wrapped.
    """
    kek_cols = ["kek_name", "kek_version"]
    secret_history = read_table(spark, data_dir, "scope_secrets").drop("string_value")
    deks = secret_history.where("secret_key = 'dek'")
    historical_scopes = deks.select(*kek_cols, "secret_scope").distinct()
    archive = read_table(
        spark, data_dir, "payroll_archive", "secret_scope", "employee_id"
    )
    record_counts = archive.groupBy(archive.columns).agg(F.count("*").alias("records"))
    exposure_counts = (
        join(record_counts, historical_scopes, "secret_scope", source=archive)
        .groupBy(kek_cols)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )
    current_counts = (
        current_secrets(deks).groupBy(kek_cols).agg(F.count("*").alias("scopes_now"))
    )
    historical_counts = historical_scopes.groupBy(kek_cols).agg(
        F.count("*").alias("scopes_ever")
    )
    return (
        historical_counts.join(current_counts, kek_cols, "left")
        .join(exposure_counts, kek_cols, "left")
        .fillna(0)
    )


def key_leak_scan(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Find KEKs and data keys, current or past, that were pasted into logged SQL statements.

    Returns the matching statements, redacted. Writes a redacted copy of the full log to
    `access_log`, and the vault ids and scopes to rotate to `leaked_keys`. Matches keys by digest.
    """
    out_dir = out_dir or new_scratch_path(spark, "leak-scan")
    access_log = read_table(spark, data_dir, "access_log")
    hits, leaked_keys = find_leaks(access_log, *read_key_tables(spark, data_dir))
    redacted_log = lookup_join(access_log, hits, "log_id").withColumn(
        "sql_text", redact_statement()
    )
    leaked_keys = leaked_keys.select("vault_id", "secret_scope")
    stored_log, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/access_log").replace(
            redacted_log.select(access_log.columns)
        ),
        lambda: Table(spark, f"{out_dir}/leaked_keys").replace(leaked_keys.distinct()),
    )
    return (
        lookup_join(
            stored_log.select("log_id", "principal", "sql_text"),
            hits,
            "log_id",
            "inner",
        )
        .selectExpr(
            "log_id",
            "principal",
            "size(filter(hits, hit -> hit.is_kek)) AS kek_hits",
            "size(filter(hits, hit -> NOT hit.is_kek)) AS dek_hits",
            "sql_text AS redacted_text",
        )
        .distinct()
    )


KEY_VAULT_HEALTH_SQL = f"""
WITH active AS ({ACTIVE_KEKS_SQL}), secrets AS ({CURRENT_SECRETS_SQL}), names AS (
    SELECT key_name AS name FROM key_vault UNION SELECT kek_name FROM secrets
)
SELECT name AS key_name,
       (SELECT count(*) FROM key_vault WHERE key_name = name) AS vault_rows,
       (SELECT count(*) FROM key_vault WHERE key_name = name AND key_enabled) AS enabled_rows,
       EXISTS (FROM key_vault a JOIN key_vault b USING (key_name, key_version)
               WHERE a.key_name = name AND a.id <> b.id) AS repeated_version,
       EXISTS (FROM key_vault a JOIN key_vault b USING (key)
               WHERE a.key_name = name AND a.id <> b.id) AS shared_key,
       (SELECT count(*) FROM secrets WHERE kek_name = name) AS secrets,
       (SELECT count(*) FROM secrets LEFT JOIN active ON kek_name = active.key_name
        WHERE kek_name = name AND kek_version IS DISTINCT FROM key_version) AS off_version
FROM names
"""

KEK_IMPACT_SQL = f"""
WITH ever AS (
    SELECT DISTINCT kek_name, kek_version, secret_scope FROM scope_secrets WHERE secret_key = 'dek'
), current_deks AS (
    SELECT * FROM ({CURRENT_SECRETS_SQL}) WHERE secret_key = 'dek'
)
SELECT kek_name, kek_version, count(DISTINCT secret_scope) AS scopes_ever,
       count(DISTINCT put_id) AS scopes_now, count(record_id) AS records,
       count(DISTINCT employee_id) AS employees
FROM ever
LEFT JOIN current_deks USING (kek_name, kek_version, secret_scope)
LEFT JOIN payroll_archive USING (secret_scope)
GROUP BY kek_name, kek_version
"""
