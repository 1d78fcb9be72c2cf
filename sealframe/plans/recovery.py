"""Recover salaries that are well-formed ciphertext but no longer decrypt in their own scope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.cipher import (
    decode_well_formed,
    is_well_formed,
    extract_iv,
    decrypt_from_base64,
)
from sealframe.keys.keyring import KEY_COLUMN, Keyring, opened, read_keyring
from sealframe.keys.secrets import UNWRAPPED_COLUMN, unwrap_with_any
from sealframe.operators.joins import join, lookup_join
from sealframe.operators.tuning import evaluate_once
from sealframe.protection.columns import NoKey, encrypt
from sealframe.sources.inputs import Folders, read_key_tables, read_table
from sealframe.sources.scratch import materialize, new_scratch_path
from sealframe.sources.tables import Table

_CIPHERTEXT_JOIN_KEYS = ["secret_scope", "salary"]


def recover_with_past_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Recover undecryptable salaries by trying every DEK and AAD in their scope's history.

    Disabled KEKs are also used to unwrap historical secrets, but are not re-enabled.
    """
    secret_versions, vault = read_key_tables(spark, data_dir)
    archive = read_table(spark, data_dir, "payroll_archive")
    undecryptable = _find_undecryptable_salaries(
        archive, Keyring.unwrap(secret_versions, vault)
    )
    return _decrypt_with_past_keys(undecryptable, secret_versions, vault).selectExpr(
        "record_id", "secret_scope", "text IS NOT NULL AS recovered", "text AS salary"
    )


def reseal_recovered_salaries(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write the archive, re-encrypting salaries that need a historical key with the current key.

    These salaries then no longer depend on historical secrets. Salaries in unusable scopes and all
    other values are unchanged. Returns the changed records with their `new_salary`.
    """
    out_dir = out_dir or new_scratch_path(spark, "resealed-archive")
    secret_versions, vault = read_key_tables(spark, data_dir)
    archive = read_table(spark, data_dir, "payroll_archive")
    keyring = Keyring.unwrap(secret_versions, vault)
    undecryptable = _find_undecryptable_salaries(archive, keyring)
    recovered = _decrypt_with_past_keys(undecryptable, secret_versions, vault).where(
        "text IS NOT NULL"
    )
    encrypted = encrypt(
        recovered, ["text"], keyring.balanced_on(undecryptable), no_key=NoKey.DROP
    )
    changes = materialize(
        encrypted.selectExpr("record_id", "secret_scope", "text AS new_salary")
    )

    updated = lookup_join(archive, changes.drop("secret_scope"), "record_id")
    updated = updated.withColumn("salary", F.coalesce("new_salary", "salary"))
    Table(spark, f"{out_dir}/payroll_archive").replace(updated.select(archive.columns))
    return changes


def trace_misfiled_records(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find records that were encrypted with another tenant's secrets, and identify that tenant.

    Ciphertext in the existing format starts with its scope's IV, so candidates are found by joining
    on the IV instead of trying every key. Scopes with identical secrets are grouped and tried once.
    """
    keyring = read_keyring(spark, data_dir)
    undecryptable = _find_undecryptable_salaries(
        read_table(spark, data_dir, "payroll_archive"), keyring
    )
    scopes_by_key = keyring.keys.groupBy(KEY_COLUMN).agg(
        F.min("secret_scope").alias("first_scope"), F.count("*").alias("scopes")
    )
    candidates = join(
        undecryptable.withColumn("iv", extract_iv(decode_well_formed("salary"))),
        scopes_by_key.withColumn("iv", F.col(f"{KEY_COLUMN}.iv")),
        "iv",
    )
    return (
        candidates.where(F.isnotnull(opened("salary")))
        .groupBy("record_id", "secret_scope")
        .agg(
            F.min("first_scope").alias("true_scope"),
            F.sum("scopes").alias("fitting_scopes"),
        )
    )


def _find_undecryptable_salaries(archive: DataFrame, keyring: Keyring) -> DataFrame:
    """Return records whose salary is well-formed ciphertext but fails to decrypt in their scope."""
    records = archive.select("record_id", *_CIPHERTEXT_JOIN_KEYS)
    is_undecryptable = F.when(F.isnull(opened("salary")), is_well_formed("salary"))
    return materialize(
        keyring.attach(records).where(is_undecryptable).select(records.columns)
    )


def _decrypt_with_past_keys(
    undecryptable: DataFrame, secret_versions: DataFrame, vault: DataFrame
) -> DataFrame:
    """Add the decrypted salary as `text`, trying every DEK and AAD pair in the scope's history.

    Only secrets of the affected scopes are unwrapped, and duplicate ciphertexts are tried once.
    """
    affected_scopes = undecryptable.select("secret_scope").distinct()
    history = lookup_join(secret_versions, affected_scopes, "secret_scope", "semi")
    candidates = undecryptable.select(_CIPHERTEXT_JOIN_KEYS).distinct()
    for secret_key in ("dek", "aad"):
        unwrapped = unwrap_with_any(
            history.where(F.col("secret_key") == secret_key), vault
        )
        unwrapped = (
            unwrapped.select("secret_scope", F.col(UNWRAPPED_COLUMN).alias(secret_key))
            .dropna()
            .distinct()
        )
        candidates = join(candidates, unwrapped, "secret_scope", source=undecryptable)
    decrypted = candidates.select(
        *_CIPHERTEXT_JOIN_KEYS,
        decrypt_from_base64("salary", "dek", F.col("aad")).alias("text"),
    )
    return lookup_join(
        undecryptable,
        evaluate_once(decrypted, "text").dropna().distinct(),
        _CIPHERTEXT_JOIN_KEYS,
    )
