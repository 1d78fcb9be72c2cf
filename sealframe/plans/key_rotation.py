"""Rotation of KEKs, which leaves the data unchanged, and of data keys, which re-encrypts it."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.cipher import decrypt_from_base64
from sealframe.keys.rotation import repair_secrets, rotate
from sealframe.keys.secrets import current_secrets, unwrap, wrap_secrets
from sealframe.keys.store import KeyFolder, KeyStore
from sealframe.keys.vault import METADATA_COLUMNS, enabled_keks, keks_in_force
from sealframe.operators.joins import lookup_join
from sealframe.protection.rekeying import replace_data_keys, verify_rekeying
from sealframe.sources.inputs import Folders, get_working_copy
from sealframe.sources.schemas import PROTECTED_COLUMNS

log = logging.getLogger(__name__)


def kek_rotation_job(
    spark: SparkSession, data_dir: Folders, *, out_dir: KeyFolder = None
) -> DataFrame:
    """Rotate every KEK: add a version, re-wrap its secrets, and disable the older versions.

    Returns the updated vault metadata, with the number of secrets re-wrapped by each KEK version.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    previous_secrets = store.secrets.read()
    rotate(store)
    rewrapped_counts = (
        store.secrets.read()
        .where(_is_put_after(previous_secrets))
        .groupBy(
            F.col("kek_name").alias("key_name"),
            F.col("kek_version").alias("key_version"),
        )
        .agg(F.count("*").alias("rewrapped"))
    )
    report = store.metadata().join(
        rewrapped_counts, ["key_name", "key_version"], "left"
    )
    return report.select(*METADATA_COLUMNS, "rewrapped").fillna({"rewrapped": 0})


def kek_rotation_resume(
    spark: SparkSession, data_dir: Folders, *, out_dir: KeyFolder = None
) -> DataFrame:
    """Complete or roll back interrupted rotations, and return the outcome for each secret."""
    return repair_secrets(KeyStore.copy_of(spark, data_dir, out_dir))


def rewrap_scope_secrets(
    spark: SparkSession,
    data_dir: Folders,
    *,
    kek_name: str = defaults.KEK_NAME,
    out_dir: KeyFolder = None,
) -> DataFrame:
    """Re-wrap each secret with the active KEK of `kek_name`, if its own active KEK can unwrap it.

    Returns all current secrets after the update, with `moved` marking those that were re-wrapped.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    previous_secrets = store.secrets.read()
    active_keks = keks_in_force(store.vault.read())
    unwrapped = unwrap(current_secrets(previous_secrets), active_keks)
    target_kek_name = (
        active_keks.where(F.col("key_name") == kek_name).select("key_name").scalar()
    )
    store.put_secrets(
        wrap_secrets(unwrapped.withColumn("kek_name", target_kek_name), active_keks)
    )
    return current_secrets(store.secrets.read()).select(
        "secret_scope",
        "secret_key",
        _is_put_after(previous_secrets).alias("moved"),
        "kek_name",
        "kek_version",
        "string_value",
    )


def disable_superseded_keks(
    spark: SparkSession, data_dir: Folders, *, out_dir: KeyFolder = None
) -> DataFrame:
    """Disable the KEK versions that a rotation left enabled, once no current secret needs them.

    Returns the updated vault metadata, with `changed` marking the rows that this run disabled.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    vault = store.vault.read()
    superseded_keks = enabled_keks(vault).join(
        keks_in_force(vault).select("id"), "id", "anti"
    )
    candidates = superseded_keks.selectExpr("key_name AS kek_name", "id", "key")
    secret_kek_pairs = lookup_join(
        current_secrets(store.secrets.read()), candidates, "kek_name", "inner"
    )
    in_use_ids = (
        secret_kek_pairs.where(decrypt_from_base64("string_value", "key").isNotNull())
        .select("id")
        .distinct()
    )
    store.disable_keks(superseded_keks.join(in_use_ids, "id", "anti"))

    return (
        store.metadata()
        .join(vault.selectExpr("id", "key_enabled AS was_enabled"), "id")
        .selectExpr(
            "id",
            "key_name",
            "key_version",
            "key_enabled",
            "key_enabled != was_enabled AS changed",
        )
    )


def dek_rotation_reencrypt(
    spark: SparkSession,
    data_dir: Folders,
    *,
    out_dir: KeyFolder = None,
    on_step: Callable[[str], None] = log.info,
) -> DataFrame:
    """Rotate every usable scope's secrets and re-encrypt the archive with random IVs.

    The new secrets and archive are committed to `out_dir` atomically, so an interrupted run is safe
    to retry. Each completed run is a separate rotation. Values that fail to decrypt are left
    unchanged. The result verifies each stored record: how many of its values decrypt with the new
    secrets, its salary, and whether any value still decrypts with the old secrets.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    archive = get_working_copy(spark, data_dir, "payroll_archive", store.location)
    old_keyring = store.keyring()
    replace_data_keys(store, old_keyring.keys, archive, PROTECTED_COLUMNS, on_step)
    return verify_rekeying(
        archive.read(), PROTECTED_COLUMNS, store.keyring(), old_keyring
    ).selectExpr(
        "record_id",
        "opens_new AS reencrypted",
        "salary",
        "opens_old > 0 AS old_key_opens",
    )


def _is_put_after(previous_secrets: DataFrame) -> Column:
    """Check whether a row was written after `previous_secrets`; ids increase monotonically."""
    return F.col("put_id") > previous_secrets.agg(F.max("put_id")).scalar()
