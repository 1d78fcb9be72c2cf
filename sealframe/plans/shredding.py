"""Offboard tenants by crypto-shredding: destroying their secrets instead of rewriting data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.keys.grants import NO_PERMISSION, get_latest_acl_entries
from sealframe.keys.keyring import Keyring, opened
from sealframe.keys.store import KeyFolder, KeyStore
from sealframe.operators.joins import lookup_join
from sealframe.sources.inputs import Folders, read_table, get_table_location
from sealframe.sources.scratch import materialize
from sealframe.sources.tables import Table

log = logging.getLogger(__name__)


def crypto_shred_scopes(
    spark: SparkSession, data_dir: Folders, *, out_dir: KeyFolder = None
) -> DataFrame:
    """Make offboarded tenants' records unreadable by deleting their secrets; no data is rewritten.

    A tenant is offboarded if all grants on its scope were revoked. For each such scope, the result
    reports how many salaries decrypt before and after shredding. `dek_survives` flags scopes whose
    DEK is also held by a remaining scope.

    No file in the output table contains a shredded secret: an `out_dir` that has one, even in an
    earlier version, is rejected. Shredding is complete only once you have destroyed the input
    `scope_secrets` table, whose location is logged, and its backups.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    secret_versions = store.secrets.read()
    vault = store.vault.read()
    offboarded_scopes = materialize(_find_offboarded_scopes(store.acls.read()))
    _check_no_retained_secrets(store.secrets, offboarded_scopes)
    removed_secrets = lookup_join(
        secret_versions, offboarded_scopes, "secret_scope", "semi"
    )
    retained_secrets = lookup_join(
        secret_versions, offboarded_scopes, "secret_scope", "anti"
    ).select(secret_versions.columns)
    keyring_before = Keyring.unwrap(removed_secrets, vault)
    keyring_after = Keyring.unwrap(store.secrets.replace(retained_secrets), vault)
    log.warning(
        "to finish shredding, destroy %s",
        get_table_location(spark, data_dir, "scope_secrets"),
    )

    archive = read_table(spark, data_dir, "payroll_archive", "secret_scope", "salary")
    removed_counts = removed_secrets.groupBy("secret_scope").agg(
        F.count("*").alias("puts_removed")
    )
    return (
        offboarded_scopes.join(removed_counts, "secret_scope", "left")
        .join(
            _count_decryptable_records(
                archive, offboarded_scopes, keyring_before, keyring_after
            ),
            "secret_scope",
            "left",
        )
        .join(
            _find_surviving_deks(keyring_before, keyring_after), "secret_scope", "left"
        )
        .fillna(0)
        .fillna(False)
    )


def _check_no_retained_secrets(secrets: Table, scopes: DataFrame) -> None:
    if not lookup_join(
        secrets.read_every_version(), scopes, "secret_scope", "semi"
    ).isEmpty():
        raise ValueError(
            f"{secrets.location} would keep shredded secrets; choose a new out_dir"
        )


def _find_offboarded_scopes(acls: DataFrame) -> DataFrame:
    return (
        get_latest_acl_entries(acls.drop("put_by"))
        .groupBy("secret_scope")
        .agg(F.every(F.col("permission") == NO_PERMISSION).alias("offboarded"))
        .where("offboarded")
        .select("secret_scope")
    )


def _count_decryptable_records(
    archive: DataFrame,
    scopes: DataFrame,
    keyring_before: Keyring,
    keyring_after: Keyring,
) -> DataFrame:
    """Count the records in each given scope, and how many salaries each keyring can decrypt."""
    return (
        keyring_after.beside(keyring_before.keys_as("_before"))
        .balanced_on(archive)
        .attach(lookup_join(archive, scopes, "secret_scope", "semi"))
        .groupBy("secret_scope")
        .agg(
            F.count("*").alias("records"),
            F.count(opened("salary", "_before")).alias("readable_before"),
            F.count(opened("salary")).alias("readable_after"),
        )
    )


def _find_surviving_deks(
    shredded_keyring: Keyring, retained_keyring: Keyring
) -> DataFrame:
    retained_fingerprints = (
        retained_keyring.dek_fingerprints().select("fingerprint").distinct()
    )
    shared_deks = shredded_keyring.dek_fingerprints().join(
        retained_fingerprints, "fingerprint", "semi"
    )
    return shared_deks.selectExpr("secret_scope", "true AS dek_survives")
