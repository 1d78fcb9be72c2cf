"""Setup and maintenance of the key vault, wrapped secrets and scope grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.cipher import fingerprint
from sealframe.keys.grants import live_grants
from sealframe.keys.keyring import KEY_COLUMN, get_scope_statuses
from sealframe.keys.secrets import current_secrets
from sealframe.keys.store import KeyFolder, KeyStore
from sealframe.keys.vault import keks_in_force
from sealframe.sources.inputs import Folders, read_key_tables, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import MergedTable, Table


def key_vault_setup(
    spark: SparkSession, data_dir: Folders, *, out_dir: KeyFolder = None
) -> DataFrame:
    """Create a new environment's vault with an initial KEK for every key name in use.

    Overwrites any existing vault in `out_dir`. Returns the stored metadata, without key material.
    """
    store = KeyStore(spark, out_dir or new_scratch_path(spark, "keys"))
    store.create_vault()
    store.add_keks(
        read_table(spark, data_dir, "scope_secrets").selectExpr("kek_name AS key_name")
    )
    return store.metadata()


def active_keks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the active KEK's metadata for every key name, or nulls if no version is enabled."""
    vault = read_table(spark, data_dir, "key_vault").drop("key")
    key_names = vault.select("key_name").distinct()
    return key_names.join(keks_in_force(vault), "key_name", "left").select(
        "key_name", "id", "key_version", "key_type", "created_date"
    )


def unwrap_scope_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Unwrap each scope's secrets and return only its status and a fingerprint of the secrets."""
    scopes = get_scope_statuses(*read_key_tables(spark, data_dir))
    secrets = F.concat(f"{KEY_COLUMN}.dek", f"{KEY_COLUMN}.iv", f"{KEY_COLUMN}.aad")
    return scopes.select(
        "secret_scope", "status", fingerprint(secrets).alias("fingerprint")
    )


def provision_scope_keys(
    spark: SparkSession,
    data_dir: Folders,
    *,
    kek_name: str = defaults.KEK_NAME,
    grantee: str = defaults.GRANTEE,
    out_dir: KeyFolder = None,
) -> DataFrame:
    """Provision wrapped secrets and a READ grant for each scope that has data but no secrets.

    Returns the new secrets. Nothing is added unless `kek_name` has an active KEK.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    profiles = read_table(spark, data_dir, "employee_profiles", "secret_scope")
    archive = read_table(spark, data_dir, "payroll_archive", "secret_scope")
    new_secrets = store.provision(profiles.union(archive), kek_name, grantee)
    return new_secrets.select(
        "secret_scope", "secret_key", "kek_name", "kek_version", "string_value"
    )


def upsert_scope_secrets(
    spark: SparkSession,
    data_dir: Folders,
    *,
    deliveries: int = 2,
    out_dir: KeyFolder = None,
) -> DataFrame:
    """Upsert secret writes into a last-write-wins table of current secrets, and return it.

    Writes are merged in arrival order, in `deliveries` batches of equal id ranges, so a failure
    loses at most one batch of work. Stale or already merged writes have no effect.
    """
    out_dir = out_dir or new_scratch_path(spark, "secrets")
    table = MergedTable(Table(spark, f"{out_dir}/current_secrets"), current_secrets)
    secret_history = read_table(spark, data_dir, "scope_secrets")
    min_id, max_id = secret_history.selectExpr(
        "coalesce(min(put_id), 0)", "coalesce(max(put_id), 0)"
    ).first()
    ids_per_batch = (max_id - min_id) // deliveries + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        table.merge(
            secret_history.where(
                F.col("put_id").between(
                    start_id, min(start_id + ids_per_batch - 1, max_id)
                )
            )
        )
    value_cols = ("put_id", "string_value", "kek_name", "kek_version", "put_time")
    return table.read().select("secret_scope", "secret_key", *value_cols)


def upsert_scope_grants(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Apply all grants and revocations, and store the active grants on each scope's secrets."""
    out_dir = out_dir or new_scratch_path(spark, "grants")
    columns = ("secret_scope", "principal", "permission", "acl_id", "put_time")
    grants = live_grants(read_table(spark, data_dir, "scope_acls", *columns))
    return Table(spark, f"{out_dir}/live_grants").replace(grants)


ACTIVE_KEKS_SQL = """
SELECT names.key_name, id, key_version, key_type, created_date
FROM (SELECT DISTINCT key_name FROM key_vault) names
LEFT JOIN (
    SELECT * FROM key_vault WHERE key_enabled
    QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY created_date DESC, id DESC) = 1
) active USING (key_name)
"""

CURRENT_SECRETS_SQL = """
SELECT secret_scope, secret_key, put_id, string_value, kek_name, kek_version, put_time
FROM scope_secrets
QUALIFY row_number() OVER (
    PARTITION BY secret_scope, secret_key ORDER BY put_time DESC, put_id DESC) = 1
"""

LIVE_GRANTS_SQL = """
SELECT secret_scope, principal, permission, acl_id, put_time
FROM scope_acls
QUALIFY row_number() OVER (
    PARTITION BY secret_scope, principal ORDER BY put_time DESC, acl_id DESC) = 1
    AND permission <> 'NONE'
"""
