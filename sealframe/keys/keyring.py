"""Keyrings: the unwrapped secrets of all usable scopes, as a lazy plan that is joined to the data.

Secrets are unwrapped once per scope, not per value, and are passed to the cipher only as columns.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.functions.cipher import (
    ColumnOrName,
    fingerprint,
    encrypt_to_base64,
    decrypt_from_base64,
)
from sealframe.functions.nonces import iv_key
from sealframe.keys.secrets import SECRET_BYTES, UNWRAPPED_COLUMN, unwrap
from sealframe.keys.vault import keks_in_force
from sealframe.operators.joins import shuffle_lookup_join
from sealframe.operators.tuning import (
    get_broadcast_threshold,
    is_broadcastable,
    repartition_if_small,
)
from sealframe.sources.inputs import Folders, read_key_tables

# The column that holds a scope's secrets, a struct of the binary fields dek, iv and aad.
KEY_COLUMN = "_key"

# Config key for the maximum number of scope keys to broadcast, and its default (about 65 MB).
BROADCAST_KEYS_SETTING = "spark.sealframe.maxBroadcastKeys"
_DEFAULT_BROADCAST_KEYS = "500000"


@dataclass(frozen=True)
class Keyring:
    """The keys used to encrypt and decrypt rows.

    `keys` has one row per usable `secret_scope`, with its `KEY_COLUMN`. Data rows are joined to
    their key on `secret_scope`, unless `fixed_scope` is set, in which case all rows use its key.
    The other fields only tune the join. `scopes` is a superset of the scopes in `keys` and can be
    counted without unwrapping any secrets. For `source`, see `balanced_on`.
    """

    keys: DataFrame
    scopes: DataFrame
    fixed_scope: str | None = None
    source: DataFrame | None = None

    @classmethod
    def unwrap(
        cls, puts: DataFrame, vault: DataFrame, scope: str | None = None
    ) -> "Keyring":
        """Build a keyring for all scopes, or for one fixed scope.

        A scope is usable if its three current secrets can be unwrapped with the active KEK for
        their `kek_name` and have the expected lengths.
        """
        if scope is not None:
            puts = puts.where(F.col("secret_scope") == scope)
        secrets = unwrap(_get_current_secrets_by_scope(puts), keks_in_force(vault))
        keys = secrets.groupBy("secret_scope").agg(
            _build_validated_key().alias(KEY_COLUMN)
        )
        return cls(
            keys.where(F.isnotnull(KEY_COLUMN)), puts.select("secret_scope"), scope
        )

    def attach(self, df: DataFrame, drop_keyless: bool = False) -> DataFrame:
        """Add `KEY_COLUMN` to each row.

        Rows without a usable scope get a null key, or are dropped if `drop_keyless` is set. The
        result is evenly partitioned across cores, ready for encryption or decryption.
        """
        source = df if self.source is None else self.source
        if self.fixed_scope is not None:
            keyed_df = repartition_if_small(df, source).withColumn(
                KEY_COLUMN, self.fixed_key()
            )
            return keyed_df.where(F.isnotnull(KEY_COLUMN)) if drop_keyless else keyed_df
        join_type = "inner" if drop_keyless else "left"
        if self.fits_broadcast():
            return repartition_if_small(df, source).join(
                F.broadcast(self.keys), "secret_scope", join_type
            )
        return shuffle_lookup_join(df, self.keys, "secret_scope", join_type, source)

    def fits_broadcast(self) -> bool:
        """Check whether there are few enough scopes to broadcast their keys."""
        if get_broadcast_threshold(self.keys) < 0:
            return False
        max_keys = self.keys.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, _DEFAULT_BROADCAST_KEYS
        )
        scope_count_df = self.scopes.agg(F.approx_count_distinct("secret_scope"))
        return is_broadcastable(self.keys) or scope_count_df.first()[0] <= int(max_keys)

    def fixed_key(self) -> Column:
        """Return the fixed scope's key as a scalar subquery, null if the scope isn't usable."""
        return self.keys.select(KEY_COLUMN).scalar()

    def balanced_on(self, source: DataFrame) -> "Keyring":
        """Make `attach` estimate size and scope skew from an expensive input's source table."""
        return replace(self, source=source)

    def beside(self, per_scope_df: DataFrame) -> "Keyring":
        """Make `attach` also add the columns of a one-row-per-scope table in the same join."""
        combined = self.keys.unionByName(per_scope_df, allowMissingColumns=True)
        # Union and aggregate instead of an outer join, so Spark can still estimate the size.
        agg_exprs = [
            F.expr(f"first({c}, true) AS {c}")
            for c in combined.columns
            if c != "secret_scope"
        ]
        scopes = self.scopes.union(per_scope_df.select("secret_scope"))
        return replace(
            self, keys=combined.groupBy("secret_scope").agg(*agg_exprs), scopes=scopes
        )

    def keys_as(self, name: str) -> DataFrame:
        """Return the keys with the key column renamed, to pass to another keyring's `beside`."""
        return self.keys.withColumnRenamed(KEY_COLUMN, name)

    def dek_fingerprints(self) -> DataFrame:
        """Return each `secret_scope` with the `fingerprint` of its data key."""
        return self.keys.select(
            "secret_scope", fingerprint(f"{KEY_COLUMN}.dek").alias("fingerprint")
        )

    def with_iv_keys(self) -> "Keyring":
        """Add an `iv_key` field to every key, for deriving deterministic IVs."""
        key = F.col(KEY_COLUMN)
        extended_key = key.withField("iv_key", iv_key(key["dek"]))
        return replace(self, keys=self.keys.withColumn(KEY_COLUMN, extended_key))


def read_keyring(
    spark: SparkSession, data_dir: Folders, scope: str | None = None
) -> Keyring:
    """Build a keyring from the `scope_secrets` and `key_vault` tables in a data directory."""
    return Keyring.unwrap(*read_key_tables(spark, data_dir), scope)


def get_scope_statuses(puts: DataFrame, vault: DataFrame) -> DataFrame:
    """Return each `secret_scope` with its current `put_ids`, `status` and nullable `KEY_COLUMN`.

    The status is the first that applies: 'incomplete', 'no_active_kek', 'unwrap_failed', 'usable'.
    """
    scopes = (
        unwrap(_get_current_secrets_by_scope(puts), keks_in_force(vault))
        .groupBy("secret_scope")
        .agg(
            _pivot_secrets("put_id").alias("put_ids"),
            _build_validated_key().alias(KEY_COLUMN),
            F.expr("every(put_id IS NOT NULL) AS complete"),
            F.expr("every(tried_version IS NOT NULL) AS has_keks"),
        )
    )
    status = f"""CASE WHEN NOT complete THEN 'incomplete'
                      WHEN NOT has_keks THEN 'no_active_kek'
                      WHEN {KEY_COLUMN} IS NULL THEN 'unwrap_failed'
                      ELSE 'usable' END"""
    return scopes.selectExpr(
        "secret_scope", "put_ids", f"{status} AS status", KEY_COLUMN
    )


def opened(column: str, key_column: str = KEY_COLUMN) -> Column:
    """Decrypt a base64 ciphertext column with an attached key, returning null on failure."""
    return decrypt_from_base64(
        column, F.col(f"{key_column}.dek"), F.col(f"{key_column}.aad")
    )


def encrypt_standard_format(plaintext: ColumnOrName) -> Column:
    """Encrypt a string in the existing format, using the attached key's DEK, fixed IV and AAD."""
    return encrypt_to_base64(
        plaintext,
        f"{KEY_COLUMN}.dek",
        F.col(f"{KEY_COLUMN}.aad"),
        F.col(f"{KEY_COLUMN}.iv"),
    )


def _get_current_secrets_by_scope(puts: DataFrame) -> DataFrame:
    """Return each scope's current dek, iv and aad as three rows, with nulls for missing secrets.

    The rows stay partitioned by scope, so assembling a key never shuffles unwrapped secrets.
    """
    put_struct = "(put_time, put_id, kek_name, kek_version, string_value)"
    latest_put_exprs = ", ".join(
        f"'{name}', max(if(secret_key = '{name}', {put_struct}, NULL))"
        for name in SECRET_BYTES
    )
    return (
        puts.groupBy("secret_scope")
        .agg(F.expr(f"map({latest_put_exprs}) AS puts"))
        .selectExpr("secret_scope", "explode_outer(puts) AS (secret_key, put)")
        .select("secret_scope", "secret_key", "put.*")
    )


def _pivot_secrets(column: str) -> Column:
    """Aggregate a column of a scope's three rows into a struct with the fields dek, iv and aad."""
    fields = (
        f"max(if(secret_key = '{name}', {column}, NULL)) AS {name}"
        for name in SECRET_BYTES
    )
    return F.expr(f"struct({', '.join(fields)})")


def _build_validated_key() -> Column:
    """Aggregate a scope's unwrapped secrets into its key, or null unless all lengths are valid."""
    length_cases = " ".join(
        f"WHEN '{name}' THEN {size}" for name, size in SECRET_BYTES.items()
    )
    has_valid_lengths = F.expr(
        f"every(length({UNWRAPPED_COLUMN}) <=> CASE secret_key {length_cases} END)"
    )
    return F.when(has_valid_lengths, _pivot_secrets(UNWRAPPED_COLUMN))
