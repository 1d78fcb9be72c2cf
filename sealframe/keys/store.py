"""Persistent storage for one environment's key tables."""

from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.keys.keyring import Keyring
from sealframe.keys.secrets import build_put_records, generate_secrets, wrap_secrets
from sealframe.keys.vault import (
    METADATA_COLUMNS,
    keks_in_force,
    generate_keks,
    with_disabled,
)
from sealframe.operators.changes import next_id
from sealframe.sources.inputs import Folders, get_working_copy
from sealframe.sources.scratch import materialize, new_scratch_path

# Type of the job argument for the key store location. If unset, keys are written to the shared
# scratch folder. That is only suitable for trial runs, so the CLI requires the argument.
KeyFolder = Annotated[str | None, "holds keys"]


class KeyStore:
    """The key vault, wrapped secrets and ACLs, stored separately from the data.

    Only key administrators should have read access to the location, and concurrent writers are not
    supported. Tables missing from it are read from `inputs` and copied on write. Each write is
    atomic. Passing `replace` overwrites the table instead of appending to it.
    """

    def __init__(self, spark: SparkSession, location: str, inputs: Folders = ()):
        self.spark = spark
        self.location = location
        self.vault = get_working_copy(spark, inputs, "key_vault", location)
        self.secrets = get_working_copy(spark, inputs, "scope_secrets", location)
        self.acls = get_working_copy(spark, inputs, "scope_acls", location)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: Folders, location: str | None
    ) -> "KeyStore":
        """Open a store seeded from a job's input tables, by default at a new scratch path."""
        return cls(spark, location or new_scratch_path(spark, "keys"), data_dir)

    def keyring(self, scope: str | None = None) -> Keyring:
        """Return a snapshot of the keyring that is unaffected by later writes."""
        while True:
            initial_folders = self.vault.folders()
            vault = self.vault.read()
            put_records = self.secrets.read()
            # Retry if the vault changed during the reads, as the two tables may be inconsistent.
            if self.vault.folders() == initial_folders:
                return Keyring.unwrap(put_records, vault, scope)

    def metadata(self) -> DataFrame:
        """Return the vault's metadata columns, without key material."""
        return self.vault.read().select(*METADATA_COLUMNS)

    def create_vault(self) -> None:
        """Create an empty vault, overwriting any existing one."""
        self.vault.replace(self.vault.empty())

    def add_kek(self, name: str, replace: bool = False) -> DataFrame:
        """Add a new KEK version for a single key name. See `add_keks`."""
        names_df = self.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("key_name")
        )
        return self.add_keks(names_df, replace)

    def add_keks(self, names_df: DataFrame, replace: bool = False) -> DataFrame:
        """Add a new enabled KEK version for each `key_name` and return the rows written."""
        if replace:
            return self.vault.replace(generate_keks(self.vault.empty(), names_df))
        return self.vault.append(generate_keks(self.vault.read_or_empty(), names_df))

    def disable_keks(self, keks: DataFrame) -> None:
        """Disable the vault rows whose `id` appears in `keks`."""
        vault = self.vault.read()
        flagged = vault.join(keks.selectExpr("id", "true AS _retired"), "id", "left")
        self.vault.replace(
            with_disabled(flagged, F.col("_retired")).select(vault.columns)
        )

    def put_secrets(self, wrapped: DataFrame, replace: bool = False) -> DataFrame:
        """Store wrapped secrets as the current versions and return the put records written."""
        if replace:
            return self.secrets.replace(
                build_put_records(wrapped, self.secrets.empty())
            )
        return self.secrets.append(
            build_put_records(wrapped, self.secrets.read_or_empty())
        )

    def grant_read(
        self, scopes: DataFrame, principal: str, replace: bool = False
    ) -> DataFrame:
        """Grant READ on each `secret_scope` and return the ACL entries written."""
        existing_acls = self.acls.empty() if replace else self.acls.read_or_empty()
        new_acls = scopes.select(
            next_id(existing_acls, "acl_id").alias("acl_id"),
            "secret_scope",
            F.lit(principal).alias("principal"),
            F.lit("READ").alias("permission"),
            F.current_timestamp().alias("put_time"),
            F.session_user().alias("put_by"),
        )
        return self.acls.replace(new_acls) if replace else self.acls.append(new_acls)

    def provision(self, df: DataFrame, kek_name: str, grantee: str) -> DataFrame:
        """Create secrets and a READ grant for each `secret_scope` in `df` that has no secrets yet.

        Return the new put records. The result is empty if `kek_name` has no active KEK.
        """
        kek = keks_in_force(self.vault.read().where(F.col("key_name") == kek_name))
        existing_scopes = self.secrets.read_or_empty().select("secret_scope").distinct()
        new_scopes = materialize(
            df.select("secret_scope")
            .distinct()
            .join(existing_scopes, "secret_scope", "anti")
            .withColumn("kek_name", kek.select("key_name").scalar())
            .dropna()
        )
        # Scopes with secrets are skipped on retry, so write secrets last to avoid missing a grant.
        self.grant_read(new_scopes, grantee)
        return self.put_secrets(wrap_secrets(generate_secrets(new_scopes), kek))
