"""End-to-end jobs that turn employee files into payroll only each employee's manager can read."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.rotation import rotate
from sealframe.keys.secrets import generate_secrets, wrap_secrets
from sealframe.keys.store import KeyFolder, KeyStore
from sealframe.operators.changes import apply_changes, deciding_changes, is_delete
from sealframe.operators.joins import join
from sealframe.protection.catalog import PolicyCatalog, TablePolicy
from sealframe.protection.columns import NoKey, Nonce, encrypt
from sealframe.session import create_isolated_session, run_concurrently
from sealframe.sources.csv_files import infer_csv, read_csv, write_csv
from sealframe.sources.inputs import (
    Folders,
    as_folders,
    find_file,
    read_key_tables,
    read_table,
)
from sealframe.sources.scratch import new_scratch_path, temporary_folder
from sealframe.sources.tables import Table

log = logging.getLogger(__name__)

_PAYROLL_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "manager_id",
    "manager_email",
    "salary",
)
_PUBLISHED_NAMES = ("payroll_encrypted", "payroll_data", "payroll_decrypted")


def payroll_table_job(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    kek_name: str = defaults.KEK_NAME,
    grantee: str = defaults.GRANTEE,
    reader: str | None = defaults.READER,
    data_location: str | None = None,
    key_location: KeyFolder = None,
    on_step: Callable[[str], None] = log.info,
) -> DataFrame:
    """Write payroll with encrypted salaries, attach a mask and row filter, and rotate the KEK.

    The `payroll_data` table left-joins employees to their managers. Returns the reader's view of
    that table after the rotation. Every table is overwritten, so an interrupted job can safely be
    rerun. `on_step` is called with the name of each completed step.
    """
    storage = _Site.at(spark, data_location, key_location)
    employees, manager_map = storage.prepare(data_dir, scope, kek_name, grantee)
    on_step("keys_stored")

    encrypted = encrypt(employees, ["salary"], storage.keys.keyring(scope))
    storage.table("payroll_data").replace(
        _join_managers(encrypted, manager_map, employees)
    )
    storage.publish(scope, "payroll_data")
    on_step("payroll_stored")

    log.info(
        "the reader sees %d rows", storage.catalog.read("payroll_data", reader).count()
    )
    rotate(storage.keys, kek_name)
    storage.report_vault()
    on_step("kek_rotated")
    return storage.catalog.read("payroll_data", reader)


def payroll_view_job(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    kek_name: str = defaults.KEK_NAME,
    grantee: str = defaults.GRANTEE,
    reader: str | None = defaults.READER,
    data_location: str | None = None,
    key_location: KeyFolder = None,
) -> DataFrame:
    """Write encrypted salaries and publish a view that decrypts only the reader's employees.

    The `payroll_encrypted` table has no manager columns, so reassignments need no re-encryption.
    The returned view, `payroll_decrypted`, joins the current table to the current manager map on
    each read. Both are available to any session through the key location's `PolicyCatalog`.
    """
    storage = _Site.at(spark, data_location, key_location)
    employees, manager_map = storage.prepare(data_dir, scope, kek_name, grantee)
    storage.report_vault()

    encrypted = encrypt(employees, ["salary"], storage.keys.keyring(scope))
    storage.table("payroll_encrypted").replace(encrypted)
    storage.publish(scope, "payroll_encrypted", "payroll_decrypted")
    return storage.catalog.read("payroll_decrypted", reader)


def payroll_live_view(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    reader: str | None = defaults.READER,
    data_location: str | None = None,
    key_location: KeyFolder = None,
) -> DataFrame:
    """Create the decrypting view, apply the change feed to its base tables, and rotate the KEK.

    Returns a snapshot of the reader's view at each `stage`: 'initial', 'reassigned' after the
    manager map update, and 'updated' after the salary update and KEK rotation.
    """
    storage = _Site.at(spark, data_location, key_location)
    locations = {
        "data_location": storage.data_location,
        "key_location": storage.keys.location,
    }
    payroll_view_job(spark, data_dir, scope=scope, reader=reader, **locations)

    def read_snapshot(stage: str) -> DataFrame:
        view = storage.catalog.query(
            "SELECT * EXCEPT (manager_email) FROM payroll_decrypted", reader
        )
        return view.select(F.lit(stage).alias("stage"), "*")

    def merge_changes(table: Table, changes: DataFrame) -> None:
        table.replace(apply_changes(table.read(), changes, "employee_id", is_delete()))

    initial = read_snapshot("initial")
    changes = deciding_changes(read_table(spark, data_dir, "employee_changes"))
    merge_changes(storage.table("employee_upn"), changes)
    reassigned = read_snapshot("reassigned")
    merge_changes(
        storage.table("payroll_encrypted"),
        encrypt(changes, ["salary"], storage.keys.keyring(scope)),
    )
    rotate(storage.keys)
    return initial.union(reassigned).union(read_snapshot("updated"))


def payroll_publish_reopen(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    reader: str | None = defaults.READER,
    data_location: str | None = None,
    key_location: KeyFolder = None,
) -> DataFrame:
    """Publish the payroll to the catalog using existing keys, and read it from a new session.

    Salaries are encrypted in the existing format, or set to null if the scope is unusable. Returns
    the rows visible to the reader for each `object_name`; see `payroll_reopen`.
    """
    storage = _Site.at(spark, data_location, key_location)
    storage.adopt_keys(data_dir, scope)
    employees = read_table(spark, data_dir, "employee_hierarchy")
    encrypted = encrypt(
        employees, ["salary"], storage.keys.keyring(scope), Nonce.STORED, NoKey.NULL
    )
    encrypted, manager_map = run_concurrently(
        spark,
        lambda: storage.table("payroll_encrypted").replace(encrypted),
        lambda: storage.table("employee_upn").replace(
            read_table(spark, data_dir, "employee_upn")
        ),
    )
    storage.table("payroll_data").replace(
        _join_managers(encrypted, manager_map, encrypted)
    )
    storage.publish(scope, "employee_upn", *_PUBLISHED_NAMES)
    return payroll_reopen(
        create_isolated_session(spark), storage.keys.location, reader=reader
    )


def payroll_reopen(
    spark: SparkSession, data_dir: Folders, *, reader: str | None = defaults.READER
) -> DataFrame:
    """Read the published payroll tables and view by name. The first folder is the key location."""
    catalog = PolicyCatalog(spark, as_folders(data_dir)[0], data_dir)
    statements = (
        f"SELECT '{name}' AS object_name, * FROM {name}" for name in _PUBLISHED_NAMES
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(
        union, (catalog.query(statement, reader) for statement in statements)
    )
    return combined.select("object_name", *_PAYROLL_COLUMNS)


def _join_managers(
    encrypted: DataFrame, manager_map: DataFrame, source: DataFrame
) -> DataFrame:
    return join(encrypted, manager_map, "employee_id", "left", source=source).select(
        *_PAYROLL_COLUMNS
    )


@dataclass(frozen=True)
class _Site:
    """Storage for a payroll job, with separate locations for data and keys."""

    spark: SparkSession
    data_location: str
    keys: KeyStore

    @classmethod
    def at(
        cls, spark: SparkSession, data_location: str | None, key_location: str | None
    ) -> "_Site":
        data_location = (
            data_location or new_scratch_path(spark, "payroll-data")
        ).rstrip("/")
        key_location = (key_location or new_scratch_path(spark, "payroll-keys")).rstrip(
            "/"
        )
        if f"{key_location}/".startswith(f"{data_location}/"):
            raise ValueError("keys must not be stored inside the data location")
        return cls(spark, data_location, KeyStore(spark, key_location))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.data_location}/{name}")

    @property
    def catalog(self) -> PolicyCatalog:
        return PolicyCatalog(self.spark, self.keys.location)

    def publish(self, scope: str, *names: str) -> None:
        """Register tables or the view. Only `payroll_data` and `payroll_decrypted` decrypt data."""
        make_decrypting_policy = partial(
            TablePolicy, masked=["salary"], scope=scope, columns=_PAYROLL_COLUMNS
        )
        decrypting_policies = {
            "payroll_data": make_decrypting_policy(
                self.table("payroll_data").location, "manager_email"
            ),
            "payroll_decrypted": make_decrypting_policy(
                self.table("payroll_encrypted").location,
                manager_map=self.table("employee_upn").location,
            ),
        }
        default_policies = {
            name: TablePolicy(self.table(name).location) for name in names
        }
        self.catalog.publish(
            {name: (default_policies | decrypting_policies)[name] for name in names}
        )

    def adopt_keys(self, data_dir: Folders, scope: str) -> None:
        """Copy one scope's existing secrets and the KEKs they reference into the key store."""
        self._refuse_foreign_scopes(scope)
        secret_versions, vault = read_key_tables(self.spark, data_dir)
        secret_versions = secret_versions.where(F.col("secret_scope") == scope)
        referenced_keks = vault.join(
            secret_versions.selectExpr("kek_name AS key_name"), "key_name", "semi"
        )
        self.keys.vault.replace(referenced_keks.select(vault.columns))
        self.keys.secrets.replace(secret_versions)

    def prepare(
        self, data_dir: Folders, scope: str, kek_name: str, grantee: str
    ) -> tuple[DataFrame, DataFrame]:
        """Load employees and the manager map before replacing the keys that existing data needs."""
        self._refuse_foreign_scopes(scope)
        employees, manager_map = run_concurrently(
            self.spark,
            lambda: self._load(data_dir, "employee_hierarchy"),
            lambda: self._load(data_dir, "employee_upn"),
        )
        scopes = self.spark.range(1, numPartitions=1).select(
            F.lit(scope).alias("secret_scope"), F.lit(kek_name).alias("kek_name")
        )
        run_concurrently(
            self.spark,
            lambda: self._replace_keys(scopes, kek_name),
            lambda: self.keys.grant_read(scopes, grantee, replace=True),
        )
        return employees, manager_map

    def report_vault(self) -> None:
        for kek in self.keys.metadata().collect():
            log.info("vault row: %s", kek.asDict())

    def _load(self, data_dir: Folders, name: str) -> DataFrame:
        """Load `<name>.csv` if it exists; otherwise stage the table as CSV files and load those.

        Staged files contain plaintext salaries, so they are deleted as soon as they are loaded.
        """
        if csv_path := find_file(self.spark, data_dir, f"{name}.csv"):
            return self.table(name).replace(infer_csv(self.spark, csv_path))
        source = read_table(self.spark, data_dir, name)
        with temporary_folder(self.spark, "staged") as staging_dir:
            write_csv(source, f"{staging_dir}/{name}")
            return self.table(name).replace(
                read_csv(self.spark, f"{staging_dir}/{name}", source.schema)
            )

    def _refuse_foreign_scopes(self, scope: str) -> None:
        secrets = self.keys.secrets
        if (
            secrets.exists()
            and not secrets.read().where(F.col("secret_scope") != scope).isEmpty()
        ):
            raise ValueError(
                f"other scopes would lose their keys in {self.keys.location}"
            )

    def _replace_keys(self, scopes: DataFrame, kek_name: str) -> None:
        kek = self.keys.add_kek(kek_name, replace=True)
        self.keys.put_secrets(wrap_secrets(generate_secrets(scopes), kek), replace=True)
