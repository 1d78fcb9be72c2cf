"""Streaming ingestion of changes into encrypted tables and the table of their secrets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.keyring import Keyring, read_keyring, get_scope_statuses
from sealframe.keys.secrets import SECRET_BYTES, current_secrets
from sealframe.keys.store import KeyFolder
from sealframe.operators.changes import deciding_changes, is_delete
from sealframe.operators.joins import lookup_join
from sealframe.protection.amounts import with_decrypted_number
from sealframe.protection.columns import NoKey, encrypt
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.schemas import SCHEMAS
from sealframe.sources.scratch import materialize, new_scratch_path
from sealframe.sources.tables import BatchLog, MergedTable, Table
from sealframe.streaming.runner import (
    FILES_PER_BATCH,
    StreamConsumer,
    accept_rewrite,
    get_new_records,
)

_ENCRYPTED_CHANGES_SCHEMA = SCHEMAS["employee_changes"].replace(
    "salary int", "stored_salary string"
)


def stream_encrypt_ingest(
    spark: SparkSession,
    data_dir: Folders,
    *,
    default_scope: str = defaults.SCOPE,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each change exactly once, encrypting its salary with the employee's tenant key.

    Employees without a tenant use `default_scope`. If a scope isn't usable, the salary is stored as
    null and the change is logged in `unsealed_changes`. Returns the landing table with an added
    decrypted salary column.
    """
    out_dir = out_dir or new_scratch_path(spark, "landing")
    landing_schema = (
        f"{_ENCRYPTED_CHANGES_SCHEMA}, secret_scope string, has_salary boolean"
    )
    landing_table = BatchLog(spark, f"{out_dir}/landing", landing_schema)
    failures_table = BatchLog(spark, f"{out_dir}/unsealed_changes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tenants_df = read_table(
            spark, data_dir, "employee_profiles", "employee_id", "secret_scope"
        )
        batch_tenants_df = lookup_join(
            tenants_df, batch_df.select("employee_id").distinct(), "employee_id", "semi"
        )
        tenants_df = materialize(batch_tenants_df)

        def with_scope(changes_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                changes_df, tenants_df, "employee_id", source=batch_df
            )
            return joined_df.fillna({"secret_scope": default_scope})

        new_changes_df = with_scope(
            get_new_records(batch_df, landing_table, "change_id", "changed_at")
        )
        keyring = read_keyring(spark, data_dir).balanced_on(
            with_scope(batch_df.select("employee_id"))
        )
        encrypted_df = _encrypt_changes(
            new_changes_df.withColumn("has_salary", F.isnotnull("salary")), keyring
        )
        written_df = landing_table.append_batch(encrypted_df, batch_id)
        failures_df = written_df.where("has_salary AND stored_salary IS NULL")
        failures_table.append_batch(
            failures_df.select("change_id", "secret_scope"), batch_id
        )

    consumer = StreamConsumer(
        spark, "encrypt_ingest", out_dir, files_per_batch, accept_rewrite
    )
    consumer.catch_up(data_dir, "employee_changes", process_batch)
    landing_df = landing_table.read_or_empty().select(
        "change_id",
        "employee_id",
        "change_type",
        "changed_at",
        "secret_scope",
        "stored_salary",
    )
    return _with_decrypted_salary(landing_df, read_keyring(spark, data_dir))


def stream_merge_changes(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert CDC events, which may be late or duplicated, into an encrypted employee table.

    Deletes are kept as tombstones so that an older change can't restore a deleted employee.
    Returns the current employees with an added decrypted salary column.
    """
    out_dir = out_dir or new_scratch_path(spark, "current-payroll")
    payroll_table = Table(
        spark, f"{out_dir}/current_payroll", _ENCRYPTED_CHANGES_SCHEMA
    )
    merged_table = MergedTable(payroll_table, deciding_changes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyring = read_keyring(spark, data_dir, scope)
        merged_table.merge(
            _encrypt_changes(deciding_changes(batch_df), keyring), batch_id
        )

    consumer = StreamConsumer(
        spark, "merge_changes", out_dir, files_per_batch, accept_rewrite
    )
    consumer.catch_up(data_dir, "employee_changes", process_batch)
    value_columns = (
        "first_name",
        "last_name",
        "manager_id",
        "manager_email",
        "stored_salary",
    )
    current_df = (
        merged_table.read()
        .where(~is_delete())
        .select("employee_id", "change_id", *value_columns)
    )
    return _with_decrypted_salary(current_df, read_keyring(spark, data_dir, scope))


def stream_keyring_refresh(
    spark: SparkSession,
    data_dir: Folders,
    *,
    out_dir: KeyFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each tenant's current wrapped secrets from the stream of put events.

    Returns each scope's current put IDs. `usable` also depends on the key vault, so it is computed
    at read time. If the source is rewritten, for example by crypto-shredding, the table is rebuilt.
    """
    out_dir = out_dir or new_scratch_path(spark, "current-secrets")
    secrets_table = Table(spark, f"{out_dir}/current_secrets", SCHEMAS["scope_secrets"])
    merged_table = MergedTable(secrets_table, current_secrets)
    truncate_table = partial(secrets_table.replace, secrets_table.empty())
    consumer = StreamConsumer(
        spark, "keyring_refresh", out_dir, files_per_batch, truncate_table
    )
    consumer.catch_up(data_dir, "scope_secrets", merged_table.merge)

    scopes_df = get_scope_statuses(
        secrets_table.read_or_empty(), read_table(spark, data_dir, "key_vault")
    )
    put_id_exprs = (f"put_ids.{name} AS {name}_put_id" for name in SECRET_BYTES)
    return scopes_df.selectExpr(
        "secret_scope", *put_id_exprs, "status = 'usable' AS usable"
    )


def _encrypt_changes(changes_df: DataFrame, keyring: Keyring) -> DataFrame:
    encrypted_df = encrypt(changes_df, ["salary"], keyring, no_key=NoKey.NULL)
    return encrypted_df.withColumnRenamed("salary", "stored_salary")


def _with_decrypted_salary(encrypted_df: DataFrame, keyring: Keyring) -> DataFrame:
    return with_decrypted_number(
        encrypted_df, "stored_salary", "salary", "int", keyring
    )
