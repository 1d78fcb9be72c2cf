"""Merges of the employee change feed (inserts, updates and deletes) into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.keyring import read_keyring
from sealframe.operators.changes import apply_changes, deciding_changes, is_delete
from sealframe.operators.joins import lookup_join
from sealframe.protection.amounts import with_decrypted_number
from sealframe.protection.columns import NoKey, encrypt
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table

_CHANGE_COLUMNS = ("employee_id", "change_id", "change_type", "changed_at")


def merge_employee_changes(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into the encrypted payroll table and return it with decrypted salaries.

    The first run initializes the table from the employees. Only the latest change per employee is
    encrypted, and unchanged rows keep their ciphertext. Changes always overwrite stored rows, so
    feeds must be merged in order; for late-arriving changes, see `stream_merge_changes`. If the
    scope isn't usable, salaries are stored as null.
    """
    out_dir = out_dir or new_scratch_path(spark, "merged-payroll")
    table = Table(spark, f"{out_dir}/payroll_encrypted")
    keyring = read_keyring(spark, data_dir, scope)
    if not table.exists():
        employees = read_table(spark, data_dir, "employee_hierarchy")
        encrypted = encrypt(employees, ["salary"], keyring, no_key=NoKey.NULL)
        table.replace(encrypted.withColumn("change_id", F.lit(None).cast("bigint")))

    value_cols = ("first_name", "last_name", "salary")
    feed = read_table(
        spark, data_dir, "employee_changes", *_CHANGE_COLUMNS, *value_cols
    )
    changes = encrypt(deciding_changes(feed), ["salary"], keyring, no_key=NoKey.NULL)
    merged = table.replace(
        apply_changes(table.read(), changes, "employee_id", is_delete())
    )
    stored = merged.selectExpr(
        "employee_id", "first_name", "last_name", "change_id", "salary AS stored_salary"
    )
    return with_decrypted_number(stored, "stored_salary", "salary", "int", keyring)


def manager_access_changes(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Merge reassignments into the manager map, and list the access each manager gains or loses."""
    out_dir = out_dir or new_scratch_path(spark, "manager-map")
    manager_map = read_table(spark, data_dir, "employee_upn")
    feed = read_table(
        spark,
        data_dir,
        "employee_changes",
        *_CHANGE_COLUMNS,
        "manager_id",
        "manager_email",
    )
    changes = deciding_changes(feed)
    delete_condition = is_delete() | F.isnull("manager_email")
    table = Table(spark, f"{out_dir}/employee_upn")
    merged = table.replace(
        apply_changes(manager_map, changes, "employee_id", delete_condition)
    )

    access_cols = ["employee_id", "manager_email"]
    access_diff = (
        manager_map.selectExpr(*access_cols, "true AS is_old")
        .union(merged.selectExpr(*access_cols, "false AS is_old"))
        .dropna()
        .groupBy(access_cols)
        .agg(F.expr("bool_or(is_old) AS had"), F.expr("bool_or(NOT is_old) AS has"))
        .where("had != has")
    )
    return lookup_join(
        access_diff, changes.select("employee_id", "change_id"), "employee_id"
    ).selectExpr(
        *access_cols, "if(has, 'gained', 'lost') AS access_change", "change_id"
    )


MANAGER_ACCESS_CHANGES_SQL = """
WITH deciding AS (
    SELECT * FROM employee_changes
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
), old_access AS (
    SELECT employee_id, employee_upn.manager_email, change_id
    FROM employee_upn JOIN deciding USING (employee_id)
    WHERE employee_upn.manager_email IS NOT NULL
), new_access AS (
    SELECT employee_id, manager_email, change_id FROM deciding
    WHERE change_type <> 'delete' AND manager_email IS NOT NULL
)
SELECT employee_id, manager_email, 'gained' AS access_change, change_id
FROM (FROM new_access EXCEPT FROM old_access)
UNION ALL
SELECT employee_id, manager_email, 'lost', change_id
FROM (FROM old_access EXCEPT FROM new_access)
"""
