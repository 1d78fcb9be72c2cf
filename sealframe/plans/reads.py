"""Read the archive as a principal, applying row filters and column masks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.keyring import read_keyring
from sealframe.protection.catalog import PolicyCatalog, TablePolicy
from sealframe.protection.columns import NoKey
from sealframe.protection.governed import mask, mask_by_grant, owned_by
from sealframe.protection.policy import protect
from sealframe.protection.rules import Rule
from sealframe.sources.inputs import Folders, read_table, get_table_location
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table

# Example rules: a filter for recent records that are unowned or the reader's, and two column masks.
RECENT_AND_OWN_FILTER = Rule(
    ["owner", "paid"], "paid >= DATE '2025-01-01' AND (owner IS NULL OR owner = reader)"
)
EXAMPLE_MASKS = {
    "salary": Rule(["decrypted", "stored"], "coalesce(decrypted, stored)"),
    "bank_account": Rule(["text"], "'****' || right(text, if(length(text) > 4, 4, 0))"),
}

_RECORDS_STATEMENT = """
    SELECT record_id, employee_id, manager_email, pay_date, salary, bank_account
    FROM payroll_archive
"""
_BONUS_STATEMENT = """
    SELECT secret_scope, count(*) AS profiles, count(bonus) AS bonuses,
           max(bonus) AS highest_bonus, min(hired_at) AS first_hired
    FROM bonuses
    GROUP BY secret_scope
"""


def masked_filtered_read(
    spark: SparkSession, data_dir: Folders, *, reader: str | None = defaults.READER
) -> DataFrame:
    """Return only the archive records owned by the reader, with salaries decrypted."""
    plaintext_columns = (
        "record_id",
        "employee_id",
        "manager_id",
        "manager_email",
        "pay_date",
    )
    columns = (*plaintext_columns, "salary", "bank_account", "secret_scope")
    visible = owned_by(read_table(spark, data_dir, "payroll_archive", *columns), reader)
    return mask(visible, ["salary"], read_keyring(spark, data_dir)).drop("secret_scope")


def column_mask_by_grant(
    spark: SparkSession, data_dir: Folders, *, principal: str | None = defaults.GRANTEE
) -> DataFrame:
    """Return all records, decrypting salary and account only in scopes granted to the principal."""
    sensitive_columns = ["salary", "bank_account"]
    columns = ("record_id", "employee_id", "secret_scope")
    archive = read_table(
        spark, data_dir, "payroll_archive", *columns, *sensitive_columns
    )
    acls = read_table(spark, data_dir, "scope_acls")
    masked = mask_by_grant(
        archive, sensitive_columns, read_keyring(spark, data_dir), acls, principal
    )
    return masked.select(*columns, "granted", *sensitive_columns)


def create_archive_view(catalog: PolicyCatalog, name: str, data_dir: Folders) -> None:
    """Create or replace a view that decrypts the salaries of the reader's employees.

    Access is determined by the manager map at read time, not by the manager stored on the record.
    """
    view_policy = TablePolicy(
        get_table_location(catalog.spark, data_dir, "payroll_archive"),
        manager_map=get_table_location(catalog.spark, data_dir, "employee_upn"),
        masked=["salary"],
        columns=["record_id", "employee_id", "manager_id", "pay_date", "salary"],
    )
    catalog.attach(name, view_policy)


def catalog_enforced_policies(
    spark: SparkSession,
    data_dir: Folders,
    *,
    reader: str | None = defaults.READER,
    statement: str = "SELECT * FROM payroll_archive",
    out_dir: str | None = None,
) -> DataFrame:
    """Attach column masks and a row filter to the archive, and run a reader's SQL against it.

    Every query is restricted to the reader's records. Salary and pay grade are decrypted in those
    records; account and note are decrypted only in scopes granted to the reader or their groups.
    """
    catalog = PolicyCatalog(
        spark, out_dir or new_scratch_path(spark, "policies"), inputs=data_dir
    )
    policy = TablePolicy(
        get_table_location(spark, data_dir, "payroll_archive"),
        row_owner="manager_email",
        masked=["salary", "pay_grade"],
        masked_by_grant=["bank_account", "pay_note"],
    )
    catalog.attach("payroll_archive", policy)
    return catalog.query(statement, reader)


def catalog_custom_rules(
    spark: SparkSession,
    data_dir: Folders,
    *,
    reader: str | None = defaults.READER,
    row_filter: Rule = RECENT_AND_OWN_FILTER,
    filter_columns: Sequence[str] = ("manager_email", "pay_date"),
    masks: Mapping[str, Rule] = EXAMPLE_MASKS,
    statement: str = _RECORDS_STATEMENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Attach a custom row filter and masks to the archive, and run a reader's SQL against it.

    The rules are registered as `archive_rows` and `<column>_mask`, and can be replaced by name.
    """
    catalog = PolicyCatalog(
        spark, out_dir or new_scratch_path(spark, "policies"), inputs=data_dir
    )
    catalog.define(
        {"archive_rows": row_filter} | {f"{c}_mask": rule for c, rule in masks.items()}
    )
    policy = TablePolicy(
        get_table_location(spark, data_dir, "payroll_archive"),
        row_filter="archive_rows",
        filter_columns=filter_columns,
        masks={column: f"{column}_mask" for column in masks},
    )
    catalog.attach("payroll_archive", policy)
    return catalog.query(statement, reader)


def catalog_group_read(
    spark: SparkSession,
    data_dir: Folders,
    *,
    reader: str | None = defaults.READER,
    statement: str = _BONUS_STATEMENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Write encrypted bonuses and hire timestamps, and query them using group-based grants.

    In the `bonuses` table, both columns are decrypted to their original types in scopes granted to
    the reader or one of their groups, and are null elsewhere. Profiles without a key are dropped.
    """
    out_dir = out_dir or new_scratch_path(spark, "bonuses")
    sensitive_columns = ["bonus", "hired_at"]
    columns = ("employee_id", "secret_scope", *sensitive_columns)
    profiles = read_table(spark, data_dir, "employee_profiles", *columns)
    table = Table(spark, f"{out_dir}/bonuses")
    table.replace(
        protect(profiles, sensitive_columns, read_keyring(spark, data_dir), NoKey.DROP)
    )
    catalog = PolicyCatalog(spark, out_dir, inputs=data_dir)
    catalog.attach(
        "bonuses", TablePolicy(table.location, masked_by_grant=sensitive_columns)
    )
    return catalog.query(statement, reader)


def visible_row_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the rows visible to each principal. The null group counts rows visible to no one."""
    return (
        read_table(spark, data_dir, "payroll_archive")
        .groupBy("manager_email")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("employee_id").alias("employees"),
            F.count_distinct("secret_scope").alias("scopes"),
        )
    )


def payroll_preview(
    spark: SparkSession, data_dir: Folders, *, records: int = 5
) -> DataFrame:
    """Preview the latest records as stored, without masking or decryption."""
    columns = ("record_id", "employee_id", "manager_id", "manager_email", "salary")
    archive = read_table(spark, data_dir, "payroll_archive", *columns)
    return archive.orderBy(F.desc("record_id")).limit(records)


VISIBLE_ROW_COUNTS_SQL = """
SELECT manager_email, count(*) AS records,
       count(DISTINCT employee_id) AS employees, count(DISTINCT secret_scope) AS scopes
FROM payroll_archive
GROUP BY manager_email
"""

PAYROLL_PREVIEW_SQL = """
SELECT record_id, employee_id, manager_id, manager_email, salary
FROM payroll_archive
ORDER BY record_id DESC
LIMIT 5
"""
