"""Jobs that encrypt sensitive columns for storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.cipher import is_well_formed
from sealframe.keys.keyring import KEY_COLUMN, read_keyring, encrypt_standard_format
from sealframe.operators.joins import join, lookup_join
from sealframe.operators.tuning import evaluate_once, repartition_if_small
from sealframe.protection.columns import (
    ColumnRule,
    NoKey,
    Nonce,
    OnError,
    decrypt,
    encrypt,
)
from sealframe.protection.policy import protect, restore
from sealframe.protection.sql_functions import register_sql_functions
from sealframe.session import run_concurrently
from sealframe.sources.inputs import (
    Folders,
    read_key_tables,
    read_table,
    get_working_copy,
)
from sealframe.sources.schemas import PROTECTED_COLUMNS
from sealframe.sources.scratch import materialize, new_scratch_path
from sealframe.sources.tables import Table

PROFILE_POLICY = (
    "job_level",
    "hired_at",
    "national_id",
    "bank_account",
    "birth_date",
    "bonus",
    "work_share",
    "union_member",
)
CONTACT_FIELDS = ("home_address.street", "home_address.postcode", "phones")
BOUND_ACCOUNT = ColumnRule("bank_account", bound_to="employee_id")


def encrypt_salaries(
    spark: SparkSession,
    data_dir: Folders,
    *,
    scope: str = defaults.SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all employees with their salary encrypted under one scope, in the standard format.

    If the scope has no usable key, every salary is written as null.
    """
    out_dir = out_dir or new_scratch_path(spark, "salaries")
    employees = read_table(spark, data_dir, "employee_hierarchy")
    keyring = read_keyring(spark, data_dir, scope)
    encrypted = encrypt(employees, ["salary"], keyring, Nonce.STORED, NoKey.NULL)
    return Table(spark, f"{out_dir}/payroll_encrypted").replace(encrypted)


def encrypt_per_scope(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write all tenants' payroll joined to managers, encrypting each salary with its tenant's key.

    Employees without an ID, a profile or a usable scope go to `payroll_quarantine`, without salary.
    """
    out_dir = out_dir or new_scratch_path(spark, "tenant-payroll")
    employees = repartition_if_small(read_table(spark, data_dir, "employee_hierarchy"))
    employee_scopes = _read_profiles(spark, data_dir).withColumn(
        "has_profile", F.lit(True)
    )
    reason_sql = f"""CASE WHEN employee_id IS NULL THEN 'no_employee_id'
                      WHEN has_profile IS NULL THEN 'no_profile'
                      WHEN {KEY_COLUMN} IS NULL THEN 'scope_not_usable' END"""
    encrypted = materialize(
        read_keyring(spark, data_dir)
        .attach(lookup_join(employees, employee_scopes, "employee_id"))
        .withColumn("salary", encrypt_standard_format(F.col("salary").cast("string")))
        .withColumn("reason", F.expr(reason_sql))
        .drop(KEY_COLUMN, "has_profile")
    )
    manager_map = read_table(spark, data_dir, "employee_upn")
    payroll = join(
        encrypted.where("reason IS NULL"), manager_map, "employee_id", "left"
    ).select("employee_id", "secret_scope", "manager_id", "manager_email", "salary")
    quarantined = encrypted.where("reason IS NOT NULL").drop("salary")
    stored, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/payroll_data").replace(payroll),
        lambda: Table(spark, f"{out_dir}/payroll_quarantine").replace(quarantined),
    )
    return stored


def encrypt_notes_random_iv(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write HR notes encrypted with random IVs, and return their ciphertext and decrypted text."""
    out_dir = out_dir or new_scratch_path(spark, "notes")
    keyring = read_keyring(spark, data_dir)
    notes = _read_profiles(spark, data_dir, "hr_note").withColumnRenamed(
        "hr_note", "sealed_note"
    )
    encrypted = encrypt(notes, ["sealed_note"], keyring, Nonce.RANDOM, NoKey.DROP)
    stored = Table(spark, f"{out_dir}/sealed_notes").replace(encrypted)
    with_ciphertext = stored.selectExpr(
        "*", "length(sealed_note) AS sealed_length", "sealed_note AS hr_note"
    )
    return decrypt(with_ciphertext, ["hr_note"], keyring, OnError.FAIL).drop(
        "secret_scope"
    )


def encrypt_searchable(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write national IDs with deterministic encryption, so equal IDs still match within a tenant.

    Different IDs never share an IV. `same_value_rows` counts matches using only the ciphertext.
    """
    out_dir = out_dir or new_scratch_path(spark, "national-ids")
    national_ids = _read_profiles(spark, data_dir, "national_id").where(
        "national_id IS NOT NULL"
    )
    keyring = read_keyring(spark, data_dir)
    encrypted = encrypt(
        national_ids, ["national_id"], keyring, Nonce.DERIVED, NoKey.DROP
    )
    table = Table(spark, f"{out_dir}/sealed_ids")
    stored = table.replace(encrypted.withColumnRenamed("national_id", "sealed_id"))
    join_keys = ["secret_scope", "sealed_id"]
    counts = stored.groupBy(join_keys).agg(F.count("*").alias("same_value_rows"))
    return lookup_join(stored, counts, join_keys, "inner").select(
        *stored.columns, "same_value_rows"
    )


def encrypt_bound_accounts(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write encrypted bank accounts that decrypt only with their original employee and column."""
    out_dir = out_dir or new_scratch_path(spark, "bound-accounts")
    accounts = _read_profiles(spark, data_dir, "bank_account").where(
        "bank_account IS NOT NULL"
    )
    encrypted = encrypt(
        accounts, [BOUND_ACCOUNT], read_keyring(spark, data_dir), no_key=NoKey.DROP
    )
    return Table(spark, f"{out_dir}/bound_accounts").replace(encrypted)


def multi_column_policy(
    spark: SparkSession,
    data_dir: Folders,
    *,
    policy: Sequence[str] = PROFILE_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write profiles encrypted according to `policy`, and read them back using the stored policy.

    The IDs of profiles without a usable scope are written to the `left_out` table.
    """
    out_dir = out_dir or new_scratch_path(spark, "profiles")
    keyring = read_keyring(spark, data_dir)
    profiles = read_table(spark, data_dir, "employee_profiles")
    selected_cols = {
        "employee_id",
        "secret_scope",
        "division",
        *(path.split(".")[0] for path in policy),
    }
    profiles = profiles.select(
        [name for name in profiles.columns if name in selected_cols]
    )
    protected = protect(profiles, policy, keyring, NoKey.DROP)
    ids = profiles.select("employee_id", "secret_scope")
    excluded_ids = lookup_join(
        ids, keyring.keys.select("secret_scope"), "secret_scope", "anti"
    )
    location = f"{out_dir}/protected_profiles"
    run_concurrently(
        spark,
        lambda: Table(spark, location).replace(protected),
        lambda: Table(spark, f"{out_dir}/left_out").replace(
            excluded_ids.select(ids.columns)
        ),
    )
    return restore(Table(spark, location).read(), keyring)


def encrypt_nested_fields(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Write contacts with street, postcode and phones encrypted in place in their struct and array.

    The result has one row per leaf value of each record, with its stored and decrypted values.
    """
    out_dir = out_dir or new_scratch_path(spark, "contacts")
    keyring = read_keyring(spark, data_dir)
    contacts = _read_profiles(spark, data_dir, "home_address", "phones")
    encrypted = encrypt(contacts, CONTACT_FIELDS, keyring, no_key=NoKey.DROP)
    stored = Table(spark, f"{out_dir}/sealed_contacts").replace(encrypted)

    with_ciphertext = stored.withColumn("stored", F.struct("home_address", "phones"))
    address_leaves = ", ".join(
        f"struct('home_address.{name}' AS field_path, stored.home_address.{name} AS stored_value,"
        f" home_address.{name} AS clear_value)"
        for name in contacts.schema["home_address"].dataType.fieldNames()
    )
    phone_leaves = """transform(phones, (phone, n) -> struct(
        concat('phones[', n, ']') AS field_path, stored.phones[n] AS stored_value,
        phone AS clear_value))"""
    return decrypt(with_ciphertext, CONTACT_FIELDS, keyring, OnError.FAIL).selectExpr(
        "employee_id",
        f"""inline(concat(
            if(home_address IS NULL, array(), array({address_leaves})),
            coalesce({phone_leaves}, array())))""",
    )


def sql_crypto_functions(
    spark: SparkSession, data_dir: Folders, *, scope: str = defaults.SCOPE
) -> DataFrame:
    """Register `encrypt`, `decrypt` and `unwrap_key` in SQL, and round-trip employee last names."""
    register_sql_functions(*read_key_tables(spark, data_dir), scope)
    return (
        repartition_if_small(
            read_table(spark, data_dir, "employee_hierarchy").drop("salary")
        )
        .selectExpr("employee_id", "encrypt(last_name) AS sealed_name", "first_name")
        .selectExpr(
            "employee_id",
            "sealed_name",
            "decrypt(sealed_name) AS last_name",
            "decrypt(first_name) AS first_name",
        )
    )


def encrypt_legacy_plaintext(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Encrypt the remaining plaintext in a partially encrypted archive, without double encryption.

    Values use the standard format, so they match existing ciphertext for the same plaintext. The
    result contains each record's updated values, the number encrypted in this run and the number
    left as plaintext because no key was available. Both counts are stored with the records. A rerun
    with the same `out_dir` operates on the previous run's table.
    """
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    table = get_working_copy(spark, data_dir, "payroll_archive", out_dir)
    archive = table.read()

    is_plaintext = {name: ~is_well_formed(name) for name in PROTECTED_COLUMNS}
    plaintext_count = sum(
        F.when(flag, 1).otherwise(0) for flag in is_plaintext.values()
    )
    with_counts = evaluate_once(
        archive.withColumn("clear_values", plaintext_count), "clear_values"
    )

    with_keys = read_keyring(spark, data_dir).balanced_on(archive).attach(with_counts)
    encrypt_exprs = {
        name: F.coalesce(
            F.when(F.expr("clear_values > 0") & flag, encrypt_standard_format(name)),
            name,
        )
        for name, flag in is_plaintext.items()
    }
    count_exprs = {
        "sealed_now": F.expr(f"nvl2({KEY_COLUMN}, clear_values, 0)"),
        "left_clear": F.expr(f"nvl2({KEY_COLUMN}, 0, clear_values)"),
    }
    stored = table.replace(
        with_keys.withColumns(encrypt_exprs | count_exprs).select(
            *archive.columns, *count_exprs
        )
    )
    return stored.select("record_id", *encrypt_exprs, *count_exprs)


def _read_profiles(spark: SparkSession, data_dir: Folders, *columns: str) -> DataFrame:
    return read_table(
        spark, data_dir, "employee_profiles", "employee_id", "secret_scope", *columns
    )
