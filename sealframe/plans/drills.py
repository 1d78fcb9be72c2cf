"""Pre-production drills for crash recovery, key rotation and row security on a deployment's data."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.values import to_amount
from sealframe.keys.keyring import Keyring, opened, read_keyring
from sealframe.keys.rotation import rotate, iter_rotation_steps
from sealframe.keys.store import KeyStore
from sealframe.keys.vault import keks_in_force
from sealframe.operators.joins import lookup_join
from sealframe.operators.tuning import add_pushdown_barrier
from sealframe.plans.payroll import payroll_table_job
from sealframe.protection.amounts import with_amount, with_decrypted_number
from sealframe.protection.columns import NoKey, OnError, decrypt, encrypt
from sealframe.protection.governed import managed_by, owned_by
from sealframe.session import create_isolated_session
from sealframe.sources.inputs import Folders, as_folders, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def stop_after(last_step: str) -> Callable[[str], None]:
    """Return an `on_step` callback that raises `SimulatedCrash` once `last_step` completes."""

    def on_step(step: str) -> None:
        if step == last_step:
            raise SimulatedCrash(step)

    return on_step


def payroll_job_restart(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Simulate a crash during a rerun of the payroll table job, restart it, and return all rows.

    The crash occurs after the keys are replaced but before the data is rewritten. The result is the
    full final table as the key administrator sees it; the read fails if any salary can't be
    decrypted.
    """
    out_dir = out_dir or new_scratch_path(spark, "restart-drill")
    locations = {"data_location": f"{out_dir}/data", "key_location": f"{out_dir}/keys"}
    payroll_table_job(spark, data_dir, **locations)
    with suppress(SimulatedCrash):
        payroll_table_job(
            spark, data_dir, **locations, on_step=stop_after("keys_stored")
        )
    payroll_table_job(spark, data_dir, **locations)

    keyring = KeyStore(spark, locations["key_location"]).keyring(defaults.SCOPE)
    payroll = Table(spark, f"{locations['data_location']}/payroll_data").read()
    return decrypt(payroll, ["salary"], keyring, OnError.FAIL)


def rotation_data_unchanged(
    spark: SparkSession,
    data_dir: Folders,
    *,
    kek_name: str = defaults.KEK_NAME,
    rotations: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Rotate one KEK repeatedly, and compare each tenant's decrypted salaries before and after."""
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    keyring_before = store.keyring()
    for _ in range(rotations):
        rotate(store, kek_name, carry_from=keks_in_force)
    keyring_after = store.keyring()

    archive = read_table(spark, data_dir, "payroll_archive")
    return (
        keyring_after.beside(keyring_before.keys_as("_before"))
        .balanced_on(archive)
        .attach(_count_salary_ciphertexts(archive))
        .withColumns(
            {"text_before": opened("salary", "_before"), "text_after": opened("salary")}
        )
        .groupBy("secret_scope")
        .agg(
            F.expr("sum(copies) AS records"),
            F.expr("sum(nvl2(text_before, copies, 0)) AS decrypted_before"),
            F.expr("sum(nvl2(text_after, copies, 0)) AS decrypted_after"),
            F.expr("sum(if(text_before <=> text_after, 0, copies)) AS differing"),
        )
    )


def rotation_under_live_reads(
    spark: SparkSession,
    data_dir: Folders,
    *,
    kek_name: str = defaults.KEK_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Verify that rotating a KEK does not affect concurrent reads and writes in other sessions.

    The key store passes through four states during a rotation. In each state, a new session loads
    its keyring like any other job, decrypts all archived salaries and writes each tenant's
    encrypted total while the rotation continues.

    The result has one row per state. `disturbed_scopes` counts tenants whose results differ from
    the pre-rotation baseline, and `unreadable_writes` counts totals the final keys can't decrypt.
    """
    out_dir = out_dir or new_scratch_path(spark, "live-rotation-drill")
    store = KeyStore.copy_of(spark, data_dir, f"{out_dir}/keys")

    write_totals = inheritable_thread_target(spark)(_write_tenant_totals)
    futures = {}
    with ThreadPoolExecutor() as pool:
        for state in chain(
            ["not_started"], iter_rotation_steps(store, kek_name, keks_in_force)
        ):
            session = create_isolated_session(spark)
            archive = read_table(session, data_dir, "payroll_archive")
            keyring = read_keyring(session, [store.location, *as_folders(data_dir)])
            futures[state] = pool.submit(
                write_totals, archive, keyring, f"{out_dir}/data/{state}"
            )

    state_totals = [
        Table(spark, f"{out_dir}/data/{state}", future.result().schema)
        .read()
        .withColumns({"step": F.lit(step), "state": F.lit(state)})
        for step, (state, future) in enumerate(futures.items())
    ]
    return _compare_rotation_states(
        reduce(DataFrame.union, state_totals), store.keyring()
    )


def guarded_predicate_read(
    spark: SparkSession,
    data_dir: Folders,
    *,
    reader: str | None = defaults.READER,
    threshold: int = 5000,
) -> DataFrame:
    """Filter a manager's view on decrypted pay while probing for leaks through predicate pushdown.

    The probe predicate raises an error if evaluated on the highest amount that occurs only in
    hidden records. The read succeeds because no predicate is pushed below the view's row filter.
    """
    manager_map = read_table(spark, data_dir, "employee_upn")
    columns = ("record_id", "employee_id", "secret_scope", "salary")
    archive = read_table(spark, data_dir, "payroll_archive", *columns)
    keyring = read_keyring(spark, data_dir).balanced_on(archive)
    visible = managed_by(archive, manager_map, reader)
    view = add_pushdown_barrier(with_amount(visible, keyring).drop("secret_scope"))

    managed_ids = owned_by(manager_map, reader).select("employee_id").distinct()
    flagged = lookup_join(
        archive, managed_ids.withColumn("own", F.lit(True)), "employee_id"
    )
    max_hidden_amount = (
        with_amount(flagged.select("secret_scope", "salary", "own").distinct(), keyring)
        .groupBy("amount")
        .agg(F.bool_or("own").alias("own"))
        .where("own IS NULL")
        .agg(F.max("amount"))
        .scalar()
    )
    probe = F.when(
        F.col("amount") == max_hidden_amount,
        F.raise_error("the probe met a hidden amount"),
    )
    return view.where(probe.otherwise(True)).where(F.col("amount") > threshold)


def _write_tenant_totals(
    archive: DataFrame, keyring: Keyring, location: str
) -> DataFrame:
    """Decrypt archived salaries, and write each tenant's record counts and encrypted total."""
    keyring = keyring.balanced_on(archive)
    totals = (
        decrypt(_count_salary_ciphertexts(archive), ["salary"], keyring)
        .groupBy("secret_scope")
        .agg(
            F.expr("sum(copies) AS records"),
            F.expr("sum(nvl2(salary, copies, 0)) AS decrypted"),
            F.sum(to_amount(F.col("salary")) * F.col("copies")).alias("sealed_total"),
        )
    )
    encrypted = encrypt(totals, ["sealed_total"], keyring, no_key=NoKey.NULL)
    return Table(archive.sparkSession, location).replace(encrypted)


def _compare_rotation_states(
    state_totals: DataFrame, final_keyring: Keyring
) -> DataFrame:
    """Compare the totals written in each rotation state with those from the initial state."""
    totals = with_decrypted_number(
        state_totals, "sealed_total", "total", "bigint", final_keyring
    )
    baseline_sql = (
        "first((decrypted, total)) OVER (PARTITION BY secret_scope ORDER BY step)"
    )
    return (
        totals.withColumn(
            "disturbed", F.expr(f"NOT (decrypted, total) <=> {baseline_sql}")
        )
        .groupBy("step", "state")
        .agg(
            F.count("*").alias("scopes"),
            F.sum("records").alias("records"),
            F.sum("decrypted").alias("decrypted"),
            F.count_if("disturbed").alias("disturbed_scopes"),
            F.count("sealed_total").alias("writes"),
            F.expr("count(sealed_total) - count(total) AS unreadable_writes"),
        )
    )


def _count_salary_ciphertexts(archive: DataFrame) -> DataFrame:
    """Count `copies` per scope and salary ciphertext, so each distinct value is decrypted once."""
    scoped = archive.where("secret_scope IS NOT NULL")
    return scoped.groupBy("secret_scope", "salary").agg(F.count("*").alias("copies"))
