"""Rotation of key-encryption keys, and recovery from interrupted rotations."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.keys.secrets import (
    UNWRAPPED_COLUMN,
    build_put_records,
    current_secrets,
    unwrap,
    unwrap_with_any,
    wrap_secrets,
)
from sealframe.keys.store import KeyStore
from sealframe.keys.vault import enabled_keks, keks_in_force, generate_keks
from sealframe.operators.joins import lookup_join
from sealframe.sources.scratch import materialize

_SECRET_ID_COLUMNS = ["secret_scope", "secret_key"]


def iter_rotation_steps(
    store: KeyStore,
    kek_name: str | list[str] | None = None,
    carry_from: Callable[[DataFrame], DataFrame] = enabled_keks,
) -> Iterator[str]:
    """Rotate the named KEKs (default: all with an enabled version), yielding after each write.

    New keys are staged before anything is wrapped with them, but are committed to the vault only
    together with the re-wrapped secrets. A secret that the active KEK could unwrap therefore stays
    readable throughout, and an interrupted rotation is completed by rotating again. `carry_from`
    selects the vault rows whose secrets are re-wrapped; all other secrets are left unchanged.
    """
    full_vault = store.vault.read()
    history = store.secrets.read()
    vault, puts = full_vault, current_secrets(history)
    if kek_name is not None:
        vault = vault.where(F.col("key_name").isin(kek_name))
        puts = puts.where(F.col("kek_name").isin(kek_name))

    staged_keks = store.vault.stage(
        generate_keks(full_vault, enabled_keks(vault)), awaiting=store.secrets
    )
    yield "key_added"
    rewrapped = wrap_secrets(unwrap_with_any(puts, carry_from(vault)), staged_keks.rows)
    store.secrets.append(build_put_records(rewrapped, history), releasing=staged_keks)
    yield "secrets_rewrapped"
    store.disable_keks(enabled_keks(vault))
    yield "old_keys_disabled"


def rotate(
    store: KeyStore,
    kek_name: str | list[str] | None = None,
    carry_from: Callable[[DataFrame], DataFrame] = enabled_keks,
) -> None:
    """Run `iter_rotation_steps` to completion. No encrypted data is read or written."""
    for _ in iter_rotation_steps(store, kek_name, carry_from):
        pass


def repair_secrets(store: KeyStore) -> DataFrame:
    """Repair, where possible, the current secrets that their active KEK can't unwrap.

    Return each secret's `outcome`: 'no_active_kek', 'ok', 'rewrapped' from another KEK version,
    'restored' from an earlier put record, or 'lost'. `source_put_id` identifies the record whose
    value is in effect after the repair, and `kek_version` is the version that unwraps it.
    """
    vault = store.vault.read()
    puts = store.secrets.read()
    active_keks = keks_in_force(vault)
    unwrap_results = materialize(
        unwrap(current_secrets(puts), active_keks)
        .withColumn("opens", F.isnotnull(UNWRAPPED_COLUMN))
        .drop(UNWRAPPED_COLUMN)
    )
    failed_secrets = unwrap_results.where("tried_version IS NOT NULL AND NOT opens")
    rewrapped = wrap_secrets(unwrap_with_any(failed_secrets, vault), active_keks)
    restored = _get_latest_valid_puts(
        failed_secrets.join(rewrapped, _SECRET_ID_COLUMNS, "anti"), puts, active_keks
    )
    rewrapped = rewrapped.selectExpr(*puts.columns, "'rewrapped' AS outcome")
    restored = restored.selectExpr(*puts.columns, "'restored' AS outcome")
    repairs = materialize(rewrapped.union(restored))
    store.put_secrets(repairs)

    repair_outcomes = repairs.selectExpr(
        *_SECRET_ID_COLUMNS, "outcome", "put_id AS source_put_id"
    )
    return unwrap_results.join(repair_outcomes, _SECRET_ID_COLUMNS, "left").selectExpr(
        *_SECRET_ID_COLUMNS,
        """CASE WHEN tried_version IS NULL THEN 'no_active_kek'
                WHEN opens THEN 'ok'
                ELSE coalesce(outcome, 'lost') END AS outcome""",
        "if(opens, put_id, source_put_id) AS source_put_id",
        "if(opens OR source_put_id IS NOT NULL, tried_version, NULL) AS kek_version",
    )


def _get_latest_valid_puts(
    failed_secrets: DataFrame, puts: DataFrame, active_keks: DataFrame
) -> DataFrame:
    """Return each failed secret's latest put record that unwraps under its current `kek_name`."""
    targets = failed_secrets.selectExpr(
        *_SECRET_ID_COLUMNS, "kek_name", "put_time AS broken_since"
    )
    history = lookup_join(
        puts.drop("kek_name", "kek_version"), targets, _SECRET_ID_COLUMNS, "inner"
    )
    valid_puts = (
        unwrap(history, active_keks)
        .where(F.isnotnull(UNWRAPPED_COLUMN))
        .drop(UNWRAPPED_COLUMN)
    )
    column_renames = {"broken_since": "put_time", "tried_version": "kek_version"}
    return (
        current_secrets(valid_puts).drop("put_time").withColumnsRenamed(column_renames)
    )
