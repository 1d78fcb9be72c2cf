"""Wrapped secrets, stored as a history of writes (put records). The latest per secret is current.

Unwrapped values exist only in `UNWRAPPED_COLUMN`, between unwrapping and their next use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.cipher import from_base64, decrypt_bytes, encrypt_to_base64
from sealframe.functions.entropy import random_code, random_key
from sealframe.operators.changes import get_latest_records, next_id
from sealframe.operators.joins import lookup_join
from sealframe.operators.tuning import evaluate_once

# The secrets of a scope, mapped to their lengths in bytes.
SECRET_BYTES = {"dek": 32, "iv": 12, "aad": 8}

UNWRAPPED_COLUMN = "_unwrapped"


def current_secrets(puts: DataFrame) -> DataFrame:
    """Return the latest put record for each scope and secret."""
    return get_latest_records(
        puts, ["secret_scope", "secret_key"], ["put_time", "put_id"]
    )


def generate_secrets(scopes: DataFrame) -> DataFrame:
    """Explode each row into one per `secret_key`, with a new random value in `UNWRAPPED_COLUMN`."""
    value = (
        F.when(F.expr("secret_key = 'iv'"), random_code(SECRET_BYTES["iv"]))
        .when(F.expr("secret_key = 'aad'"), random_code(SECRET_BYTES["aad"]))
        .otherwise(random_key())
    )
    secrets = scopes.withColumn("secret_key", F.explode(F.lit(list(SECRET_BYTES))))
    return secrets.withColumn(UNWRAPPED_COLUMN, value.cast("binary"))


def wrap_secrets(secrets: DataFrame, keks: DataFrame) -> DataFrame:
    """Wrap each `UNWRAPPED_COLUMN` value with the single KEK in `keks` matching its `kek_name`.

    Sets `string_value` and `kek_version`. Rows with a null value or no matching KEK are dropped.
    """
    kek_lookup = keks.selectExpr(
        "key_name AS kek_name", "key_version AS kek_version", "key AS _kek"
    )
    unwrapped = evaluate_once(secrets.drop("kek_version"), UNWRAPPED_COLUMN).where(
        F.isnotnull(UNWRAPPED_COLUMN)
    )
    joined = lookup_join(unwrapped, kek_lookup, "kek_name", "inner")
    return joined.withColumn(
        "string_value", encrypt_to_base64(UNWRAPPED_COLUMN, "_kek")
    ).drop(UNWRAPPED_COLUMN, "_kek")


def build_put_records(wrapped: DataFrame, history: DataFrame) -> DataFrame:
    """Convert wrapped secrets to put records that sort after those in `history`.

    A row that supersedes a record carries that record's `put_time` as a lower bound, so it takes
    precedence even if the previous writer's clock was ahead.
    """
    previous_put_time = "put_time" if "put_time" in wrapped.columns else "NULL"
    put_time = F.expr(f"greatest(current_timestamp(), {previous_put_time})")
    new_puts = wrapped.withColumns(
        {"put_id": next_id(history, "put_id"), "put_time": put_time}
    )
    return new_puts.select(history.columns)


def unwrap(puts: DataFrame, keks: DataFrame) -> DataFrame:
    """Unwrap each put record with the single KEK in `keks` matching its `kek_name`.

    Adds `UNWRAPPED_COLUMN` (null if decryption fails) and `tried_version` (the KEK's version, or
    null if no KEK matches). The `kek_version` recorded by the writer is ignored.
    """
    kek_lookup = keks.selectExpr(
        "key_name AS kek_name", "key_version AS tried_version", "key AS _kek"
    )
    plaintext = decrypt_bytes(from_base64("string_value"), "_kek")
    return (
        lookup_join(puts, kek_lookup, "kek_name")
        .withColumn(UNWRAPPED_COLUMN, plaintext)
        .drop("_kek")
    )


def unwrap_with_any(puts: DataFrame, keks: DataFrame) -> DataFrame:
    """Add `UNWRAPPED_COLUMN` by trying each version in `keks` that matches a record's `kek_name`.

    The recorded version is tried first, so a valid record needs only one decryption. The list of
    versions per KEK grows with the number of rotations, not with tenant count or data volume.
    """
    kek_versions = keks.groupBy(F.col("key_name").alias("kek_name")).agg(
        F.collect_set(F.struct("key_version", "key")).alias("_keks")
    )
    ordered_keks = F.expr(
        "array_union(filter(_keks, kek -> kek.key_version = kek_version), _keks)"
    )

    def try_unwrap(acc: Column, kek: Column) -> Column:
        return F.coalesce(acc, decrypt_bytes(from_base64("string_value"), kek["key"]))

    plaintext = F.aggregate(ordered_keks, F.lit(None).cast("binary"), try_unwrap)
    unwrapped = lookup_join(puts, kek_versions, "kek_name").withColumn(
        UNWRAPPED_COLUMN, plaintext
    )
    return evaluate_once(unwrapped.drop("_keks"), UNWRAPPED_COLUMN)
