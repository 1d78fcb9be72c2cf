"""The key vault: one row per version of a named key-encryption key (KEK)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.entropy import random_key
from sealframe.operators.changes import get_latest_records, next_id, update_where

# Vault columns that are safe to display.
METADATA_COLUMNS = ("id", "key_name", "key_version", "key_enabled", "key_type")


def enabled_keks(vault: DataFrame) -> DataFrame:
    """Return the enabled KEKs. A key name has two enabled versions during rotation."""
    return vault.where("key_enabled")


def keks_in_force(vault: DataFrame) -> DataFrame:
    """Return the active KEK per key name: the latest enabled row by `created_date`, then `id`."""
    return get_latest_records(enabled_keks(vault), ["key_name"], ["created_date", "id"])


def generate_keks(vault: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return an enabled vault row with a new key and the next version for each `key_name`."""
    max_versions = vault.groupBy("key_name").agg(
        F.max("key_version").alias("key_version")
    )
    requested = (
        names_df.select("key_name").distinct().join(max_versions, "key_name", "left")
    )
    return requested.withColumns(
        {"id": next_id(vault, "id"), "key": random_key()}
    ).selectExpr(
        "id",
        "current_date() AS created_date",
        "current_timestamp() AS created_time",
        "current_timestamp() AS last_modified_time",
        "session_user() AS created_by",
        "session_user() AS managed_by",
        "key_name",
        "coalesce(key_version, 0) + 1 AS key_version",
        "true AS key_enabled",
        "'KEK' AS key_type",
        "key",
    )


def with_disabled(vault: DataFrame, condition: Column) -> DataFrame:
    """Disable enabled rows matching `condition`, updating `last_modified_time` on only those."""
    updates = {"key_enabled": F.lit(False), "last_modified_time": F.current_timestamp()}
    return update_where(vault, F.col("key_enabled") & condition, updates)
