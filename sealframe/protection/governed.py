"""Access control through row filters and decrypting column masks.

Apply filters before masks so that hidden rows are never decrypted. Each mask ends with a pushdown
barrier, so a reader's predicates, including those that raise errors to probe for values, are only
evaluated on authorized data. If `reader` is None, the session user is resolved on each read.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealframe.functions.values import is_principal
from sealframe.keys.grants import get_granted_scopes
from sealframe.keys.keyring import Keyring
from sealframe.operators.joins import join, lookup_join
from sealframe.operators.tuning import add_pushdown_barrier
from sealframe.protection.columns import (
    ColumnRule,
    OnError,
    decrypt,
    build_decrypt_projection,
)


def owned_by(
    df: DataFrame, reader: str | None, owner_col: str = "manager_email"
) -> DataFrame:
    """Filter to rows whose owner exactly matches the reader. Supports predicate pushdown."""
    return df.where(is_principal(F.col(owner_col), reader))


def managed_by(df: DataFrame, manager_map: DataFrame, reader: str | None) -> DataFrame:
    """Filter to employees mapped to the reader in `manager_map`, without duplicating rows."""
    mappings_df = manager_map.selectExpr(
        "employee_id", "manager_email AS _manager"
    ).distinct()
    return join_reader_mappings(df, mappings_df, reader, "_manager").select(df.columns)


def join_reader_mappings(
    df: DataFrame,
    manager_map: DataFrame,
    reader: str | None,
    owner_col: str = "manager_email",
) -> DataFrame:
    """Inner join `df` to the reader's entries in `manager_map` on `employee_id`."""
    if reader is not None:
        return join(df, owned_by(manager_map, reader, owner_col), "employee_id")
    # A view must work for any reader, so base the broadcast decision on the unfiltered map's size.
    joined_df = lookup_join(df, manager_map, "employee_id", "inner")
    return owned_by(joined_df, reader, owner_col)


def with_allowed(requests: DataFrame, manager_map: DataFrame) -> DataFrame:
    """Add an `allowed` flag: whether a request's `employee_id` is mapped to its `principal`."""
    join_keys = ["principal", "employee_id"]
    mappings_df = (
        manager_map.withColumnRenamed("manager_email", "principal")
        .select(join_keys)
        .distinct()
    )
    joined_df = lookup_join(
        requests, mappings_df.withColumn("allowed", F.lit(True)), join_keys
    )
    return joined_df.select(*requests.columns, F.isnotnull("allowed").alias("allowed"))


def mask(
    df: DataFrame,
    columns: Iterable[str | ColumnRule],
    keyring: Keyring,
    on_error: OnError = OnError.PASSTHROUGH,
) -> DataFrame:
    """Decrypt columns of already filtered rows without exposing keys to the reader."""
    return add_pushdown_barrier(decrypt(df, columns, keyring, on_error))


def mask_by_grant(
    df: DataFrame,
    columns: Iterable[str | ColumnRule],
    keyring: Keyring,
    acls: DataFrame,
    reader: str | None,
    memberships: DataFrame | None = None,
) -> DataFrame:
    """Decrypt columns in the reader's granted scopes, null the rest, and add a `granted` flag.

    Keys for other scopes are filtered out before the join, so unauthorized values cannot be
    decrypted. If `memberships` is provided, grants to the reader's groups also apply.
    """
    if keyring.fixed_scope is not None:
        raise ValueError("masking by grant needs rows that name their own scope")
    scopes = get_granted_scopes(acls, reader, memberships)
    flagged_keyring = keyring.beside(scopes.withColumn("granted", F.lit(True)))
    granted_keyring = replace(
        flagged_keyring, keys=flagged_keyring.keys.where("granted")
    )
    projection = build_decrypt_projection(df.schema, columns, OnError.NULL)
    masked_df = granted_keyring.attach(df).withColumns(
        {**projection, "granted": F.isnotnull("granted")}
    )
    return add_pushdown_barrier(masked_df.select(*df.columns, "granted"))
