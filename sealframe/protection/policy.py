"""Policy-based encryption for columns of any type, with the policy stored in the table schema.

Rules and original data types are kept in column metadata, which Parquet stores with the data.
The policy and data are therefore written together and cannot get out of sync.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from sealframe.functions.values import from_plaintext
from sealframe.keys.keyring import Keyring
from sealframe.protection.columns import (
    ColumnRule,
    NoKey,
    OnError,
    normalize_rules,
    decrypt,
    encrypt,
    map_leaves,
)

_POLICY_METADATA_KEY = "sealframe.policy"


def protect(
    df: DataFrame,
    policy: Iterable[str | ColumnRule],
    keyring: Keyring,
    no_key: NoKey = NoKey.FAIL,
) -> DataFrame:
    """Encrypt the columns in a policy and record the metadata that `restore` needs.

    A policy that references a missing or already protected column is rejected before execution.
    """
    rules = normalize_rules(policy)
    original_types = get_stored_policy(df.schema)
    normalize_rules([*original_types, *rules])

    def record_type(rule: ColumnRule, value: Column, data_type: DataType) -> Column:
        original_types[rule] = data_type
        return value

    protected_df = encrypt(df, rules, keyring, no_key=no_key)
    for name in map_leaves(df.schema, rules, record_type):
        entries = [
            {"rule": asdict(rule), "type": data_type.simpleString()}
            for rule, data_type in original_types.items()
            if rule.path.split(".")[0] == name
        ]
        protected_df = protected_df.withMetadata(
            name, {_POLICY_METADATA_KEY: json.dumps(entries)}
        )
    return protected_df


def get_stored_policy(schema: StructType) -> dict[ColumnRule, DataType]:
    """Return a mapping from each rule in the schema metadata to its original data type."""
    return {
        ColumnRule(**entry["rule"]): DataType.fromDDL(entry["type"])
        for field in schema
        for entry in json.loads(field.metadata.get(_POLICY_METADATA_KEY, "[]"))
    }


def get_stored_rules(schema: StructType, paths: Iterable[str]) -> list[ColumnRule]:
    """Return the stored rule for each path, falling back to a default `ColumnRule`."""
    rules_by_path = {rule.path: rule for rule in get_stored_policy(schema)}
    return [rules_by_path.get(path, ColumnRule(path)) for path in paths]


def restore(
    df: DataFrame, keyring: Keyring, on_error: OnError = OnError.FAIL
) -> DataFrame:
    """Decrypt a DataFrame produced by `protect` and restore its original column types."""
    rules = list(get_stored_policy(df.schema))
    if not rules:
        raise ValueError("the table carries no policy")
    decrypted_df = decrypt(df, rules, keyring, on_error)
    return with_original_types(decrypted_df, df.schema, [rule.path for rule in rules])


def with_original_types(
    df: DataFrame, schema: StructType, paths: Collection[str]
) -> DataFrame:
    """Convert decrypted strings to the original types recorded in `schema` metadata, if any."""
    original_types = {
        r: dtype for r, dtype in get_stored_policy(schema).items() if r.path in paths
    }

    def restore_type(rule: ColumnRule, plaintext: Column, _: DataType) -> Column:
        return from_plaintext(plaintext, original_types[rule])

    return df.withColumns(map_leaves(df.schema, list(original_types), restore_type))
