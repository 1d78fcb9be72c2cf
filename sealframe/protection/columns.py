"""Column encryption and decryption, including fields nested in structs and arrays.

Each operation is one keyring join and one projection, and supports batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from sealframe.functions.cipher import (
    from_base64,
    decrypt_bytes,
    encrypt_bytes,
    to_base64,
)
from sealframe.functions.nonces import derive_iv
from sealframe.functions.values import to_plaintext
from sealframe.keys.keyring import KEY_COLUMN, Keyring


class Nonce(StrEnum):
    """Strategy for choosing the initialization vector (IV) of an encrypted value.

    RANDOM: a random IV per value. Equal values produce different ciphertexts.
    DERIVED: a keyed hash of the value. Encryption is deterministic, so equal values with the same
        scope and column name can be searched, grouped and joined without a key.
    STORED: reuse the scope's stored IV. This is unsafe in GCM; use it only to match existing data.
    """

    RANDOM = "random"
    DERIVED = "derived"
    STORED = "stored"


class OnError(StrEnum):
    """How to handle a decryption failure: return null, return the stored value, or raise."""

    NULL = "null"
    PASSTHROUGH = "passthrough"
    FAIL = "fail"


class NoKey(StrEnum):
    """How encryption handles a row whose scope has no usable key.

    Raise an error, set the values to null, or drop the row. No mode leaves a value in plaintext.
    """

    FAIL = "fail"
    NULL = "null"
    DROP = "drop"


@dataclass(frozen=True)
class ColumnRule:
    """Encryption settings for one column.

    `path` is a column name or a dotted path to a struct field; arrays along the path are processed
    element-wise. `bound_to` names a plaintext row ID column, so that the value can be decrypted
    only in its original row and column. `binary` stores raw bytes, 25% smaller than base64.
    """

    path: str
    nonce: Nonce = Nonce.RANDOM
    bound_to: str | None = None
    binary: bool = False

    def __post_init__(self):
        if Nonce(self.nonce) == Nonce.STORED and self.bound_to is not None:
            raise ValueError(
                "a value sealed with the stored iv can't be bound to its row"
            )


LeafMapper = Callable[[ColumnRule, Column, DataType], Column]


def encrypt(
    df: DataFrame,
    columns: Iterable[str | ColumnRule],
    keyring: Keyring,
    nonce: Nonce = Nonce.RANDOM,
    no_key: NoKey = NoKey.FAIL,
) -> DataFrame:
    """Encrypt columns in place using the key for each row's scope. Nulls are preserved.

    `nonce` applies only to columns passed by name rather than as a `ColumnRule`.
    """
    rules = normalize_rules(columns, nonce)
    if any(rule.nonce == Nonce.DERIVED for rule in rules):
        keyring = keyring.with_iv_keys()
    encrypted_columns = map_leaves(
        df.schema, rules, partial(_encrypt_leaf, no_key=NoKey(no_key))
    )
    keyed_df = keyring.attach(df, drop_keyless=no_key == NoKey.DROP)
    return keyed_df.withColumns(encrypted_columns).select(df.columns)


def decrypt(
    df: DataFrame,
    columns: Iterable[str | ColumnRule],
    keyring: Keyring,
    on_error: OnError = OnError.NULL,
    drop_keyless: bool = False,
) -> DataFrame:
    """Decrypt columns in place to strings, removing one encryption layer. Nulls are preserved."""
    keyed_df = keyring.attach(df, drop_keyless)
    return keyed_df.withColumns(
        build_decrypt_projection(df.schema, columns, on_error)
    ).select(df.columns)


def build_decrypt_projection(
    schema: StructType, columns: Iterable[str | ColumnRule], on_error: OnError
) -> dict[str, Column]:
    """Build the `decrypt` projection for a DataFrame that already has a keyring attached."""
    return map_leaves(
        schema,
        normalize_rules(columns),
        partial(_decrypt_leaf, on_error=OnError(on_error)),
    )


def normalize_rules(
    columns: Iterable[str | ColumnRule], nonce: Nonce = Nonce.RANDOM
) -> list[ColumnRule]:
    """Convert column names to rules, rejecting duplicate or conflicting rules."""
    rules = [ColumnRule(c, nonce) if isinstance(c, str) else c for c in columns]
    paths = [rule.path for rule in rules]
    if len(set(paths)) < len(paths):
        raise ValueError(f"a column is named twice in {paths}")
    if any(rule.bound_to in paths for rule in rules):
        raise ValueError("the column that identifies a row must stay clear")
    return rules


def map_leaves(
    schema: StructType, rules: list[ColumnRule], mapper: LeafMapper
) -> dict[str, Column]:
    """Return top-level column expressions with `mapper` applied to each leaf a rule targets."""
    columns: dict[str, Column] = {}
    for rule in rules:
        name, *path = rule.path.split(".")
        data_type = _get_field_type(schema, name, rule)
        value = columns[name] if name in columns else F.col(name)
        columns[name] = _map_path(value, data_type, path, rule, mapper)
    return columns


def _decrypt_leaf(
    rule: ColumnRule, stored: Column, data_type: DataType, on_error: OnError
) -> Column:
    """Decrypt one stored value to a string using the attached key."""
    ciphertext = stored if isinstance(data_type, BinaryType) else from_base64(stored)
    plaintext = decrypt_bytes(
        ciphertext, F.col(f"{KEY_COLUMN}.dek"), _build_aad(rule)
    ).cast("string")
    if on_error == OnError.PASSTHROUGH:
        return F.coalesce(
            plaintext,
            to_base64(stored) if isinstance(data_type, BinaryType) else stored,
        )
    if on_error == OnError.FAIL:
        return _raise_on_null_result(
            plaintext, stored, f"a value of {rule.path} does not decrypt"
        )
    return plaintext


def _encrypt_leaf(
    rule: ColumnRule, value: Column, data_type: DataType, no_key: NoKey
) -> Column:
    """Encrypt one value using the attached key."""
    plaintext = to_plaintext(value, data_type)
    aad = _build_aad(rule)
    iv = None
    if rule.nonce == Nonce.STORED:
        iv = F.col(f"{KEY_COLUMN}.iv")
    elif rule.nonce == Nonce.DERIVED:
        iv = derive_iv(F.col(f"{KEY_COLUMN}.iv_key"), rule.path, aad, plaintext)
    ciphertext = encrypt_bytes(plaintext, F.col(f"{KEY_COLUMN}.dek"), aad, iv)
    if no_key == NoKey.FAIL:
        ciphertext = _raise_on_null_result(
            ciphertext, value, f"a value of {rule.path} has no usable key"
        )
    return ciphertext if rule.binary else to_base64(ciphertext)


def _raise_on_null_result(result: Column, input_value: Column, message: str) -> Column:
    """Return `result`, raising an error if it is null for a non-null input."""
    return F.coalesce(result, F.when(input_value.isNotNull(), F.raise_error(message)))


def _build_aad(rule: ColumnRule) -> Column:
    aad = F.col(f"{KEY_COLUMN}.aad")
    if rule.bound_to is None:
        return aad
    row_binding = F.concat_ws(
        "", F.lit(f"|{rule.path}|"), F.col(rule.bound_to).cast("string")
    )
    return F.concat(aad, row_binding.cast("binary"))


def _map_path(
    value: Column,
    data_type: DataType,
    path: list[str],
    rule: ColumnRule,
    mapper: LeafMapper,
) -> Column:
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            value, lambda x: _map_path(x, element_type, path, rule, mapper)
        )
    if not path:
        return mapper(rule, value, data_type)
    name, *rest = path
    field = _map_path(
        value[name], _get_field_type(data_type, name, rule), rest, rule, mapper
    )
    return value.withField(name, field)


def _get_field_type(parent_type: DataType, name: str, rule: ColumnRule) -> DataType:
    if not isinstance(parent_type, StructType) or name not in parent_type.fieldNames():
        raise ValueError(f"the table has no column {rule.path}")
    return parent_type[name].dataType
