"""Envelope encryption, governed reads and key rotation for PySpark tables."""

from sealframe.keys.keyring import Keyring
from sealframe.keys.rotation import rotate
from sealframe.keys.store import KeyStore
from sealframe.protection.catalog import PolicyCatalog, TablePolicy
from sealframe.protection.columns import (
    ColumnRule,
    NoKey,
    Nonce,
    OnError,
    decrypt,
    encrypt,
)
from sealframe.protection.governed import managed_by, mask, mask_by_grant, owned_by
from sealframe.protection.policy import protect, restore
from sealframe.protection.rules import Rule
from sealframe.protection.sql_functions import register_sql_functions
from sealframe.sources.tables import Table

__all__ = [
    "ColumnRule",
    "KeyStore",
    "Keyring",
    "NoKey",
    "Nonce",
    "OnError",
    "PolicyCatalog",
    "Rule",
    "Table",
    "TablePolicy",
    "decrypt",
    "encrypt",
    "managed_by",
    "mask",
    "mask_by_grant",
    "owned_by",
    "protect",
    "register_sql_functions",
    "restore",
    "rotate",
]
