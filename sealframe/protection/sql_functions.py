"""SQL functions for encrypting and decrypting values without passing a key."""

import re

from pyspark.sql import DataFrame

from sealframe.functions.cipher import MIN_BASE64_CHARS, NON_BASE64_PATTERN
from sealframe.keys.keyring import KEY_COLUMN, Keyring
from sealframe.keys.vault import keks_in_force


def register_sql_functions(
    puts: DataFrame, vault: DataFrame, scope: str, prefix: str = ""
) -> None:
    """Register three temporary SQL functions, replacing any existing definitions.

    - `encrypt(text)` encrypts a string with the scope's DEK, IV and AAD.
    - `decrypt(text)` decrypts the output of `encrypt` and returns any other string unchanged.
    - `unwrap_key(wrapped, kek_name)` unwraps a secret with the active KEK of that name, or raises.

    Function names start with `prefix`, so multiple scopes can be registered at once. Keys are not
    embedded in the definitions but looked up in two temporary views, once per query. Any user of
    the session can read these views, so give unprivileged readers a `PolicyCatalog` session instead.
    """
    if not re.fullmatch(r"([A-Za-z_][A-Za-z0-9_]*)?", prefix):
        raise ValueError(f"{prefix!r} can't start the name of a function")
    keks_view = f"{prefix}sealframe_keks"
    key_view = f"{prefix}sealframe_key"
    keks_in_force(vault).select("key_name", "key").createOrReplaceTempView(keks_view)
    Keyring.unwrap(puts, vault, scope).keys.createOrReplaceTempView(key_view)

    kek = f"(SELECT max(key) FROM {keks_view} WHERE key_name = kek_name)"
    key = f"(SELECT {KEY_COLUMN} FROM {key_view})"
    cleaned = f"regexp_replace(stored, '{NON_BASE64_PATTERN}', '')"
    decoded = (
        f"coalesce(try_to_binary(stored, 'base64'), try_to_binary({cleaned}, 'base64'))"
    )
    candidate = f"if(octet_length(stored) >= {MIN_BASE64_CHARS}, {decoded}, NULL)"
    encrypted = (
        f"aes_encrypt(clear_text, {key}.dek, 'GCM', 'NONE', {key}.iv, {key}.aad)"
    )
    decrypted = f"try_aes_decrypt({candidate}, {key}.dek, 'GCM', 'NONE', {key}.aad)"
    definitions = {
        "encrypt(clear_text STRING)": f"replace(base64({encrypted}), chr(13) || chr(10))",
        "decrypt(stored STRING)": f"coalesce(string({decrypted}), stored)",
        "unwrap_key(stored STRING, kek_name STRING)": f"string(aes_decrypt({decoded}, {kek}))",
    }
    for signature, body in definitions.items():
        vault.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{signature} RETURNS STRING RETURN {body}"
        )
