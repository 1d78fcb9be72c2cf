"""Data key rotation and re-encryption of the affected data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.functions.cipher import encrypt_to_base64
from sealframe.keys.keyring import KEY_COLUMN, Keyring, opened
from sealframe.keys.secrets import build_put_records, generate_secrets, wrap_secrets
from sealframe.keys.store import KeyStore
from sealframe.keys.vault import keks_in_force
from sealframe.sources.tables import Table


def replace_data_keys(
    store: KeyStore,
    scopes: DataFrame,
    table: Table,
    columns: Sequence[str],
    on_step: Callable[[str], None],
) -> None:
    """Rotate the secrets of the given usable scopes and re-encrypt their values in a table.

    New secrets are staged first and take effect only when the rewritten table is committed, so a
    run interrupted earlier has no effect. The table must share a directory with the store's tables.
    """
    puts = store.secrets.read()
    vault = store.vault.read()
    old_keyring = store.keyring()
    current_scopes = puts.groupBy("secret_scope").agg(
        F.expr(
            "max_by(kek_name, if(secret_key = 'dek', (put_time, put_id), NULL)) AS kek_name"
        ),
        F.max("put_time").alias("put_time"),
    )
    new_secrets = generate_secrets(
        current_scopes.join(scopes.select("secret_scope"), "secret_scope", "semi")
    )
    staged_secrets = store.secrets.stage(
        build_put_records(wrap_secrets(new_secrets, keks_in_force(vault)), puts),
        awaiting=table,
    )
    on_step("secrets_saved")

    df = table.read()
    combined_keyring = Keyring.unwrap(staged_secrets.rows, vault).beside(
        old_keyring.keys_as("_old")
    )
    dek = F.col(f"{KEY_COLUMN}.dek")
    aad = F.col(f"{KEY_COLUMN}.aad")
    reencrypted_columns = {
        name: F.coalesce(
            F.when(dek.isNotNull(), encrypt_to_base64(opened(name, "_old"), dek, aad)),
            name,
        )
        for name in columns
    }
    table.replace(
        combined_keyring.attach(df).withColumns(reencrypted_columns).select(df.columns),
        releasing=staged_secrets,
    )
    on_step("rekeyed")


def verify_rekeying(
    df: DataFrame, columns: Sequence[str], new_keyring: Keyring, old_keyring: Keyring
) -> DataFrame:
    """Decrypt columns with the new keys and count the values each keyring can decrypt.

    The per-row counts are added as `opens_new` and `opens_old`.
    """
    keyed_df = new_keyring.beside(old_keyring.keys_as("_old")).attach(df)
    decrypted_df = keyed_df.withColumns(
        {f"_new_{name}": opened(name) for name in columns}
    )
    is_key_unchanged = F.expr(
        f"{KEY_COLUMN}.dek = _old.dek AND {KEY_COLUMN}.aad = _old.aad"
    )

    def decrypt_with_old_key(name: str) -> Column:
        # An authentication tag verifies under only one key, so retry only where the new key fails.
        plaintext = F.col(f"_new_{name}")
        return F.when(is_key_unchanged, plaintext).when(
            plaintext.isNull(), opened(name, "_old")
        )

    counts_df = decrypted_df.withColumns(
        {
            "opens_new": sum(
                F.isnotnull(f"_new_{name}").cast("int") for name in columns
            ),
            "opens_old": sum(
                F.isnotnull(decrypt_with_old_key(name)).cast("int") for name in columns
            ),
            **{name: F.col(f"_new_{name}") for name in columns},
        }
    )
    return counts_df.select(*df.columns, "opens_new", "opens_old")
