"""Detection and remediation of key misuse and key leaks."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.functions.cipher import fingerprint
from sealframe.keys.grants import get_group_members
from sealframe.keys.keyring import Keyring, get_scope_statuses
from sealframe.keys.leaks import find_leaks
from sealframe.keys.rotation import rotate
from sealframe.keys.secrets import UNWRAPPED_COLUMN, current_secrets, unwrap_with_any
from sealframe.keys.store import KeyFolder, KeyStore
from sealframe.keys.vault import enabled_keks, keks_in_force
from sealframe.operators.joins import lookup_join
from sealframe.protection.rekeying import replace_data_keys, verify_rekeying
from sealframe.sources.inputs import Folders, read_table, get_working_copy
from sealframe.sources.schemas import PROTECTED_COLUMNS
from sealframe.sources.scratch import materialize
from sealframe.sources.tables import Table

log = logging.getLogger(__name__)

# Matches SQL string literals and comments. An unterminated one extends to the end of the text.
_LITERAL_OR_COMMENT_PATTERN = r"""(?s)'[^']*+'?|"[^"]*+"?|--[^\n]*+|/\*.*?(?:\*/|\z)"""

# Matches the vault table name, or the function name in an encrypt, decrypt or unwrap call.
_RESTRICTED_NAME_PATTERN = (
    r"(?i)(?<!\w)(key_vault(?!\w)|(?:unwrap_key|\w*(?:en|de)crypt)(?=\s*+\())"
)


def crypto_misuse_audit(
    spark: SparkSession,
    data_dir: Folders,
    *,
    administrators: str = defaults.KEY_ADMINISTRATORS,
) -> DataFrame:
    """Find logged SQL from non-administrators that references the vault or calls a crypto function.

    The result counts the `hits` per statement and restricted name. It omits the SQL text, which may
    contain keys. Direct and transitive members of the `administrators` group are exempt.
    """
    request_cols = ["log_id", "principal", "logged_at"]
    matches = F.regexp_extract_all(
        F.regexp_replace("sql_text", _LITERAL_OR_COMMENT_PATTERN, " "),
        F.lit(_RESTRICTED_NAME_PATTERN),
    )
    hits = (
        read_table(spark, data_dir, "access_log")
        .where("action_name = 'run_sql'")
        .select(*request_cols, F.posexplode(matches).alias("place", "name"))
    )
    exempt_principals = get_group_members(
        administrators, read_table(spark, data_dir, "group_members")
    )
    return (
        lookup_join(hits, exempt_principals, "principal", "anti")
        .groupBy(
            "log_id", F.lower("name").alias("restricted_name"), "principal", "logged_at"
        )
        .agg(F.count_distinct("place").cast("int").alias("hits"))
    )


def leaked_key_response(
    spark: SparkSession,
    data_dir: Folders,
    *,
    out_dir: KeyFolder = None,
    on_step: Callable[[str], None] = log.info,
) -> DataFrame:
    """Rotate the KEKs and data keys exposed in logged SQL, and re-encrypt affected tenants' data.

    Leaked KEKs are rotated first, so that no new secret is wrapped with one. A data key is exposed
    if it leaked directly, or if a leaked KEK ever wrapped it. The result gives each usable scope's
    `cause` and verification counts for its stored values. Unusable scopes can't be repaired, and
    are listed in `unrepaired_scopes`. An interrupted run is safe to retry.
    """
    store = KeyStore.copy_of(spark, data_dir, out_dir)
    archive = get_working_copy(spark, data_dir, "payroll_archive", store.location)
    secret_history = store.secrets.read()
    vault = store.vault.read()
    _, leaked_keys = find_leaks(
        read_table(spark, data_dir, "access_log"), secret_history, vault
    )

    leaked_keks = vault.join(
        leaked_keys.selectExpr("vault_id AS id").dropna(), "id", "semi"
    )
    if kek_names := [
        kek["key_name"]
        for kek in enabled_keks(leaked_keks).select("key_name").collect()
    ]:
        rotate(store, kek_names)
    on_step("keks_rotated")

    old_keyring = store.keyring()
    causes = materialize(
        _get_exposure_causes(old_keyring, secret_history, leaked_keys, leaked_keks)
    )
    replace_data_keys(
        store, causes.where("cause != 'none'"), archive, PROTECTED_COLUMNS, on_step
    )
    unusable_scopes = get_scope_statuses(
        store.secrets.read(), store.vault.read()
    ).where("status != 'usable'")
    unrepaired_table = Table(spark, f"{store.location}/unrepaired_scopes")
    unrepaired_table.replace(unusable_scopes.select("secret_scope", "status"))

    verification_counts = (
        verify_rekeying(archive.read(), PROTECTED_COLUMNS, store.keyring(), old_keyring)
        .groupBy("secret_scope")
        .agg(
            F.sum("opens_new").alias("readable"),
            F.sum("opens_old").alias("old_key_opens"),
        )
    )
    report = causes.join(_get_kek_versions(store), "secret_scope").join(
        verification_counts, "secret_scope", "left"
    )
    return report.fillna(0).selectExpr(
        "secret_scope",
        "cause",
        "kek_version",
        "if(cause = 'none', 0, readable) AS reencrypted",
        "readable",
        "old_key_opens",
    )


def _get_exposure_causes(
    keyring: Keyring,
    secret_history: DataFrame,
    leaked_keys: DataFrame,
    leaked_keks: DataFrame,
) -> DataFrame:
    """Classify each usable scope's data key as leaked, exposed by a leaked KEK, or unaffected."""
    unwrapped = unwrap_with_any(secret_history.where("secret_key = 'dek'"), leaked_keks)
    exposed_keys = (
        leaked_keys.select("fingerprint", F.lit("dek_leaked").alias("cause"))
        .union(unwrapped.select(fingerprint(UNWRAPPED_COLUMN), F.lit("kek_leaked")))
        .groupBy("fingerprint")
        .agg(F.min("cause").alias("cause"))
    )
    causes = lookup_join(keyring.dek_fingerprints(), exposed_keys, "fingerprint")
    return causes.select("secret_scope", "cause").fillna({"cause": "none"})


def _get_kek_versions(store: KeyStore) -> DataFrame:
    """Return the active version of the KEK referenced by each scope's current data key."""
    deks = current_secrets(store.secrets.read().where("secret_key = 'dek'"))
    active_keks = keks_in_force(store.vault.read()).selectExpr(
        "key_name AS kek_name", "key_version"
    )
    return lookup_join(deks, active_keks, "kek_name").selectExpr(
        "secret_scope", "key_version AS kek_version"
    )
