"""Tests for key misuse audits and leaked key response. All statements and keys are synthetic."""

import re

import pytest

from sealframe.plans import drills, incidents
from tests.support import aes, odd_rows
from tests.support.books import (
    Keys,
    as_rows,
    assert_same_rows,
    group_by_key,
    read_stored_rows,
)

STATEMENTS = {
    "SELECT * FROM hr.Key_Vault JOIN `key_vault`": {"key_vault": 2},
    "DECRYPT (a), try_aes_decrypt/* why */\n(b), encrypt": {
        "decrypt": 1,
        "try_aes_decrypt": 1,
    },
    "unwrap_key'x'(k) my_unwrap_key(k) decrypted(k) key_vaults a_key_vault": {
        "unwrap_key": 1
    },
    "'key_vault' \"decrypt(\" -- \rkey_vault\n/*/ key_vault */ é1encrypt(": {
        "1encrypt": 1
    },
    r"'\' key_vault '--' key_vault /* ' */ key_vault ' key_vault": {"key_vault": 3},
    "key_/**/vault /* key_vault": {},
    None: {},
}


def test_crypto_misuse_audit(spark, tmp_path):
    members = [("key_admins", "seniors"), ("seniors", "ada"), ("seniors", "key_admins")]
    members.append(("others", "bo"))
    timestamp, log, expected = odd_rows.START, [], []
    for principal in ("ada", "Ada", "bo", "seniors", None):
        for sql_text, match_counts in STATEMENTS.items():
            if principal not in ("ada", "seniors"):
                expected += [
                    (len(log), name, principal, timestamp, count)
                    for name, count in match_counts.items()
                ]
            log.append(
                (
                    len(log),
                    principal,
                    "run_sql",
                    None,
                    None,
                    sql_text,
                    timestamp,
                    timestamp,
                )
            )
    log += [
        *log[::2],
        (999, "bo", "read_row", 1, None, "key_vault", timestamp, timestamp),
    ]
    odd_rows.write_table(tmp_path / "access_log.parquet", "access_log", log)
    odd_rows.write_table(tmp_path / "group_members.parquet", "group_members", members)
    assert_same_rows(incidents.crypto_misuse_audit(spark, str(tmp_path)), expected)


def extract_logged_tokens(books):
    return {
        t
        for r in books.access_log
        for t in re.findall("[A-Za-z0-9+/]+", r.sql_text or "")
    }


def test_leaked_key_response(spark, books, out):
    result = as_rows(incidents.leaked_key_response(spark, books.folder, out_dir=out))
    logged_tokens = extract_logged_tokens(books)
    leaked_keks = [kek for kek in books.key_vault if kek.key in logged_tokens]
    rotated_kek_names = {kek.key_name for kek in leaked_keks if kek.key_enabled}
    exposed_deks = set().union(
        *Keys(leaked_keks, books.scope_secrets).past_values("dek").values()
    )

    vault = (
        read_stored_rows(spark, f"{out}/key_vault")
        if rotated_kek_names
        else books.key_vault
    )
    before = books.keys.under_any_enabled()
    after = Keys(vault, read_stored_rows(spark, f"{out}/scope_secrets"))
    assert not any(kek.key_enabled and kek.key in logged_tokens for kek in vault)
    assert books.keys.usable.keys() <= after.usable.keys() <= before.usable.keys()

    stored_rows = sorted(read_stored_rows(spark, f"{out}/payroll_archive"))
    record_pairs = zip(sorted(books.payroll_archive), stored_rows, strict=True)
    pairs_by_scope = group_by_key(record_pairs, lambda pair: pair[0].secret_scope)
    expected = []
    for scope, secrets in after.usable.items():
        dek, _, aad = before.usable[scope]
        cause = (
            "dek_leaked"
            if dek in logged_tokens
            else "kek_leaked" if dek in exposed_deks else "none"
        )
        assert (secrets.dek == dek) == (cause == "none")
        value_pairs = [
            pair
            for old, new in pairs_by_scope.pop(scope, [])
            for pair in zip(old[-4:], new[-4:])
        ]
        plaintexts = [aes.unseal(old, dek, aad) for old, _ in value_pairs]
        assert [after.decrypt(scope, new) for _, new in value_pairs] == plaintexts
        readable_count = len(plaintexts) - plaintexts.count(None)
        changed_count = sum(old != new for old, new in value_pairs)
        version = after.active[after.current[scope, "dek"].kek_name].key_version
        expected.append(
            (
                scope,
                cause,
                version,
                changed_count,
                readable_count,
                readable_count - changed_count,
            )
        )
    assert_same_rows(result, expected)
    assert all(
        old == new
        for remaining_pairs in pairs_by_scope.values()
        for old, new in remaining_pairs
    )
    unrepaired_scopes = {
        row.secret_scope for row in read_stored_rows(spark, f"{out}/unrepaired_scopes")
    }
    assert (
        unrepaired_scopes
        == {put.secret_scope for put in books.scope_secrets} - after.usable.keys()
    )


def test_interrupted_leak_response_loses_no_data(spark, odd, out):
    with pytest.raises(drills.SimulatedCrash):
        crash_hook = drills.stop_after("secrets_saved")
        incidents.leaked_key_response(
            spark, odd.folder, out_dir=out, on_step=crash_hook
        )
    result = as_rows(incidents.leaked_key_response(spark, odd.folder, out_dir=out))
    assert {row.cause for row in result} >= {"dek_leaked", "kek_leaked"}

    after = Keys.stored(spark, out)
    stored_rows = read_stored_rows(spark, f"{out}/payroll_archive")
    assert_same_rows(
        [(r.record_id, after.shown(r.secret_scope, r.salary)) for r in stored_rows],
        [
            (r.record_id, odd.keys.shown(r.secret_scope, r.salary))
            for r in odd.payroll_archive
        ],
    )
