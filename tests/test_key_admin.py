"""Tests for key provisioning, unwrapping and crypto-shredding."""

import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from sealframe.defaults import GRANTEE, KEK_NAME
from sealframe.plans import key_admin, key_rotation, shredding
from tests.support import odd_rows
from tests.support.books import (
    Secrets,
    as_rows,
    assert_same_rows,
    group_by_key,
    read_stored_rows,
)


def test_key_vault_setup(spark, books, out):
    first_run_df = key_admin.key_vault_setup(spark, books.folder, out_dir=out)
    first_run_keys = {row.key for row in read_stored_rows(spark, f"{out}/key_vault")}
    start_time = datetime.now(UTC)
    result = as_rows(key_admin.key_vault_setup(spark, books.folder, out_dir=out))

    kek_names = {put.kek_name for put in books.scope_secrets}
    assert "key" not in first_run_df.columns
    assert_same_rows(
        [row[1:] for row in result], [(name, 1, True, "KEK") for name in kek_names]
    )
    vault = read_stored_rows(spark, f"{out}/key_vault")
    user = spark.sparkContext.sparkUser()
    assert len({row.id for row in vault} - {None}) == len(kek_names)
    assert len({row.key for row in vault} - first_run_keys) == len(kek_names)
    for row in vault:
        assert re.fullmatch("[A-Za-z0-9+/]{32}", row.key) and len(row) == 11
        assert row.created_by == row.managed_by == user
        assert (
            start_time
            <= row.created_time
            == row.last_modified_time
            <= datetime.now(UTC)
        )


def test_unwrap_scope_keys(spark, books):
    keys, expected = books.keys, []
    for scope in {put.secret_scope for put in keys.puts}:
        current_puts = [keys.current.get((scope, name)) for name in Secrets._fields]
        if None in current_puts:
            expected.append((scope, "incomplete", None))
        elif any(put.kek_name not in keys.active for put in current_puts):
            expected.append((scope, "no_active_kek", None))
        elif scope not in keys.usable:
            expected.append((scope, "unwrap_failed", None))
        else:
            digest = hashlib.sha256("".join(keys.usable[scope]).encode()).hexdigest()
            expected.append((scope, "usable", digest))
    assert_same_rows(key_admin.unwrap_scope_keys(spark, books.folder), expected)


def test_provision_scope_keys(spark, books, out):
    added_rows = as_rows(
        key_admin.provision_scope_keys(spark, books.folder, out_dir=out)
    )
    assert key_admin.provision_scope_keys(spark, books.folder, out_dir=out).isEmpty()

    kek = books.keys.active.get(KEK_NAME)
    scopes_with_data = {
        row.secret_scope
        for row in books.employee_profiles + books.payroll_archive
        if kek
    }
    new_scopes = (
        scopes_with_data - {put.secret_scope for put in books.scope_secrets} - {None}
    )
    assert_same_rows(
        [row[:4] for row in added_rows],
        [
            (scope, name, KEK_NAME, kek.key_version)
            for scope in new_scopes
            for name in Secrets._fields
        ],
    )
    stored_keys = books.keys.with_stored_secrets(spark, out)
    assert set(books.scope_secrets) <= set(stored_keys.puts)
    assert len({put.put_id for put in stored_keys.puts}) == len(
        books.scope_secrets
    ) + len(added_rows)
    generated_secrets = [stored_keys.usable[scope] for scope in new_scopes]
    assert len({value for secrets in generated_secrets for value in secrets}) == len(
        added_rows
    )
    assert all(
        re.fullmatch("[A-Za-z0-9+/]{32}[A-Z0-9]{20}", "".join(secrets))
        for secrets in generated_secrets
    )
    stored_acls = read_stored_rows(spark, f"{out}/scope_acls")
    original_acls = set(books.scope_acls)
    assert_same_rows(
        [entry for entry in stored_acls if entry in original_acls], original_acls
    )
    assert len({entry.acl_id for entry in stored_acls}) == len(stored_acls)
    new_grants = [entry[1:4] for entry in stored_acls if entry not in original_acls]
    assert_same_rows(new_grants, [(scope, GRANTEE, "READ") for scope in new_scopes])


def test_nothing_is_provisioned_without_an_active_kek(spark, no_active_kek, out):
    assert key_admin.provision_scope_keys(
        spark, no_active_kek.folder, out_dir=out
    ).isEmpty()
    assert_same_rows(
        read_stored_rows(spark, f"{out}/scope_acls"), no_active_kek.scope_acls
    )


def test_late_batch_does_not_overwrite_newer_secrets(spark, odd, tmp_path, out):
    oldest_puts = sorted(odd.scope_secrets, key=lambda put: (put.put_time, put.put_id))[
        :30
    ]
    late_batch_dir = odd_rows.write_folder(tmp_path / "late", scope_secrets=oldest_puts)
    before = as_rows(
        key_admin.upsert_scope_secrets(spark, odd.folder, deliveries=3, out_dir=out)
    )
    assert_same_rows(
        key_admin.upsert_scope_secrets(spark, str(late_batch_dir), out_dir=out), before
    )
    assert_same_rows(before, odd.sql(key_admin.CURRENT_SECRETS_SQL))


def test_crypto_shred_scopes(spark, books, out):
    keys = books.keys
    granted_scopes = {scope for scope, _ in books.live_grants}
    shredded_scopes = {e.secret_scope for e in books.scope_acls} - granted_scopes
    retained_deks = {
        secrets.dek
        for scope, secrets in keys.usable.items()
        if scope not in shredded_scopes
    }
    put_counts = Counter(put.secret_scope for put in keys.puts)
    records_by_scope = group_by_key(books.payroll_archive, lambda r: r.secret_scope)
    expected = []
    for scope in shredded_scopes:
        readable_flags = [
            keys.decrypt(scope, r.salary) is not None
            for r in records_by_scope.get(scope, [])
        ]
        is_dek_retained = (
            scope in keys.usable and keys.usable[scope].dek in retained_deks
        )
        expected.append(
            (
                scope,
                put_counts[scope],
                len(readable_flags),
                sum(readable_flags),
                0,
                is_dek_retained,
            )
        )
    assert_same_rows(
        shredding.crypto_shred_scopes(spark, books.folder, out_dir=out), expected
    )
    assert_same_rows(
        read_stored_rows(spark, f"{out}/scope_secrets"),
        [put for put in keys.puts if put.secret_scope not in shredded_scopes],
    )


def test_shredded_secrets_are_absent_from_all_store_files(spark, odd, out):
    key_rotation.rewrap_scope_secrets(spark, odd.folder, out_dir=out)
    with pytest.raises(ValueError, match="would keep shredded secrets"):
        shredding.crypto_shred_scopes(spark, odd.folder, out_dir=out)

    report_df = shredding.crypto_shred_scopes(
        spark, [out, odd.folder], out_dir=f"{out}-new"
    )
    shredded_scopes = {
        row.secret_scope for row in as_rows(report_df) if row.puts_removed
    }
    stored_puts = spark.read.parquet(f"{out}-new", recursiveFileLookup=True).collect()
    assert (
        shredded_scopes
        and stored_puts
        and not shredded_scopes & {put.secret_scope for put in stored_puts}
    )
