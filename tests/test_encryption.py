"""Tests for column encryption jobs, whose output must be decryptable with OpenSSL."""

import math
from collections import Counter

import pytest

from sealframe.defaults import KEK_NAME, SCOPE
from sealframe.plans import encryption
from tests.support import aes
from tests.support.books import as_rows, assert_same_rows, read_stored_rows


def test_encrypt_salaries(spark, books):
    expected = [
        (*e[:3], books.keys.standard(SCOPE, e.salary)) for e in books.employee_hierarchy
    ]
    assert_same_rows(encryption.encrypt_salaries(spark, books.folder), expected)


def test_encrypt_salaries_returns_null_without_active_kek(spark, no_active_kek):
    expected = [(*employee[:3], None) for employee in no_active_kek.employee_hierarchy]
    assert_same_rows(encryption.encrypt_salaries(spark, no_active_kek.folder), expected)


def test_encrypt_per_scope(spark, books, out):
    scopes = {p.employee_id: p.secret_scope for p in books.usable_profiles}
    expected_payroll, expected_quarantine = [], []
    for employee in books.employee_hierarchy:
        scope = scopes.get(employee.employee_id)
        if scope is None:
            expected_quarantine.append(employee[:3])
            continue
        for m in books.mappings.get(employee.employee_id, [None]):
            manager = (m.manager_id, m.manager_email) if m else (None, None)
            ciphertext = books.keys.standard(scope, employee.salary)
            expected_payroll.append((employee.employee_id, scope, *manager, ciphertext))
    assert_same_rows(
        encryption.encrypt_per_scope(spark, books.folder, out_dir=out), expected_payroll
    )
    quarantine = read_stored_rows(spark, f"{out}/payroll_quarantine")
    assert_same_rows(
        [(q.employee_id, q.first_name, q.last_name) for q in quarantine],
        expected_quarantine,
    )
    assert all(q.reason and "salary" not in q._fields for q in quarantine)


def test_encrypt_notes_random_iv(spark, books):
    result = sorted(as_rows(encryption.encrypt_notes_random_iv(spark, books.folder)))
    for row, profile in zip(result, sorted(books.usable_profiles), strict=True):
        note = profile.hr_note
        if note is None:
            assert row == (profile.employee_id, None, None, None)
            continue
        assert (
            row.hr_note
            == books.keys.decrypt(profile.secret_scope, row.sealed_note)
            == note
        )
        expected_length = 4 * math.ceil((len(note.encode()) + 28) / 3)
        assert row.sealed_length == len(row.sealed_note) == expected_length
    ivs = [row.sealed_note[:16] for row in result if row.sealed_note]
    assert len(set(ivs)) == len(ivs)


def test_encrypt_searchable(spark, books):
    result = sorted(as_rows(encryption.encrypt_searchable(spark, books.folder)))
    profiles = sorted(p for p in books.usable_profiles if p.national_id is not None)
    value_counts = Counter((p.secret_scope, p.national_id) for p in profiles)
    for row, p in zip(result, profiles, strict=True):
        assert (
            row[:2] == p[:2]
            and row.same_value_rows == value_counts[p.secret_scope, p.national_id]
        )
        assert books.keys.decrypt(p.secret_scope, row.sealed_id) == p.national_id
    assert len({(row.secret_scope, row.sealed_id[:16]) for row in result}) == len(
        value_counts
    )
    assert_same_rows(encryption.encrypt_searchable(spark, books.folder), result)


def test_encrypt_bound_accounts(spark, books):
    result = sorted(as_rows(encryption.encrypt_bound_accounts(spark, books.folder)))
    profiles = sorted(p for p in books.usable_profiles if p.bank_account is not None)
    for row, profile in zip(result, profiles, strict=True):
        dek, _, aad = books.keys.usable[profile.secret_scope]
        bound_aad = f"{aad}|bank_account|{profile.employee_id}"
        assert aes.unseal(row.bank_account, dek, bound_aad) == profile.bank_account
    assert len({row.bank_account[:16] for row in result}) == len(result)


def test_multi_column_policy(spark, books, out):
    result_df = encryption.multi_column_policy(spark, books.folder, out_dir=out)
    assert_same_rows(result_df, [profile[:11] for profile in books.usable_profiles])
    for row in read_stored_rows(spark, f"{out}/protected_profiles"):
        ciphertexts = [value for value in row[3:] if value is not None]
        assert None not in [
            books.keys.decrypt(row.secret_scope, value) for value in ciphertexts
        ]
    assert_same_rows(
        read_stored_rows(spark, f"{out}/left_out"),
        [
            p[:2]
            for p in books.employee_profiles
            if p.secret_scope not in books.keys.usable
        ],
    )


def test_multi_column_policy_rejects_missing_column(spark, odd):
    with pytest.raises(ValueError, match="no column shoe_size"):
        encryption.multi_column_policy(spark, odd.folder, policy=["bonus", "shoe_size"])


def iter_leaf_values(row):
    for name, value in (row.home_address or {}).items():
        yield row.employee_id, f"home_address.{name}", value
    for index, value in enumerate(row.phones or []):
        yield row.employee_id, f"phones[{index}]", value


def shape(row):
    phone_count = None if row.phones is None else len(row.phones)
    return row.employee_id, row.home_address is None, phone_count


def test_encrypt_nested_fields(spark, books, out):
    result = as_rows(encryption.encrypt_nested_fields(spark, books.folder, out_dir=out))
    stored = read_stored_rows(spark, f"{out}/sealed_contacts")
    profiles = books.usable_profiles
    assert_same_rows(map(shape, stored), map(shape, profiles))
    assert_same_rows(
        [row[:3] for row in result],
        [leaf for row in stored for leaf in iter_leaf_values(row)],
    )
    assert_same_rows(
        [(*row[:2], row.clear_value) for row in result],
        [leaf for profile in profiles for leaf in iter_leaf_values(profile)],
    )
    scopes = dict(profile[:2] for profile in profiles)
    for row in result:
        decrypted = books.keys.decrypt(scopes[row.employee_id], row.stored_value)
        assert row.clear_value == (
            row.stored_value if row.field_path.endswith("city") else decrypted
        )


def test_sql_crypto_functions(spark, books):
    expected = []
    for e in books.employee_hierarchy:
        ciphertext = books.keys.standard(SCOPE, e.last_name)
        expected.append(
            (e.employee_id, ciphertext, ciphertext and e.last_name, e.first_name)
        )
    assert_same_rows(encryption.sql_crypto_functions(spark, books.folder), expected)


def test_sql_functions_run_in_queries_without_embedding_keys(spark, odd):
    encryption.sql_crypto_functions(spark, odd.folder)
    wrapped = odd.keys.current[SCOPE, "dek"].string_value
    dek = odd.keys.usable[SCOPE].dek
    statement = (
        "SELECT unwrap_key(:wrapped, :name), decrypt(encrypt(42)), encrypt(NULL)"
    )
    assert spark.sql(statement, {"wrapped": wrapped, "name": KEK_NAME}).first() == (
        dek,
        "42",
        None,
    )
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        spark.sql(statement, {"wrapped": wrapped, "name": "two_enabled"}).first()
    for name in ("encrypt", "decrypt", "unwrap_key"):
        definition = str(spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect())
        assert dek not in definition and odd.keys.active[KEK_NAME].key not in definition


def test_encrypt_legacy_plaintext(spark, books, out):
    expected, expected_archive = [], []
    for record in books.payroll_archive:
        plaintext_mask = [
            value is not None and not aes.well_formed(value) for value in record[-4:]
        ]
        has_key = record.secret_scope in books.keys.usable
        values = [
            (
                books.keys.standard(record.secret_scope, value)
                if is_plaintext and has_key
                else value
            )
            for value, is_plaintext in zip(record[-4:], plaintext_mask)
        ]
        expected.append(
            (
                record.record_id,
                *values,
                sum(plaintext_mask) * has_key,
                sum(plaintext_mask) * (not has_key),
            )
        )
        expected_archive.append((*record[:-4], *values))
    assert_same_rows(
        encryption.encrypt_legacy_plaintext(spark, books.folder, out_dir=out), expected
    )
    assert_same_rows(
        encryption.encrypt_legacy_plaintext(spark, books.folder, out_dir=out),
        [(*row[:5], 0, row[6]) for row in expected],
    )
    assert_same_rows(
        [row[:-2] for row in read_stored_rows(spark, f"{out}/payroll_archive")],
        expected_archive,
    )
