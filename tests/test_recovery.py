"""Tests for recovering salaries that cannot be decrypted with their scope's current keys."""

from sealframe.plans import recovery
from tests.support import aes
from tests.support.books import (
    as_rows,
    assert_same_rows,
    group_by_key,
    read_stored_rows,
)


def find_undecryptable_records(books):
    encrypted_records = [r for r in books.payroll_archive if aes.well_formed(r.salary)]
    return [
        r
        for r in encrypted_records
        if books.keys.decrypt(r.secret_scope, r.salary) is None
    ]


def expected_recovered_salaries(books):
    deks = books.keys.past_values("dek")
    aads = books.keys.past_values("aad")
    for r in find_undecryptable_records(books):
        plaintexts = {
            aes.unseal(r.salary, dek, aad)
            for dek in deks.get(r.secret_scope, [])
            for aad in aads.get(r.secret_scope, [])
        }
        yield r.record_id, r.secret_scope, min(plaintexts - {None}, default=None)


def test_recover_with_past_keys(spark, books):
    expected = [
        (*record, plaintext is not None, plaintext)
        for *record, plaintext in expected_recovered_salaries(books)
    ]
    assert_same_rows(recovery.recover_with_past_keys(spark, books.folder), expected)


def test_reseal_recovered_salaries(spark, books, out):
    changes = as_rows(
        recovery.reseal_recovered_salaries(spark, books.folder, out_dir=out)
    )
    assert_same_rows(
        [(*c[:2], books.keys.decrypt(c.secret_scope, c.new_salary)) for c in changes],
        [
            r
            for r in expected_recovered_salaries(books)
            if r[1] in books.keys.usable and r[2] is not None
        ],
    )
    new_salaries = {change.record_id: change.new_salary for change in changes}
    assert_same_rows(
        read_stored_rows(spark, f"{out}/payroll_archive"),
        [
            r._replace(salary=new_salaries.get(r.record_id, r.salary))
            for r in books.payroll_archive
        ],
    )


def test_reencrypting_recovered_salaries_is_idempotent(spark, odd, out):
    assert not recovery.reseal_recovered_salaries(
        spark, odd.folder, out_dir=out
    ).isEmpty()
    assert recovery.reseal_recovered_salaries(
        spark, [out, odd.folder], out_dir=out
    ).isEmpty()


def test_trace_misfiled_records(spark, books):
    keys, expected = books.keys, []
    scopes_by_iv = group_by_key(
        keys.usable, lambda scope: keys.usable[scope].iv.encode()
    )
    for r in find_undecryptable_records(books):
        candidate_scopes = scopes_by_iv.get(aes.decode(r.salary)[:12], [])
        if matching_scopes := [
            s for s in candidate_scopes if keys.decrypt(s, r.salary) is not None
        ]:
            first_scope = min(matching_scopes, key=str.encode)
            expected.append(
                (r.record_id, r.secret_scope, first_scope, len(matching_scopes))
            )
    assert_same_rows(recovery.trace_misfiled_records(spark, books.folder), expected)
