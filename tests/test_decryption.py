"""Tests for archive decryption and for queries over plaintext and ciphertext."""

import bisect

from sealframe import Table, decrypt
from sealframe.defaults import READER
from sealframe.keys.keyring import read_keyring
from sealframe.plans import ciphertext, decryption, exposure, pay_reports
from sealframe.sources.schemas import PROTECTED_COLUMNS
from tests.support import aes
from tests.support.books import (
    as_rows,
    assert_same_rows,
    group_by_key,
    get_latest_by_key,
    number,
    read_stored_rows,
)


def test_decrypt_passthrough(spark, books):
    expected = [
        (r.record_id, *(books.keys.shown(r.secret_scope, value) for value in r[-4:]))
        for r in books.payroll_archive
    ]
    assert_same_rows(decryption.decrypt_passthrough(spark, books.folder), expected)


def test_decrypt_typed_quarantine(spark, books, out):
    expected, quarantine = [], []
    for r in books.payroll_archive:
        plaintext = books.keys.decrypt(r.secret_scope, r.salary)
        error_conditions = {
            "missing": r.salary is None,
            "no_key": r.secret_scope not in books.keys.usable,
            "not_opened": plaintext is None,
            "not_a_number": number(plaintext) is None,
        }
        status = next(
            (name for name, applies in error_conditions.items() if applies), "ok"
        )
        expected.append((r.record_id, status, number(plaintext)))
        quarantine += (
            []
            if status in ("ok", "missing")
            else [(r.record_id, r.secret_scope, status)]
        )
    assert_same_rows(
        decryption.decrypt_typed_quarantine(spark, books.folder, out_dir=out), expected
    )
    assert_same_rows(read_stored_rows(spark, f"{out}/salary_quarantine"), quarantine)


def test_strict_decrypt_export(spark, books, out):
    run_summaries = []
    exported = []
    decrypt_value = books.keys.decrypt
    for run_key, records in group_by_key(
        books.payroll_archive, lambda r: r[4:6]
    ).items():
        payments = [
            (
                r.record_id,
                *run_key,
                decrypt_value(run_key[0], r.salary),
                decrypt_value(run_key[0], r.bank_account),
            )
            for r in records
        ]
        failed_ids = [payment[0] for payment in payments if None in payment[3:]]
        run_summaries.append(
            (
                *run_key,
                len(records),
                len(failed_ids),
                min(failed_ids, default=None),
                not failed_ids,
            )
        )
        exported += [] if failed_ids else payments
    assert_same_rows(
        decryption.strict_decrypt_export(spark, books.folder, out_dir=out),
        run_summaries,
    )
    assert_same_rows(read_stored_rows(spark, f"{out}/payments"), exported)


def test_ciphertext_equality_search(spark, books):
    expected = [
        (r.record_id, r.employee_id, r.secret_scope, r.pay_date)
        for r in books.payroll_archive
        if r.pay_grade and r.pay_grade == books.keys.standard(r.secret_scope, "G4")
    ]
    assert_same_rows(
        ciphertext.ciphertext_equality_search(spark, books.folder), expected
    )


def test_ciphertext_group_count(spark, books):
    def get_group_key(r):
        return r.secret_scope, books.keys.decrypt(r.secret_scope, r.pay_grade)

    expected = [
        (scope, grade, len(records), len({r.employee_id for r in records} - {None}))
        for (scope, grade), records in group_by_key(
            books.payroll_archive, get_group_key
        ).items()
        if grade is not None
    ]
    assert_same_rows(ciphertext.ciphertext_group_count(spark, books.folder), expected)


def test_ciphertext_account_join(spark, books):
    def get_join_key(p):
        return p.secret_scope, books.keys.standard(p.secret_scope, p.bank_account)

    owners = group_by_key(books.usable_profiles, get_join_key)
    expected = [
        (
            r.record_id,
            owner.employee_id,
            r.employee_id,
            owner.employee_id == r.employee_id,
        )
        for r in books.payroll_archive
        for owner in owners.get((r.secret_scope, r.bank_account), [])
        if r.bank_account is not None
    ]
    assert_same_rows(ciphertext.ciphertext_account_join(spark, books.folder), expected)


def test_ciphertext_to_binary_is_lossless(spark, books, out):
    ciphertext.ciphertext_to_binary(spark, books.folder, out_dir=out)
    binary_df = Table(spark, f"{out}/binary_archive").read().drop("text_bytes")
    decrypted, quarantine = [], []
    for r in books.payroll_archive:
        ciphertexts = [value if aes.well_formed(value) else None for value in r[-4:]]
        decrypted.append(
            (
                *r[:-4],
                *(books.keys.decrypt(r.secret_scope, value) for value in ciphertexts),
            )
        )
        values = zip(PROTECTED_COLUMNS, r[-4:], ciphertexts)
        quarantine += [
            (r.record_id, column, value)
            for column, value, validated in values
            if value != validated
        ]
    assert_same_rows(
        decrypt(binary_df, PROTECTED_COLUMNS, read_keyring(spark, books.folder)),
        decrypted,
    )
    assert_same_rows(read_stored_rows(spark, f"{out}/set_aside"), quarantine)


def test_approx_ciphertext_cardinality(spark, books):
    ciphertexts = [
        (r.secret_scope, column, value)
        for r in books.payroll_archive
        for column, value in zip(PROTECTED_COLUMNS, r[-4:])
        if r.secret_scope is not None and aes.well_formed(value)
    ]
    groups = group_by_key(ciphertexts, lambda value: value[:2])
    result = as_rows(exposure.approx_ciphertext_cardinality(spark, books.folder))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in result:
        exact_count = len(set(groups[row[:2]]))
        assert 1 <= row.distinct_estimate <= row.sealed_values
        assert abs(row.distinct_estimate - exact_count) <= max(3, exact_count / 10)


def test_team_salary_summary(spark, books):
    records_with_manager = [
        r for r in books.payroll_archive if r.manager_email is not None
    ]
    expected = []
    for group_key, records in group_by_key(
        records_with_manager, lambda r: (r.manager_email, r.pay_date.year)
    ).items():
        amounts = books.amounts(records)
        stats = (
            (sum(amounts), min(amounts), max(amounts), sum(amounts) / len(amounts))
            if amounts
            else [None] * 4
        )
        expected.append((*group_key, len(records), len(amounts), *stats))
    assert_same_rows(pay_reports.team_salary_summary(spark, books.folder), expected)


def test_latest_pay_per_employee(spark, books):
    reader_records = [r for r in books.payroll_archive if r.manager_email == READER]
    valid_records = [
        r for r in reader_records if None not in (r.employee_id, books.amount(r))
    ]
    expected = []
    for employee_id, records in group_by_key(
        valid_records, lambda r: r.employee_id
    ).items():
        latest_by_date = get_latest_by_key(
            records, lambda r: r.pay_date, lambda r: r.record_id
        )
        latest, *earlier = [
            latest_by_date[day] for day in sorted(latest_by_date, reverse=True)
        ]
        pay_change = (
            books.amount(latest) - books.amount(earlier[0]) if earlier else None
        )
        expected.append(
            (
                employee_id,
                latest.record_id,
                latest.pay_date,
                books.amount(latest),
                pay_change,
            )
        )
    assert_same_rows(pay_reports.latest_pay_per_employee(spark, books.folder), expected)


def test_monthly_totals_encrypted(spark, books, out):
    result = as_rows(
        pay_reports.monthly_totals_encrypted(spark, books.folder, out_dir=out)
    )
    expected = [
        (*run_key, len(amounts), str(sum(amounts)), sum(amounts))
        for run_key, records in group_by_key(
            books.payroll_archive, lambda r: r[4:6]
        ).items()
        if run_key[0] in books.keys.usable and (amounts := books.amounts(records))
    ]
    decrypted = [
        r._replace(sealed_total=books.keys.decrypt(r[0], r.sealed_total))
        for r in result
    ]
    assert_same_rows(decrypted, expected)
    assert_same_rows(
        read_stored_rows(spark, f"{out}/monthly_totals"), [row[:4] for row in result]
    )


def test_approx_salary_quantiles(spark, books):
    records_by_date = group_by_key(books.payroll_archive, lambda r: r.pay_date)
    amounts_by_date = {
        day: sorted(books.amounts(records)) for day, records in records_by_date.items()
    }
    result = as_rows(pay_reports.approx_salary_quantiles(spark, books.folder))
    assert_same_rows(
        [row[:2] for row in result],
        [(day, len(v)) for day, v in amounts_by_date.items() if v],
    )
    for row in result:
        amounts = amounts_by_date[row.pay_date]
        tolerance = 0.01 * row.amounts + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.amounts
                <= max_rank + tolerance
            )
