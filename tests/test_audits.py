"""Tests for audits that require encryption keys."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta

from sealframe.defaults import SCOPE
from sealframe.plans import data_audits, exposure, key_audits
from sealframe.sources.schemas import PROTECTED_COLUMNS
from tests.support import aes, odd_rows
from tests.support.books import assert_same_rows, group_by_key, read_stored_rows


def group_records_by_scope(books):
    return group_by_key(books.payroll_archive, lambda record: record.secret_scope)


def test_protection_audit(spark, books):
    def classify_value(scope, value):
        return [
            value is None,
            books.keys.decrypt(scope, value) is not None,
            not aes.well_formed(value),
            scope not in books.keys.usable,
            True,
        ].index(True)

    expected = []
    for scope, records in group_records_by_scope(books).items():
        for column in PROTECTED_COLUMNS:
            counts = Counter(
                classify_value(scope, getattr(record, column)) for record in records
            )
            expected.append((scope, column, *(counts[n] for n in range(5))))
    assert_same_rows(data_audits.protection_audit(spark, books.folder), expected)


def test_scope_isolation_check(spark, books):
    keys, expected = books.keys, []
    for scope, records in group_records_by_scope(books).items():
        salaries = [r.salary for r in records if r.salary is not None]
        dek = keys.usable[scope].dek if scope in keys.usable else None
        own_key_count = sum(
            keys.decrypt(scope, salary) is not None for salary in salaries
        )
        no_aad_count = sum(aes.unseal(salary, dek) is not None for salary in salaries)
        probe_key_count = sum(
            keys.decrypt(SCOPE, salary) is not None for salary in salaries
        )
        expected += (
            []
            if scope is None
            else [(scope, len(salaries), own_key_count, no_aad_count, probe_key_count)]
        )
    assert_same_rows(data_audits.scope_isolation_check(spark, books.folder), expected)


def test_shared_dek_audit(spark, books):
    groups = group_by_key(
        books.keys.usable, lambda scope: books.keys.usable[scope].dek
    ).values()
    expected = [
        (s, min(g, key=str.encode), len(g)) for g in groups for s in g if len(g) > 1
    ]
    assert_same_rows(key_audits.shared_dek_audit(spark, books.folder), expected)


def test_data_key_ages(spark, books):
    keys, expected = books.keys, []
    max_age = timedelta((datetime.now(UTC) - odd_rows.START).days - 5)
    history = group_by_key(keys.puts, lambda put: (put.secret_scope, put.secret_key))
    for scope, secrets in keys.usable.items():
        puts = [
            put
            for put in history[scope, "dek"]
            if keys.unwrap_with_any(put) == secrets.dek
        ]
        first_put_time = min(put.put_time for put in puts)
        expected.append(
            (
                scope,
                first_put_time,
                len(puts),
                first_put_time < datetime.now(UTC) - max_age,
            )
        )
    assert_same_rows(
        key_audits.data_key_ages(spark, books.folder, max_age_days=max_age.days),
        expected,
    )


def test_keystream_exposure_counts_recoverable_salaries(spark, tmp_path):
    dek, iv, aad = odd_rows.make_scope_secrets(SCOPE)
    salaries = {"ada": "4100", "bo": "950", "cy": "12000"}
    ciphertexts = {
        manager: aes.seal(text, dek, aad, iv) for manager, text in salaries.items()
    }
    time_fields = (odd_rows.START.date(), odd_rows.START)
    archive = [
        (n, n, n, name, SCOPE, *time_fields, ciphertexts[name])
        for n, name in enumerate(salaries)
    ]
    odd_rows.write_table(
        tmp_path / "payroll_archive.parquet", "payroll_archive", archive
    )

    def recover_salary(reader, other):
        known, target = (
            aes.decode(ciphertexts[name])[12:-16] for name in (reader, other)
        )
        return bytes(
            a ^ b ^ c for a, b, c in zip(salaries[reader].encode(), known, target)
        ).decode()

    expected = [
        (
            reader,
            1,
            1,
            sum(
                recover_salary(reader, o) == salaries[o]
                for o in salaries.keys() - {reader}
            ),
        )
        for reader in salaries
    ]
    assert [row[3] for row in expected] == [1, 0, 2]
    assert_same_rows(exposure.keystream_exposure(spark, str(tmp_path)), expected)


def test_key_leak_scan(spark, books, out):
    dek_history = books.keys.past_values("dek")
    keks = {kek.key for kek in books.key_vault}
    deks = set().union(*dek_history.values()) - keks
    findings = set()
    redacted_log = []
    leaked_keys = set()
    for request in books.access_log:
        tokens = re.split("([A-Za-z0-9+/]+)", request.sql_text or "")
        hits = [token for token in tokens if token in keks or token in deks]
        if hits:
            redacted_sql = "".join(
                "[REDACTED]" if token in hits else token for token in tokens
            )
            kek_hits = sum(hit in keks for hit in hits)
            findings.add(
                (
                    request.log_id,
                    request.principal,
                    kek_hits,
                    len(hits) - kek_hits,
                    redacted_sql,
                )
            )
            request = request._replace(sql_text=redacted_sql)
        redacted_log.append(request)
        leaked_keys.update(hits)

    assert_same_rows(
        key_audits.key_leak_scan(spark, books.folder, out_dir=out), findings
    )
    assert_same_rows(read_stored_rows(spark, f"{out}/access_log"), redacted_log)
    assert_same_rows(
        read_stored_rows(spark, f"{out}/leaked_keys"),
        [(kek.id, None) for kek in books.key_vault if kek.key in leaked_keys]
        + [
            (None, scope)
            for scope, values in dek_history.items()
            if values & leaked_keys
        ],
    )
