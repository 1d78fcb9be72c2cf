"""Check reports that need no encryption key against hand-computed results on synthetic data."""

from base64 import b64encode
from datetime import date, timedelta

import pytest

from sealframe.plans import (
    access_audits,
    ciphertext,
    exposure,
    hierarchy,
    key_admin,
    key_audits,
    merges,
    reads,
)
from sealframe.streaming import monitors
from tests.support import odd_rows
from tests.support.books import assert_same_rows, read_stored_rows

T0, T1, T2, T3, T4 = (odd_rows.START + timedelta(hours=hour) for hour in range(5))
JAN, FEB = date(2024, 1, 26), date(2024, 2, 26)

# Fake ciphertexts of 30, 33 and 30 bytes. The first two share an IV.
X, Y, Z = (
    b64encode(iv_byte * 12 + payload).decode()
    for iv_byte, payload in ((b"1", b"x" * 18), (b"1", b"y" * 21), (b"2", b"z" * 18))
)

INPUT_TABLES = {
    "key_vault": [
        (1, JAN, T0, T0, "root", "root", "a", 1, False, "KEK", "first"),
        (2, FEB, T0, T0, "root", "root", "a", 2, True, "KEK", "second"),
        (3, JAN, T0, T0, "root", "root", "b", 1, False, "KEK", "second"),
    ],
    "scope_secrets": [
        (1, "s", "dek", "old", "a", 1, T0),
        (2, "s", "dek", "new", "a", 2, T2),
        (3, "s", "dek", "late", "a", 1, T1),
        (4, "t", "dek", "only", "a", 1, T0),
        (5, "t", "iv", "stray", "c", 1, T0),
    ],
    "payroll_archive": [
        (1, 1, 9, "ada", "s", JAN, T0, X, Z, Z, None),
        (2, 2, 9, "bo", "s", FEB, T0, X, Z, Z, None),
        (3, 3, 9, "bo", "s", JAN, T0, Y, "G1", None, None),
        (4, 1, 9, None, "t", JAN, T0, X, None, Z, None),
    ],
    "employee_hierarchy": [
        (employee_id, "A", "B", 1) for employee_id in (1, 2, 2, 4, None)
    ],
    "employee_upn": [
        *((2, 1, "ada"), (1, 2, "ada"), (1, 2, "ada"), (3, 3, "Bo"), (1, 3, "bo")),
        *((None, None, "ada"), (None, None, None)),
    ],
    "employee_changes": [
        (1, 1, "upsert", "A", "B", 1, 9, "bo", T2, T2),
        (2, 1, "upsert", "A", "B", 1, 9, "cy", T1, T3),
        (3, 2, "delete", None, None, None, None, None, T0, T3),
        (4, 3, "upsert", "A", "B", 1, 9, "bo", T0, T3),
    ],
    "scope_acls": [
        (1, "s", "ada", "READ", T1, None),
        (2, "s", "ada", "WRITE", T2, None),
        (3, "s", "outer", "READ", T3, None),
        (4, "t", "bo", "READ", T0, None),
        (5, "t", "bo", "NONE", T2, None),
        (6, "t", "bo", "NONE", T3, None),
    ],
    "group_members": [("outer", "inner"), ("inner", "bo"), ("inner", "ada")],
    "access_log": [
        (1, "ada", "read_secret", None, "s", None, T1, T4),
        *[(2, "ada", "read_secret", None, "s", None, T4, T4)] * 2,
        (3, "bo", "read_secret", None, "s", None, T2, T4),
        (4, "bo", "read_secret", None, "s", None, T3, T4),
        (5, "bo", "read_secret", None, "t", None, T2, T4),
        (10, "ada", "read_row", 1, None, None, T1, T4),
        *(
            (log_id, "bo", "read_row", 1, None, None, T1, T4)
            for log_id in (11, 12, 13, 14, 15, 15)
        ),
        (16, "bo", "read_row", 3, None, None, T1, T4),
        (17, "bo", "read_row", 1, None, None, T2, T4),
    ],
}

EXPECTED_RESULTS = {
    key_admin.active_keks: [("a", 2, 2, "KEK", FEB), ("b", None, None, None, None)],
    key_admin.upsert_scope_secrets: [
        ("s", "dek", 2, "new", "a", 2, T2),
        ("t", "dek", 4, "only", "a", 1, T0),
        ("t", "iv", 5, "stray", "c", 1, T0),
    ],
    key_admin.upsert_scope_grants: [
        ("s", "ada", "WRITE", 2, T2),
        ("s", "outer", "READ", 3, T3),
    ],
    key_audits.key_vault_health: [
        ("a", 2, 1, False, True, 2, 1),
        ("b", 1, 0, False, True, 0, 0),
        ("c", 0, 0, False, False, 1, 1),
    ],
    key_audits.kek_impact_report: [("a", 1, 2, 1, 4, 3), ("a", 2, 1, 1, 3, 3)],
    reads.visible_row_counts: [("ada", 1, 1, 1), ("bo", 2, 2, 1), (None, 1, 1, 1)],
    ciphertext.shared_account_groups: [("s", Z, 2, 2, JAN, FEB)],
    ciphertext.ciphertext_to_binary: [
        (JAN, "salary", 3, 0, 124, 93),
        (JAN, "pay_grade", 1, 1, 40, 30),
        (JAN, "bank_account", 2, 0, 80, 60),
        (JAN, "pay_note", 0, 0, 0, 0),
        (FEB, "salary", 1, 0, 40, 30),
        (FEB, "pay_grade", 1, 0, 40, 30),
        (FEB, "bank_account", 1, 0, 40, 30),
        (FEB, "pay_note", 0, 0, 0, 0),
    ],
    exposure.nonce_reuse_audit: [("s", 7, 2, 1, 3), ("t", 2, 2, 0, 0)],
    exposure.equal_ciphertext_exposure: [("ada", 1, 1, 1), ("bo", 2, 2, 1)],
    exposure.keystream_exposure: [("ada", 1, 1, 1), ("bo", 2, 1, 1)],
    exposure.frequent_ciphertexts: [(Z, 2)],
    hierarchy.management_cycles: [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    hierarchy.manager_map_validation: [
        *((2, "repeated_mapping"), (2, "repeated_employee"), (3, "unknown_employee")),
        *(
            (3, "several_managers"),
            (3, "untidy_email"),
            (3, "self_managed"),
            (4, "unmapped"),
        ),
    ],
    merges.manager_access_changes: [
        (1, "ada", "lost", 1),
        (1, "bo", "gained", 1),
        (2, "ada", "lost", 3),
        (3, "Bo", "lost", 4),
    ],
    access_audits.stale_row_owners: [("ada", 0, 2), ("bo", 1, 0), ("Bo", 0, 1)],
    access_audits.acl_change_audit: [
        (1, "s", "ada", "READ", "NONE", "granted", 1),
        (2, "s", "ada", "WRITE", "READ", "changed", 1),
        (3, "s", "outer", "READ", "NONE", "granted", 2),
        (4, "t", "bo", "READ", "NONE", "granted", 1),
        (5, "t", "bo", "NONE", "READ", "revoked", 0),
        (6, "t", "bo", "NONE", "NONE", "unchanged", 0),
    ],
    access_audits.effective_scope_readers: [("s", "ada", 0), ("s", "bo", 2)],
    access_audits.grant_usage_review: [("s", "ada", "WRITE", T2, 1, T4)],
    access_audits.secret_reads_without_grant: [
        (3, "bo", "s", T2, "never_granted"),
        (5, "bo", "t", T2, "withdrawn"),
    ],
    access_audits.authorize_row_reads: [
        (10, "ada", 1, True),
        *((log_id, "bo", 1, False) for log_id in (11, 12, 13, 14, 15, 17)),
        (16, "bo", 3, True),
    ],
    monitors.stream_denied_reads: [("bo", T1, 6, 5)],
}

# Tables that two of the reports write in addition to returning a result.
EXPECTED_WRITTEN_TABLES = {
    hierarchy.manager_map_validation: {"rows_without_id": [(1, 2)]},
    merges.manager_access_changes: {
        "employee_upn": [
            (9, 1, "bo"),
            (9, 3, "bo"),
            (None, None, "ada"),
            (None, None, None),
        ]
    },
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory) -> str:
    return str(
        odd_rows.write_folder(tmp_path_factory.mktemp("company"), **INPUT_TABLES)
    )


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_expected_results(spark, company, out, report):
    options = {"out_dir": out} if report in EXPECTED_WRITTEN_TABLES else {}
    assert_same_rows(report(spark, company, **options), EXPECTED_RESULTS[report])
    for table_name, expected_rows in EXPECTED_WRITTEN_TABLES.get(report, {}).items():
        assert_same_rows(read_stored_rows(spark, f"{out}/{table_name}"), expected_rows)


def test_payroll_preview_returns_latest_records(spark, company):
    preview_df = reads.payroll_preview(spark, company, records=2)
    assert preview_df.collect() == [(4, 1, 9, None, X), (3, 3, 9, "bo", Y)]
