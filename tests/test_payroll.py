"""End-to-end tests for the payroll table and view jobs."""

import logging
from pathlib import Path

import pytest

from sealframe import PolicyCatalog, Table
from sealframe.defaults import GRANTEE, KEK_NAME, READER, SCOPE
from sealframe.plans.drills import payroll_job_restart
from sealframe.plans.payroll import (
    payroll_live_view,
    payroll_publish_reopen,
    payroll_reopen,
    payroll_table_job,
    payroll_view_job,
)
from tests.support.books import (
    Keys,
    as_rows,
    as_text,
    assert_same_rows,
    read_stored_rows,
)


def expected_plaintext_payroll(books):
    return [
        (
            *employee[:3],
            m and m.manager_id,
            m and m.manager_email,
            as_text(employee.salary),
        )
        for employee in books.employee_hierarchy
        for m in books.mappings.get(employee.employee_id, [None])
    ]


def make_locations(base_dir):
    return {"data_location": f"{base_dir}/data", "key_location": f"{base_dir}/keys"}


def test_table_job(spark, books, out, caplog):
    with caplog.at_level(logging.INFO, "sealframe"):
        result_df = payroll_table_job(spark, books.folder, **make_locations(out))
    visible_rows = [
        row for row in expected_plaintext_payroll(books) if row[4] == READER
    ]
    assert_same_rows(result_df, visible_rows)
    assert_same_rows(
        read_stored_rows(spark, f"{out}/data/employee_hierarchy"),
        books.employee_hierarchy,
    )

    keys = Keys.stored(spark, f"{out}/keys")
    versions = [(k.key_name, k.key_version, k.key_enabled) for k in keys.vault]
    assert_same_rows(versions, [(KEK_NAME, 1, False), (KEK_NAME, 2, True)])
    stored_rows = read_stored_rows(spark, f"{out}/data/payroll_data")
    assert_same_rows(
        [(*r[:5], keys.decrypt(SCOPE, r.salary)) for r in stored_rows],
        expected_plaintext_payroll(books),
    )
    assert Table(spark, f"{out}/data/payroll_data").obsolete_folders() == []
    grants = read_stored_rows(spark, f"{out}/keys/scope_acls")
    assert [grant[1:4] for grant in grants] == [(SCOPE, GRANTEE, "READ")]

    assert (
        f"sees {len(visible_rows)} rows" in caplog.text and "key_version" in caplog.text
    )
    secrets = [*keys.usable[SCOPE], *(k.key for k in keys.vault)]
    assert not any(secret in caplog.text for secret in secrets)


def test_view_job(spark, books, out):
    result_df = payroll_view_job(spark, books.folder, **make_locations(out))
    visible_rows = [
        row for row in expected_plaintext_payroll(books) if row[4] == READER
    ]
    assert_same_rows(result_df, visible_rows)
    reopened_catalog = PolicyCatalog(spark.newSession(), f"{out}/keys")
    assert_same_rows(
        reopened_catalog.query("SELECT * FROM payroll_decrypted", READER), visible_rows
    )

    keys = Keys.stored(spark, f"{out}/keys")
    table_path = f"{out}/data/payroll_encrypted"
    assert_same_rows(
        [
            (*r[:3], keys.decrypt(SCOPE, r.salary))
            for r in read_stored_rows(spark, table_path)
        ],
        [(*e[:3], as_text(e.salary)) for e in books.employee_hierarchy],
    )


def test_former_manager_loses_access_and_no_staged_files_remain(spark, odd, out):
    payroll_view_job(spark, odd.folder, **make_locations(out))
    catalog = PolicyCatalog(spark, f"{out}/keys")
    manager_table = Table(spark, f"{out}/data/employee_upn")
    assert not catalog.read("payroll_decrypted", READER).isEmpty()
    manager_table.replace(manager_table.read().where(f"manager_email != '{READER}'"))
    assert catalog.read("payroll_decrypted", READER).isEmpty()
    for folder in (out, spark.conf.get("spark.checkpoint.dir")):
        assert not list(Path(folder).rglob("*.csv"))


def test_live_view_reflects_manager_salary_and_kek_changes(spark, books, out):
    changes = books.deciding_changes
    upserts = [c for c in changes.values() if c.change_type != "delete"]

    def apply_changes(rows):
        return [row for row in rows if row.employee_id not in changes] + upserts

    stages = {
        "initial": (books.employee_hierarchy, books.employee_upn),
        "reassigned": (books.employee_hierarchy, apply_changes(books.employee_upn)),
        "updated": (
            apply_changes(books.employee_hierarchy),
            apply_changes(books.employee_upn),
        ),
    }
    expected = [
        (
            stage,
            e.employee_id,
            e.first_name,
            e.last_name,
            m.manager_id,
            as_text(e.salary),
        )
        for stage, (employees, mappings) in stages.items()
        for m in mappings
        if m.manager_email == READER and m.employee_id is not None
        for e in employees
        if e.employee_id == m.employee_id
    ]
    assert_same_rows(
        payroll_live_view(spark, books.folder, **make_locations(out)), expected
    )
    assert Keys.stored(spark, f"{out}/keys").active[KEK_NAME].key_version == 2


def test_published_datasets_reopen_without_writes(spark, books, out):
    expected = [
        ("payroll_encrypted", *e[:3], None, None, books.keys.standard(SCOPE, e.salary))
        for e in books.employee_hierarchy
    ] + [
        (name, *row[:5], row[5] if SCOPE in books.keys.usable else None)
        for name in ("payroll_data", "payroll_decrypted")
        for row in expected_plaintext_payroll(books)
        if row[4] == READER
    ]
    assert_same_rows(
        payroll_publish_reopen(spark, books.folder, **make_locations(out)), expected
    )
    paths_before = set(Path(out).rglob("*"))
    assert_same_rows(
        payroll_reopen(spark.newSession(), f"{out}/keys", reader=READER), expected
    )
    assert set(Path(out).rglob("*")) == paths_before


def test_restart_matches_uninterrupted_run(spark, books, out):
    assert_same_rows(
        payroll_job_restart(spark, books.folder, out_dir=out),
        expected_plaintext_payroll(books),
    )
    keys = Keys.stored(spark, f"{out}/keys")
    assert [k.key_version for k in keys.vault if k.key_enabled] == [2]
    assert list(keys.usable) == [SCOPE] and len(keys.current) == 3


def test_input_csv_files_load_with_inferred_types(spark, tmp_path, out):
    # These employee records are synthetic.
    (tmp_path / "employee_hierarchy.csv").write_text(
        "employee_id,first_name,last_name,salary\n1,Ada,Low,100\n2,Bo,Hill,200\n3,Cy,Dale,300\n"
    )
    (tmp_path / "employee_upn.csv").write_text(
        "manager_id,employee_id,manager_email\n8,1,a@corp.example\n9,2,b@corp.example\n"
    )
    settings = {"scope": "hr", "kek_name": "hr_key", **make_locations(out)}
    result_df = payroll_table_job(
        spark, str(tmp_path), reader="a@corp.example", **settings
    )
    assert as_rows(result_df) == [(1, "Ada", "Low", 8, "a@corp.example", "100")]
    assert dict(result_df.dtypes)["employee_id"] == "int"

    other_reader_df = PolicyCatalog(spark, f"{out}/keys").read(
        "payroll_data", "b@corp.example"
    )
    assert [row.salary for row in as_rows(other_reader_df)] == ["200"]
    with pytest.raises(ValueError, match="other scopes"):
        payroll_table_job(spark, str(tmp_path), **make_locations(out))


def test_rejects_key_location_inside_data_location(spark, odd, out):
    with pytest.raises(ValueError, match="inside the data location"):
        payroll_view_job(
            spark, odd.folder, data_location=out, key_location=f"{out}/keys"
        )
