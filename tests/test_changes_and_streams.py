"""Tests for batch merges and streaming jobs, including out-of-order data, replays and crashes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sealframe import Table
from sealframe.defaults import READER, SCOPE
from sealframe.plans.key_admin import unwrap_scope_keys
from sealframe.plans.key_rotation import kek_rotation_job
from sealframe.plans.merges import merge_employee_changes
from sealframe.sources.inputs import read_table
from sealframe.sources.schemas import SCHEMAS
from sealframe.streaming import ingest, monitors
from tests.support import odd_rows
from tests.support.books import (
    Secrets,
    as_rows,
    as_text,
    assert_same_rows,
    group_by_key,
    read_stored_rows,
)


def expected_salary_text_and_number(books, scope, salary):
    """Return the expected decrypted salary as a (text, number) pair."""
    return (as_text(salary), salary) if scope in books.keys.usable else (None, None)


def opened(books, result_df):
    """Collect rows and decrypt `stored_salary` with OpenSSL, since its IV is random."""
    rows = as_rows(result_df)
    if "stored_salary" not in result_df.columns:
        return rows
    assert all((row.stored_salary is None) == (row.salary is None) for row in rows)
    return [
        r._replace(stored_salary=books.keys.decrypt(scope, r.stored_salary))
        for r in rows
        for scope in [getattr(r, "secret_scope", SCOPE)]
    ]


def test_merge_employee_changes(spark, books, out):
    changes = books.deciding_changes
    expected = [
        (*e[:3], None, *expected_salary_text_and_number(books, SCOPE, e.salary))
        for e in books.employee_hierarchy
        if e.employee_id not in changes
    ] + [
        (
            employee_id,
            c.first_name,
            c.last_name,
            c.change_id,
            *expected_salary_text_and_number(books, SCOPE, c.salary),
        )
        for employee_id, c in changes.items()
        if c.change_type != "delete"
    ]
    first_df = merge_employee_changes(spark, books.folder, out_dir=out)
    rerun_df = merge_employee_changes(spark, books.folder, out_dir=out)
    assert_same_rows(opened(books, first_df), expected)
    assert_same_rows(opened(books, rerun_df), expected)
    assert_same_rows(
        rerun_df.where("change_id IS NULL"),
        as_rows(first_df.where("change_id IS NULL")),
    )


def landed_changes(books):
    scopes = {p.employee_id: p.secret_scope for p in books.employee_profiles}
    for c in set(books.employee_changes):
        scope = SCOPE if scopes.get(c.employee_id) is None else scopes[c.employee_id]
        yield *c[:3], c.changed_at, scope, *expected_salary_text_and_number(
            books, scope, c.salary
        )


def current_employees(books):
    for employee_id, c in books.deciding_changes.items():
        if c.change_type != "delete":
            state = (c.first_name, c.last_name, c.manager_id, c.manager_email)
            yield employee_id, c.change_id, *state, *expected_salary_text_and_number(
                books, SCOPE, c.salary
            )


def current_put_ids(books):
    for scope in {put.secret_scope for put in books.scope_secrets}:
        puts = [books.keys.current.get((scope, name)) for name in Secrets._fields]
        yield scope, *(put and put.put_id for put in puts), scope in books.keys.usable


def delivered_records(books):
    for r in books.payroll_archive:
        if books.manages(READER, r.employee_id):
            yield *r[:2], r.pay_date, books.keys.shown(r.secret_scope, r.salary)


def daily_failures(books):
    salary_records = [r for r in books.payroll_archive if r.salary is not None]
    by_day_and_scope = group_by_key(
        salary_records, lambda r: (r.written_at.date(), r.secret_scope)
    )
    for (day, scope), records in by_day_and_scope.items():
        if failed_ids := [
            r.record_id for r in records if books.keys.decrypt(scope, r.salary) is None
        ]:
            yield day, scope, len(records), len(failed_ids), min(failed_ids)


STREAMS = {
    ingest.stream_encrypt_ingest: ("employee_changes", landed_changes),
    ingest.stream_merge_changes: ("employee_changes", current_employees),
    ingest.stream_keyring_refresh: ("scope_secrets", current_put_ids),
    monitors.stream_governed_read: ("payroll_archive", delivered_records),
    monitors.stream_decrypt_failures: ("payroll_archive", daily_failures),
    monitors.stream_denied_reads: (
        "access_log",
        lambda b: b.sql(monitors.DENIED_READS_SQL),
    ),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_processes_full_table(spark, books, job):
    assert_same_rows(opened(books, job(spark, books.folder)), STREAMS[job][1](books))


@parametrize_streams
def test_stream_recovers_from_crash_with_out_of_order_input(
    spark, odd, tmp_path, out, monkeypatch, job
):
    source_table, get_expected = STREAMS[job]
    for name in SCHEMAS.keys() - {source_table}:
        odd_rows.write_table(tmp_path / f"{name}.parquet", name, getattr(odd, name))
    rows = list(getattr(odd, source_table))
    random.Random(3).shuffle(rows)

    def write_part_file(part):
        path = tmp_path / f"{source_table}.parquet" / f"part-{part}.parquet"
        odd_rows.write_table(path, source_table, rows[part::3])

    def append_and_crash(table, *args, append=Table.append):
        append(table, *args)
        raise OSError("stopped between storing a batch and saving the progress")

    write_part_file(0)
    job(spark, str(tmp_path), out_dir=out)
    write_part_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append", append_and_crash)
        job(spark, str(tmp_path), out_dir=out)
    write_part_file(2)
    result_df = job(spark, str(tmp_path), out_dir=out, files_per_batch=1)
    assert_same_rows(opened(odd, result_df), get_expected(odd))


def test_ingest_reports_unencryptable_salaries_and_stores_no_plaintext(spark, odd, out):
    ingest.stream_encrypt_ingest(spark, odd.folder, out_dir=out)
    ids_with_salary = {
        c.change_id for c in odd.employee_changes if c.salary is not None
    }
    unencryptable = [
        (r[0], r[4])
        for r in landed_changes(odd)
        if r[0] in ids_with_salary and r[-1] is None
    ]
    assert unencryptable
    assert_same_rows(read_stored_rows(spark, f"{out}/unsealed_changes"), unencryptable)
    assert "salary" not in Table(spark, f"{out}/landing").read().columns
    assert not Path(out, "progress", "encrypt_ingest", "state").exists()


def test_two_streams_share_an_out_dir(spark, odd, out):
    for job in (ingest.stream_encrypt_ingest, ingest.stream_merge_changes):
        assert_same_rows(
            opened(odd, job(spark, odd.folder, out_dir=out)), STREAMS[job][1](odd)
        )


def test_keyring_stream_tracks_kek_rotations(spark, odd, out):
    sources = [out, odd.folder]
    for _ in range(3):
        keyring_df = ingest.stream_keyring_refresh(spark, sources, out_dir=out)
        expected_df = unwrap_scope_keys(spark, sources).selectExpr(
            "secret_scope", "status = 'usable'"
        )
        assert_same_rows(
            keyring_df.select("secret_scope", "usable"), expected_df.collect()
        )
        kek_rotation_job(spark, odd.folder, out_dir=out)


def test_streaming_aggregation_accepts_appends_and_rejects_overwrites(spark, odd, out):
    archive = Table(spark, f"{out}/payroll_archive")
    for parity in (0, 1):
        records_df = read_table(spark, odd.folder, "payroll_archive")
        archive.append(records_df.where(f"record_id % 2 = {parity}"))
        failures_df = monitors.stream_decrypt_failures(
            spark, [out, odd.folder], out_dir=out
        )
    assert_same_rows(failures_df, daily_failures(odd))
    archive.replace(archive.read())
    with pytest.raises(RuntimeError, match="rewritten"):
        monitors.stream_decrypt_failures(spark, [out, odd.folder], out_dir=out)


def test_stream_reads_catalog_table(spark, odd):
    spark.sql("CREATE DATABASE feeds")
    read_table(spark, odd.folder, "employee_changes").write.saveAsTable(
        "feeds.employee_changes"
    )
    merged_df = ingest.stream_merge_changes(spark, ["catalog:feeds", odd.folder])
    assert_same_rows(opened(odd, merged_df), current_employees(odd))
