"""Tests for the CLI and for jobs that consume upstream job output."""

import pytest

from sealframe import cli
from sealframe.defaults import KEK_NAME, READER
from sealframe.plans.reads import masked_filtered_read
from sealframe.sources.inputs import read_table
from tests.support.books import as_rows, assert_same_rows


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_prints_rows_only_with_show_option(spark, odd, capsys):
    cli.main(["payroll_preview", odd.folder, "--records", "3"], spark)
    assert capsys.readouterr().out == "payroll_preview: 3 rows\n"
    cli.main(["active_keks", odd.folder, "--show", "20"], spark)
    assert KEK_NAME in capsys.readouterr().out


def test_reader_defaults_to_current_user(spark, odd, out, capsys):
    cli.main(["masked_filtered_read", odd.folder], spark)
    assert capsys.readouterr().out == "masked_filtered_read: 0 rows\n"
    cli.main(
        ["masked_filtered_read", odd.folder, "--reader", READER, "--save", out], spark
    )
    assert_same_rows(
        spark.read.parquet(out), as_rows(masked_filtered_read(spark, odd.folder))
    )


def test_job_reads_keys_written_by_upstream_job(spark, odd, out):
    cli.main(["kek_rotation_job", odd.folder, "--out-dir", out], spark)
    vault_df = read_table(spark, [out, odd.folder], "key_vault")
    assert vault_df.count() == len(odd.key_vault) + len(odd.keys.active)

    keys = odd.keys.under_any_enabled()
    reader_records = [r for r in odd.payroll_archive if r.manager_email == READER]
    result_df = masked_filtered_read(spark, [out, odd.folder]).select(
        "record_id", "salary"
    )
    assert_same_rows(
        result_df,
        [(r.record_id, keys.shown(r.secret_scope, r.salary)) for r in reader_records],
    )


def test_job_reads_catalog_tables(spark, odd):
    spark.sql("CREATE DATABASE hr")
    read_table(spark, odd.folder, "payroll_archive").write.saveAsTable(
        "hr.payroll_archive"
    )
    sources = ["catalog:hr", odd.folder]
    assert "hr.db" in read_table(spark, sources, "payroll_archive").inputFiles()[0]
    expected = as_rows(masked_filtered_read(spark, odd.folder))
    assert_same_rows(masked_filtered_read(spark, sources), expected)


@pytest.mark.parametrize(
    "job", ["payroll_table_job", "key_vault_setup", "kek_rotation_job"]
)
def test_jobs_that_write_keys_require_output_location(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "tables"])
    assert "arguments are required" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table key_vault"):
        cli.main(["active_keks", str(tmp_path)], spark)
