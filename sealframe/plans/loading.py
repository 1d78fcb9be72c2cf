"""Ingestion of staged CSV files, with rejected lines quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.operators.csv_lines import infer_columns, parse_lines
from sealframe.session import run_concurrently
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import new_scratch_path
from sealframe.sources.tables import Table

_EMPLOYEE_COLUMNS = {
    "employee_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "salary": "int",
}
_MANAGER_COLUMNS = {
    "manager_id": "bigint",
    "employee_id": "bigint",
    "manager_email": "string",
}


def load_employee_csv(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Load the staged employee files into a typed table, and return its rows.

    Rejected lines go to `employee_quarantine` with their file name, line number and reason. The raw
    text is omitted because it contains a plaintext salary.
    """
    out_dir = out_dir or new_scratch_path(spark, "employee-load")
    lines = _read_staged_lines(spark, data_dir, "employee_hierarchy")
    parsed = parse_lines(lines, _EMPLOYEE_COLUMNS, required="employee_id")
    accepted = parsed.where("status = 'loaded'").select(
        "file_name", "line_no", *_EMPLOYEE_COLUMNS
    )
    rejected = parsed.where("status != 'loaded'").selectExpr(
        "file_name", "line_no", "status AS reason"
    )
    stored, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/employee_hierarchy").replace(accepted),
        lambda: Table(spark, f"{out_dir}/employee_quarantine").replace(rejected),
    )
    return stored


def load_manager_csv(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Load the staged manager map files into a typed table, and return each line's status.

    Rejected lines go to `manager_quarantine` with their raw text and status.
    """
    out_dir = out_dir or new_scratch_path(spark, "manager-load")
    lines = _read_staged_lines(spark, data_dir, "employee_upn")
    parsed = parse_lines(lines, _MANAGER_COLUMNS, required="employee_id")
    accepted = parsed.where("status = 'loaded'").select(
        "file_name", "line_no", *_MANAGER_COLUMNS
    )
    rejected = parsed.where("status != 'loaded'").select(*lines.columns, "status")
    rejected = rejected.replace("bad_value", "bad_id", "status")
    stored, quarantined = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/employee_upn").replace(accepted),
        lambda: Table(spark, f"{out_dir}/manager_quarantine").replace(rejected),
    )
    return (
        stored.withColumn("status", F.lit("loaded"))
        .unionByName(quarantined, allowMissingColumns=True)
        .select("file_name", "line_no", "status", *_MANAGER_COLUMNS)
    )


def csv_schema_inference(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Infer each staged file's schema from all its lines, to detect schema drift early."""
    return infer_columns(read_table(spark, data_dir, "staged_lines"))


def _read_staged_lines(
    spark: SparkSession, data_dir: Folders, table_name: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "staged_lines")
    return lines.where(F.col("file_name").startswith(f"{table_name}/"))
