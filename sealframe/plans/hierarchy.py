"""Manager map validation, cycle detection, and salary rollups over the reporting hierarchy."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe import defaults
from sealframe.keys.keyring import read_keyring
from sealframe.operators.graph import build_edges, breadth_first_search
from sealframe.operators.joins import lookup_join
from sealframe.operators.rings import find_cycles
from sealframe.operators.rollup import sum_descendants
from sealframe.protection.amounts import with_amount
from sealframe.protection.governed import owned_by
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import materialize, new_scratch_path
from sealframe.sources.tables import Table

log = logging.getLogger(__name__)

# Maps each issue to the SQL predicate that detects it in the per-employee summary.
_ISSUE_CONDITIONS = {
    "unmapped": "employee_rows > 0 AND addresses = 0",
    "unknown_employee": "employee_rows = 0",
    "several_managers": "addresses > 1",
    "repeated_mapping": "most_repeats > 1",
    "untidy_email": "untidy",
    "self_managed": "self_managed",
    "repeated_employee": "employee_rows > 1",
}


def manager_map_validation(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """List the data quality issues that would hide, duplicate or overexpose each employee's salary.

    Rows with a null employee id are excluded. Their count per table is saved to `rows_without_id`.
    """
    out_dir = out_dir or new_scratch_path(spark, "map-validation")
    employees = read_table(spark, data_dir, "employee_hierarchy", "employee_id")
    combined = employees.withColumn("listed", F.lit(True)).unionByName(
        read_table(spark, data_dir, "employee_upn"), allowMissingColumns=True
    )
    null_id_counts = combined.where("employee_id IS NULL").selectExpr(
        "count(listed) AS employee_hierarchy",
        "count(*) - count(listed) AS employee_upn",
    )
    report = Table(spark, f"{out_dir}/rows_without_id").replace(null_id_counts)
    log.info("rows without an employee id: %s", report.first().asDict())

    summaries = (
        combined.where("employee_id IS NOT NULL")
        .groupBy("employee_id", "manager_email")
        .agg(
            F.count("listed").alias("employee_rows"),
            F.count("manager_email").alias("repeats"),
            F.expr("bool_or(manager_id = employee_id) AS self_managed"),
        )
        .groupBy("employee_id")
        .agg(
            F.sum("employee_rows").alias("employee_rows"),
            F.count("manager_email").alias("addresses"),
            F.max("repeats").alias("most_repeats"),
            F.bool_or(F.col("manager_email").rlike(r"[A-Z]|\A | \z")).alias("untidy"),
            F.bool_or("self_managed").alias("self_managed"),
        )
    )
    stack_args = ", ".join(
        f"'{issue}', {condition}" for issue, condition in _ISSUE_CONDITIONS.items()
    )
    check_results = summaries.selectExpr(
        "employee_id",
        f"stack({len(_ISSUE_CONDITIONS)}, {stack_args}) AS (issue, applies)",
    )
    return check_results.where("applies").drop("applies")


def management_cycles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find cycles in the manager map, which let employees see their own or a superior's salary."""
    return find_cycles(_read_management_edges(spark, data_dir)).withColumnRenamed(
        "node", "employee_id"
    )


def hierarchy_scope_read(
    spark: SparkSession, data_dir: Folders, *, reader: str | None = defaults.READER
) -> DataFrame:
    """Return the total pay and hierarchy depth of each direct or indirect report of `reader`.

    Only the records of these employees are decrypted.
    """
    direct_reports = owned_by(read_table(spark, data_dir, "employee_upn"), reader)
    start_nodes = direct_reports.selectExpr(
        "0 AS origin", "employee_id AS node"
    ).dropna()
    reachable = breadth_first_search(
        start_nodes, _read_management_edges(spark, data_dir)
    )
    all_reports = materialize(
        reachable.selectExpr("node AS employee_id", "hops + 1 AS depth")
    )

    archive = _read_salaries(spark, data_dir)
    records = lookup_join(
        archive, all_reports.select("employee_id"), "employee_id", "semi"
    )
    pay_totals = (
        with_amount(records, read_keyring(spark, data_dir).balanced_on(archive))
        .groupBy("employee_id")
        .agg(F.count("*").alias("records"), F.sum("amount").alias("total_paid"))
    )
    return all_reports.join(pay_totals, "employee_id", "left").fillna({"records": 0})


def hierarchy_salary_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Roll up headcount and total pay over each manager's direct and indirect reports."""
    edges = _read_management_edges(spark, data_dir)
    amounts = with_amount(
        _read_salaries(spark, data_dir), read_keyring(spark, data_dir)
    )
    descendant_totals = sum_descendants(
        edges, amounts.selectExpr("employee_id AS node", "amount")
    )
    direct_report_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.expr("count(DISTINCT nullif(target, source)) AS direct_reports")
    )
    return descendant_totals.join(direct_report_counts, "node").selectExpr(
        "node AS manager_id",
        "direct_reports",
        "people AS headcount",
        "amount AS total_paid",
    )


def _read_management_edges(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return build_edges(
        read_table(spark, data_dir, "employee_upn"), "manager_id", "employee_id"
    )


def _read_salaries(spark: SparkSession, data_dir: Folders) -> DataFrame:
    archive = read_table(spark, data_dir, "payroll_archive").where(
        "employee_id IS NOT NULL"
    )
    return archive.select("employee_id", "secret_scope", "salary")


MANAGER_MAP_ISSUES_SQL = """
SELECT DISTINCT * FROM (
    SELECT employee_id, 'unmapped' AS issue FROM employee_hierarchy
    ANTI JOIN (FROM employee_upn WHERE manager_email IS NOT NULL) USING (employee_id)
    UNION ALL
    SELECT employee_id, 'unknown_employee' FROM employee_upn
    ANTI JOIN employee_hierarchy USING (employee_id)
    UNION ALL
    SELECT employee_id, 'several_managers' FROM employee_upn
    GROUP BY employee_id HAVING count(DISTINCT manager_email) > 1
    UNION ALL
    SELECT employee_id, 'repeated_mapping' FROM employee_upn
    GROUP BY employee_id, manager_email HAVING count(manager_email) > 1
    UNION ALL
    SELECT employee_id, 'untidy_email' FROM employee_upn
    WHERE regexp_matches(manager_email, '[A-Z]|^ | $')
    UNION ALL
    SELECT employee_id, 'self_managed' FROM employee_upn WHERE manager_id = employee_id
    UNION ALL
    SELECT employee_id, 'repeated_employee' FROM employee_hierarchy
    GROUP BY employee_id HAVING count(*) > 1
)
WHERE employee_id IS NOT NULL
"""

MANAGEMENT_CYCLES_SQL = """
WITH RECURSIVE reaches (above, below) AS (
    SELECT manager_id, employee_id FROM employee_upn
    UNION
    SELECT above, employee_id FROM reaches JOIN employee_upn ON manager_id = below
)
SELECT down.above AS employee_id, min(down.below) AS ring_id,
       count(DISTINCT down.below) AS ring_size
FROM reaches down JOIN reaches up ON down.above = up.below AND down.below = up.above
GROUP BY down.above
"""
