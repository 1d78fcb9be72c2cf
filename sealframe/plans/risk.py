"""Assess risks that encryption does not address: salary inference and anomalous access."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealframe.functions.values import utc_day
from sealframe.operators.regression import with_held_out_prediction
from sealframe.protection.governed import with_allowed
from sealframe.sources.inputs import Folders, read_table
from sealframe.sources.scratch import materialize_and_measure, new_scratch_path
from sealframe.sources.tables import Table

log = logging.getLogger(__name__)

# Scale the hire date to decades since 2015 to keep the feature's magnitude near 1.
_DECADES_HIRED = "(unix_seconds(hired_at) - 1420070400) / 315576000"

# Signals counted per principal and day, mapped to the predicates that select their requests.
_SIGNALS = {
    "own_rows": "action_name = 'read_row' AND allowed",
    "foreign_rows": "action_name = 'read_row' AND NOT allowed",
    "secret_reads": "action_name = 'read_secret'",
    "statements": "action_name = 'run_sql'",
}

# Smooth each baseline with this many days at the global average, so new principals have one too.
_PRIOR_DAYS = 3

# Counts up to this multiple of the baseline are normal, limiting false alerts for busy principals.
_TOLERANCE = 2


def salary_inference_risk(
    spark: SparkSession, data_dir: Folders, *, out_dir: str | None = None
) -> DataFrame:
    """Predict each salary from the plaintext columns to assess whether encrypting it is enough.

    Log salary is regressed on division, job level and hire date, and each prediction comes from a
    model trained without that employee. The `inference_errors` table stores the median relative
    error of the model and of a baseline that always predicts the median salary.
    """
    out_dir = out_dir or new_scratch_path(spark, "inference-risk")
    salaries = (
        read_table(spark, data_dir, "employee_hierarchy")
        .where("salary > 0")
        .groupBy("employee_id")
        .agg(F.max("salary").alias("salary"))
    )
    plaintext_columns = ("employee_id", "division", "job_level", "hired_at")
    profiles = read_table(spark, data_dir, "employee_profiles", *plaintext_columns)
    labelled = profiles.join(salaries, "employee_id")
    predictions = with_held_out_prediction(
        labelled,
        "log_salary",
        key="employee_id",
        label=F.log("salary"),
        numbers=[F.col("job_level"), F.expr(_DECADES_HIRED)],
        category="division",
    ).selectExpr("employee_id", "salary", "exp(log_salary) AS predicted_salary")

    median = labelled.agg(F.percentile_approx("salary", 0.5)).scalar()
    errors = predictions.withColumn("median", median).selectExpr(
        "count(*) AS employees",
        "percentile_approx(abs(predicted_salary / salary - 1), 0.5) AS model_error",
        "percentile_approx(abs(median / salary - 1), 0.5) AS constant_error",
    )
    report = Table(spark, f"{out_dir}/inference_errors").replace(errors)
    log.info("median relative errors: %s", report.first().asDict())
    return predictions


def unusual_reader_scores(
    spark: SparkSession, data_dir: Folders, *, alert_score: float = 10.0
) -> DataFrame:
    """Compute a daily anomaly score per principal, using their other days as the baseline.

    Four signals are counted per UTC day: row requests for their own employees, row requests for
    other employees, secret reads and SQL statements. Each adds its Poisson log-likelihood ratio
    against the baseline rate, so a score of s occurs by chance about once in e^s days.
    `main_signal` is the largest contributor.
    """
    columns = ("log_id", "principal", "action_name", "employee_id", "logged_at")
    requests = read_table(spark, data_dir, "access_log", *columns).where(
        "principal IS NOT NULL"
    )
    daily_counts = (
        with_allowed(requests, read_table(spark, data_dir, "employee_upn"))
        .distinct()
        .groupBy("principal", utc_day("logged_at").alias("day"))
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in _SIGNALS.items()
            )
        )
    )
    means_expr = F.struct(*(F.avg(name).alias(name) for name in _SIGNALS))
    materialized_counts, global_means = materialize_and_measure(
        daily_counts, means_expr
    )

    # Each principal has one row per day, so window partitions are bounded by the number of days.
    principal_window = Window.partitionBy("principal")
    baseline_days = F.count("*").over(principal_window) - 1 + _PRIOR_DAYS
    thresholds, score_exprs = {}, []
    for name in _SIGNALS:
        baseline_total = (
            F.sum(name).over(principal_window)
            - F.col(name)
            + _PRIOR_DAYS * (global_means[name] or 1)
        )
        thresholds[f"ordinary_{name}"] = _TOLERANCE * baseline_total / baseline_days
        log_likelihood_ratio = (
            f"{name} * ln({name} / ordinary_{name}) - {name} + ordinary_{name}"
        )
        score_exprs.append(
            f"(if({name} > ordinary_{name}, {log_likelihood_ratio}, 0) AS score, '{name}' AS signal)"
        )
    return (
        materialized_counts.withColumns(thresholds)
        .withColumn("surprises", F.expr(f"array({', '.join(score_exprs)})"))
        .selectExpr(
            *materialized_counts.columns,
            "aggregate(surprises.score, 0D, (total, score) -> total + score) AS score",
            "array_max(filter(surprises, surprise -> surprise.score > 0)).signal AS main_signal",
        )
        .withColumn("unusual", F.col("score") >= alert_score)
    )
