"""Audits of what stored ciphertext reveals to an attacker without any key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealframe.functions.cipher import decode_well_formed, is_well_formed, extract_iv
from sealframe.operators.joins import lookup_join
from sealframe.operators.tuning import repartition_if_small
from sealframe.plans.ciphertext import STORED_VALUES_SQL, unpivot_protected_columns
from sealframe.sources.inputs import Folders, read_table

# 2^13 HyperLogLog registers give a standard error of about 1.2%, and near-exact small counts.
_SKETCH_BITS = 13


def nonce_reuse_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Audit each tenant for IVs reused across different values, which breaks GCM security.

    Duplicates of one value don't count as reuse. `exposed_values` counts values with a reused IV.
    """
    return (
        _read_encrypted_values(spark, data_dir)
        .select("secret_scope", decode_well_formed("value").alias("sealed"))
        .groupBy(
            "secret_scope",
            extract_iv("sealed").alias("iv"),
            F.unhex(F.sha2("sealed", 256)),
        )
        .count()
        .groupBy("secret_scope", "iv")
        .agg(F.sum("count").alias("uses"), F.expr("count(*) > 1 AS reused"))
        .groupBy("secret_scope")
        .agg(
            F.sum("uses").alias("sealed_values"),
            F.count("*").alias("distinct_ivs"),
            F.count_if("reused").alias("reused_ivs"),
            F.expr("sum(if(reused, uses, 0)) AS exposed_values"),
        )
    )


def equal_ciphertext_exposure(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the restricted salaries that each manager could infer by matching raw ciphertext.

    For each ciphertext a manager can see, this is its total record count minus the manager's own.
    Subtracting counts avoids a row-level self-join, which would explode on frequent values.
    """
    ciphertext_cols = ["secret_scope", "salary"]
    manager_counts = (
        _read_encrypted_salaries(spark, data_dir)
        .groupBy(*ciphertext_cols, "manager_email")
        .agg(F.count("*").alias("own"))
    )
    totals = manager_counts.groupBy(ciphertext_cols).agg(F.sum("own").alias("total"))
    return (
        lookup_join(
            manager_counts.where("manager_email IS NOT NULL"),
            totals,
            ciphertext_cols,
            "inner",
        )
        .groupBy("manager_email")
        .agg(
            F.sum("own").alias("own_records"),
            F.count("*").alias("known_values"),
            F.expr("sum(total - own) AS exposed_records"),
        )
    )


def keystream_exposure(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the restricted salaries that each manager could recover through IV reuse.

    Values encrypted with the same key and IV share a keystream. One known plaintext-ciphertext pair
    therefore reveals all the other values of equal or shorter length, without any key.
    """
    keystream_cols = ["secret_scope", "iv"]
    ciphertext = decode_well_formed("salary")
    manager_counts = (
        _read_encrypted_salaries(spark, data_dir)
        .withColumns(
            {"iv": extract_iv(ciphertext), "length": F.octet_length(ciphertext)}
        )
        .groupBy(*keystream_cols, "length", "manager_email")
        .agg(F.count("*").alias("own"))
    )
    # Window partitions stay small: one row per length, regardless of how many values share the IV.
    cumulative_window = Window.partitionBy(keystream_cols).orderBy("length")
    cumulative_counts = manager_counts.groupBy(*keystream_cols, "length").agg(
        F.sum(F.sum("own")).over(cumulative_window).alias("total")
    )
    known_keystreams = (
        manager_counts.where("manager_email IS NOT NULL")
        .groupBy(*keystream_cols, "manager_email")
        .agg(F.sum("own").alias("own"), F.max("length").alias("length"))
    )
    return (
        lookup_join(
            known_keystreams,
            cumulative_counts,
            [*keystream_cols, "length"],
            "inner",
            source=manager_counts,
        )
        .groupBy("manager_email")
        .agg(
            F.sum("own").alias("own_records"),
            F.count("*").alias("known_ivs"),
            F.expr("sum(total - own) AS exposed_records"),
        )
    )


def approx_ciphertext_cardinality(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct ciphertexts per tenant and column; low cardinality makes guessing easy."""
    sketch = F.hll_sketch_agg("value", _SKETCH_BITS)
    return (
        _read_encrypted_values(spark, data_dir)
        .groupBy("secret_scope", "column_name")
        .agg(
            F.count("*").alias("sealed_values"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias(
                "distinct_estimate"
            ),
        )
    )


def frequent_ciphertexts(
    spark: SparkSession, data_dir: Folders, *, min_share: float = 0.005
) -> DataFrame:
    """Find the ciphertexts that make up at least `min_share` of all encrypted pay grades.

    These are the most vulnerable to frequency analysis. The counts are exact.
    """
    counts = (
        read_table(spark, data_dir, "payroll_archive")
        .groupBy("pay_grade")
        .agg(F.when(is_well_formed("pay_grade"), F.count("*")).alias("count_estimate"))
    )
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") / total >= min_share)


def _read_encrypted_salaries(spark: SparkSession, data_dir: Folders) -> DataFrame:
    archive = read_table(spark, data_dir, "payroll_archive")
    return archive.where(F.isnotnull("secret_scope") & is_well_formed("salary"))


def _read_encrypted_values(spark: SparkSession, data_dir: Folders) -> DataFrame:
    archive = read_table(spark, data_dir, "payroll_archive").where(
        "secret_scope IS NOT NULL"
    )
    return unpivot_protected_columns(
        repartition_if_small(archive), "secret_scope"
    ).where(is_well_formed("value"))


NONCE_REUSE_SQL = f"""{STORED_VALUES_SQL}, ivs AS (
    SELECT secret_scope, count(*) AS uses, count(DISTINCT bytes) > 1 AS reused
    FROM sealed_values
    WHERE secret_scope IS NOT NULL
    GROUP BY secret_scope, left(line, 16)
)
SELECT secret_scope, sum(uses)::BIGINT AS sealed_values, count(*) AS distinct_ivs,
       count(*) FILTER (reused) AS reused_ivs,
       coalesce(sum(uses) FILTER (reused), 0)::BIGINT AS exposed_values
FROM ivs
GROUP BY secret_scope
"""

EQUAL_CIPHERTEXT_EXPOSURE_SQL = f"""{STORED_VALUES_SQL}, taken AS (
    SELECT * FROM sealed_values WHERE column_name = 'salary' AND secret_scope IS NOT NULL
), known AS (
    SELECT manager_email, secret_scope, value, count(*) AS own
    FROM taken
    WHERE manager_email IS NOT NULL
    GROUP BY ALL
)
SELECT manager_email, sum(own)::BIGINT AS own_records, count(*) AS known_values,
       sum((SELECT count(*) FROM taken
            WHERE taken.secret_scope = known.secret_scope AND taken.value = known.value
              AND taken.manager_email IS DISTINCT FROM known.manager_email))::BIGINT
           AS exposed_records
FROM known
GROUP BY manager_email
"""

KEYSTREAM_EXPOSURE_SQL = f"""{STORED_VALUES_SQL}, taken AS (
    SELECT manager_email, secret_scope, left(line, 16) AS iv, octet_length(bytes) AS length
    FROM sealed_values
    WHERE column_name = 'salary' AND secret_scope IS NOT NULL
), known AS (
    SELECT manager_email, secret_scope, iv, max(length) AS longest, count(*) AS own
    FROM taken
    WHERE manager_email IS NOT NULL
    GROUP BY ALL
)
SELECT manager_email, sum(own)::BIGINT AS own_records, count(*) AS known_ivs,
       sum((SELECT count(*) FROM taken
            WHERE taken.secret_scope = known.secret_scope AND taken.iv = known.iv
              AND taken.length <= known.longest
              AND taken.manager_email IS DISTINCT FROM known.manager_email))::BIGINT
           AS exposed_records
FROM known
GROUP BY manager_email
"""

FREQUENT_CIPHERTEXTS_SQL = f"""{STORED_VALUES_SQL}
SELECT value AS pay_grade, count(*) AS count_estimate
FROM sealed_values
WHERE column_name = 'pay_grade'
GROUP BY value
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
"""
