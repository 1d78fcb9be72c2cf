"""Spark tuning helpers for size estimation, parallelism and predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measuring a table recomputes it, which only pays off if the other join side is much larger.
_SIZE_CHECK_FACTOR = 8

# Below this size, shuffle overhead outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, based on its input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold, without running a job."""
    return not df.isStreaming and estimate_size_bytes(df) <= get_broadcast_threshold(df)


def fits_broadcast(table: DataFrame, beside: DataFrame) -> bool:
    """Tell whether `table` is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's estimate ignores filters, so one manager's employees look as large as the whole manager
    map. Where a broadcast would save shuffling a much larger table, the true size is measured.
    """
    threshold = get_broadcast_threshold(table)
    estimated_bytes = estimate_size_bytes(table)
    if estimated_bytes <= threshold:
        return True
    if (
        threshold < 0
        or beside.isStreaming
        or estimate_size_bytes(beside) < _SIZE_CHECK_FACTOR * estimated_bytes
    ):
        return False
    measured_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return (measured_bytes or 0) <= threshold


def repartition_if_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if `df`, or its `source`, is read from a few small files.

    Encrypting or parsing a value costs more than shuffling it. Large inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    source = df if source is None else source
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_bytes = num_cores * _get_sql_conf(df).filesMaxPartitionBytes() // 4
    in_size_range = _MIN_REPARTITION_BYTES < estimate_size_bytes(source) < max_bytes
    return (
        df.repartition(num_cores)
        if in_size_range and len(source.inputFiles()) < num_cores
        else df
    )


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Evaluate expensive columns only once, however often downstream filters and joins use them.

    Predicate pushdown inlines the expressions that a filter references, so filtering on a decrypted
    value decrypts it again. Generator output can't be inlined this way. Predicates on the other
    columns are still pushed down to the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    cols_sql = ", ".join(f"`{name}`" for name in columns)
    return df.select(
        *other_cols, F.expr(f"stack(1, {cols_sql}) AS ({cols_sql})")
    ).select(df.columns)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Prevent downstream predicates from accessing rows and columns that were dropped upstream.

    Spark pushes predicates below joins and filters, but never past a non-deterministic filter such
    as this one, which keeps every row. Spark also resolves references to dropped columns, such as
    a key, unless there is an alias in between.
    """
    return df.where("spark_partition_id() >= 0").alias("fenced")


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jconf
