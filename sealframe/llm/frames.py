"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.operators.tuning import repartition_if_small
from sealframe.sources.scratch import materialize, materialize_and_measure

# Join key for matching results back to their document; see `with_document_key`.
DOCUMENT_KEY = ["doc", "checksum"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_document_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document's `DOCUMENT_KEY`, `id`, `text` (empty if null) and original `row`.

    The key is never null, and distinguishes texts that share an integer id or have a null id.
    Input columns are nested in the `row` struct to avoid name collisions with operator columns.
    """
    doc_id = F.col(id_column)
    text = F.coalesce(text_column, F.lit(""))
    return repartition_if_small(docs).select(
        F.coalesce(doc_id.cast("long"), F.lit(0)).alias("doc"),
        F.hash(doc_id, text).alias("checksum"),
        doc_id.alias("id"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the session, unless a size is already configured.

    Several copies of each batch are held in the JVM and in each Python worker, all off-heap.
    The setting must persist after the operator returns, because its result is evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and release the shuffle files used to build it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def checkpoint_and_observe(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `checkpoint_to_storage`, but also return an aggregate observed during the same write."""
    with releasing_shuffles(df.sparkSession):
        return materialize_and_measure(df, metric)
