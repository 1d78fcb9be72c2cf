"""Ordered window operations over history tables with skewed keys.

A plain window sorts all rows of a key in one task. Here the table is first range partitioned into
equal-sized segments. Windows run within a segment, and only one summary row per key and segment is
carried forward from the preceding segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sealframe.sources.scratch import materialize

_SEGMENT = "_segment"


def assign_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add segment ids for windows over these keys or finer-grained ones. Keys must not be null."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    # Range bounds come from a sample, so materialize the segments to keep them stable across reads.
    return materialize(partitioned.withColumn(_SEGMENT, F.spark_partition_id()))


def with_previous(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the previous non-null value per key. Requires segments from `assign_segments`."""
    last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    df = _with_segment_prefix(
        df, keys, last_value, F.last("_summary", ignorenulls=True)
    )
    window = _segment_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(F.last(value, ignorenulls=True).over(window), "_carried")
    return df.withColumn(output_col, previous).drop("_carried")


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum per key. Requires segments from `assign_segments`."""
    df = _with_segment_prefix(df, keys, F.sum(value), F.sum("_summary"))
    window = _segment_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sum = F.sum(value).over(window) + F.coalesce("_carried", F.lit(0))
    return df.withColumn(output_col, running_sum).drop("_carried")


def _segment_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SEGMENT).orderBy(*order_by)


def _with_segment_prefix(
    df: DataFrame, keys: Sequence[str], segment_agg: Column, prefix_agg: Column
) -> DataFrame:
    """Add `_carried`: `prefix_agg` applied to the summaries of the key's preceding segments."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(_SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        df.groupBy(*keys, _SEGMENT)
        .agg(segment_agg.alias("_summary"))
        .select(*keys, _SEGMENT, prefix_agg.over(window).alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    return df.join(prefixes, [*keys, _SEGMENT], "left")
