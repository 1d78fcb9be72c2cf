"""Last-write-wins deduplication, conditional updates and CDC merges over immutable tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.operators.joins import lookup_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by `order_by`.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(df.columns)


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns on the rows that match the condition, like SQL UPDATE."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def next_id(table: DataFrame, id_column: str) -> Column:
    """Generate unique ids above the table's maximum. Like an identity column, they may have gaps."""
    max_id = table.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    return max_id + 1 + F.monotonically_increasing_id()


def deciding_changes(feed: DataFrame) -> DataFrame:
    """Return each employee's latest change, tolerating duplicate and out-of-order delivery."""
    return get_latest_records(feed, ["employee_id"], ["changed_at", "change_id"])


def is_delete() -> Column:
    """Return a predicate that matches delete records in the change feed."""
    return F.col("change_type") == "delete"


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, delete_condition: Column
) -> DataFrame:
    """Merge upserts and deletes into the target. Expects one change per key.

    A change replaces all target rows with its key, or deletes them if it meets `delete_condition`.
    """
    unchanged = lookup_join(target, changes.select(key), key, "anti")
    return (
        changes.where(~delete_condition).select(target.columns).unionByName(unchanged)
    )
