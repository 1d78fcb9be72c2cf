"""Helpers for streaming into tables with exactly-once semantics."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.sources import files
from sealframe.sources.inputs import Folders, read_stream
from sealframe.sources.tables import Table

# Maximum files per micro-batch, so a restart replays one batch rather than the whole backlog.
FILES_PER_BATCH = 5000

_SOURCE_MARKER_PREFIX = "source-"


def refuse_rewrite() -> None:
    """Fail a stream that would double-count rows after its source table is rewritten."""
    raise RuntimeError(
        "the table was rewritten since the stream began; start it in a new out_dir"
    )


def accept_rewrite() -> None:
    """Allow an idempotent stream to continue after its source table is rewritten."""


@dataclass(frozen=True)
class StreamConsumer:
    """A streaming consumer of one source table, with a separate checkpoint for each `job`.

    When the source is overwritten, or a versioned table supersedes the raw input, all of its rows
    are reprocessed. `on_rewrite` is called before that happens.
    """

    spark: SparkSession
    job: str
    out_dir: str
    files_per_batch: int = FILES_PER_BATCH
    on_rewrite: Callable[[], object] = refuse_rewrite

    def catch_up(
        self,
        data_dir: Folders,
        table_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Run `process_batch` on all available data in micro-batches, blocking until done.

        After an interruption, the last batch is replayed with the same ID. `process_batch` must
        pass that ID to its target tables so they can skip a batch they have already committed.
        """
        checkpoint_dir = f"{self.out_dir}/progress/{self.job}"
        stream_df, source_id = read_stream(
            self.spark, data_dir, table_name, self.files_per_batch
        )
        source_marker = (
            _SOURCE_MARKER_PREFIX + hashlib.sha256(source_id.encode()).hexdigest()
        )
        markers = [
            f
            for f in files.list_folder(self.spark, checkpoint_dir)
            if f.startswith(_SOURCE_MARKER_PREFIX)
        ]
        if markers and source_marker not in markers:
            self.on_rewrite()
        files.touch(self.spark, f"{checkpoint_dir}/{source_marker}")
        (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )


def in_batch_range(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate for the batch's min/max range of `column`, for Parquet data skipping."""
    min_value = batch_df.agg(F.min(column)).scalar()
    max_value = batch_df.agg(F.max(column)).scalar()
    return F.col(column).between(min_value, max_value)


def get_new_records(
    batch_df: DataFrame, table: Table, key_column: str, time_column: str
) -> DataFrame:
    """Deduplicate a batch and return the rows whose key is not already in the table.

    Rows that share a key are assumed to be exact duplicates with the same `time_column` value, so
    only the batch's time range is scanned.
    """
    deduplicated_df = batch_df.distinct()
    if not table.exists():
        return deduplicated_df
    existing_df = table.read().where(in_batch_range(batch_df, time_column))
    return deduplicated_df.join(existing_df.select(key_column), key_column, "anti")
