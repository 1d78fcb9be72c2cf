"""Versioned Parquet tables with atomic overwrite, append and merge.

Overwriting a Parquet directory deletes it first, so a failure loses the table, and a job can't read
the data it overwrites. Here every write goes to a new version directory and is committed only once
Spark writes its `_SUCCESS` marker. Nothing is ever deleted. A table supports a single writer and
any number of concurrent readers.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sealframe.sources import files

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d{10})-(?:(?P<full>full)|added|since(?P<since>\d+))(?:-batch(?P<batch>\d+))?"
    r"(?:-awaiting-(?P<awaiting>\w+)|-releasing-(?P<releasing>\w+-\d+))?"
)

# Number of similarly sized directories that a batch log compacts into one.
_FOLDERS_PER_TIER = 8


class _Version(NamedTuple):
    """A single write, which supersedes earlier versions numbered `since` or higher."""

    number: int
    since: int
    batch_id: int | None
    awaiting: str | None
    releasing: str | None
    folder: str


class StagedWrite(NamedTuple):
    """Rows that are written but not yet committed; see `Table.stage`."""

    rows: DataFrame
    ticket: str


class Table:
    """A versioned table made up of its latest full snapshot and all subsequent appends.

    Before the first write, reads return the `initial` rows, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.location = location
        self._parent, _, self._name = location.rpartition("/")
        self._schema = schema
        self._initial = initial

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return next(self._finished_versions(), None) is not None

    def folders(self) -> list[str]:
        """Return the directories of the table's live versions, oldest first."""
        return [version.folder for version in self._live_versions()]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and aborted directories, safe to delete once no reader uses them."""
        live_versions = self._live_versions()
        latest_number = live_versions[-1].number if live_versions else 0
        return [
            v.folder
            for v in self._versions()
            if v.number < latest_number and v not in live_versions
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if self._initial is None and not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame instead of raising if the table is missing."""
        if paths := self.folders():
            return self._read(paths)
        return self.empty() if self._initial is None else self._initial

    def read_every_version(self) -> DataFrame:
        """Return the rows of all versions, including superseded and uncommitted ones."""
        return self._read([version.folder for version in self._versions()])

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return self._read([]).limit(0)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        releasing: StagedWrite | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows. `df` may be derived from this table."""
        return self._write(df, "full", batch_id, releasing)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        releasing: StagedWrite | None = None,
    ) -> DataFrame:
        """Append `df` and return the written rows.

        Streams pass `batch_id` to make the write idempotent. If the latest commit has the same ID,
        the batch is a replay after a restart, and the existing rows are returned without appending.
        """
        self._store_initial()
        return self._write(df, "added", batch_id, releasing)

    def stage(self, df: DataFrame, awaiting: "Table") -> StagedWrite:
        """Stage an append that commits only when a write to sibling table `awaiting` releases it.

        Readers see both changes or neither, which keeps keys consistent with the data they encrypt.
        """
        if awaiting._parent != self._parent:
            raise ValueError(f"{awaiting.location} doesn't lie beside {self.location}")
        self._store_initial()
        version_number, staged_df = self._save(
            df, f"added-awaiting-{awaiting._name}", is_final=False
        )
        return StagedWrite(staged_df, f"{self._name}-{version_number}")

    def _store_initial(self) -> None:
        if self._initial is not None and not self.exists():
            self.replace(self._initial)

    def _write(
        self,
        df: DataFrame,
        suffix: str,
        batch_id: int | None,
        releasing: StagedWrite | None,
    ) -> DataFrame:
        last_commit = next(self._finished_versions(), None)
        if last_commit and last_commit.releasing:
            self._mark_released(last_commit.releasing)
        if batch_id is not None:
            if last_commit and last_commit.batch_id == batch_id:
                return self.spark.read.schema(df.schema).parquet(last_commit.folder)
            if last_commit and (last_commit.batch_id or 0) > batch_id:
                raise RuntimeError(
                    f"{self.location} is ahead of the stream's saved progress"
                )
            suffix = f"{suffix}-batch{batch_id}"
        _, written_df = self._save(
            df, f"{suffix}-releasing-{releasing.ticket}" if releasing else suffix
        )
        if releasing:
            self._mark_released(releasing.ticket)
        return written_df

    def _save(
        self, df: DataFrame, suffix: str, is_final: bool = True
    ) -> tuple[int, DataFrame]:
        self._schema = df.schema
        version_number = 1 + max(
            (version.number for version in self._versions()), default=0
        )
        path = f"{self.location}/v{version_number:010d}-{suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", is_final
        )
        writer.parquet(path)
        return version_number, self._read([path])

    def _mark_released(self, staged_write_id: str) -> None:
        """Give a staged write its own commit marker, so it outlives the write that released it."""
        table_name, version_number = staged_write_id.split("-")
        for version in Table(self.spark, f"{self._parent}/{table_name}")._versions():
            if version.number == int(version_number):
                files.touch(self.spark, f"{version.folder}/_SUCCESS")

    def _read(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*paths)

    def _versions(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            files.list_folder(self.spark, self.location),
        )
        return [
            _Version(
                number=int(match["number"]),
                since=0 if match["full"] else int(match["since"] or match["number"]),
                batch_id=int(match["batch"]) if match["batch"] else None,
                awaiting=match["awaiting"],
                releasing=match["releasing"],
                folder=f"{self.location}/{match[0]}",
            )
            for match in matches
            if match
        ]

    def _finished_versions(self) -> Iterator[_Version]:
        """Yield committed versions, newest first."""
        return filter(self._is_finished, reversed(self._versions()))

    def _is_finished(self, version: _Version) -> bool:
        if files.exists(self.spark, f"{version.folder}/_SUCCESS"):
            return True
        if version.awaiting is None:
            return False
        sibling = Table(self.spark, f"{self._parent}/{version.awaiting}")
        staged_write_id = f"{self._name}-{version.number}"
        return any(
            v.releasing == staged_write_id and sibling._is_finished(v)
            for v in sibling._versions()
        )

    def _live_versions(self) -> list[_Version]:
        live_versions = []
        for version in reversed(self._versions()):
            if (
                not live_versions or version.number < live_versions[-1].since
            ) and self._is_finished(version):
                live_versions.append(version)
        return live_versions[::-1]


class BatchLog(Table):
    """An append-only streaming sink that uses tiered compaction to limit its directory count.

    Every eight batches are compacted into one directory, every eight of those again, and so on. A
    million batches leave about fifty live directories, and each row is rewritten six times.
    """

    def append_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Run any pending compaction, then append the micro-batch with `Table.append`."""
        live_versions, batch_span = self._live_versions(), 1
        while batch_id and batch_id % (batch_span * _FOLDERS_PER_TIER) == 0:
            batch_span *= _FOLDERS_PER_TIER
        to_compact = [
            version
            for version in live_versions
            if version.batch_id >= batch_id - batch_span
        ]
        if len(to_compact) > 1 and to_compact[-1].batch_id < batch_id:
            compacted_df = self.spark.read.schema(df.schema).parquet(
                *(v.folder for v in to_compact)
            )
            self._save(
                compacted_df,
                f"since{to_compact[0].since}-batch{to_compact[-1].batch_id}",
            )
        return self.append(df, batch_id)


class MergedTable:
    """A merge-on-read table with one row per key, whose write cost scales with the batch size.

    `reduce_fn` reduces rows to one per key, for example by taking the latest or summing. It must be
    associative and commutative. Batches are appended as deltas and reduced on read; the table is
    compacted only once it has `max_deliveries` live versions.
    """

    def __init__(
        self,
        table: Table,
        reduce_fn: Callable[[DataFrame], DataFrame],
        max_deliveries: int = 32,
    ):
        self.table = table
        self._fold = reduce_fn
        self._max_deliveries = max_deliveries

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table. See `Table.append` for `batch_id`."""
        if len(self.table.folders()) < self._max_deliveries:
            self.table.append(self._fold(batch_df), batch_id)
        else:
            self.table.replace(
                self._fold(batch_df.unionByName(self.table.read())), batch_id
            )

    def read(self) -> DataFrame:
        """Return one row per key."""
        return self._fold(self.table.read_or_empty())
