"""Build a web archive index, sorted by URL and capture time, with an external merge sort.

Each task sorts its captures and splits the sorted run at range bounds (splitters) drawn from a
sample. The shuffle writes these segments to disk. One task per range partition (`part`) then merges
its segments from all runs with a loser tree. Splitters are full sort keys, so even a skewed URL
with a third of all captures is spread over many partitions. Only the sample, which grows with the
number of partitions, is collected to the driver.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sealframe.llm.batches import (
    segment_positions,
    deserialize_batch,
    lengths_to_offsets,
    iter_equal_runs,
    serialize_batch,
)
from sealframe.llm.frames import checkpoint_to_storage
from sealframe.operators.joins import lookup_join
from sealframe.sources.scratch import materialize_and_measure

CAPTURES_PER_PART = 200_000

_SORT_COLUMNS = ["url_key", "timestamp", "record_id", "archive", "offset"]
_ADDED_COLUMNS = ("part", "line", "capture_no")
_SAMPLES_PER_PART = 16

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Normalize a URL to a SURT-style sort key that keeps a domain's pages adjacent.

    `https://www.Example.org:443/a/?y=1&x=2#top` becomes `org,example)/a?x=2&y=1`.
    """
    lowercase_url = F.lower(F.coalesce(url, F.lit("")))
    authority, path, query = (
        F.regexp_extract(lowercase_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.reverse(F.split(F.regexp_replace(authority, r"\.?(:\d*)?$", ""), r"\."))
    return F.concat(
        F.array_join(labels, ","),
        F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def build_capture_index(
    records_df: DataFrame, captures_per_part: int = CAPTURES_PER_PART
) -> DataFrame:
    """Build a sorted index of WARC response and revisit records.

    Drops the payload and adds or overwrites `url_key`, a 14-digit `timestamp`, and `capture_no`,
    the zero-based capture number per URL key. `part` and the `line` within it give the global
    order by URL key and timestamp. Ties are broken by record ID, then archive and offset;
    duplicate records are retained. Null URLs share one key, null dates sort first, and empty
    input produces an empty index.
    """
    date_digits = F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "")
    keyed_df = (
        records_df.where("record_type IN ('response', 'revisit')")
        .drop("payload", *_ADDED_COLUMNS)
        .fillna({"record_id": "", "archive": "", "offset": 0})
        .withColumns(
            {
                "url_key": url_key(F.col("url")),
                "timestamp": F.rpad(date_digits, 14, "0"),
            }
        )
    )
    captures_df, row_count = materialize_and_measure(keyed_df, F.count("*"))
    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    splitters = _compute_range_bounds(
        captures_df,
        row_count,
        max(parallelism, math.ceil(row_count / captures_per_part)),
    )

    partition_runs = partial(_partition_sorted_runs, splitters=splitters)
    segments_df = captures_df.sortWithinPartitions(_SORT_COLUMNS).mapInArrow(
        partition_runs, "part long, piece binary"
    )
    added_fields = StructType.fromDDL(
        ", ".join(f"{name} long" for name in _ADDED_COLUMNS)
    )
    schema = StructType([*captures_df.schema, *added_fields])
    merged_df = segments_df.groupBy("part").applyInArrow(_merge_part, schema)
    return _offset_capture_numbers(checkpoint_to_storage(merged_df))


def loser_tree_merge(sorted_runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs using a loser tree, with one comparison per item per level.

    Each internal node stores the loser of its comparison. When the winning run advances, its next
    item is compared only along the path from that leaf to the root. Ties go to the earlier run.
    """
    iterators = [iter(run) for run in sorted_runs]
    num_runs = len(sorted_runs)

    def next_entry(run_idx: int) -> tuple:
        # An exhausted run returns a sentinel that sorts after every item.
        return next(
            ((False, item, run_idx) for item in iterators[run_idx]),
            (True, None, run_idx),
        )

    winners = [None] * num_runs + [next_entry(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    is_exhausted, item, run_idx = winners[1] if num_runs else (True, None, None)
    while not is_exhausted:
        yield item
        entry = next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < entry:
                entry, losers[node] = losers[node], entry
            node //= 2
        is_exhausted, item, run_idx = entry


def _compute_range_bounds(
    captures_df: DataFrame, row_count: int, num_partitions: int
) -> list[tuple]:
    """Sample the sort keys and return the lower bound of each partition except the first."""
    fraction = min(1.0, num_partitions * _SAMPLES_PER_PART / max(row_count, 1))
    sample = sorted(
        set(map(tuple, captures_df.select(_SORT_COLUMNS).sample(fraction, 0).collect()))
    )
    step = max(1, len(sample) // num_partitions)
    return sample[step::step]


def _iter_sort_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in _SORT_COLUMNS))


def _partition_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partition_ids = np.array(
            [bisect_right(splitters, key) for key in _iter_sort_keys(batch)]
        )
        segments = {
            partition_ids[rows.start]: serialize_batch(batch[rows])
            for rows in iter_equal_runs(partition_ids)
        }
        yield pa.record_batch(
            {"part": list(segments), "piece": list(segments.values())}
        )


def _merge_part(rows: pa.Table) -> pa.Table:
    segments = [deserialize_batch(segment) for segment in rows["piece"]]
    offsets = lengths_to_offsets([len(segment) for segment in segments]).tolist()
    indexed_runs = [
        zip(_iter_sort_keys(segment), count(offset))
        for segment, offset in zip(segments, offsets)
    ]
    merged = pa.Table.from_batches(segments).take(
        [row_idx for _, row_idx in loser_tree_merge(indexed_runs)]
    )

    capture_counts = [
        url_slice.stop - url_slice.start
        for url_slice in iter_equal_runs(merged["url_key"].to_numpy())
    ]
    added_columns = (
        pa.repeat(rows["part"][0], len(merged)),
        np.arange(len(merged)),
        segment_positions(capture_counts),
    )
    return pa.table(
        [*merged.columns, *added_columns], [*merged.column_names, *_ADDED_COLUMNS]
    )


def _offset_capture_numbers(index_df: DataFrame) -> DataFrame:
    """Offset `capture_no` by the URL key's capture count in preceding partitions."""
    last_captures_df = index_df.groupBy("part").agg(
        F.expr("max((line, url_key, capture_no)) AS last")
    )
    running_count = F.sum(F.col("capture_no") + 1).over(
        Window.partitionBy("url_key").orderBy("part")
    )
    offsets_df = last_captures_df.select("part", "last.*").select(
        F.expr("part + 1 AS part"), "url_key", running_count.alias("_earlier")
    )
    joined_df = lookup_join(
        index_df, checkpoint_to_storage(offsets_df), ["part", "url_key"]
    )
    renumbered_df = joined_df.withColumn(
        "capture_no", F.expr("capture_no + zeroifnull(_earlier)")
    )
    return renumbered_df.select(index_df.columns)
