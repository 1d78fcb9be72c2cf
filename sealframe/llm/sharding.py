"""Sharding by a k-d tree over metadata, in built-in functions only.

Rows are points in the space of their metadata, weighted by their bytes. Each cell of that space is
cut along its widest dimension at the weighted median, until every cell holds one shard's bytes. A
cell for an odd number of shards is cut at the matching quantile instead. Shards thus have nearly
equal sizes, and each covers a narrow range of the metadata, so that readers can skip most of them.

Medians are exact and need no sort: histograms narrow down the cuts of all cells of a level at once.
Only one row per cell is collected, so the tree's size is bounded by the number of shards.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from sealframe.llm.frames import checkpoint_to_storage
from sealframe.operators.joins import counted_lookup
from sealframe.operators.tuning import evaluate_once

# Along a dimension, points are ordered by one number: their coordinate, then a tie-breaking hash.
_COORDINATE_BITS = 24
_TIE_BITS = 38

_HISTOGRAM_BINS = 4096

# A shard's rows are numbered in this many segments, so that no task has to sort a whole shard.
_SEGMENTS = 256


class _SplitSearch(NamedTuple):
    """A cell's cut lies between the keys `low` and `high`, after `wanted` more bytes."""

    axis: int
    low: int
    high: int
    wanted: int


class _Split(NamedTuple):
    """Points whose key along `axis` is `key` or more move to the cell that starts at `shard`."""

    axis: int
    key: int
    shard: int


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    id_column: str = "doc_id",
    group_column: str | None = None,
) -> DataFrame:
    """Add each row's `shard`, from 0, and its `slot` there, gapless from 0.

    Give either the number of `shards` or their `target_bytes`. Numbers, dates and timestamps keep
    their order as dimensions; other values are placed by their hash. `rows` is read several times,
    so pass a stored table of metadata rather than the texts.

    Rows that agree in `group_column` lie at their group's lowest coordinates and share a shard.
    Only a group of more than half a shard's bytes may be cut, since sizes couldn't stay even
    otherwise. Ties in the metadata are broken by a hash of the group or id, so rows that repeat
    both stay together; each still gets its own slot. A null size is 0, a null group is no group,
    and null or non-finite metadata lies lowest. Columns named `shard` or `slot` are replaced. A
    very large row is never cut; with few rows, some shards stay empty, and no rows give no rows.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    measured = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(id_column, size_column).alias("tie"),
        (
            F.lit(None).cast("int") if group_column is None else F.col(group_column)
        ).alias("group"),
        F.zeroifnull(size_column).cast("long").alias("weight"),
        F.array(*(_as_number(rows, name) for name in dimensions)).alias("place"),
    )
    axes = range(len(dimensions))
    total, lows, highs = measured.agg(
        F.zeroifnull(F.sum("weight")),
        _aggregate_per_axis(F.min, "place", axes),
        _aggregate_per_axis(F.max, "place", axes),
    ).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    if group_column is not None:
        measured = _colocate_groups(measured, axes, heaviest=total // (2 * shards))

    keys = F.array(
        *(_key(F.col("place")[axis], lows[axis], highs[axis]) for axis in axes)
    )
    points = checkpoint_to_storage(measured.select("row", "weight", keys.alias("keys")))
    placed = _assign_cells(points, _build_kd_tree(points, axes, shards))
    numbered = _with_slots(
        placed, [F.col("row")[name] for name in (id_column, size_column)]
    )
    completed = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(completed.alias("row")).select("row.*")


def _as_number(rows: DataFrame, name: str) -> Column:
    value = F.col(name)
    kind = rows.select(name).schema[0].dataType
    if isinstance(kind, DateType):
        value = F.unix_date(value)
    elif not isinstance(kind, (NumericType, TimestampType)):
        value = F.when(value.isNotNull(), F.hash(value))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _aggregate_per_axis(aggregate, column: str, axes: range) -> Column:
    """Aggregate an array column axis by axis."""
    return F.array(*(aggregate(F.col(column)[axis]) for axis in axes))


def _colocate_groups(measured: DataFrame, axes: range, heaviest: int) -> DataFrame:
    """Give the rows of a group one place, and one tie-breaker unless they weigh too much."""
    groups = (
        measured.where("group IS NOT NULL")
        .groupBy("group")
        .agg(
            F.count("*").alias("members"),
            _aggregate_per_axis(F.min, "place", axes).alias("group_place"),
            F.when(F.sum("weight") <= heaviest, F.min("tie")).alias("group_tie"),
        )
    )
    joined = counted_lookup(
        measured, checkpoint_to_storage(groups.where("members > 1")), "group", "members"
    )
    return joined.withColumns(
        {
            "place": F.coalesce("group_place", "place"),
            "tie": F.coalesce("group_tie", "tie"),
        }
    )


def _key(value: Column, low: float | None, high: float | None) -> Column:
    """Scale a dimension to the same whole range as all others, and append the tie-breaker."""
    share = (
        F.lit(0)
        if low == high
        else F.zeroifnull((value / 2 - low / 2) / (high / 2 - low / 2))
    )
    coordinate = (share * (2**_COORDINATE_BITS - 1)).cast("long")
    return F.shiftleft(coordinate, _TIE_BITS) + F.shiftrightunsigned(
        "tie", 64 - _TIE_BITS
    )


def _build_kd_tree(
    points: DataFrame, axes: range, shards: int
) -> list[dict[int, _Split]]:
    """Return the cuts of each level by cell. A cell is named after the first of its shards."""
    levels = []
    leaves_of = {0: shards}
    while leaves_of := {
        cell: leaves for cell, leaves in leaves_of.items() if leaves > 1
    }:
        in_cells = _assign_cells(points, levels)
        searches = _init_split_searches(in_cells, axes, leaves_of)
        cuts = {
            cell: _Split(searches[cell].axis, key, cell + leaves_of[cell] // 2)
            for cell, key in _weighted_medians(in_cells, searches).items()
        }
        levels.append(cuts)
        upper = {cut.shard: (leaves_of[cell] + 1) // 2 for cell, cut in cuts.items()}
        leaves_of = {cell: leaves_of[cell] // 2 for cell in cuts} | upper
    return levels


def _assign_cells(points: DataFrame, levels: list[dict[int, _Split]]) -> DataFrame:
    """Add as `shard` the cell to which the cuts lead each point."""

    def step(cell: Column, cuts: Column) -> Column:
        cut = F.get(cuts, cell)
        is_above = _key_along(cut["axis"]) >= cut["key"]
        return F.when(is_above, cut["shard"].cast("int")).otherwise(cell)

    tree = _nested_literal(
        [_to_cell_list(cuts) for cuts in levels], f"array<{_struct_array_type(_Split)}>"
    )
    return evaluate_once(
        points.withColumn("shard", F.aggregate(tree, F.lit(0), step)), "shard"
    )


def _init_split_searches(
    points: DataFrame, axes: range, leaves_of: dict
) -> dict[int, _SplitSearch]:
    """Find each cell's widest axis, and how many of its bytes belong below the cut."""
    boxes = points.groupBy("shard").agg(
        F.sum("weight"),
        _aggregate_per_axis(F.min, "keys", axes),
        _aggregate_per_axis(F.max, "keys", axes),
    )
    searches = {}
    for cell, weight, lows, highs in boxes.collect():
        if leaves := leaves_of.get(cell):
            widths = [
                (highs[axis] >> _TIE_BITS) - (lows[axis] >> _TIE_BITS) for axis in axes
            ]
            axis = widths.index(max(widths))
            wanted = weight * (leaves // 2) // leaves
            searches[cell] = _SplitSearch(axis, lows[axis], highs[axis], wanted)
    return searches


def _weighted_medians(
    points: DataFrame, searches: dict[int, _SplitSearch]
) -> dict[int, int]:
    """Return for each cell the key below which the bytes come closest to those wanted."""
    medians = {}
    while searches:
        narrowed = {}
        for cell, (low, high, weight, before) in _find_median_bins(
            points, searches
        ).collect():
            wanted = searches[cell].wanted - before
            if low < high:
                narrowed[cell] = _SplitSearch(searches[cell].axis, low, high, wanted)
            else:
                medians[cell] = low + 1 if 2 * wanted >= weight else low
        searches = narrowed
    return medians


def _find_median_bins(
    points: DataFrame, searches: dict[int, _SplitSearch]
) -> DataFrame:
    """Return for each cell the histogram bin in which its bytes reach those wanted."""
    search = F.get(
        _nested_literal(_to_cell_list(searches), _struct_array_type(_SplitSearch)),
        "shard",
    )
    bounds = {name: search[name] for name in ("low", "high", "wanted")}
    bin_number = F.expr(
        f"(key - low) div ((high - low) div {_HISTOGRAM_BINS} + 1) AS bin"
    )
    bins = (
        points.withColumns({"key": _key_along(search["axis"]), **bounds})
        .where("key BETWEEN low AND high")
        .groupBy("shard", "wanted", bin_number)
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("weight"),
        )
    )
    reached = F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))
    crossed = bins.withColumn("reached", reached).where("reached >= wanted")
    return crossed.groupBy("shard").agg(
        F.expr("min((low, high, weight, reached - weight))")
    )


def _to_cell_list(entries: dict[int, _SplitSearch | _Split]) -> list[dict | None]:
    cells = range(max(entries, default=0) + 1)
    return [entries[cell]._asdict() if cell in entries else None for cell in cells]


def _struct_array_type(entry: type) -> str:
    fields = ", ".join(f"{name}: bigint" for name in entry._fields)
    return f"array<struct<{fields}>>"


def _nested_literal(value: list, data_type: str) -> Column:
    """Put a nested value into the plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _key_along(axis: Column) -> Column:
    return F.get("keys", axis.cast("int"))


def _with_slots(placed: DataFrame, identity: list[Column]) -> DataFrame:
    """Number each shard's rows in a fixed pseudo-random order, segment after segment."""
    segment = ["shard", "segment"]
    placed = placed.withColumn("segment", F.pmod(F.hash(*identity), _SEGMENTS))
    earlier = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - F.col("count")
    offsets = placed.groupBy(segment).count().select(*segment, earlier.alias("offset"))
    number = F.row_number().over(Window.partitionBy(segment).orderBy(*identity, "keys"))
    numbered = placed.withColumn("number", number).join(offsets, segment)
    return numbered.withColumn("slot", F.expr("offset + number - 1"))
