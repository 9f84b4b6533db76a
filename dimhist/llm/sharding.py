"""Partition an ordered table into contiguous shards, minimizing the size of the largest.

Groups of rows that must share a shard are ordered, and a distributed prefix sum gives each group's
start offset. A capacity is feasible if greedy packing fits all groups into the shards, and binary
search finds the minimum feasible capacity. The search never collects all offsets: it works on a
coarse summary, and has Spark refine it only around candidate boundaries. Rows are processed with
DataFrame functions only.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from dimhist.operators.joins import KeyTable
from dimhist.operators.timeline import with_window_columns, lag_value, sum_before
from dimhist.sources.scratch import materialize

# One refinement collects up to 2**14 buckets, or 2**4 per shard with over a thousand shards.
_BITS_PER_REFINEMENT = 14
_LEAST_BITS_PER_RUN = 4


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column | str,
    group: Column | str,
    order: Column | str,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    Rows with the same ``group``, including null, share a shard. Groups are sorted by their minimum
    ``order``, and rows within a group by ``order``; nulls sort first, and tied rows get adjacent
    slots. The boundaries minimize the largest shard for that ordering. A group that exceeds the
    capacity of the other shards gets its own shard, and trailing shards stay empty if there are
    no groups left.

    A ``size`` that is null or below 1 counts as 1. Existing ``shard`` or ``slot`` columns are
    replaced. All columns go through the sort, so drop unneeded wide columns first.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with_offsets = materialize(_with_cumulative_offsets(rows, size, group, order))
    group_starts = with_offsets.filter("starts_group").select("offset", "position")
    total_size = with_offsets.agg(F.sum("size")).first()[0]
    boundaries = (
        _GroupStarts(group_starts, total_size).minimax_cuts(num_shards)
        if total_size
        else [0]
    )
    position_by_offset = dict(
        group_starts.filter(col("offset").isin(boundaries)).collect()
    )

    first_positions = lit(
        [position_by_offset.get(boundary, 0) for boundary in boundaries]
    )
    slot = col("position") - get(first_positions, "shard")
    sharded = with_offsets.withColumn(
        "shard", find_floor_index(boundaries, col("offset"))
    )
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet dataset partitioned by shard.

    Multiple tasks write each shard. Reading its files in name order yields its rows in slot order.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def _with_cumulative_offsets(
    rows: DataFrame, size: Column | str, group: Column | str, order: Column | str
) -> DataFrame:
    """Return each ``row`` with the total size (``offset``) and count (``position``) of prior rows."""
    # Wrap the order in a struct so that ``min`` ranks null first, as sorting does.
    columns = struct("*"), greatest(size, lit(1)).cast("long"), group, struct(order)
    items = rows.select(*columns, monotonically_increasing_id())
    items = materialize(items.toDF("row", "size", "group", "order", "arrival"))
    groups = items.groupBy("group").agg(
        F.min("order").alias("lead"), count("*").alias("rows")
    )
    multi_row_groups = KeyTable.of(groups.filter(col("rows") > 1).drop("rows"))
    with_group_order = multi_row_groups.join_to(items, ["group"], "left").withColumn(
        "lead", coalesce("lead", "order")
    )
    window_columns = {
        "offset": sum_before(col("size")),
        "position": sum_before(lit(1)),
        "group_before": lag_value(struct("group")),
    }
    with_offsets = with_window_columns(
        with_group_order, ["lead", "group", "order", "arrival"], window_columns
    )
    is_group_start = ~col("group_before").eqNullSafe(struct("group"))
    return with_offsets.select(
        "row", "size", "offset", "position", is_group_start.alias("starts_group")
    )


def find_floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``sorted_values`` for the index of the last element <= ``value``."""
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(lit(sorted_values), index + stride) <= value
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


class _OffsetBucket(NamedTuple):
    """The first and last of the group start offsets that differ only in their lowest ``bits``."""

    first: int
    last: int
    bits: int


class _GroupStarts:
    """An incrementally refined summary of the offsets that are valid shard boundaries.

    Every offset inside a bucket is optimistically assumed valid, so the minimum feasible capacity
    is never overestimated. If the resulting boundaries do not rely on that assumption, they are
    feasible and therefore optimal.
    """

    def __init__(self, group_starts: DataFrame, total_size: int):
        self._starts = group_starts
        self._total = total_size
        self._runs = [_OffsetBucket(total_size, total_size, 0)]
        self._refine({_OffsetBucket(0, total_size, total_size.bit_length())})

    def minimax_cuts(self, num_shards: int) -> list[int]:
        """Return the optimal start offsets of the non-empty shards."""
        capacities = range(1, self._total + 1)

        def is_feasible(capacity: int) -> bool:
            return self._fill(num_shards, capacity)[-1] == self._total

        while True:
            capacity = capacities[bisect_left(capacities, True, key=is_feasible)]
            boundaries = [
                start
                for start in self._fill(num_shards, capacity)
                if start < self._total
            ]
            limits = (
                (self._runs[self._find(start + capacity)], start + capacity)
                for start in boundaries
            )
            unresolved_buckets = {
                bucket for bucket, limit in limits if bucket.first < limit < bucket.last
            }
            if not unresolved_buckets:
                return boundaries
            self._refine(unresolved_buckets)

    def _fill(self, num_shards: int, capacity: int) -> list[int]:
        """Pack groups greedily, at least one per shard, and return the shard boundaries."""
        boundaries = [0]
        while len(boundaries) <= num_shards and (start := boundaries[-1]) < self._total:
            bucket, next_bucket = self._runs[(index := self._find(start)) : index + 2]
            min_end = bucket.last if start < bucket.last else next_bucket.first
            capacity_end = min(
                start + capacity, self._runs[self._find(start + capacity)].last
            )
            boundaries.append(max(min_end, capacity_end))
        return boundaries

    def _find(self, offset: int) -> int:
        return bisect_right(self._runs, offset, key=attrgetter("first")) - 1

    def _refine(self, coarse_buckets: Collection[_OffsetBucket]) -> None:
        refinement_bits = max(
            _LEAST_BITS_PER_RUN, _BITS_PER_REFINEMENT - len(coarse_buckets).bit_length()
        )
        buckets = [bucket for bucket in self._runs if bucket not in coarse_buckets]
        for bits in {bucket.bits for bucket in coarse_buckets}:
            prefixes = [
                bucket.first >> bits for bucket in coarse_buckets if bucket.bits == bits
            ]
            matching_starts = self._starts.filter(
                shiftright("offset", bits).isin(prefixes)
            )
            finer_bits = max(bits - refinement_bits, 0)
            by_prefix = matching_starts.groupBy(shiftright("offset", finer_bits))
            bounds = by_prefix.agg(F.min("offset"), F.max("offset"))
            buckets.extend(
                _OffsetBucket(first, last, finer_bits)
                for _, first, last in bounds.collect()
            )
        self._runs = sorted(buckets)
