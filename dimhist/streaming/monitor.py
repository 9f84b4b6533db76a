"""Hourly counts of a feed's rows, distinct edits and late arrivals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from dimhist.columns import union_by_name, without
from dimhist.functions.times import truncate_to_hour
from dimhist.operators.joins import BatchKeys
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Draft, Table
from dimhist.streaming.deliveries import MicroBatch

_COUNTS = ("feed_rows", "edits", "late_rows")
# The ledger is partitioned by this column so that a micro-batch reads only its own edit dates.
_EDIT_DAY = "edit_day"
# A micro-batch with more distinct edit dates than this falls back to a full ledger scan.
_MAX_LISTED_DAYS = 1000


@dataclass(frozen=True)
class FeedMonitorSink:
    """Maintains ``totals``: ``feed_rows``, ``edits`` and ``late_rows`` per ``hour_start``.

    Rows are grouped by the hour of ``edit_time``; both time columns are TIMESTAMP_NTZ. An edit is
    identified by all columns except ``load_time``. Edits are deduplicated against ``ledger``, so a
    redelivered edit counts once no matter how late it arrives. A row is late if its load time is
    more than ``late_after`` past its edit time.
    """

    ledger: Table
    totals: Table
    edit_time: str
    load_time: str
    late_after: timedelta = timedelta(hours=24)

    def __call__(self, batch: MicroBatch) -> None:
        batch.apply_once(
            self.ledger, lambda snapshot: self._record(snapshot, batch.rows)
        )
        hour = truncate_to_hour(col(self.edit_time)).alias("hour_start")
        counts = batch.rows_added_to(self.ledger).select(hour, *_COUNTS)
        batch.upsert(self.totals, counts, ["hour_start"], _sum_hourly_counts)

    def _record(self, snapshot: Snapshot, df: DataFrame) -> Draft:
        """Write each distinct edit in ``df`` with its counts; ``edits`` is 0 if already seen."""
        edited_at = col(self.edit_time)
        loaded_at = col(self.load_time)
        df = df.filter(edited_at.isNotNull()).withColumn(
            _EDIT_DAY, edited_at.cast("date")
        )
        dedup_keys = without(df.columns, [self.load_time])
        occurrences = df.withColumn("__arrived", lit(True))
        if not snapshot.is_blank:
            seen = BatchKeys.of(df, dedup_keys).affected(
                self._entries_of_same_days(snapshot, df)
            )
            occurrences = union_by_name(occurrences, seen.select(dedup_keys))
        # Unlike a join against the ledger, aggregation combines duplicates before the shuffle.
        entries = occurrences.groupBy(dedup_keys).agg(
            count("__arrived").alias("feed_rows"),
            bool_and(isnotnull("__arrived")).cast("long").alias("edits"),
            count_if(loaded_at - edited_at > lit(self.late_after)).alias("late_rows"),
        )
        batch_entries = entries.filter(col("feed_rows") > 0).hint(
            "rebalance", _EDIT_DAY
        )
        base_snapshot = snapshot.emptied(_EDIT_DAY) if snapshot.is_blank else snapshot
        return self.ledger.draft(base_snapshot, batch_entries)

    def _entries_of_same_days(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        days = (
            df.select(col(_EDIT_DAY).cast("string"))
            .distinct()
            .take(_MAX_LISTED_DAYS + 1)
        )
        if snapshot.partition_by == _EDIT_DAY and len(days) <= _MAX_LISTED_DAYS:
            snapshot = snapshot.only({day for (day,) in days})
        return self.ledger.read(snapshot)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)
    return counts.groupBy("hour_start").agg(*sums)
