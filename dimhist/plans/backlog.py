"""Process a feed's backlog of batches, oldest first and exactly once."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dimhist.columns import parse_names, quoted, require_columns, get_column_type
from dimhist.errors import InputError, LateBatchError
from dimhist.functions.times import (
    parse_time,
    time_literal,
    micros_to_datetime,
    to_micros,
)
from dimhist.operators.catch_up import merge_batches
from dimhist.plans.merge import (
    Merge,
    PreparedMerge,
    reporting_errors,
    split_current_partition,
)
from dimhist.plans.runs import (
    MergeResult,
    check_run_time,
    feed_mark_name,
    merged_batches,
    build_run_marks,
)
from dimhist.sources.scratch import scratch_scope
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Table
from dimhist.spec import MergeSpec

_BATCH = "__batch"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Batch:
    """One batch of a feed: its run time and a snapshot of its rows for the staging table."""

    run_at: datetime
    content: Snapshot


@dataclass(frozen=True)
class Backlog:
    """The batches of ``feed``, identified by their run time in ``batch_column``.

    Each batch's run time and row count are committed to the target atomically with its rows. No
    other state is kept, so an interruption never loses or repeats a batch. Batches must arrive
    complete and in order, or ``LateBatchError`` is raised. For feeds that arrive incrementally,
    see ``dimhist.streaming``.
    """

    feed: Table
    staging: Table
    target: Table
    spec: MergeSpec
    batch_column: str

    def run(self, retries: int = 3) -> list[MergeResult]:
        """Stage, merge and commit every pending batch, publishing one snapshot for each."""
        with reporting_errors(self.target.name):
            return [self.prepare(batch).commit(retries) for batch in self.pending()]

    def run_at_once(self) -> None:
        """Produce the same rows as ``run`` in one pass and one commit, without staging."""
        with reporting_errors(self.target.name), scratch_scope(self.target.spark):
            snapshot = self.target.snapshot()
            feed, batch_sizes = self._unmerged(snapshot)
            if not batch_sizes:
                return
            for run_at in (min(batch_sizes), max(batch_sizes)):
                check_run_time(snapshot, self.spec, run_at, self.feed.name)
            current, history = split_current_partition(snapshot, self.spec)
            merged = merge_batches(
                self.target.read(current), feed, self.spec, self.batch_column
            )
            self.target.draft(history, merged).commit(
                build_run_marks(snapshot, self.feed.name, batch_sizes)
            )

    def pending(self) -> list[Batch]:
        """Return the batches after the last committed one, oldest first.

        A single scan of the feed writes every batch to its own partition directory. Once a batch
        has been merged, the batch column is first checked for late-arriving rows.
        """
        snapshot = self.target.snapshot()
        if snapshot.marks.get(feed_mark_name(self.feed.name)):
            feed, batch_sizes = self._unmerged(snapshot)
            if not batch_sizes:
                return []
        else:
            feed = self._feed_rows()
        empty_snapshot = self.staging.snapshot().emptied(partition_by=_BATCH)
        with_batch = feed.select(
            *map(quoted, empty_snapshot.schema.names), self._micros(feed).alias(_BATCH)
        )
        # Without rebalancing, every task would write a small file to every batch partition.
        draft = self.staging.draft(empty_snapshot, with_batch.hint("rebalance", _BATCH))
        partitions = draft.content.by_partition()
        if _NULL_PARTITION in partitions:
            draft.discard()
            raise InputError(f"the feed has nulls in {self.batch_column}")
        batch_snapshots = {
            int(partition_value): content
            for partition_value, content in partitions.items()
        }
        return [
            Batch(micros_to_datetime(micros), batch_snapshots[micros])
            for micros in sorted(batch_snapshots)
        ]

    def prepare(self, batch: Batch) -> PreparedMerge:
        """Overwrite the staging table with ``batch`` and write its merge without committing it."""
        staging_snapshot = replace(
            batch.content, version=self.staging.version(), partition_by=None
        )
        source = self.staging.read(self.staging.commit(staging_snapshot))
        return Merge(
            source, self.target, self.spec, batch.run_at, self.feed.name
        ).prepare()

    def _feed_rows(self) -> DataFrame:
        feed = self.feed.read()
        columns = parse_names([*self.staging.read().columns, self.batch_column])
        require_columns(feed, columns, "feed")
        return feed.select(*map(quoted, columns))

    def _unmerged(self, snapshot: Snapshot) -> tuple[DataFrame, dict[datetime, int]]:
        """Return the feed rows not yet merged into ``snapshot`` and their row count per batch."""
        feed = self._feed_rows()
        counts = dict(feed.groupBy(self._micros(feed)).count().collect())
        if None in counts:
            raise InputError(f"the feed has nulls in {self.batch_column}")
        batch_sizes = {
            micros_to_datetime(micros): count for micros, count in counts.items()
        }
        if not (watermark := snapshot.marks.get(feed_mark_name(self.feed.name))):
            return feed, batch_sizes

        merged_sizes = merged_batches(snapshot, self.feed.name)
        pending_sizes = {
            run_at: count
            for run_at, count in batch_sizes.items()
            if run_at > parse_time(watermark)
        }
        for run_at in sorted(batch_sizes.keys() - pending_sizes):
            if (late_rows := batch_sizes[run_at] - merged_sizes.get(run_at, 0)) > 0:
                raise LateBatchError(
                    f"{late_rows} rows of the batch of {run_at} arrived after the run of {watermark}; "
                    "restore the dimension to before that batch and catch up again"
                )
        last_run = time_literal(watermark, get_column_type(feed, self.batch_column))
        return feed.filter(col(quoted(self.batch_column)) > last_run), pending_sizes

    def _micros(self, feed: DataFrame) -> Column:
        return to_micros(
            col(quoted(self.batch_column)), get_column_type(feed, self.batch_column)
        )
