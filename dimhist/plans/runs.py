"""Merge metadata stored with a dimension: run times, statuses and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhist import messages
from dimhist.errors import InputError
from dimhist.functions.times import Time, parse_time
from dimhist.sources.snapshot import Metadata, Snapshot
from dimhist.sources.table import Table
from dimhist.spec import Layout

# The run time of a table's last merge. Also the prefix of all other run time markers.
_LAST_RUN_MARK = "last_run_at"
_BATCHES_MARK = "merged_batches"
_SUMMARY = "merge"


@dataclass(frozen=True)
class MergeCounts:
    """Metrics for one merge. ``open_rows`` and ``total_rows`` are post-merge table totals."""

    source_rows: int
    new_keys: int
    changed_keys: int
    unchanged_keys: int
    closed_rows: int
    inserted_rows: int
    refreshed_rows: int
    open_rows: int
    total_rows: int

    @property
    def open_rows_before(self) -> int:
        """The number of open rows before the merge."""
        return self.open_rows + self.closed_rows - self.inserted_rows

    def shrinks_by_more_than(self, fraction: float) -> bool:
        """Return whether the open row count dropped by more than the given fraction."""
        return self.open_rows_before - self.open_rows > fraction * self.open_rows_before


@dataclass(frozen=True)
class MergeResult:
    """The result of one merge. ``version`` is the snapshot of ``target`` that it commits."""

    target: str
    version: int
    run_at: datetime
    attempts: int
    counts: MergeCounts

    @classmethod
    def of(cls, target: Table, snapshot: Snapshot) -> MergeResult | None:
        """Read the merge result from ``snapshot``, or return ``None`` for a non-merge commit."""
        if not (summary := snapshot.summary.get(_SUMMARY)):
            return None
        run_at = parse_time(summary["run_at"])
        counts = MergeCounts(**summary["counts"])
        return cls(target.name, snapshot.version, run_at, summary["attempts"], counts)

    def as_summary(self) -> Metadata:
        """Serialize this result as a commit summary that ``of`` can read."""
        run_at = self.run_at.isoformat()
        counts = asdict(self.counts)
        return {
            _SUMMARY: {"run_at": run_at, "attempts": self.attempts, "counts": counts}
        }

    @property
    def status(self) -> str:
        """The success message."""
        return messages.SUCCESS.format(target=self.target)


def read_merge_history(target: Table) -> list[MergeResult]:
    """Return the results of all merges committed to ``target``, oldest first."""
    results = (MergeResult.of(target, snapshot) for snapshot in target.history())
    return [result for result in results if result]


def build_merge_log(spark: SparkSession, results: Sequence[MergeResult]) -> DataFrame:
    """Build a DataFrame with one row per merge: its result fields, status message and counts."""
    columns = {
        "target": pa.array([result.target for result in results], pa.string()),
        "version": pa.array([result.version for result in results], pa.int64()),
        "run_at": pa.array(
            [result.run_at.isoformat() for result in results], pa.string()
        ),
        "attempts": pa.array([result.attempts for result in results], pa.int32()),
        "status": pa.array([result.status for result in results], pa.string()),
    }
    for metric in fields(MergeCounts):
        values = [getattr(result.counts, metric.name) for result in results]
        columns[metric.name] = pa.array(values, pa.int64())
    log_df = spark.createDataFrame(pa.table(columns))
    return log_df.withColumn("run_at", col("run_at").cast("timestamp_ntz"))


def feed_mark_name(feed: str) -> str:
    """Return the name of the marker storing the run time of the last merged batch of ``feed``."""
    return f"{_LAST_RUN_MARK}:{feed}"


def merged_batches(snapshot: Snapshot, feed: str) -> dict[datetime, int]:
    """Return the row count of each batch of ``feed`` when it was merged, keyed by run time."""
    sizes = snapshot.marks.get(f"{_BATCHES_MARK}:{feed}", {})
    return {parse_time(run_at): row_count for run_at, row_count in sizes.items()}


def build_run_marks(
    snapshot: Snapshot, feed: str | None, batch_sizes: Mapping[datetime, int]
) -> Metadata:
    """Build the progress markers for a merge commit from batch row counts keyed by run time."""
    marks = {_LAST_RUN_MARK: max(batch_sizes).isoformat()}
    if feed:
        sizes = {**merged_batches(snapshot, feed), **batch_sizes}
        marks[feed_mark_name(feed)] = marks[_LAST_RUN_MARK]
        marks[f"{_BATCHES_MARK}:{feed}"] = {
            run_at.isoformat(): sizes[run_at] for run_at in sizes
        }
    return marks


def check_run_time(
    snapshot: Snapshot, layout: Layout, run_at: datetime, feed: str | None
) -> None:
    """Reject a run that would reprocess a feed's batch or make versions end before they start."""
    if feed and snapshot.marks.get(feed_mark_name(feed)) == run_at.isoformat():
        raise InputError(f"the batch of {run_at} from {feed} has been merged already")
    last_run = snapshot.marks.get(_LAST_RUN_MARK)
    if last_run and run_at < parse_time(last_run):
        raise InputError(
            f"the run time {run_at} lies before that of the last merge, {last_run}"
        )
    if layout.high_date and run_at >= layout.high_date:
        raise InputError(
            f"the run time {run_at} is not before the high date {layout.high_date}"
        )


def roll_back_marks(marks: Metadata, last_run: Time) -> Metadata:
    """Return the run time markers, capped at ``last_run``."""
    return {
        name: min(parse_time(value), parse_time(last_run)).isoformat()
        for name, value in marks.items()
        if name.startswith(_LAST_RUN_MARK)
    }
