"""Atomically merge a source table into a stored dimension."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from dimhist.columns import require_columns, union_by_name
from dimhist.errors import CommitConflict, MergeError, ShrinkageError
from dimhist.functions.periods import is_open
from dimhist.functions.times import Time, parse_time
from dimhist.operators.checks import check_layout
from dimhist.operators.hot_keys import HotKeys, find_hot_keys
from dimhist.operators.joins import BatchKeys
from dimhist.operators.merge import (
    ACTION,
    EFFECT,
    KEY_CHANGES,
    SOURCE_ROWS,
    Action,
    Effect,
    compute_merge_effects,
    rows_from_effects,
)
from dimhist.parallel import run_concurrently
from dimhist.plans.runs import MergeCounts, MergeResult, check_run_time, build_run_marks
from dimhist.settings import BROADCAST_KEYS
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Draft, Table, Warehouse
from dimhist.spec import Layout, MergeSpec

logger = logging.getLogger(__name__)

_OPEN_PARTITIONS = {"true"}
# Records the key columns for which a merge found no hot keys. Merges never introduce hot keys.
_EVEN_KEYS = "evenly_spread_keys"
# Records that the open rows superseded by patches contain no hot keys either.
_EVEN_LAYERS = "evenly_spread_layers"


def merge_tables(
    warehouse: Warehouse,
    source: str | DataFrame,
    target: str,
    spec: MergeSpec,
    run_time: Time | None = None,
    *,
    max_shrinkage: float = 1.0,
    retries: int = 3,
) -> MergeResult:
    """Merge the table ``source`` into the dimension ``target``.

    Pass an external source, such as a Spark catalog table, as a DataFrame. For the last
    three arguments see ``Merge`` and ``PreparedMerge.commit``.

    Raises:
        MergeError: The merge was rejected or failed. The target is unchanged.
    """
    with reporting_errors(target):
        df = warehouse.table(source).read() if isinstance(source, str) else source
        merge = Merge(
            df, warehouse.table(target), spec, run_time, max_shrinkage=max_shrinkage
        )
        return merge.prepare().commit(retries)


def merge_by_name(
    spark: SparkSession,
    source: str,
    target: str,
    spec: MergeSpec,
    run_time: Time | None = None,
    *,
    retries: int = 3,
) -> MergeResult:
    """Merge like ``merge_tables``, using qualified names in the Spark catalog.

    ``source`` is any table or view. ``target`` is a name registered by ``Table.publish``.
    """
    with reporting_errors(target):
        merge = Merge(
            spark.table(source), Table.published(spark, target), spec, run_time
        )
        return merge.prepare().commit(retries)


def merge_many(
    warehouse: Warehouse, merges: Iterable[tuple[str, str, MergeSpec, Time | None]]
) -> list[MergeResult]:
    """Run merges concurrently, each given as ``(source, target, spec, run_time)``.

    Raises:
        MergeError: A merge failed. Its target is unchanged; the others have been committed.
    """
    tasks = (partial(merge_tables, warehouse, *merge) for merge in merges)
    return run_concurrently(warehouse.spark, tasks)


@dataclass(frozen=True)
class Merge:
    """A merge of one source batch into a stored dimension.

    Attributes:
        run_time: When versions close and open. Defaults to the current time, read once per attempt.
        feed: The batch's source feed. The target tracks the last merged batch of each feed.
        max_shrinkage: Reject the merge if the open row count would drop by more than this
            fraction, as happens when missing keys are closed and the extract is truncated.
    """

    source: DataFrame
    target: Table
    spec: MergeSpec
    run_time: Time | None = None
    feed: str | None = None
    max_shrinkage: float = 1.0

    def prepare(self, attempt: int = 1) -> PreparedMerge:
        """Validate the inputs, merge against the latest snapshot and stage the result.

        Only rows of changed keys are written, as a patch. If the dimension has too many patches,
        all open rows are rewritten. If it is not yet partitioned by its flag, all rows are.
        """
        spec, snapshot = self.spec, self.target.snapshot()
        run_at = parse_time(
            datetime.now(UTC) if self.run_time is None else self.run_time
        )
        check_run_time(snapshot, spec, run_at, self.feed)
        partitioned_by_flag = _is_partitioned_by_flag(snapshot, spec)
        is_patch = partitioned_by_flag and self.target.takes_patch(snapshot, spec.keys)
        current, history = split_current_partition(snapshot, spec)
        target_df = self.target.read(current)
        check_layout(target_df, spec)
        hot_keys = self._hot_keys(snapshot, target_df)
        skew_free = not hot_keys and (
            not current.patched or snapshot.summary.get(_EVEN_LAYERS, False)
        )
        layers = None
        if is_patch and not spec.close_missing:
            if (filtered_df := self._narrowed(current, hot_keys)) is not None:
                target_df = filtered_df
                hot_keys = replace(hot_keys, table_rows=0)
            elif skew_free and current.is_layered:
                # The merge already shuffles by key, so it drops superseded rows in the same pass.
                layers = self.target.read_layers(current)

        effects = compute_merge_effects(
            target_df,
            self.source,
            spec,
            run_at,
            hot_keys,
            all_open_rows=not is_patch,
            layers=layers,
        )
        if is_patch:
            draft, counts = self._write(snapshot, effects, col(KEY_CHANGES))
            # Without deletes, every changed key has an open row, so readers can skip closed rows.
            may_delete = spec.close_missing or spec.delete_marker
            draft = draft.as_patch(
                spec.keys, current, None if may_delete else _OPEN_PARTITIONS
            )
        else:
            combined_df = union_by_name(effects, target_df.filter(~is_open(spec)))
            draft, counts = self._write(history, combined_df, lit(True))
        if partitioned_by_flag:
            counts = self._with_unread_rows(snapshot, counts)
        if counts.shrinks_by_more_than(self.max_shrinkage):
            draft.discard()
            raise ShrinkageError(
                f"the run of {run_at} would leave {counts.open_rows} open rows "
                f"where there are {counts.open_rows_before}"
            )
        result = MergeResult(
            self.target.name, snapshot.version + 1, run_at, attempt, counts
        )
        return PreparedMerge(self, draft, result, bool(hot_keys), skew_free)

    def _hot_keys(self, snapshot: Snapshot, df: DataFrame) -> HotKeys:
        last_merge = MergeResult.of(self.target, snapshot)
        if last_merge and snapshot.summary.get(_EVEN_KEYS) == list(self.spec.keys):
            return HotKeys(self.spec.keys, last_merge.counts.open_rows)
        if snapshot.is_blank:
            return HotKeys(self.spec.keys, 0)
        return find_hot_keys(df.filter(is_open(self.spec)), self.spec.keys)

    def _narrowed(self, current: Snapshot, hot_keys: HotKeys) -> DataFrame | None:
        """Filter a large target to the keys of a small batch; otherwise return ``None``.

        The result is small enough to need no further filtering.
        """
        if hot_keys.table_rows > BROADCAST_KEYS.of(self.target.spark):
            require_columns(self.source, self.spec.keys, "source")
            if (batch_keys := BatchKeys.of(self.source, self.spec.keys)).is_small:
                return self.target.read(current, batch_keys.affected)
        return None

    def _write(
        self, base: Snapshot, effects: DataFrame, write_filter: Column
    ) -> tuple[Draft, MergeCounts]:
        metrics = Observation()
        output_df = effects.observe(metrics, *_count_columns()).filter(write_filter)
        return self.target.draft(base, rows_from_effects(output_df)), MergeCounts(
            **metrics.get
        )

    def _with_unread_rows(self, snapshot: Snapshot, counts: MergeCounts) -> MergeCounts:
        """Return ``counts`` with table-wide totals, including rows the merge did not read."""
        if last_merge := MergeResult.of(self.target, snapshot):
            open_rows = last_merge.counts.open_rows
            total_rows = last_merge.counts.total_rows
        else:
            count_exprs = count_if(is_open(self.spec)), count("*")
            open_rows, total_rows = self.target.read(snapshot).agg(*count_exprs).first()
        open_rows += counts.inserted_rows - counts.closed_rows
        return replace(
            counts, open_rows=open_rows, total_rows=total_rows + counts.inserted_rows
        )


@dataclass(frozen=True)
class PreparedMerge:
    """A staged merge. Its rows are written but not visible to readers until it is committed."""

    merge: Merge
    draft: Draft
    result: MergeResult
    has_hot_keys: bool
    has_even_layers: bool

    def commit(self, retries: int = 0) -> MergeResult:
        """Atomically commit the closed and inserted rows, and log the status message.

        If another writer has committed in the meantime, the merge is retried against the new
        snapshot. ``CommitConflict`` is raised once ``retries`` is exhausted.
        """
        batch_sizes = {self.result.run_at: self.result.counts.source_rows}
        marks = build_run_marks(self.draft.content, self.merge.feed, batch_sizes)
        skew_free_keys = [] if self.has_hot_keys else list(self.merge.spec.keys)
        skew_summary = {_EVEN_KEYS: skew_free_keys, _EVEN_LAYERS: self.has_even_layers}
        try:
            self.draft.commit(marks, {**self.result.as_summary(), **skew_summary})
        except CommitConflict as conflict:
            if retries <= 0:
                raise
            logger.warning("Merging again: %s", conflict)
            return self.merge.prepare(self.result.attempts + 1).commit(retries - 1)
        logger.info("%s", self.result.status)
        return self.result


def split_current_partition(
    snapshot: Snapshot, layout: Layout
) -> tuple[Snapshot, Snapshot]:
    """Split a dimension snapshot into the part containing its open rows and the remainder.

    Dimensions are partitioned by their flag to avoid reading or rewriting closed rows.
    A dimension stored any other way is repartitioned by its first merge.
    """
    if _is_partitioned_by_flag(snapshot, layout):
        return snapshot.only(_OPEN_PARTITIONS), snapshot.without(_OPEN_PARTITIONS)
    return snapshot, snapshot.emptied(partition_by=layout.flag)


@contextmanager
def reporting_errors(target: str) -> Iterator[None]:
    """Log any error with the target's name and re-raise it as a ``MergeError``."""
    try:
        yield
    except Exception as cause:
        error = MergeError(target, str(cause))
        logger.error("%s", error)
        raise error from cause


def _is_partitioned_by_flag(snapshot: Snapshot, layout: Layout) -> bool:
    return (snapshot.partition_by or "").lower() == layout.flag.lower()


def _count_columns() -> list[Column]:
    action, effect = col(ACTION), col(EFFECT)
    return [
        zeroifnull(F.sum(SOURCE_ROWS)).alias("source_rows"),
        count_if(action == Action.NEW).alias("new_keys"),
        count_if(action == Action.CHANGED).alias("changed_keys"),
        count_if(action == Action.NO_CHANGE).alias("unchanged_keys"),
        count_if(effect == Effect.CLOSE).alias("closed_rows"),
        count_if(effect == Effect.INSERT).alias("inserted_rows"),
        count_if(effect == Effect.REFRESH).alias("refreshed_rows"),
        count_if(~effect.isin(Effect.CLOSE, Effect.SKIP)).alias("open_rows"),
        count_if(~effect.eqNullSafe(Effect.SKIP)).alias("total_rows"),
    ]
