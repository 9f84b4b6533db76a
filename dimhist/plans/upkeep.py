"""Maintenance of stored dimensions. Each operation is safe to rerun after a failure at any point.

All operations commit against the snapshot they read. If a concurrent merge commits first, they
fail with ``CommitConflict`` instead of overwriting it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from dimhist.errors import InputError
from dimhist.functions.times import Time, parse_time
from dimhist.operators.checks import check_layout
from dimhist.operators.integrity import collapse, find_repair_rejects, repair
from dimhist.operators.rebuild import insert_corrections
from dimhist.operators.surrogate import (
    VERSION_KEY,
    generate_version_keys,
    version_identity_columns,
)
from dimhist.operators.upkeep import (
    apply_change_set,
    archive_month,
    build_placeholder_versions,
    restore,
)
from dimhist.parallel import run_concurrently
from dimhist.plans.merge import split_current_partition
from dimhist.plans.runs import roll_back_marks
from dimhist.sources.scratch import materialize, scratch_scope
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Table
from dimhist.spec import Layout, MergeSpec

ARCHIVE_MONTH = "archive_month"

_ARCHIVED_BEFORE = "archived_before"


def repair_table(target: Table, quarantine: Table, layout: Layout) -> None:
    """Overwrite a dimension with its repaired rows and append rejected rows to ``quarantine``."""
    snapshot, df = _read_snapshot(target, layout)
    with scratch_scope(target.spark):
        repaired_df = repair(df, layout)
        rejected_df = find_repair_rejects(df, layout)
        _move_rows(
            target, snapshot.emptied(layout.flag), repaired_df, quarantine, rejected_df
        )


def archive_closed(
    source: Table, archive: Table, layout: Layout, closed_before: Time
) -> None:
    """Move versions that ended before ``closed_before`` to ``archive``, partitioned by end month."""
    snapshot, df = _read_snapshot(source, layout)
    base, history = split_current_partition(snapshot, layout)
    if history.is_blank:
        base = snapshot.emptied(layout.flag)
    else:
        df = source.read(history)
    cutoff = max(parse_time(closed_before), _archived_before(snapshot))
    base = replace(base, marks={**base.marks, _ARCHIVED_BEFORE: cutoff.isoformat()})

    month = archive_month(df, layout, closed_before)
    expired_df = df.withColumn(ARCHIVE_MONTH, month).filter(isnotnull(ARCHIVE_MONTH))
    # Without rebalancing, every task would write a small file to every monthly partition.
    archived_df = expired_df.hint("rebalance", ARCHIVE_MONTH)
    _move_rows(
        source, base, df.filter(month.isNull()), archive, archived_df, ARCHIVE_MONTH
    )


def collapse_table(target: Table, layout: Layout) -> DataFrame:
    """Collapse a dimension's redundant versions and return its new rows with ``fused_rows``."""
    snapshot, df = _read_snapshot(target, layout)
    collapsed_df = materialize(collapse(df, layout))
    target.draft(
        snapshot.emptied(layout.flag), collapsed_df.select(df.columns)
    ).commit()
    return collapsed_df


def compact_history(target: Table, layout: Layout) -> None:
    """Compact closed versions into a few large files and merge patches into the open versions."""
    snapshot, _ = _read_snapshot(target, layout)
    current, _ = split_current_partition(snapshot, layout)
    target.compact(layout.end, untouched=() if current.patched else current.partitions)


def restore_table(target: Table, layout: Layout, last_run: Time) -> None:
    """Roll back all merges after ``last_run`` so that their batches can be replayed."""
    snapshot, df = _read_snapshot(target, layout)
    if parse_time(last_run) < _archived_before(snapshot):
        raise InputError(
            f"versions that were open at {last_run} may have been archived"
        )
    draft = target.draft(snapshot.emptied(layout.flag), restore(df, layout, last_run))
    draft.commit(roll_back_marks(snapshot.marks, last_run))


def insert_table_corrections(
    target: Table, corrections: DataFrame, layout: Layout, time_col: str
) -> None:
    """Insert ``corrections`` into a stored history, each effective at its ``time_col`` value."""
    snapshot, df = _read_snapshot(target, layout)
    target.draft(
        snapshot.emptied(layout.flag),
        insert_corrections(df, corrections, layout, time_col),
    ).commit()


def replicate(replica: Table, changes: DataFrame, spec: MergeSpec) -> None:
    """Apply a merge's change set to a dimension replica, leaving its closed rows unchanged."""
    current, history = split_current_partition(replica.snapshot(), spec)
    with scratch_scope(replica.spark):
        replica.draft(
            history, apply_change_set(replica.read(current), changes, spec)
        ).commit()


def add_placeholders(
    target: Table, facts: DataFrame, layout: Layout, time_col: str, run_time: Time
) -> DataFrame:
    """Append and return a placeholder version for each fact key missing from the dimension."""
    snapshot, df = _read_snapshot(target, layout)
    placeholders = build_placeholder_versions(df, facts, layout, time_col, run_time)
    new_snapshot = target.draft(snapshot, placeholders).commit()
    return target.read(new_snapshot.added_since(snapshot))


def issue_version_keys(
    dimension: DataFrame, key_map: Table, layout: Layout, order: Sequence[str] = ()
) -> None:
    """Add a surrogate key to ``key_map`` for each dimension version that does not have one yet."""
    check_layout(dimension, layout)
    key = lit(0).cast("long").alias(VERSION_KEY)
    key_map.ensure(
        dimension.select(key, *version_identity_columns(dimension, layout)).schema
    )
    snapshot = key_map.snapshot()
    with scratch_scope(key_map.spark):
        new_keys_df = generate_version_keys(
            dimension, layout, key_map.read(snapshot), order
        )
        key_map.draft(snapshot, new_keys_df).commit()


def _read_snapshot(target: Table, layout: Layout) -> tuple[Snapshot, DataFrame]:
    snapshot = target.snapshot()
    df = target.read(snapshot)
    check_layout(df, layout)
    return snapshot, df


def _archived_before(snapshot: Snapshot) -> datetime:
    return parse_time(snapshot.marks.get(_ARCHIVED_BEFORE, datetime.min))


def _move_rows(
    source: Table,
    source_base: Snapshot,
    retained_df: DataFrame,
    target: Table,
    moved_df: DataFrame,
    partition_by: str | None = None,
) -> None:
    """Append ``moved_df`` to ``target``, then set ``source`` to ``source_base`` + ``retained_df``.

    This order keeps every row in at least one table. The second commit confirms the first. If a
    failure left the target's last append unconfirmed, its rows are still in the source, so that
    append is replaced to avoid duplicates.
    """
    base = target.snapshot()
    source_version = base.summary.get("taken_from", {}).get(source.name)
    if source_version is not None:
        confirmation = {"moved_to": {target.name: base.version}}
        if all(
            commit.summary != confirmation
            for commit in source.history(after=source_version)
        ):
            base = replace(
                base, folders=base.folders[: base.summary["earlier_folders"]]
            )
    if base.is_blank:
        base = base.emptied(partition_by)

    summary = {
        "taken_from": {source.name: source_base.version},
        "earlier_folders": len(base.folders),
    }
    target_draft, source_draft = run_concurrently(
        source.spark,
        [
            partial(target.draft, base, moved_df),
            partial(source.draft, source_base, retained_df),
        ],
    )
    target_snapshot = target_draft.commit(summary=summary)
    source_draft.commit(summary={"moved_to": {target.name: target_snapshot.version}})
