"""Maintain an SCD Type 2 dimension from a feed with out-of-order rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from dimhist.columns import (
    is_comparable,
    require_columns,
    get_column_type,
    union_by_name,
)
from dimhist.errors import InputError
from dimhist.functions.periods import is_open
from dimhist.functions.times import (
    to_utc_date,
    column_to_micros,
    time_literal,
    micros_to_datetime,
)
from dimhist.operators.checks import check_one_pass_rules
from dimhist.operators.joins import BatchKeys
from dimhist.operators.latest import latest_per_key
from dimhist.operators.rebuild import history_from_observations
from dimhist.sources.schema import enforce_not_null
from dimhist.sources.scratch import materialize
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Draft, Table
from dimhist.spec import Duplicates, MergeSpec
from dimhist.streaming.deliveries import MicroBatch

# Journal column for data skipping: Spark pushes down Parquet filters on DATE, not TIMESTAMP_NTZ.
_BATCH_DAY = "batch_day"
_CLOSED_ON = "__closed_on"
# Partition value for open versions. It sorts after all date partitions.
_STILL_OPEN = "open"
_SIDES = ("__old", "__new")


@dataclass(frozen=True)
class HistorySink:
    """Maintains ``target`` as if each feed batch had been merged in full and in order.

    A micro-batch may contain any part of any feed batch, so the latest rows per key and feed batch
    are stored in ``journal``. History for the micro-batch's keys is rebuilt from its earliest feed
    batch onwards. The target is partitioned by close date, so versions that closed earlier are
    pruned. Only changed versions are written, and a date partition is rewritten only if a version
    is removed from it. This sink creates the target and must be its only writer.
    """

    journal: Table
    target: Table
    spec: MergeSpec
    batch_column: str

    def __post_init__(self) -> None:
        check_one_pass_rules(self.spec)
        if self.spec.duplicates is Duplicates.REFUSE:
            raise InputError(
                "a stream cannot refuse repeated keys, as it never sees whole batches"
            )

    def __call__(self, batch: MicroBatch) -> None:
        spec = self.spec
        df = batch.rows
        batch_column = self.batch_column
        dedup_keys = [*spec.keys, batch_column]
        require_columns(df, [*dedup_keys, *spec.tracked, *spec.ordering], "feed")
        latest_df = latest_per_key(
            enforce_not_null(df, dedup_keys), dedup_keys, spec.ordering
        )
        latest_df = latest_df.withColumn(_BATCH_DAY, to_utc_date(df, batch_column))
        batch.append(
            self.journal, latest_df.withColumnRenamed(batch_column, spec.start)
        )
        added = batch.rows_added_to(self.journal)
        batch.apply_once(self.target, lambda snapshot: self._redo(snapshot, added))

    def compact(self) -> None:
        """Compact patches into the target's open partition. The stream must be stopped first."""
        snapshot = self.target.snapshot()
        if snapshot.patched:
            open_versions = self.target.read(snapshot.only({_STILL_OPEN}))
            self._draft(snapshot.without({_STILL_OPEN}), open_versions).commit()

    def _redo(self, snapshot: Snapshot, added: DataFrame) -> Draft:
        """Rebuild the versions that may be affected by the rows ``added`` to the journal."""
        if snapshot.is_blank:
            return self._draft(
                snapshot.emptied(_CLOSED_ON), self._history(self.journal.read())
            )
        if snapshot.partition_by != _CLOSED_ON:
            raise InputError(
                f"{self.target.name} has been written by another job than this stream"
            )
        (earliest,) = added.agg(F.min(column_to_micros(added, self.spec.start))).first()
        if earliest is None:
            return self._draft(snapshot, self._history(added))
        return self._redo_since(snapshot, added, micros_to_datetime(earliest))

    def _redo_since(
        self, snapshot: Snapshot, added: DataFrame, since: datetime
    ) -> Draft:
        spec = self.spec
        first_day = since.date().isoformat()
        start = col(spec.start)
        cutoff = time_literal(since, get_column_type(added, spec.start))
        filter_affected = BatchKeys.of(added, spec.keys).affected
        is_recent = (col(_BATCH_DAY) >= first_day) & (start >= cutoff)
        recent = filter_affected(self.journal.read().filter(is_recent))
        partitions_to_read = {day for day in snapshot.partitions if day >= first_day}
        stored = self.target.read(snapshot.only(partitions_to_read), filter_affected)
        affected = materialize(stored.filter(is_open(spec) | (col(spec.end) >= cutoff)))

        # Seed each key with the version valid just before the cutoff; older history is not needed.
        seed = affected.filter(start < cutoff).drop(spec.end, spec.flag)
        return self._draft_changes(
            snapshot, affected, self._history(union_by_name(recent, seed))
        )

    def _draft_changes(
        self, snapshot: Snapshot, old_df: DataFrame, new_df: DataFrame
    ) -> Draft:
        """Build a draft that replaces the versions in ``old_df`` with those in ``new_df``.

        Open versions are replaced by a patch, or all rewritten once the patch limit is reached.
        """
        spec = self.spec
        join_keys = [*self.spec.keys, self.spec.start]
        changes = materialize(
            _diff_rows(old_df.select(new_df.columns), new_df, join_keys)
        )
        removed, added = (
            changes.filter(isnotnull(side)).select(f"{side}.*") for side in _SIDES
        )
        close_dates = (
            removed.filter(~is_open(spec)).select(self._closed_on(removed)).distinct()
        )
        stale_partitions = {day for (day,) in close_dates.collect()}
        if not self.target.takes_patch(snapshot, spec.keys):
            stale_partitions.add(_STILL_OPEN)
        retained = self.target.read(snapshot.only(stale_partitions)).join(
            removed, join_keys, "anti"
        )
        base_snapshot = snapshot.without(stale_partitions)
        draft = self._draft(base_snapshot, added.unionByName(retained))
        return draft.as_patch(
            spec.keys, base_snapshot.only({_STILL_OPEN}), {_STILL_OPEN}
        )

    def _history(self, observations: DataFrame) -> DataFrame:
        versions = history_from_observations(observations.drop(_BATCH_DAY), self.spec)
        return versions.drop(*self.spec.ordering)

    def _draft(self, base_snapshot: Snapshot, versions: DataFrame) -> Draft:
        output_df = versions.withColumn(_CLOSED_ON, self._closed_on(versions))
        return self.target.draft(base_snapshot, output_df.hint("rebalance", _CLOSED_ON))

    def _closed_on(self, versions: DataFrame) -> Column:
        close_date = to_utc_date(versions, self.spec.end).cast("string")
        return when(is_open(self.spec), _STILL_OPEN).otherwise(close_date)


def _diff_rows(old_df: DataFrame, new_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the rows that differ, with one struct per side in ``_SIDES`` (null if absent)."""
    compare_cols = [
        field.name if is_comparable(field.dataType) else col(field.name).cast("string")
        for field in new_df.schema
    ]
    left, right = (
        df.select(
            *join_keys,
            struct("*").alias(side),
            struct(compare_cols).alias(f"{side}_is"),
        )
        for side, df in zip(_SIDES, (old_df, new_df), strict=True)
    )
    is_unchanged = col("__old_is").eqNullSafe(col("__new_is"))
    return left.join(right, join_keys, "full").filter(~is_unchanged).select(*_SIDES)
