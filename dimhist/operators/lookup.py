"""Point-in-time (as-of) joins of facts to dimensions.

Joining facts to versions and filtering by time would produce a Cartesian product within each key.
Instead, each history is converted to a list of steps: the timestamps at which a version takes
effect. Facts and steps are sorted together, and each fact gets the version of the latest step at
or before its time, unless that version has expired.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from dimhist.columns import among, is_comparable, parse_names, union_by_name
from dimhist.errors import InputError
from dimhist.functions.changes import any_null
from dimhist.functions.periods import OPEN_END_MICROS, is_open
from dimhist.functions.times import column_to_micros
from dimhist.operators.hot_keys import HotKeys, hot_keys_among, sample_for_hot_keys
from dimhist.operators.points import AT, FROM, UNTIL, VALUES, to_periods
from dimhist.operators.resumption import find_resumed_versions
from dimhist.operators.timeline import Timeline
from dimhist.sources.scratch import materialize
from dimhist.spec import Layout

_IS_FACT = "__is_fact"
_SLICE = "__slice"
_SALT = "__salt"

# Facts with the same hot key and timestamp are salted across up to this many tasks.
_NUM_SALTS = 1024


@dataclass(frozen=True)
class Lookup:
    """A dimension prepared for as-of joins, reusable across any number of lookups.

    ``steps`` holds the keys and each version's effective time (``AT``), ``VALUES`` and expiry time
    (``UNTIL``). If several steps share a timestamp, the greatest takes precedence.
    """

    keys: Sequence[str]
    steps: DataFrame

    @classmethod
    def of(
        cls,
        dimension: DataFrame,
        layout: Layout,
        columns: Sequence[str],
        start_as: str | None = None,
    ) -> Lookup:
        """Build a lookup for ``columns`` and the version's start time, aliased as ``start_as``.

        Current flags are ignored. If several versions cover a time, the greatest by start and then
        by ``columns`` is used, so overlapping or duplicate versions never fan out a fact.
        """
        periods = to_periods(
            dimension, layout, _build_values_struct(layout, columns, start_as)
        )
        starts = periods.withColumnRenamed(FROM, AT)
        return cls(
            layout.keys, starts.unionByName(find_resumed_versions(periods, layout.keys))
        )

    @classmethod
    def of_present(
        cls,
        dimension: DataFrame,
        layout: Layout,
        columns: Sequence[str],
        start_as: str | None = None,
    ) -> Lookup:
        """Like ``of``, but treat each key's current version as effective at all times."""
        open_rows = dimension.filter(is_open(layout) & ~any_null(layout.keys))
        values = _build_values_struct(layout, columns, start_as).alias(VALUES)
        unbounded_period = {AT: lit(-OPEN_END_MICROS), UNTIL: lit(OPEN_END_MICROS)}
        return cls(
            layout.keys,
            open_rows.select(*layout.keys, values).withColumns(unbounded_period),
        )

    @property
    def columns(self) -> list[str]:
        """The columns that a lookup adds to the facts: the values, then the version's start."""
        start_col, *value_cols = self.steps.schema[VALUES].dataType.names
        return [*value_cols, start_col]

    def stored(self) -> Lookup:
        """Return a copy with its steps materialized and sorted by end time, to speed up ``during``."""
        sorted_steps = self.steps.orderBy(UNTIL, AT, *self.keys)
        return replace(self, steps=materialize(sorted_steps))

    def during(self, min_micros: int, max_micros: int) -> Lookup:
        """Return a copy pruned for facts from ``min_micros`` to ``max_micros``, both inclusive."""
        return replace(
            self,
            steps=self.steps.filter(
                (col(UNTIL) > min_micros) & (col(AT) <= max_micros)
            ),
        )


def look_up(facts: DataFrame, time_col: str, *lookups: Lookup) -> DataFrame:
    """Enrich each fact with the columns of the versions effective at ``time_col``, or nulls.

    Facts must use the same key column names as the dimensions. The lookups must have a key column
    in common, which lets them share a single shuffle.
    """
    shared_keys = reduce(among, (lookup.keys for lookup in lookups))
    if not shared_keys:
        raise InputError(
            "lookups that have no key column in common need separate calls"
        )
    lookups_by_alias = {
        f"__lookup_{index}": lookup for index, lookup in enumerate(lookups)
    }
    # A fact with a null time sorts before all versions, and only matches those valid at all times.
    event_time = coalesce(column_to_micros(facts, time_col), lit(-OPEN_END_MICROS))
    fact_events = facts.withColumns({AT: event_time, _IS_FACT: lit(True)})
    steps = union_by_name(
        *(
            lookup.steps.select(*lookup.keys, AT, struct(VALUES, UNTIL).alias(alias))
            for alias, lookup in lookups_by_alias.items()
        )
    )
    events = union_by_name(fact_events, steps)
    bucket_cols = []
    if skew := _detect_skew(events, shared_keys):
        events = union_by_name(*_split_skewed_events(events, *skew, lookups_by_alias))
        bucket_cols = [_SLICE, _SALT]

    latest_steps = {}
    for alias, lookup in lookups_by_alias.items():
        # Steps sort before facts with the same timestamp.
        window = Window.partitionBy(*lookup.keys, *bucket_cols).orderBy(
            AT, _IS_FACT, *lookups_by_alias
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest_steps[alias] = last(alias, ignorenulls=True).over(running_window)
    unexpired_values = {
        alias: when(col(alias)[UNTIL] > col(AT), col(alias)[VALUES])
        for alias in lookups_by_alias
    }
    added_cols = (
        f"{alias}.{name}"
        for alias, lookup in lookups_by_alias.items()
        for name in lookup.columns
    )
    return (
        events.repartition(*shared_keys, *bucket_cols)
        .withColumns(latest_steps)
        .filter(_IS_FACT)
        .withColumns(unexpired_values)
        .select(*facts.columns, *added_cols)
    )


def _build_values_struct(
    layout: Layout, columns: Sequence[str], start_as: str | None
) -> Column:
    return struct(
        col(layout.start).alias(start_as or layout.start), *parse_names(columns)
    )


def _detect_skew(
    events: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, Timeline] | None:
    """Return the hot keys and their time slices from a single sample, or None if no key is hot."""
    sample = sample_for_hot_keys(events.select(*keys, AT)).persist()
    try:
        hot = hot_keys_among(sample, keys)
        return (
            (hot, Timeline.cut_by(sample.filter(hot.is_hot), hot, AT)) if hot else None
        )
    finally:
        sample.unpersist()


def _split_skewed_events(
    events: DataFrame,
    hot: HotKeys,
    timeline: Timeline,
    lookups_by_alias: Mapping[str, Lookup],
) -> Iterator[DataFrame]:
    """Yield all events, with hot-key events split into buckets that can be processed independently.

    A bucket is a time slice plus a copy of the last step before it. A timestamp with very many
    facts always starts a slice. Its steps are assigned to the previous slice, so that its facts
    depend only on the copied step and can be salted across many buckets.

    A fact's bucket is derived from the fact alone. The hot-key steps are materialized together with
    the list of buckets that contain facts, so that the result scans facts and dimensions only once.
    """
    hashable_cols = [
        field.name for field in events.schema if is_comparable(field.dataType)
    ]
    events = timeline.with_slice(events, "__own", col(AT))
    events = timeline.with_slice(events, "__before", col(AT) - 1)
    slice_before = when(col(AT) > -OPEN_END_MICROS, col("__before")).otherwise(-1)
    events, starts_slice = events.withColumn("__before", slice_before), col(
        "__own"
    ) > col("__before")
    salt = when(hot.is_hot & starts_slice, pmod(xxhash64(*hashable_cols), _NUM_SALTS))
    bucket_exprs = {_SLICE: when(hot.is_hot, col("__own")), _SALT: salt}
    facts = events.filter(_IS_FACT).withColumns(bucket_exprs).drop("__own", "__before")
    regular_steps, hot_steps = hot.split(events.filter(isnull(_IS_FACT)))
    yield from (facts, regular_steps.drop("__own", "__before"))

    keys = parse_names(
        key for lookup in lookups_by_alias.values() for key in lookup.keys
    )
    hot_steps = hot_steps.select(
        *keys, col("__before").alias(_SLICE), AT, *lookups_by_alias
    )
    fact_buckets = (
        facts.filter(hot.is_hot).select(*keys, _SLICE, _SALT, _IS_FACT).distinct()
    )
    materialized = materialize(union_by_name(hot_steps, fact_buckets))
    for alias, lookup in lookups_by_alias.items():
        steps = materialized.filter(isnotnull(alias))
        steps = steps.groupBy(*lookup.keys, _SLICE, AT).agg(F.max(alias).alias(alias))
        yield steps

        window = Window.partitionBy(*lookup.keys).orderBy(_SLICE)
        prior_slices_window = window.rangeBetween(Window.unboundedPreceding, -1)
        yield (
            union_by_name(
                steps, materialized.filter(_IS_FACT).select(*lookup.keys, _SLICE, _SALT)
            )
            .groupBy(*lookup.keys, _SLICE, _SALT)
            .agg(max_by(alias, AT).alias(alias))
            .withColumn(alias, last(alias, ignorenulls=True).over(prior_slices_window))
            .withColumn(AT, lit(-OPEN_END_MICROS))
        )
