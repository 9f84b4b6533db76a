"""Dimension maintenance outside of merges: layout conversion, rollback and placeholder members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DataType

from dimhist.columns import parse_names, get_column_type, union_by_name
from dimhist.functions.changes import any_null
from dimhist.functions.periods import is_open, open_end_literal, end_or_null
from dimhist.functions.times import (
    Time,
    cast_in_utc,
    to_utc_date,
    truncate_to_month,
    time_literal,
)
from dimhist.operators.joins import KeyTable
from dimhist.operators.merge import Effect
from dimhist.spec import Layout, MergeSpec


def convert_layout(
    dimension: DataFrame, old: Layout, new: Layout, time_type: DataType
) -> DataFrame:
    """Convert to the validity column names and open end of ``new``, casting times to ``time_type``.

    The flag determines which rows are open. All others keep their end and get a false flag. The
    high date of ``old`` is treated as null, so it is never carried over, regardless of the flag.
    """
    converted = dimension.select(
        *old.keys,
        *old.attributes(dimension),
        cast_in_utc(
            col(old.start), get_column_type(dimension, old.start), time_type
        ).alias(new.start),
        cast_in_utc(
            end_or_null(dimension, old), get_column_type(dimension, old.end), time_type
        ).alias(new.end),
        col(old.flag).alias(new.flag),
    )
    end = when(is_open(new), open_end_literal(converted, new)).otherwise(col(new.end))
    return converted.withColumns({new.end: end, new.flag: is_open(new)})


def restore(dimension: DataFrame, layout: Layout, last_run: Time) -> DataFrame:
    """Roll back merges after ``last_run``: drop versions they opened, reopen those they closed."""
    start = col(layout.start)
    existed_at_last_run = start.isNull() | (
        start <= time_literal(last_run, get_column_type(dimension, layout.start))
    )
    should_reopen = end_or_null(dimension, layout) > time_literal(
        last_run, get_column_type(dimension, layout.end)
    )
    return dimension.filter(existed_at_last_run).withColumns(
        {
            layout.end: when(
                should_reopen, open_end_literal(dimension, layout)
            ).otherwise(col(layout.end)),
            layout.flag: when(should_reopen, True).otherwise(col(layout.flag)),
        }
    )


def apply_change_set(
    replica: DataFrame, changes: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Apply a merge's ``changes`` to a replica of the dimension without rerunning the merge.

    Open rows are matched on key, start and tracked values. CLOSE and REFRESH update the matching
    rows, and INSERT adds a row unless it is already open, so applying a change set is idempotent.
    """
    join_keys = list(parse_names([*spec.keys, spec.start, *spec.tracked]))
    is_insert = col("op") == Effect.INSERT
    op = col("__update.op")
    update = F.max(struct("op", spec.end, spec.flag, *spec.refreshed)).alias("__update")
    updates = KeyTable.of(changes.filter(~is_insert).groupBy(join_keys).agg(update))
    columns_by_effect = {
        Effect.CLOSE: (spec.end, spec.flag),
        Effect.REFRESH: spec.refreshed,
    }
    new_values = {
        name: when(op == effect, col("__update")[name]).otherwise(col(name))
        for effect, names in columns_by_effect.items()
        for name in names
    }
    joined = updates.join_to(replica.filter(is_open(spec)), join_keys, "left")
    updated = joined.withColumns(new_values).select(replica.columns)

    key_struct = struct(join_keys).alias("__address")
    open_keys = updated.filter(is_open(spec)).select(key_struct).distinct()
    inserted = (
        changes.filter(is_insert)
        .select("*", key_struct)
        .join(open_keys, "__address", "anti")
    )
    return union_by_name(
        replica.filter(~is_open(spec)), updated, inserted.drop("op", "__address")
    )


def archive_month(dimension: DataFrame, layout: Layout, closed_before: Time) -> Column:
    """Return the month a row ended in if it was closed before ``closed_before``, otherwise null."""
    end = col(layout.end)
    end_type = get_column_type(dimension, layout.end)
    is_archivable = ~col(layout.flag) & (end < time_literal(closed_before, end_type))
    return when(is_archivable, truncate_to_month(to_utc_date(dimension, layout.end)))


def build_placeholder_versions(
    dimension: DataFrame,
    facts: DataFrame,
    layout: Layout,
    time_col: str,
    run_time: Time,
) -> DataFrame:
    """Build an open version with null attributes for each fact key missing from the dimension.

    It starts at the key's earliest ``time_col`` so that all of its facts join to it, falling back
    to ``run_time`` if that is null.
    """
    keys = list(layout.keys)
    start_type = get_column_type(dimension, layout.start)
    earliest = cast_in_utc(
        F.min(time_col), get_column_type(facts, time_col), start_type
    )
    start = coalesce(earliest, time_literal(run_time, start_type)).alias(layout.start)
    fact_keys = facts.filter(~any_null(keys)).groupBy(*keys).agg(start)
    missing_keys = fact_keys.join(dimension.select(*keys).distinct(), keys, "anti")
    null_attributes = {name: lit(None) for name in layout.attributes(dimension)}
    open_validity = {
        layout.end: open_end_literal(dimension, layout),
        layout.flag: lit(True),
    }
    casts = (col(field.name).cast(field.dataType) for field in dimension.schema)
    return missing_keys.withColumns({**null_attributes, **open_validity}).select(*casts)
