"""Merging many batches in one pass, with the result of merging them one after another.

Each merge in a sequence reads all open rows. Here the feed first becomes a history of its own.
Only each key's first version of it can be affected by the dimension, so the open rows are read
and shuffled once, however many batches there are.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from dimhist.columns import require_columns, get_column_type, union_by_name, without
from dimhist.functions.periods import is_open
from dimhist.functions.times import cast_in_utc
from dimhist.operators.checks import check_plain_names, check_schemas, check_source_keys
from dimhist.operators.hot_keys import find_hot_keys, with_key_aggregates
from dimhist.operators.merge import (
    carried_columns,
    closing_conditions,
    key_change_aggregates,
    cast_to_target_types,
)
from dimhist.operators.rebuild import history_from_observations
from dimhist.sources.scratch import materialize
from dimhist.spec import MergeSpec


def merge_batches(
    target: DataFrame, feed: DataFrame, spec: MergeSpec, batch_col: str
) -> DataFrame:
    """Return the full dimension after merging each batch of ``feed`` at its ``batch_col`` time."""
    feed_versions = materialize(_build_feed_versions(target, feed, spec, batch_col))
    tagged_versions = feed_versions.withColumn("__from_feed", lit(True))
    combined = union_by_name(target.filter(is_open(spec)), tagged_versions)

    is_from_feed = isnotnull("__from_feed")
    first_version = col("__first")
    tracked_values = struct(*spec.tracked)
    superseded_at = when(~is_open(spec), col(spec.end))
    version = struct(
        spec.start, superseded_at.alias(spec.end), tracked_values.alias("__values")
    )
    row_differs = when(~is_from_feed, tracked_values != first_version["__values"])
    compared = with_key_aggregates(
        combined,
        find_hot_keys(combined, spec.keys),
        {"__first": F.min(when(is_from_feed, version))},
        key_change_aggregates(row_differs),
    )

    # A key's first feed version is redundant if its target rows stay open after that batch.
    row_closes, key_stays_open = closing_conditions(spec.closing, row_differs)
    is_redundant = (
        is_from_feed & (col(spec.start) == first_version[spec.start]) & key_stays_open
    )
    first_run_time = cast_in_utc(
        first_version[spec.start],
        get_column_type(target, spec.start),
        get_column_type(target, spec.end),
    )
    closed_at = when(
        ~is_from_feed,
        when(row_closes, first_run_time).otherwise(first_version[spec.end]),
    )
    merged = compared.filter(~is_redundant.eqNullSafe(True)).withColumns(
        {
            spec.end: coalesce(closed_at, col(spec.end)),
            spec.flag: col(spec.flag) & closed_at.isNull(),
        }
    )
    merged = merged.select(
        *target.columns, *without(feed_versions.columns, target.columns)
    )
    return union_by_name(merged, target.filter(~is_open(spec)))


def _build_feed_versions(
    target: DataFrame, feed: DataFrame, spec: MergeSpec, batch_col: str
) -> DataFrame:
    """Build the feed's versions as if the dimension were empty, cast to the types of ``target``."""
    require_columns(feed, [batch_col], "feed")
    source = feed.drop(batch_col)
    check_schemas(target, source, spec)
    check_plain_names(
        [*target.columns, *carried_columns(target, source, spec), *spec.ordering]
    )
    check_source_keys(feed, replace(spec, keys=[*spec.keys, batch_col]))
    start_type = get_column_type(target, spec.start)
    end_type = get_column_type(target, spec.end)
    run_time = cast_in_utc(
        col(batch_col), get_column_type(feed, batch_col), start_type
    ).alias(spec.start)
    observations = feed.select(*cast_to_target_types(target, source, spec), run_time)
    return (
        history_from_observations(observations, spec)
        .withColumn(spec.end, cast_in_utc(col(spec.end), start_type, end_type))
        .select(*carried_columns(target, source, spec), *spec.validity)
    )
