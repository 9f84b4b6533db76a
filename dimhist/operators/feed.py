"""Diagnostics for a feed: a table of multiple source batches, each identified by its load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from dimhist.errors import InputError
from dimhist.operators.joins import KeyTable
from dimhist.operators.latest import latest_per_key
from dimhist.operators.timeline import (
    Timeline,
    transform_in_time_order,
    max_before,
    lag_value,
)
from dimhist.spec import MergeSpec


def find_ambiguous_records(
    feed: DataFrame, spec: MergeSpec, batch_col: str
) -> DataFrame:
    """Find keys whose latest rows in a batch tie on ``spec.order_by`` but differ in tracked values.

    ``tied_rows`` counts these rows and ``variants`` counts their distinct values. Ties are detected
    from keys and times alone, to avoid aggregating the tracked values of all other rows.
    """
    time_col = _ordering_column(spec)
    group_cols = [batch_col, *spec.keys, time_col]
    row_counts = feed.groupBy(*group_cols).agg(count("*").alias("tied_rows"))
    ties = latest_per_key(row_counts, [*spec.keys, batch_col], [time_col]).filter(
        col("tied_rows") > 1
    )
    return (
        KeyTable.of(ties)
        .join_to(feed, group_cols)
        .groupBy(*group_cols, "tied_rows")
        .agg(count_distinct(struct(*spec.tracked)).alias("variants"))
        .filter(col("variants") > 1)
    )


def find_stale_updates(feed: DataFrame, spec: MergeSpec, batch_col: str) -> DataFrame:
    """Find late-arriving records that change a key for which an earlier batch had a newer row.

    Only the latest record per key and batch is considered. ``newest_before`` is the time of the
    newer row, and ``previous_batch`` is the most recent earlier batch containing the key.
    """
    time_col = _ordering_column(spec)
    tracked_values = struct(*spec.tracked)

    def add_prior_batch_columns(df: DataFrame, timeline: Timeline) -> DataFrame:
        window_exprs = {
            "newest_before": max_before(col(time_col)),
            "previous_batch": lag_value(col(batch_col)),
            "__before": lag_value(tracked_values),
        }
        return timeline.look(
            latest_per_key(df, [*spec.keys, batch_col], [time_col]), window_exprs
        )

    return (
        transform_in_time_order(feed, spec.keys, batch_col, add_prior_batch_columns)
        .filter(
            (col(time_col) < col("newest_before")) & (tracked_values != col("__before"))
        )
        .select(batch_col, *spec.keys, time_col, "newest_before", "previous_batch")
    )


def _ordering_column(spec: MergeSpec) -> str:
    if len(spec.ordering) != 1:
        raise InputError("this needs the one column that orders the rows of a key")
    return spec.order_by
