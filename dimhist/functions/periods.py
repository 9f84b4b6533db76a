"""Predicates and projections on the validity columns of a dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dimhist.columns import get_column_type
from dimhist.functions.times import time_literal, to_micros
from dimhist.spec import Layout

# Sentinel end time for open-ended periods, in epoch microseconds: the maximum bigint.
OPEN_END_MICROS = 2**63 - 1


def is_open(layout: Layout) -> Column:
    """Return whether the current flag is true, treating null as false. Ignores the end column."""
    return col(layout.flag).eqNullSafe(True)


def has_valid_period(layout: Layout) -> Column:
    """Return whether the row has a non-null start and a positive duration."""
    start = col(layout.start)
    end = col(layout.end)
    return start.isNotNull() & (end.isNull() | (end > start))


def covers(layout: Layout, timestamp: Column) -> Column:
    """Return whether ``timestamp`` is within the validity period. Ignores the current flag."""
    end = col(layout.end)
    return (col(layout.start) <= timestamp) & (end.isNull() | (end > timestamp))


def end_or_null(df: DataFrame, layout: Layout) -> Column:
    """Return the end time, or null for open-ended periods, including those with a high date."""
    end = col(layout.end)
    if layout.high_date is None:
        return end
    return when(end < open_end_literal(df, layout), end)


def end_micros(df: DataFrame, layout: Layout) -> Column:
    """Return the end in epoch microseconds. Nulls become ``OPEN_END_MICROS`` so they sort last."""
    return coalesce(
        to_micros(col(layout.end), get_column_type(df, layout.end)),
        lit(OPEN_END_MICROS),
    )


def open_end_literal(df: DataFrame, layout: Layout) -> Column:
    """Return the end value for open versions: the high date if configured, otherwise null."""
    end_type = get_column_type(df, layout.end)
    if layout.high_date is None:
        return lit(None).cast(end_type)
    return time_literal(layout.high_date, end_type)


def replace_high_dates_with_null(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace high dates with null so that the same logic handles both open-end conventions."""
    return df.withColumn(layout.end, end_or_null(df, layout))


def mark_open_versions(df: DataFrame, layout: Layout) -> DataFrame:
    """Flag only rows with a null end as current, and fill in the layout's open-end value."""
    end = col(layout.end)
    return df.withColumns(
        {
            layout.end: coalesce(end, open_end_literal(df, layout)),
            layout.flag: end.isNull(),
        }
    )
