"""Current and point-in-time snapshots of a dimension.

Failed runs can leave several versions of a key valid at once. The version with the latest start
is used, with ties broken by the greatest attribute values in column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, size, struct, when

from dimhist.columns import get_column_type
from dimhist.functions.changes import changed_column_names
from dimhist.functions.periods import covers, is_open
from dimhist.functions.times import Time, time_literal
from dimhist.operators.latest import latest_per_key
from dimhist.spec import Layout


def current_versions(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Return each key's latest open version and ``open_rows`` count, without end and flag."""
    open_rows = dimension.filter(is_open(layout)).drop(layout.end, layout.flag)
    return latest_per_key(
        open_rows, layout.keys, [layout.start], {"open_rows": count("*")}
    )


def versions_as_of(dimension: DataFrame, layout: Layout, instant: Time) -> DataFrame:
    """Return the version of each key that was in effect at ``instant``, without end and flag."""
    valid_versions = dimension.filter(_covers(dimension, layout, instant)).drop(
        layout.end, layout.flag
    )
    return latest_per_key(valid_versions, layout.keys, [layout.start])


def diff_versions(
    dimension: DataFrame, layout: Layout, earlier: Time, later: Time
) -> DataFrame:
    """Return the keys whose versions differ between two instants.

    ``change_kind`` is ADDED, REMOVED or CHANGED; ``changed_columns`` is empty unless it is CHANGED.
    """
    attributes = layout.attributes(dimension)
    version = struct(layout.start, *attributes)
    covers_earlier, covers_later = (
        _covers(dimension, layout, instant) for instant in (earlier, later)
    )
    version_pairs = (
        dimension.filter(covers_earlier | covers_later)
        .groupBy(*layout.keys)
        .agg(
            F.max(when(covers_earlier, version)).alias("__old"),
            F.max(when(covers_later, version)).alias("__new"),
        )
    )
    old, new = col("__old"), col("__new")
    kind = (
        when(old.isNull(), "ADDED").when(new.isNull(), "REMOVED").otherwise("CHANGED")
    )
    changed_columns = when(
        kind == "CHANGED", changed_column_names(old, new, attributes)
    ).otherwise(array())
    compared = version_pairs.select(
        *layout.keys,
        kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
    )
    return compared.filter(
        (col("change_kind") != "CHANGED") | (size("changed_columns") > 0)
    )


def _covers(dimension: DataFrame, layout: Layout, instant: Time) -> Column:
    return covers(
        layout, time_literal(instant, get_column_type(dimension, layout.start))
    )
