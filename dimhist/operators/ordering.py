"""Sort a whole dimension and rank its rows.

A global rank window would move the whole table into one task. Instead, a cumulative sum of row
counts gives each key an offset, which is sent with the key's rows through the single shuffle that
sorts them. Hot keys are split into one group per time slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from dimhist.columns import union_by_name
from dimhist.functions.times import column_to_micros
from dimhist.operators.hot_keys import HotKeys, find_hot_keys
from dimhist.operators.timeline import Timeline, with_window_columns, sum_before
from dimhist.sources.scratch import materialize
from dimhist.spec import Layout

_PART = "__part"
_SALT = "__salt"
# The number of rows that sort before a partition, in the whole table and within its key.
_TABLE_OFFSET = "__earlier_in_table"
_KEY_OFFSET = "__earlier_in_key"


def ordered_history(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Sort all rows by key and start, nulls first, and add ``row_position`` and ``version_no``.

    These are the row's ranks in the table and within its key; rows with the same key and start tie.
    """
    if hot_keys := find_hot_keys(dimension, layout.keys):
        partition_columns = [*layout.keys, _PART, _SALT]
        rows, offsets = _partition_hot_keys(dimension, layout, hot_keys)
    else:
        partition_columns = list(layout.keys)
        rows = dimension
        offsets = _compute_group_offsets(dimension, partition_columns)

    rank_window = Window.partitionBy(*partition_columns).orderBy(
        "__is_offset", layout.start
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("__rank").cast("long")
    return (
        union_by_name(rows, offsets.withColumn("__is_offset", lit(True)))
        .repartitionByRange(*partition_columns)
        .withColumns(
            {
                "__rank": F.rank().over(rank_window),
                _TABLE_OFFSET: F.max(_TABLE_OFFSET).over(full_window),
            }
        )
        .filter(isnull("__is_offset"))
        .orderBy(*partition_columns, "__is_offset", layout.start)
        .select(
            (col(_TABLE_OFFSET) + rank).alias("row_position"),
            (zeroifnull(_KEY_OFFSET) + rank if hot_keys else rank).alias("version_no"),
            *dimension.columns,
        )
    )


def _compute_group_offsets(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Compute each group's ``_TABLE_OFFSET``: the total row count of all preceding groups."""
    row_counts = df.groupBy(*group_columns).agg(count("*").alias("__rows"))
    return with_window_columns(
        row_counts, group_columns, {_TABLE_OFFSET: sum_before(col("__rows"))}
    ).drop("__rows")


def _partition_hot_keys(
    dimension: DataFrame, layout: Layout, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return all rows, with partition and offsets added for hot keys, and the other keys' offsets.

    A start shared by very many rows gets its own partition. Those rows tie, so they can be salted.
    """
    regular_rows, hot_rows = hot_keys.split(dimension)
    timeline = Timeline.sliced(hot_rows, hot_keys, layout.start)
    start = column_to_micros(hot_rows, layout.start)
    hot_rows = timeline.with_slice(
        timeline.with_slice(hot_rows, "__at", start), "__before", start - 1
    )
    hot_rows = hot_rows.withColumn(
        _PART, when(start.isNotNull(), col("__at") + col("__before"))
    )

    partition_columns = [*layout.keys, _PART]
    offsets, hot_offsets = hot_keys.split(
        materialize(
            _compute_group_offsets(
                union_by_name(regular_rows, hot_rows), partition_columns
            )
        )
    )
    key_offset = col(_TABLE_OFFSET) - F.min(_TABLE_OFFSET).over(
        Window.partitionBy(*layout.keys)
    )
    join_key = struct(*partition_columns).alias("__place")
    hot_offsets = materialize(
        hot_offsets.select(join_key, _TABLE_OFFSET, key_offset.alias(_KEY_OFFSET))
    )

    can_salt = start.isNull() | (col("__at") != col("__before"))
    salted = hot_rows.select(
        "*", join_key, when(can_salt, spark_partition_id()).alias(_SALT)
    )
    return union_by_name(regular_rows, salted.join(hot_offsets, "__place")), offsets
