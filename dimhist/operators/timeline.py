"""Skew-resistant ordered windows that avoid sending a hot key or a whole table to one task.

A large ordered group is split into consecutive slices. The window runs within each slice, then
again over one summary row per slice. Combining the two is equivalent to a single window over the
whole group. A ``WindowCalculation`` describes a window function that can be evaluated this way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from dimhist.functions.times import column_to_micros
from dimhist.operators.hot_keys import HotKeys, find_hot_keys, sample_for_hot_keys
from dimhist.settings import HOT_KEY_ROWS
from dimhist.sources.scratch import materialize

# The slice count is the hot row count divided by the hot key threshold, clamped to this range.
MIN_SLICES = 16
MAX_SLICES = 32_768

_SLICE = "__slice"
_SLICE_GROUP = "__piece"
_CARRY_OVER = "__carried"


@dataclass(frozen=True)
class WindowCalculation:
    """A window function over preceding or following rows that can be evaluated in slices.

    Attributes:
        value: The input expression, evaluated on the other rows.
        over: The window function, given a value and an ordered window.
        summarise: The aggregate that reduces a slice to one value, given the value and sort key.
        combine: Merges the result from a row's own slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowCalculation:
    """Get ``value`` from the previous row, or null for the first. ``value`` must never be null."""
    return WindowCalculation(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> WindowCalculation:
    """Get ``value`` from the next row, or null for the last. ``value`` must never be null."""
    return WindowCalculation(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def aggregate_before(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowCalculation:
    """Aggregate over all preceding rows. ``aggregate`` must accept its own results as input."""

    def over(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowCalculation(
        value, over, lambda column, _order: aggregate(column), combine
    )


def max_before(value: Column) -> WindowCalculation:
    """Compute the maximum ``value`` over all preceding rows, or null if there is none."""
    return aggregate_before(value, F.max, greatest)


def sum_before(value: Column) -> WindowCalculation:
    """Compute the sum of ``value`` over all preceding rows, or 0 for the first row."""
    running_sum = aggregate_before(value, F.sum, lambda left, right: left + right)
    return WindowCalculation(
        value,
        lambda column, window: coalesce(running_sum.over(column, window), lit(0)),
        running_sum.summarise,
        running_sum.combine,
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys``, ordered by ``time`` (nulls first), sliced at any ``cuts``."""

    keys: Sequence[str]
    time: str
    cuts: Sequence[float] = ()

    @classmethod
    def sliced(cls, hot_df: DataFrame, hot_keys: HotKeys, time_col: str) -> Timeline:
        """Build a timeline for the rows of hot keys, sliced at quantiles of ``time_col``."""
        return cls.cut_by(
            sample_for_hot_keys(hot_df.select(time_col)), hot_keys, time_col
        )

    @classmethod
    def cut_by(cls, sample_df: DataFrame, hot_keys: HotKeys, time_col: str) -> Timeline:
        """Build a timeline like ``sliced``, from an existing sample of the hot rows."""
        target_slices = hot_keys.hot_rows // HOT_KEY_ROWS.of(sample_df.sparkSession)
        num_slices = min(max(target_slices, MIN_SLICES), MAX_SLICES)
        times = sample_df.select(column_to_micros(sample_df, time_col).alias("time"))
        quantiles = [index / num_slices for index in range(1, num_slices)]
        boundaries = times.approxQuantile(
            "time", quantiles, relativeError=0.25 / num_slices
        )
        return cls(hot_keys.keys, time_col, sorted(set(boundaries)) or [0.0])

    def look(
        self,
        df: DataFrame,
        calculations: Mapping[str, WindowCalculation],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add one column per calculation. ``within`` lists extra window partition columns.

        Each group must have at most one row per time, so aggregate any ties first.
        """
        partition_cols = [*self.keys, *within]
        if self.cuts:
            sliced = self.with_slice(df, _SLICE, column_to_micros(df, self.time))
            return _apply_sliced_windows(
                sliced, partition_cols, [self.time], calculations
            )
        return _apply_windows(df, partition_cols, [self.time], calculations)

    def with_slice(self, df: DataFrame, output_col: str, micros: Column) -> DataFrame:
        """Add the slice index of ``micros`` as ``output_col``. Nulls go to the first slice."""
        position = coalesce(micros.cast("double"), lit(-inf))
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="__position", outputCol=output_col
        )
        sliced = bucketizer.transform(df.withColumn("__position", position)).drop(
            "__position"
        )
        # Cast to int because Spark would not reuse a partitioning on a floating-point column.
        return sliced.withColumn(output_col, col(output_col).cast("int"))


def transform_in_time_order(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    *,
    even_keys: bool = False,
) -> DataFrame:
    """Apply a per-key transformation that needs each key's rows in time order.

    Regular keys are shuffled once, and all of the transformation's aggregations and windows reuse
    that partitioning. Hot keys get the same transformation with a sliced timeline, which reads
    their rows several times, so they are materialized first. Set ``even_keys`` if no key is hot to
    avoid evaluating ``df`` for hot key detection.
    """
    hot_keys = HotKeys(keys, 0) if even_keys else find_hot_keys(df, keys)
    regular_df, hot_df = hot_keys.split(df)
    result = transform(regular_df.repartition(*keys), Timeline(keys, time_col))
    if not hot_keys:
        return result
    hot_df = materialize(hot_df)
    return result.unionByName(
        transform(hot_df, Timeline.sliced(hot_df, hot_keys, time_col))
    )


def with_window_columns(
    df: DataFrame,
    order_cols: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add one column per calculation over the whole table, sorted by the unique key ``order_cols``.

    ``within`` partitions the table into independently ordered groups, which may be of any size.

    The slices are the table's range partitions. They are materialized because Spark would otherwise
    choose different ranges on each read. Only one summary row per partition is sent to a single
    task, and that step is skipped if the table fits in one partition.
    """
    range_partitioned = df.repartitionByRange(*within, *order_cols)
    sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
    if len(sliced.inputFiles()) == 1:
        return _apply_windows(sliced, [*within, _SLICE], order_cols, calculations).drop(
            _SLICE
        )
    return _apply_sliced_windows(sliced, within, order_cols, calculations)


def _apply_windows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumns(
        {name: calc.over(calc.value, window) for name, calc in calculations.items()}
    )


def _apply_sliced_windows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    calculations: Mapping[str, WindowCalculation],
) -> DataFrame:
    # Use one struct as both join key and window partition key: it is null-safe and saves a shuffle.
    df = df.withColumn(_SLICE_GROUP, struct(*partition_cols, _SLICE))
    slice_group = col(_SLICE_GROUP)
    summaries = df.groupBy(_SLICE_GROUP).agg(
        *(
            calc.summarise(calc.value, struct(*order_cols)).alias(name)
            for name, calc in calculations.items()
        )
    )
    cross_slice_window = Window.partitionBy(
        *(slice_group[name] for name in partition_cols)
    ).orderBy(slice_group[_SLICE])
    carry_over_cols = (
        calc.over(col(name), cross_slice_window).alias(name)
        for name, calc in calculations.items()
    )
    carry_over = summaries.select(
        _SLICE_GROUP, struct(*carry_over_cols).alias(_CARRY_OVER)
    )

    slice_window = Window.partitionBy(_SLICE_GROUP).orderBy(*order_cols)
    results = {
        name: calc.combine(calc.over(calc.value, slice_window), col(_CARRY_OVER)[name])
        for name, calc in calculations.items()
    }
    return (
        df.join(carry_over, _SLICE_GROUP)
        .withColumns(results)
        .drop(_SLICE_GROUP, _SLICE, _CARRY_OVER)
    )
