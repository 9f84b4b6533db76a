"""Monthly metrics computed from a dimension's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    getbit,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from dimhist.functions.months import Months
from dimhist.functions.periods import end_micros, has_valid_period
from dimhist.functions.text import coalesce_unknown
from dimhist.functions.times import MICROS_PER_DAY, column_to_micros
from dimhist.operators.latest import latest_per_key
from dimhist.operators.points import FROM, UNTIL, VALUES, to_periods
from dimhist.operators.rebuild import end_at_next_start
from dimhist.operators.timeline import Timeline, transform_in_time_order
from dimhist.spec import Layout

# A set of months is stored as a bigint bitmask, so long ranges are split into blocks.
_MONTHS_PER_BLOCK = 60


def members_per_month(
    dimension: DataFrame, layout: Layout, by: str, months: Months
) -> DataFrame:
    """Count the keys (``members``) per value of ``by`` at the start of each month (``as_of``).

    If several versions of a key cover a month's start, the latest is used, with ties broken by
    the greatest ``by``. Versions are shuffled once with a month bitmask, not once per month.
    """
    periods = to_periods(dimension, layout, struct(layout.start, by))
    # A block has 1,830 contiguous month ranges, which bounds the window size even for a hot key.
    spans = (
        _with_covered_months(periods, months)
        .groupBy(*layout.keys, "__block", "__covered")
        .agg(F.max(VALUES).alias(VALUES))
    )
    priority_window = Window.partitionBy(*layout.keys, "__block").orderBy(desc(VALUES))
    preceding_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    superseded_mask = zeroifnull(bit_or("__covered").over(preceding_window))
    effective_mask = (
        col("__covered").bitwiseAND(bitwise_not(superseded_mask)).alias("__shown")
    )

    bit_positions = sequence(lit(0), lit(min(months.count, _MONTHS_PER_BLOCK) - 1))
    month = col("__block") * _MONTHS_PER_BLOCK + col("__bit")
    return (
        spans.select(f"{VALUES}.{by}", "__block", effective_mask)
        .withColumn("__bit", explode(bit_positions))
        .filter(getbit("__shown", "__bit") == 1)
        .groupBy(month.alias("__month"), coalesce_unknown(by).alias(by))
        .agg(count("*").alias("members"))
        .select(months.first_day(col("__month")).alias("as_of"), by, "members")
    )


def weighted_time_per_month(
    dimension: DataFrame, layout: Layout, weight: str, by: str, months: Months
) -> DataFrame:
    """Compute ``weighted_days`` and the ``members`` count per ``month_start`` and value of ``by``.

    ``weighted_days`` sums ``weight`` times the days that each version is valid within the month.
    Each version's end is capped at its key's next start to avoid double counting. Versions with
    the same start are deduplicated, keeping the greatest by weight, ``by`` and end.
    """
    month = col("__month")
    overlap_start = greatest(FROM, months.start_micros(month))
    overlap_end = least(UNTIL, months.start_micros(month + 1))
    # Whole microseconds sum exactly, so the result does not depend on row order.
    weighted_micros = (overlap_end - overlap_start).cast("decimal(14,0)") * zeroifnull(
        weight
    )

    def sum_weighted_time_per_key(df: DataFrame, timeline: Timeline) -> DataFrame:
        flagged = df.withColumn("__endless", isnull(layout.end))
        deduplicated = latest_per_key(
            flagged, [*layout.keys, layout.start], [weight, by, "__endless"]
        )
        valid_versions = end_at_next_start(deduplicated, timeline, layout).filter(
            has_valid_period(layout)
        )
        period_bounds = {
            FROM: column_to_micros(df, layout.start),
            UNTIL: end_micros(df, layout),
        }
        first_month = greatest(months.number_at(col(FROM)), lit(0))
        return (
            valid_versions.withColumns(period_bounds)
            .withColumns(
                {"__first": first_month, "__stop": months.started_before(col(UNTIL))}
            )
            .withColumn("__month", _explode_numbers(col("__first"), col("__stop")))
            .groupBy(*layout.keys, month, coalesce_unknown(by).alias(by))
            .agg(F.sum(weighted_micros).alias("__weighted"))
        )

    versions = dimension.filter(isnotnull(layout.start))
    versions = versions.select(*layout.keys, layout.start, layout.end, weight, by)
    weighted_days = F.sum("__weighted").cast("double") / MICROS_PER_DAY
    return (
        transform_in_time_order(
            versions, layout.keys, layout.start, sum_weighted_time_per_key
        )
        .groupBy(month, by)
        .agg(weighted_days.alias("weighted_days"), count("*").alias("members"))
        .select(
            months.first_day(month).alias("month_start"), by, "weighted_days", "members"
        )
    )


def _with_covered_months(periods: DataFrame, months: Months) -> DataFrame:
    """Explode periods by ``__block``, with a ``__covered`` bitmask of the month starts covered."""
    first, stop = col("__first"), col("__stop")

    def mask_before(month: Column) -> Column:
        offset_in_block = month - col("__block") * _MONTHS_PER_BLOCK
        bit_count = least(greatest(offset_in_block, lit(0)), lit(_MONTHS_PER_BLOCK))
        return call_function("shiftleft", lit(1).cast("long"), bit_count) - 1

    first_block = floor(first / _MONTHS_PER_BLOCK).cast("int")
    stop_block = when(first < stop, ceil(stop / _MONTHS_PER_BLOCK).cast("int"))
    return (
        periods.withColumn("__first", months.started_before(col(FROM)))
        .withColumn("__stop", months.started_before(col(UNTIL)))
        .withColumn("__block", _explode_numbers(first_block, stop_block))
        .withColumn("__covered", mask_before(stop) - mask_before(first))
    )


def _explode_numbers(first: Column, stop: Column) -> Column:
    """Generate one row per integer from ``first`` (inclusive) to ``stop`` (exclusive)."""
    return explode(when(first < stop, sequence(first, stop - 1)))
