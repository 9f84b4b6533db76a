"""Match instants to the periods that cover them, without comparing every pair within a key.

Selected instants of each key, called points, are numbered 0, 1, 2, ... in time order. Each period
then covers a contiguous range of numbers, so a range join on time becomes an equi-join on numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    stack,
    when,
    zeroifnull,
)

from dimhist.functions.changes import any_null
from dimhist.functions.periods import end_micros, has_valid_period
from dimhist.functions.times import column_to_micros
from dimhist.operators.joins import KeyTable
from dimhist.operators.timeline import Timeline, sum_before
from dimhist.spec import Layout

# Periods: start and end in microseconds, and the values valid during the period.
FROM = "__from"
UNTIL = "__until"
VALUES = "__values"
# Instants: the time in microseconds, whether it is a point, and the number of earlier points.
AT = "__at"
IS_POINT = "__is_point"
NUMBER = "__number"
# Endpoints: whether a period starts (1) or ends (-1) at an instant.
SIGN = "__sign"
# A period covers the points numbered from FIRST (inclusive) to STOP (exclusive).
FIRST = "__first"
STOP = "__stop"
# Blocks: the 2**LEVEL consecutive numbers n for which n >> LEVEL equals BLOCK.
LEVEL = "__level"
BLOCK = "__block"


def to_periods(dimension: DataFrame, layout: Layout, values: Column) -> DataFrame:
    """Return non-empty periods with non-null keys, as keys, ``FROM``, ``UNTIL`` and ``VALUES``."""
    return dimension.filter(has_valid_period(layout) & ~any_null(layout.keys)).select(
        *layout.keys,
        column_to_micros(dimension, layout.start).alias(FROM),
        end_micros(dimension, layout).alias(UNTIL),
        values.alias(VALUES),
    )


def explode_endpoints(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per period: one ``AT`` its start with ``SIGN`` 1, one at its end with -1."""
    endpoints = stack(lit(2), FROM, lit(1), UNTIL, lit(-1))
    return periods.select(*keys, endpoints.alias(AT, SIGN))


def number_points(instants: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``NUMBER`` to distinct instants, dropping those before their key's first point."""
    numbered = timeline.look(instants, {NUMBER: sum_before(col(IS_POINT).cast("long"))})
    from_first_point = numbered.filter(col(IS_POINT) | (col(NUMBER) > 0))
    return from_first_point.select(*timeline.keys, AT, IS_POINT, NUMBER)


def with_point_number(
    df: DataFrame,
    point_index: KeyTable,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the number of the key's points before ``time_column``.

    ``point_index`` must come from ``number_points`` over instants that include all of these times.
    """
    lookup = point_index.select(
        *keys, col(AT).alias(time_column), col(NUMBER).alias(output_column)
    )
    return lookup.join_to(df, [*keys, time_column], "left").withColumn(
        output_column, zeroifnull(output_column)
    )


def with_covered_range(
    periods: DataFrame, point_index: KeyTable, keys: Sequence[str]
) -> DataFrame:
    """Add ``FIRST`` and ``STOP``, keeping only the periods that cover at least one point."""
    candidates = with_point_number(periods, point_index, keys, UNTIL, STOP).filter(
        col(STOP) > 0
    )
    return with_point_number(candidates, point_index, keys, FROM, FIRST).filter(
        col(FIRST) < col(STOP)
    )


def split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range from ``FIRST`` to ``STOP`` into one row per ``LEVEL`` and ``BLOCK``.

    As in a segment tree, a range is split into aligned blocks whose sizes are powers of two, so the
    row count is logarithmic in its length. For each number in the range, exactly one block from
    ``explode_containing_blocks`` matches. Numbering is 1-based here, so that a number is never in
    a block whose size exceeds it.
    """
    low, high = col(FIRST) + 1, col(STOP) + 1
    first = _block_index(low - 1) + 1
    stop = _block_index(high)
    boundary_blocks = array(when(first % 2 == 1, first), when(stop % 2 == 1, stop - 1))
    return (
        ranges.withColumn(LEVEL, _explode_levels(high - low))
        .filter(first < stop)
        .withColumn(BLOCK, explode(boundary_blocks))
        .filter(isnotnull(BLOCK))
    )


def explode_containing_blocks(points: DataFrame) -> DataFrame:
    """Explode each point into one row per ``LEVEL`` and ``BLOCK`` containing its ``NUMBER``."""
    position = col(NUMBER) + 1
    with_levels = points.withColumn(LEVEL, _explode_levels(position))
    return with_levels.withColumn(BLOCK, _block_index(position))


def _explode_levels(size: Column) -> Column:
    """Generate the exponents of all powers of two that are at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _block_index(number: Column) -> Column:
    return call_function("shiftright", number, col(LEVEL))
