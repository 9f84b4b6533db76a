"""Join two histories on their keys and overlapping validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
)

from dimhist.columns import get_column_type, union_by_name
from dimhist.errors import InputError
from dimhist.functions.periods import OPEN_END_MICROS, replace_high_dates_with_null
from dimhist.functions.times import from_micros
from dimhist.operators.hot_keys import explode_range
from dimhist.operators.joins import KeyTable
from dimhist.operators.points import (
    AT,
    BLOCK,
    FROM,
    IS_POINT,
    LEVEL,
    NUMBER,
    SIGN,
    UNTIL,
    VALUES,
    explode_containing_blocks,
    explode_endpoints,
    split_into_blocks,
    number_points,
    to_periods,
    with_covered_range,
    with_point_number,
)
from dimhist.operators.timeline import (
    Timeline,
    transform_in_time_order,
    lead_value,
    with_window_columns,
    max_before,
    sum_before,
)
from dimhist.settings import HOT_KEY_ROWS
from dimhist.sources.scratch import materialize
from dimhist.spec import Layout

# For keys with up to this many versions across both sides, a pairwise join takes at most a quarter
# as many comparisons per row, which is cheaper than a shuffle.
MAX_COMPARED_VERSIONS = 1024

_SIDES = ("__left", "__right")
# When two versions overlap, one covers the other's start. There are four cases, depending on which
# side the covering version is on and whether it ends first.
_LEFT_IS_COVERING = "__left_holds"
_COVERING_ENDS_FIRST = "__holder_ends"
# A covering version and a covered start match their case if the version's rank <= the start's.
_RANK = "__rank"


def overlap_join(
    left: DataFrame, left_layout: Layout, right: DataFrame, right_layout: Layout
) -> DataFrame:
    """Return the distinct overlaps between ``left`` and ``right`` versions with the same key.

    The result has the keys, the attributes of both sides, and start and end named and typed as in
    ``left``. The end is null if both versions are open-ended. Flags are ignored, and adjacent
    periods do not count as overlapping.
    """
    keys = list(left_layout.keys)
    if keys != list(right_layout.keys):
        raise InputError("both histories must have the same key columns")
    sides = [
        to_periods(
            replace_high_dates_with_null(df, layout),
            layout,
            struct(*layout.attributes(df)),
        )
        for df, layout in ((left, left_layout), (right, right_layout))
    ]
    end = nullif(col(UNTIL), lit(OPEN_END_MICROS))
    overlaps = _intersect_periods(*sides, keys).select(
        *keys,
        *(f"{side}.*" for side in _SIDES),
        from_micros(col(FROM), get_column_type(left, left_layout.start)).alias(
            left_layout.start
        ),
        from_micros(end, get_column_type(left, left_layout.end)).alias(left_layout.end),
    )
    return overlaps.distinct()


def _intersect_periods(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return overlaps as keys, both ``_SIDES``, ``FROM`` and ``UNTIL``. May contain duplicates."""
    threshold = min(MAX_COMPARED_VERSIONS, HOT_KEY_ROWS.of(left.sparkSession))
    left = left.withColumnRenamed(VALUES, "__left")
    right = right.withColumnRenamed(VALUES, "__right")
    combined = union_by_name(left, right)
    row_counts = combined.groupBy(keys).agg(count("*").alias("__rows"))
    hot_keys = KeyTable.of(row_counts.filter(col("__rows") > threshold))
    if not hot_keys.count:
        return _join_pairwise(left, right, keys)
    regular_sides = (hot_keys.join_to(side, keys, "anti") for side in (left, right))
    hot_rows = hot_keys.join_to(combined, keys, "semi").distinct()
    versions = materialize(
        hot_rows.select(*keys, FROM, UNTIL, struct(*_SIDES).alias(VALUES))
    )
    return _join_pairwise(*regular_sides, keys).unionByName(
        _join_by_blocks(versions, keys)
    )


def _join_pairwise(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    pairs = left.join(
        right.withColumnsRenamed({FROM: "__starts", UNTIL: "__ends"}), keys
    )
    start = greatest(FROM, "__starts")
    end = least(UNTIL, "__ends")
    return pairs.filter(start < end).select(
        *keys, *_SIDES, start.alias(FROM), end.alias(UNTIL)
    )


def _join_by_blocks(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Join versions to the starts they cover, producing at most four pairs per distinct result.

    Each key's starts are numbered, and versions are matched to starts on blocks of those numbers.
    With a block's versions sorted by rank, those that match a start form a prefix, and only that
    prefix is joined. The cost is O(output size + n log n) for n versions.
    """

    def number_starts(endpoints: DataFrame, timeline: Timeline) -> DataFrame:
        instants = endpoints.groupBy(*keys, AT).agg((F.max(SIGN) > 0).alias(IS_POINT))
        return number_points(instants, timeline)

    point_index = KeyTable.of(
        transform_in_time_order(
            explode_endpoints(versions, keys), keys, AT, number_starts
        )
    )
    block_keys = [*keys, _LEFT_IS_COVERING, _COVERING_ENDS_FIRST, LEVEL, BLOCK]
    covering = split_into_blocks(
        with_covered_range(
            materialize(_covering_versions(versions, keys)), point_index, keys
        )
    )
    covering = materialize(covering.select(*block_keys, _RANK, VALUES))
    starts = explode_containing_blocks(
        with_point_number(_starts(versions, keys), point_index, keys, FROM, NUMBER)
    )
    starts = KeyTable.of(covering.select(block_keys).distinct()).join_to(
        starts, block_keys, "semi"
    )

    is_covering = isnull(FROM)
    entries = union_by_name(covering, starts.drop(NUMBER))
    window_columns = {"__holders": sum_before(is_covering.cast("long"))}
    with_counts = materialize(
        with_window_columns(
            entries, [_RANK, FROM, VALUES], window_columns, within=block_keys
        )
    )
    covering_struct = struct(VALUES, _RANK).alias("__holder")
    covering_lookup = with_counts.filter(is_covering).select(
        *block_keys, col("__holders").alias(NUMBER), covering_struct
    )
    probe_rows = explode_range(
        with_counts.filter(~is_covering), NUMBER, lit(0), col("__holders")
    )

    covering_version = col("__holder")
    values = (
        coalesce(col(VALUES)[side], covering_version[VALUES][side]).alias(side)
        for side in _SIDES
    )
    end = (
        when(col(_COVERING_ENDS_FIRST), covering_version[_RANK])
        .otherwise(-col(_RANK))
        .alias(UNTIL)
    )
    return (
        KeyTable.of(covering_lookup)
        .join_to(probe_rows, [*block_keys, NUMBER])
        .select(*keys, *values, FROM, end)
    )


def _covering_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Build the covering side of the join, pruning versions that could only produce duplicates.

    If the covering version ends first, keep the earliest of those with the same values and end.
    Otherwise, at each instant keep only the version that ends last among those with the same values.
    """

    def keep_latest_ending(df: DataFrame, timeline: Timeline) -> DataFrame:
        max_ends = df.groupBy(*keys, VALUES, FROM).agg(F.max(UNTIL).alias(UNTIL))
        max_ends = timeline.look(
            max_ends, {"__reach": max_before(col(UNTIL))}, [VALUES]
        )
        latest_ending = max_ends.filter(
            isnull("__reach") | (col(UNTIL) > col("__reach"))
        )
        latest_ending = timeline.look(
            latest_ending, {"__next": lead_value(col(FROM))}, [VALUES]
        )
        end = least(UNTIL, "__next").alias(UNTIL)
        rank = (-col(UNTIL)).alias(_RANK)
        return latest_ending.select(*keys, VALUES, FROM, end, rank)

    ending_first = versions.groupBy(*keys, VALUES, UNTIL).agg(F.min(FROM).alias(FROM))
    ending_last = transform_in_time_order(versions, keys, FROM, keep_latest_ending)
    return _with_overlap_case(
        ending_first.withColumn(_RANK, col(UNTIL)), ending_last, left_holds_if="__left"
    )


def _starts(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Build the start side of the join.

    If the covering version ends first, keep the longest of those with the same values and start.
    """
    longest_versions = versions.groupBy(*keys, VALUES, FROM).agg(
        F.max(UNTIL).alias(_RANK)
    )
    all_versions = versions.select(*keys, VALUES, FROM, (-col(UNTIL)).alias(_RANK))
    return _with_overlap_case(longest_versions, all_versions, left_holds_if="__right")


def _with_overlap_case(
    covering_ends_first: DataFrame, covered_ends_first: DataFrame, left_holds_if: str
) -> DataFrame:
    df = covering_ends_first.withColumn(_COVERING_ENDS_FIRST, lit(True))
    df = df.unionByName(covered_ends_first.withColumn(_COVERING_ENDS_FIRST, lit(False)))
    return df.withColumn(_LEFT_IS_COVERING, col(VALUES)[left_holds_if].isNotNull())
