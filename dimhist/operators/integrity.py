"""Audit and repair dimension integrity issues caused by failed runs and manual edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from dimhist.functions.periods import (
    OPEN_END_MICROS,
    end_micros,
    is_open,
    has_valid_period,
    mark_open_versions,
    open_end_literal,
    end_or_null,
    replace_high_dates_with_null,
)
from dimhist.functions.times import column_to_micros
from dimhist.operators.hot_keys import explode_range
from dimhist.operators.joins import KeyTable
from dimhist.operators.latest import latest_per_key
from dimhist.operators.rebuild import end_at_next_start
from dimhist.operators.staging import REJECT_REASON
from dimhist.operators.timeline import Timeline, transform_in_time_order, max_before
from dimhist.spec import Layout


def audit(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per key and detected ``issue``. Keys without issues are omitted.

    SEVERAL_OPEN and NO_OPEN check the open row count. BAD_FLAG means the flag is null or contradicts
    the end time. BAD_PERIOD means a null start or a non-positive duration. OVERLAP and GAP only
    consider rows with valid periods. REPEATED_ROW means two rows are exact duplicates.
    """
    is_valid = has_valid_period(layout)
    row_count = col("__copies")
    flag_matches_end = col(layout.flag).eqNullSafe(
        end_or_null(dimension, layout).isNull()
    )
    start = column_to_micros(dimension, layout.start)
    max_prior_end = col("__reach")
    has_period = isnotnull("__until")
    issue_conditions = {
        "SEVERAL_OPEN": F.sum("__open_rows") > 1,
        "NO_OPEN": F.sum("__open_rows").isNull(),
        "BAD_FLAG": bool_or("__bad_flag"),
        "BAD_PERIOD": bool_or("__bad_period"),
        "OVERLAP": bool_or(
            has_period & ((col("__proper_rows") > 1) | (max_prior_end > start))
        ),
        "GAP": bool_or(has_period & (max_prior_end < start)),
        "REPEATED_ROW": bool_or("__repeated"),
    }

    def find_issues(df: DataFrame, timeline: Timeline) -> DataFrame:
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("__copies"))
        per_start = distinct_rows.groupBy(*layout.keys, layout.start).agg(
            F.sum(when(is_open(layout), row_count)).alias("__open_rows"),
            F.sum(when(is_valid, row_count)).alias("__proper_rows"),
            F.max(when(is_valid, end_micros(dimension, layout))).alias("__until"),
            bool_or(~flag_matches_end).alias("__bad_flag"),
            bool_or(~is_valid).alias("__bad_period"),
            bool_or(row_count > 1).alias("__repeated"),
        )
        per_start = timeline.look(per_start, {"__reach": max_before(col("__until"))})
        issues = array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        )
        return per_start.groupBy(*layout.keys).agg(
            array_compact(issues).alias("__issues")
        )

    issues_per_key = transform_in_time_order(
        dimension, layout.keys, layout.start, find_issues
    )
    return issues_per_key.select(*layout.keys, explode("__issues").alias("issue"))


def repair(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Remove overlaps and recompute the current flags from the end times. Gaps are preserved.

    Rows with invalid periods are dropped. Among rows with the same key and start, the longest is
    kept, with ties going to the greatest attributes. Each version ends no later than the next starts.
    """

    def resolve_overlaps(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = replace_high_dates_with_null(
            _keep_longest_per_start(df, layout), layout
        )
        return end_at_next_start(deduplicated, timeline, layout)

    repaired = transform_in_time_order(
        dimension.filter(has_valid_period(layout)),
        layout.keys,
        layout.start,
        resolve_overlaps,
    )
    return mark_open_versions(repaired, layout)


def find_repair_rejects(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows that ``repair`` drops, unchanged, with a ``REJECT_REASON`` column.

    The reasons are NULL_START, EMPTY_PERIOD, REVERSED_PERIOD and SAME_START.
    """
    start = col(layout.start)
    end = col(layout.end)
    reason = when(start.isNull(), "NULL_START").when(end == start, "EMPTY_PERIOD")
    invalid_df = dimension.filter(~has_valid_period(layout))
    same_start_rejects = _find_same_start_rejects(
        dimension.filter(has_valid_period(layout)), layout
    )
    return invalid_df.withColumn(
        REJECT_REASON, reason.otherwise("REVERSED_PERIOD")
    ).unionByName(same_start_rejects.withColumn(REJECT_REASON, lit("SAME_START")))


def collapse(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Merge a key's adjacent or overlapping versions that have identical attributes.

    ``fused_rows`` counts the input rows of each merged version, which is open if any of them is.
    Rows with invalid periods pass through unchanged.
    """
    group_cols = [*layout.keys, *layout.attributes(dimension)]
    start = col(layout.start)
    period_end = col("__until")
    aggregates = [
        F.max(period_end).alias("__until"),
        F.max(layout.end).alias(layout.end),
        bool_or(is_open(layout)).alias(layout.flag),
        F.sum("fused_rows").alias("fused_rows"),
    ]

    def merge_periods(versions: DataFrame, timeline: Timeline) -> DataFrame:
        per_start = versions.groupBy(*group_cols, layout.start).agg(*aggregates)
        per_start = timeline.look(per_start, {"__reach": max_before(period_end)})
        is_contiguous = coalesce(
            col("__reach") >= column_to_micros(versions, layout.start), lit(False)
        )
        island_start = when(~is_contiguous, start)
        per_start = timeline.look(per_start, {"__began": max_before(island_start)})
        merged_start = coalesce(island_start, "__began").alias(layout.start)
        return per_start.groupBy(*group_cols, merged_start).agg(*aggregates)

    df = dimension.withColumn("fused_rows", lit(1).cast("long"))
    valid_df = df.filter(has_valid_period(layout)).withColumn(
        "__until", end_micros(df, layout)
    )
    merged_end = when(period_end < OPEN_END_MICROS, col(layout.end)).otherwise(
        open_end_literal(df, layout)
    )
    merged_df = transform_in_time_order(
        valid_df, group_cols, layout.start, merge_periods
    ).withColumn(layout.end, merged_end)
    return merged_df.select(*df.columns).unionByName(
        df.filter(~has_valid_period(layout))
    )


def _keep_longest_per_start(df: DataFrame, layout: Layout) -> DataFrame:
    with_end = df.withColumn("__until", end_micros(df, layout))
    order_by = ["__until", *layout.attributes(df)]
    return latest_per_key(with_end, [*layout.keys, layout.start], order_by).drop(
        "__until"
    )


def _find_same_start_rejects(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows that ``_keep_longest_per_start`` drops, examining only duplicate starts."""
    version_key = [*layout.keys, layout.start]
    start_counts = df.groupBy(version_key).agg(count("*").alias("__rows"))
    duplicates = KeyTable.of(start_counts.filter(col("__rows") > 1)).join_to(
        df, version_key, "semi"
    )
    retained = _keep_longest_per_start(duplicates, layout).withColumn(
        "__copies", lit(-1)
    )
    reject_counts = (
        duplicates.withColumn("__copies", lit(1))
        .unionByName(retained)
        .groupBy(*df.columns)
        .agg(F.sum("__copies").alias("__copies"))
    )
    return explode_range(reject_counts, "__copy", lit(0), col("__copies")).select(
        df.columns
    )
