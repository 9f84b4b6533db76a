"""Reports derived from a dimension's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
)

from dimhist.functions.changes import explode_value_pairs
from dimhist.operators.latest import latest_per_key
from dimhist.operators.timeline import (
    Timeline,
    transform_in_time_order,
    lead_value,
    with_window_columns,
    lag_value,
    sum_before,
)
from dimhist.spec import Layout

# Trailing windows over the list of runs are computed in blocks of at least this many runs.
_RUNS_PER_BLOCK = 1024


def attribute_changes(dimension: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per version and attribute that differs from the key's previous version.

    The columns are the keys, ``changed_at``, ``column_name``, ``old_value``, ``new_value``, and
    ``is_return``, which is true if the attribute reverted to a value it had earlier.
    """
    attributes = layout.attributes(dimension)
    current = struct(*attributes)
    previous = col("__before")

    def explode_changes(df: DataFrame, timeline: Timeline) -> DataFrame:
        versions = latest_per_key(df, [*layout.keys, layout.start])
        calculations = {
            "__before": lag_value(current),
            "__next": lead_value(col(layout.start)),
        }
        versions = timeline.look(versions, calculations)
        value_pairs = versions.filter(
            previous.isNotNull() | isnotnull("__next")
        ).select(
            *layout.keys,
            layout.start,
            previous.isNull().alias("__initial"),
            explode_value_pairs(previous, current, attributes),
        )
        # An attribute can revert to its initial value or to one set by an earlier change.
        assignments = value_pairs.filter(col("__initial") | col("__differs"))
        previous_occurrence = {"__taken_before": lag_value(col(layout.start))}
        return timeline.look(
            assignments, previous_occurrence, within=["column_name", "new_value"]
        )

    dated_versions = dimension.filter(isnotnull(layout.start)).drop(
        layout.end, layout.flag
    )
    return (
        transform_in_time_order(
            dated_versions, layout.keys, layout.start, explode_changes
        )
        .filter(~col("__initial"))
        .select(
            *layout.keys,
            col(layout.start).alias("changed_at"),
            "column_name",
            "old_value",
            "new_value",
            isnotnull("__taken_before").alias("is_return"),
        )
    )


def summarize_run_activity(
    dimension: DataFrame, layout: Layout, compared_runs: int = 28, factor: float = 5.0
) -> DataFrame:
    """Count ``new_keys`` and ``changed_keys`` per ``run_at``, a distinct start in the history.

    ``usual_changed`` is the median of ``changed_keys`` over the previous ``compared_runs`` runs.
    A run is flagged ``unusual`` if ``changed_keys`` exceeds ``factor`` times that median.
    """
    dated_versions = dimension.filter(isnotnull(layout.start))
    starts = dated_versions.select(*layout.keys, col(layout.start).alias("run_at"))
    affected = starts.distinct().select("run_at", lit(False).alias("is_new"))
    first_seen = starts.groupBy(*layout.keys).agg(F.min("run_at").alias("run_at"))
    new_keys = count_if("is_new")
    affected_keys = count_if(~col("is_new"))
    runs = (
        affected.union(first_seen.select("run_at", lit(True)))
        .groupBy("run_at")
        .agg(
            new_keys.alias("new_keys"), (affected_keys - new_keys).alias("changed_keys")
        )
    )
    runs = _with_trailing_median(
        runs, "run_at", "changed_keys", compared_runs, "usual_changed"
    )
    is_unusual = col("changed_keys") > factor * col("usual_changed")
    return runs.withColumn("unusual", coalesce(is_unusual, lit(False)))


def _with_trailing_median(
    df: DataFrame, order_col: str, value_col: str, size: int, output_col: str
) -> DataFrame:
    """Add the median of ``value_col`` over the ``size`` rows preceding each row.

    The row count is unbounded, so the window is partitioned into blocks. Each block also receives
    a copy of the trailing rows of the previous block.
    """
    position = col("__position")
    block_size = max(size, _RUNS_PER_BLOCK)
    current_block = floor(position / block_size)
    last_block = floor((position + size) / block_size)
    trailing_window = (
        Window.partitionBy("__block").orderBy(position).rowsBetween(-size, -1)
    )
    count = F.size("__values")
    low, high = (
        get("__values", (index / 2).cast("int")) for index in (count - 1, count)
    )
    return (
        with_window_columns(df, [order_col], {"__position": sum_before(lit(1))})
        .withColumn("__block", explode(sequence(current_block, last_block)))
        .withColumn(
            "__values", sort_array(collect_list(value_col).over(trailing_window))
        )
        .filter(col("__block") == current_block)
        .select(*df.columns, ((low + high) / 2).alias(output_col))
    )
