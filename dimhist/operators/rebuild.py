"""Build a full SCD2 history in a single pass from timestamped rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from dimhist.columns import among, get_column_type, union_by_name, without
from dimhist.functions.periods import (
    has_valid_period,
    mark_open_versions,
    replace_high_dates_with_null,
)
from dimhist.functions.times import cast_in_utc
from dimhist.operators.checks import check_one_pass_rules
from dimhist.operators.hot_keys import find_hot_keys
from dimhist.operators.joins import KeyTable
from dimhist.operators.latest import latest_per_key
from dimhist.operators.timeline import (
    Timeline,
    transform_in_time_order,
    lead_value,
    with_window_columns,
    lag_value,
)
from dimhist.sources.scratch import materialize
from dimhist.spec import Layout, MergeSpec

KNOWN_FROM = "known_from"
KNOWN_TO = "known_to"


def history_from_observations(
    observations: DataFrame, spec: MergeSpec, *, even_keys: bool = False
) -> DataFrame:
    """Build a history from rows whose effective time is in the column ``spec.start``.

    Rows are deduplicated by key and time, keeping the latest by ``spec.order_by``. A version starts
    whenever a tracked column changes and ends when the next version starts. See
    ``transform_in_time_order`` for ``even_keys``.
    """
    check_one_pass_rules(spec)
    columns = without(observations.columns, spec.validity)
    tracked = struct(*spec.tracked)

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = latest_per_key(df, [*spec.keys, spec.start], spec.ordering)
        with_previous = timeline.look(deduplicated, {"__before": lag_value(tracked)})
        changes = with_previous.filter(~tracked.eqNullSafe(col("__before"))).drop(
            "__before"
        )
        return timeline.look(changes, {spec.end: lead_value(col(spec.start))})

    history = transform_in_time_order(
        observations, spec.keys, spec.start, build_versions, even_keys=even_keys
    )
    return mark_open_versions(history, spec).select(*columns, *spec.validity)


def build_bitemporal_history(
    observations: DataFrame, spec: MergeSpec, load_time_col: str
) -> DataFrame:
    """Build a bitemporal history: the result of ``history_from_observations`` as of each load.

    A version has one row per run of consecutive loads, from ``KNOWN_FROM`` up to ``KNOWN_TO``,
    which is null until it is superseded. Rows with the same key and time are resolved in favour of
    the latest load.

    A key's history only changes in loads that contain the key, so it is rebuilt only for those
    loads. Each row is processed again for every later load of its key.
    """
    keys = list(spec.keys)
    deduplicated = materialize(
        latest_per_key(observations, [*keys, spec.start, load_time_col])
    )
    # Split off hot keys before the explode, so that all other rows are exploded only once.
    hot_keys = find_hot_keys(deduplicated, keys)
    regular_df, hot_df = hot_keys.split(deduplicated)
    histories = _history_after_each_load(
        regular_df, spec, load_time_col, even_keys=True
    )
    if hot_keys:
        hot_histories = _history_after_each_load(
            materialize(hot_df), spec, load_time_col, even_keys=False
        )
        histories = histories.unionByName(hot_histories)

    # Each (key, start) has at most one row per load, so the window partitions stay small.
    system_layout = Layout(keys=[*keys, spec.start], start=KNOWN_FROM, end=KNOWN_TO)
    attributes = without(
        histories.columns, [*keys, spec.start, spec.end, *system_layout.validity]
    )
    load_timeline = Timeline(system_layout.keys, KNOWN_FROM)
    merged = _merge_adjacent_periods(
        histories, load_timeline, system_layout, [*attributes, spec.end]
    )
    return merged.select(*keys, *attributes, spec.start, spec.end, KNOWN_FROM, KNOWN_TO)


def history_from_extracts(
    extracts: DataFrame, spec: MergeSpec, time_col: str
) -> DataFrame:
    """Build a history from a series of full extracts, each identified by ``time_col``.

    Equivalent to merging the extracts in order while closing missing keys: a row is valid until
    the next extract, and consecutive unchanged rows collapse into one version.
    """
    check_one_pass_rules(replace(spec, close_missing=False))
    columns = without(extracts.columns, [time_col, *spec.validity])
    observations = extracts.select(*columns, col(time_col).alias(spec.start))
    extract_times = observations.select(spec.start).distinct()
    next_time = {spec.end: lead_value(col(spec.start))}
    extract_periods = KeyTable.of(
        with_window_columns(extract_times, [spec.start], next_time)
    )

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = latest_per_key(df, [*spec.keys, spec.start], spec.ordering)
        periods = extract_periods.join_to(deduplicated, [spec.start])
        return _merge_adjacent_periods(periods, timeline, spec, spec.tracked)

    history = transform_in_time_order(
        observations, spec.keys, spec.start, build_versions
    )
    return mark_open_versions(history, spec).select(*columns, *spec.validity)


def insert_corrections(
    dimension: DataFrame, corrections: DataFrame, layout: Layout, time_col: str
) -> DataFrame:
    """Insert ``corrections`` into a history effective at ``time_col``, even inside closed versions.

    A version or correction is valid until the key's next one starts, or until its own end if that
    is earlier. For equal starts, corrections take precedence over versions; remaining ties are
    broken by the greatest attributes, then the latest end. Rows with a null time are dropped, and
    adjacent versions with equal attributes are merged.
    """
    attributes = layout.attributes(dimension)
    start = cast_in_utc(
        col(time_col),
        get_column_type(corrections, time_col),
        get_column_type(dimension, layout.start),
    )
    correction_events = corrections.select(
        *layout.keys,
        *among(attributes, corrections.columns),
        start.alias(layout.start),
        lit(True).alias("__is_correction"),
    )
    events = (
        union_by_name(
            replace_high_dates_with_null(dimension, layout).drop(layout.flag),
            correction_events,
        )
        .filter(isnotnull(layout.start))
        .withColumn("__endless", isnull(layout.end))
    )

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        precedence = ["__is_correction", *attributes, "__endless", layout.end]
        deduplicated = latest_per_key(df, [*layout.keys, layout.start], precedence)
        periods = end_at_next_start(deduplicated, timeline, layout).filter(
            has_valid_period(layout)
        )
        return _merge_adjacent_periods(periods, timeline, layout, attributes)

    history = transform_in_time_order(events, layout.keys, layout.start, build_versions)
    return mark_open_versions(history, layout).select(*dimension.columns)


def end_at_next_start(
    versions: DataFrame, timeline: Timeline, layout: Layout
) -> DataFrame:
    """Cap each version's end at the start of the next version of the same key."""
    with_next = timeline.look(versions, {"__next": lead_value(col(layout.start))})
    return with_next.withColumn(layout.end, least(layout.end, "__next")).drop("__next")


def _history_after_each_load(
    df: DataFrame, spec: MergeSpec, load_time_col: str, *, even_keys: bool
) -> DataFrame:
    """Build each key's history as of each of its loads, known from that load until the next."""
    keys, loads = list(spec.keys), col("__loads")
    loads_per_key = df.groupBy(keys).agg(
        sort_array(collect_set(load_time_col)).alias("__loads")
    )
    exploded = (
        KeyTable.of(loads_per_key)
        .join_to(df, keys, even_keys=even_keys)
        .select("*", posexplode(loads).alias("__place", KNOWN_FROM))
        .filter(col(KNOWN_FROM) >= col(load_time_col))
        .withColumn(KNOWN_TO, get(loads, col("__place") + 1))
        .drop("__loads", "__place")
    )
    per_load_spec = replace(spec, keys=[*keys, KNOWN_FROM], order_by=load_time_col)
    histories = history_from_observations(exploded, per_load_spec, even_keys=even_keys)
    return histories.drop(load_time_col, spec.flag)


def _merge_adjacent_periods(
    periods: DataFrame, timeline: Timeline, layout: Layout, compare_cols: Sequence[str]
) -> DataFrame:
    """Collapse contiguous periods with equal values, keeping the first row and the last end."""
    values = struct(*compare_cols).alias("values")
    at_start = struct(col(layout.start).alias("time"), values)
    at_end = struct(col(layout.end).alias("time"), values)
    calculations = {"__before": lag_value(at_end), "__after": lead_value(at_start)}
    with_adjacent = timeline.look(periods, calculations)
    is_first = ~at_start.eqNullSafe(col("__before"))
    is_last = ~at_end.eqNullSafe(col("__after"))
    boundaries = with_adjacent.select(
        *periods.columns, is_first.alias("__first"), is_last.alias("__last")
    )
    boundaries = boundaries.filter(col("__first") | col("__last"))
    first_rows = timeline.look(
        boundaries, {"__next": lead_value(struct(layout.end))}
    ).filter("__first")
    end = when(col("__last"), col(layout.end)).otherwise(col("__next")[layout.end])
    return first_rows.withColumn(layout.end, end).select(*periods.columns)
