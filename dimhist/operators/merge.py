"""SCD Type 2 merge: apply a source batch to a dimension and return the updated dimension.

The source is deduplicated to one record per key, then compared with the open rows in a single
shuffle that determines the effect on each row. Closed rows are excluded, so the cost scales with
the batch size and the number of open rows, not with the length of the history. When the batch is
small and there are many open rows, those of unaffected keys also bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dimhist.columns import among, quoted, get_column_type, union_by_name, without
from dimhist.errors import InputError
from dimhist.functions.changes import differs
from dimhist.functions.periods import is_open, open_end_literal
from dimhist.functions.times import Time, cast_in_utc, time_literal
from dimhist.operators.aliases import Aliases
from dimhist.operators.checks import check_inputs
from dimhist.operators.hot_keys import HotKeys, find_hot_keys, with_key_aggregates
from dimhist.operators.joins import split_affected
from dimhist.operators.latest import latest_per_key
from dimhist.settings import BROADCAST_KEYS
from dimhist.spec import ChangeRule, Closing, Duplicates, MergeSpec

# Metadata columns that ``compute_merge_effects`` adds to the dimension's columns.
ACTION = "__action"
EFFECT = "__effect"
SOURCE_ROWS = "__source_rows"
KEY_CHANGES = "__key_changes"
_MERGE_METADATA_COLUMNS = (ACTION, EFFECT, SOURCE_ROWS, KEY_CHANGES)

_LATEST_SOURCE = "__winner"
_REFRESH_VALUES = "__fresh"
_IS_DELETE = "__deletes"
_LAYER = "__layer"
_TOP_LAYER = "__top_layer"
_ANY_STALE = "__any_stale"
_ANY_DIFFERS = "__any_differs"
_ALL_DIFFER = "__all_differ"


class Action(StrEnum):
    """The change classification of a source key."""

    NEW = "NEW"
    CHANGED = "CHANGED"
    NO_CHANGE = "NO_CHANGE"


class Effect(StrEnum):
    """The merge operation for an open row (first three) or a source record (last two)."""

    KEEP = "KEEP"
    CLOSE = "CLOSE"
    REFRESH = "REFRESH"
    INSERT = "INSERT"
    SKIP = "SKIP"


def merge(
    target: DataFrame, source: DataFrame, spec: MergeSpec, run_time: Time
) -> DataFrame:
    """Merge ``source`` into ``target`` at ``run_time`` and return the full dimension."""
    merged = rows_from_effects(compute_merge_effects(target, source, spec, run_time))
    return union_by_name(merged, target.filter(~is_open(spec)))


def expire_current(
    target: DataFrame, source: DataFrame, spec: MergeSpec, run_time: Time
) -> DataFrame:
    """Return the target rows with outdated versions closed (the first step of ``merge``)."""
    target_rows = compute_merge_effects(target, source, spec, run_time).filter(
        isnull(ACTION)
    )
    return target_rows.select(*map(quoted, target.columns)).unionByName(
        target.filter(~is_open(spec))
    )


def open_versions(
    target: DataFrame, source: DataFrame, spec: MergeSpec, run_time: Time
) -> DataFrame:
    """Return the versions to insert for new and changed keys (the second step of ``merge``)."""
    effects = compute_merge_effects(target, source, spec, run_time)
    return rows_from_effects(effects.filter(col(EFFECT) == Effect.INSERT))


def change_set(
    target: DataFrame, source: DataFrame, spec: MergeSpec, run_time: Time
) -> DataFrame:
    """Return only the rows the merge writes, with ``op`` set to CLOSE, INSERT or REFRESH."""
    effects = compute_merge_effects(target, source, spec, run_time)
    changes = effects.filter(~col(EFFECT).isin(Effect.KEEP, Effect.SKIP))
    return changes.select(col(EFFECT).alias("op"), "*").drop(*_MERGE_METADATA_COLUMNS)


def classify(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return each key's latest source record, with ``action`` set to NEW, CHANGED or NO_CHANGE."""
    return classify_by_rules(target, source, spec, {"action": spec.change_rule})


def summarise(classified: DataFrame) -> DataFrame:
    """Count the ``keys`` per ``action`` in the result of ``classify``, including zero counts."""
    counts = (count_if(col("action") == action).alias(action) for action in Action)
    return classified.agg(*counts).unpivot([], list(Action), "action", "keys")


def classify_by_rules(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    rules: Mapping[str, ChangeRule],
) -> DataFrame:
    """Return each key's latest source record, with one ``Action`` column per named rule."""
    aliases = Aliases.of(target, source)
    target, source, spec = (
        aliases.apply(target),
        aliases.apply(source),
        aliases.in_spec(spec),
    )
    change_aggs = {
        f"__{name}": F.max(_row_differs(spec, rule)) for name, rule in rules.items()
    }
    action_columns = (_action(spec, col(f"__{name}")).alias(name) for name in rules)
    compared, _ = _compare_with_source(target, source, spec, change_aggs)
    source_records = compared.filter(isnotnull(SOURCE_ROWS))
    return aliases.undo(
        source_records.select(*_used_columns(target, source, spec), *action_columns)
    )


def carried_columns(target: DataFrame, source: DataFrame, spec: MergeSpec) -> list[str]:
    """Return the source columns copied to new versions. Validity columns are never copied."""
    candidates = without(source.columns, [*spec.validity, *spec.markers])
    return candidates if spec.add_new_columns else among(candidates, target.columns)


def cast_to_target_types(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> list[Column | str]:
    """Return the source columns used by the merge, cast to the target's types.

    Comparing values as they will be stored keeps the merge idempotent: merging the same batch
    again produces no changes.
    """

    def cast_column(name: str) -> Column | str:
        source_type = get_column_type(source, name)
        target_type = (
            get_column_type(target, name)
            if among([name], target.columns)
            else source_type
        )
        return (
            name
            if source_type == target_type
            else cast_in_utc(col(name), source_type, target_type).alias(name)
        )

    return [cast_column(name) for name in _used_columns(target, source, spec)]


def deduplicate_source(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return each key's latest source record, with the key's row count as ``SOURCE_ROWS``."""
    typed_source = source.select(*cast_to_target_types(target, source, spec))
    if spec.duplicates is Duplicates.REFUSE:
        return typed_source.withColumn(SOURCE_ROWS, lit(1).cast("long"))
    return latest_per_key(
        typed_source, spec.keys, spec.ordering, {SOURCE_ROWS: count("*")}
    )


def compute_merge_effects(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    run_time: Time,
    hot_keys: HotKeys | None = None,
    all_open_rows: bool = True,
    layers: DataFrame | None = None,
) -> DataFrame:
    """Return the open rows and deduplicated source records with their merge effects applied.

    The result has the dimension's columns, ``EFFECT``, and ``KEY_CHANGES``, which is true if the
    merge writes any row for the key. Source records also have ``ACTION`` and ``SOURCE_ROWS``. Pass
    ``hot_keys`` if the keys with very many open rows are already known. If ``all_open_rows`` is
    false, open rows that the batch cannot affect may be omitted.

    If ``layers`` is given, the open rows are read from it instead of ``target``. It has the
    target's columns followed by a layer number, and only each key's highest layer is used.
    """
    if reserved := among(
        [*target.columns, *carried_columns(target, source, spec)],
        _MERGE_METADATA_COLUMNS,
    ):
        raise InputError(f"a dimension cannot have a column named {reserved[0]}")
    aliases = Aliases.of(target, source)
    target = aliases.apply(target)
    source = aliases.apply(source)
    spec = aliases.in_spec(spec)
    row_differs = _row_differs(spec, spec.change_rule)
    change_aggs = key_change_aggregates(row_differs)
    key_changes = col(_ANY_DIFFERS)
    if spec.refreshed:
        change_aggs[_ANY_STALE] = F.max(_is_stale(spec))
        key_changes |= col(_ANY_STALE)
    compared, unaffected = _compare_with_source(
        target, source, spec, change_aggs, hot_keys, layers
    )
    if unaffected is not None and (all_open_rows or spec.close_missing):
        compared = union_by_name(compared, unaffected)

    with_effect = compared.withColumn(EFFECT, _resolve_effect(spec, row_differs))
    effects = with_effect.withColumns(
        _build_column_updates(target, spec, run_time)
    ).select(
        *target.columns,
        *without(carried_columns(target, source, spec), target.columns),
        EFFECT,
        when(isnotnull(SOURCE_ROWS), _action(spec, col(_ANY_DIFFERS))).alias(ACTION),
        SOURCE_ROWS,
        (key_changes | ~col(EFFECT).isin(Effect.KEEP, Effect.SKIP)).alias(KEY_CHANGES),
    )
    return aliases.undo(effects)


def rows_from_effects(effects: DataFrame) -> DataFrame:
    """Convert the result of ``compute_merge_effects`` to the rows that replace the open rows."""
    return effects.filter(~col(EFFECT).eqNullSafe(Effect.SKIP)).drop(
        *_MERGE_METADATA_COLUMNS
    )


def key_change_aggregates(row_differs: Column) -> dict[str, Column]:
    """Build the per-key aggregates for ``closing_conditions``. Null for keys with no open rows."""
    return {_ANY_DIFFERS: F.max(row_differs), _ALL_DIFFER: F.min(row_differs)}


def closing_conditions(closing: Closing, row_differs: Column) -> tuple[Column, Column]:
    """Return two conditions: whether an open row closes, and whether its key keeps an open row."""
    if closing is Closing.WHOLE_KEY:
        return col(_ANY_DIFFERS), ~col(_ANY_DIFFERS)
    return row_differs, ~col(_ALL_DIFFER)


def _used_columns(target: DataFrame, source: DataFrame, spec: MergeSpec) -> list[str]:
    carried = carried_columns(target, source, spec)
    return among(source.columns, [*carried, *spec.ordering, *spec.markers])


def _compare_with_source(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    change_aggs: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
    layers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Union the open rows with the deduplicated source, adding each key's source values and
    ``change_aggs``. Also return any open rows excluded because their keys are not in the batch.
    """
    check_inputs(target, source, spec)
    open_rows = target.filter(is_open(spec))
    latest_source = deduplicate_source(target, source, spec)
    if hot_keys is None:
        hot_keys = find_hot_keys(open_rows, spec.keys)
    source_aggs = {
        name: first(when(isnotnull(SOURCE_ROWS), struct(*columns)), ignorenulls=True)
        for name, columns in (
            (_LATEST_SOURCE, spec.tracked),
            (_REFRESH_VALUES, spec.refreshed),
        )
        if columns
    }
    if spec.delete_marker:
        is_delete = isnotnull(SOURCE_ROWS) & col(spec.delete_marker).eqNullSafe(True)
        source_aggs[_IS_DELETE] = F.max(is_delete)

    def compare_rows(df: DataFrame) -> DataFrame:
        return with_key_aggregates(
            union_by_name(df, latest_source), hot_keys, source_aggs, change_aggs
        )

    if layers is not None:
        combined = union_by_name(layers.toDF(*target.columns, _LAYER), latest_source)
        combined = with_key_aggregates(
            combined, hot_keys, {**source_aggs, _TOP_LAYER: F.max(_LAYER)}
        )
        latest_rows = combined.filter(
            isnotnull(SOURCE_ROWS) | (col(_LAYER) == col(_TOP_LAYER))
        )
        return (
            with_key_aggregates(
                latest_rows.drop(_LAYER, _TOP_LAYER), hot_keys, change_aggs
            ),
            None,
        )
    if hot_keys.table_rows <= BROADCAST_KEYS.of(target.sparkSession):
        return compare_rows(open_rows), None
    affected, unaffected = split_affected(open_rows, source, spec.keys)
    return compare_rows(affected), unaffected


def _row_differs(spec: MergeSpec, rule: ChangeRule) -> Column:
    """Check if an open row differs from its source record. Null for source and unmatched rows."""
    values_differ = differs(
        struct(*spec.tracked), col(_LATEST_SOURCE), spec.tracked, rule
    )
    return when(
        isnull(SOURCE_ROWS) & isnotnull(_LATEST_SOURCE),
        _or_deleted(spec, values_differ),
    )


def _is_stale(spec: MergeSpec) -> Column:
    return struct(*spec.refreshed) != col(_REFRESH_VALUES)


def _or_deleted(spec: MergeSpec, condition: Column) -> Column:
    return condition | col(_IS_DELETE) if spec.delete_marker else condition


def _action(spec: MergeSpec, any_differs: Column) -> Column:
    """Classify a source key. A delete is CHANGED if the key has an open row, else NO_CHANGE."""
    is_unchanged = _or_deleted(spec, ~any_differs)
    return (
        when(any_differs, Action.CHANGED)
        .when(is_unchanged, Action.NO_CHANGE)
        .otherwise(Action.NEW)
    )


def _resolve_effect(spec: MergeSpec, row_differs: Column) -> Column:
    row_closes, key_stays_open = closing_conditions(spec.closing, row_differs)
    source_effect = when(_or_deleted(spec, key_stays_open), Effect.SKIP).otherwise(
        Effect.INSERT
    )
    effect = (
        when(isnotnull(SOURCE_ROWS), source_effect)
        .when(
            isnull(_LATEST_SOURCE), Effect.CLOSE if spec.close_missing else Effect.KEEP
        )
        .when(row_closes, Effect.CLOSE)
    )
    if spec.refreshed:
        effect = effect.when(_is_stale(spec), Effect.REFRESH)
    return effect.otherwise(Effect.KEEP)


def _build_column_updates(
    target: DataFrame, spec: MergeSpec, run_time: Time
) -> dict[str, Column]:
    """Build the expressions that apply each row's effect to its validity and refreshed columns."""
    effect = col(EFFECT)
    is_insert = effect == Effect.INSERT
    is_close = effect == Effect.CLOSE
    opened_at = time_literal(run_time, get_column_type(target, spec.start))
    closed_at = time_literal(run_time, get_column_type(target, spec.end))
    updates = {
        spec.start: when(is_insert, opened_at),
        spec.end: when(is_insert, open_end_literal(target, spec)).when(
            is_close, closed_at
        ),
        spec.flag: when(is_insert, True).when(is_close, False),
        **{
            name: when(effect == Effect.REFRESH, col(_REFRESH_VALUES)[name])
            for name in spec.refreshed
        },
    }
    return {name: value.otherwise(col(name)) for name, value in updates.items()}
