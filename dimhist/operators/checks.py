"""Validate merge preconditions, either by raising errors or by reporting violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, zeroifnull
from pyspark.sql.types import BooleanType

from dimhist.columns import (
    is_comparable,
    is_safe_column_name,
    quoted,
    require_columns,
    get_column_type,
    union_by_name,
)
from dimhist.errors import InputError, RepeatedKeysError
from dimhist.functions.changes import any_null
from dimhist.functions.periods import is_open
from dimhist.functions.times import TIME_TYPES, Time, time_literal
from dimhist.spec import ChangeRule, Duplicates, Layout, MergeSpec


def check_inputs(target: DataFrame, source: DataFrame, spec: MergeSpec) -> None:
    """Validate both schemas and the source keys against ``spec``."""
    check_schemas(target, source, spec)
    check_source_keys(source, spec)


def check_layout(dimension: DataFrame, layout: Layout) -> None:
    """Raise if any of the layout's columns is missing or has the wrong type."""
    require_columns(dimension, [*layout.keys, *layout.validity], "target")
    check_plain_names([*layout.keys, *layout.validity])
    if not isinstance(get_column_type(dimension, layout.flag), BooleanType):
        raise InputError(f"the current flag {layout.flag} is not boolean")
    for name in (layout.start, layout.end):
        if not isinstance(get_column_type(dimension, name), TIME_TYPES):
            raise InputError(f"the validity column {name} is not a date or time")


def check_schemas(target: DataFrame, source: DataFrame, spec: MergeSpec) -> None:
    """Validate the target and source schemas against ``spec`` without reading any rows."""
    check_layout(target, spec)
    required_cols = [
        *spec.keys,
        *spec.tracked,
        *spec.refreshed,
        *spec.ordering,
        *spec.markers,
    ]
    require_columns(source, required_cols, "source")
    if not all(
        isinstance(get_column_type(source, name), BooleanType) for name in spec.markers
    ):
        raise InputError(f"the delete marker {spec.delete_marker} is not boolean")
    if not spec.add_new_columns:
        require_columns(target, [*spec.tracked, *spec.refreshed], "target")
    compared_cols = {name.lower() for name in (*spec.keys, *spec.tracked)}
    for field in (*target.schema, *source.schema):
        if field.name.lower() in compared_cols and not is_comparable(field.dataType):
            type_name = field.dataType.simpleString()
            raise InputError(
                f"the column {field.name} of type {type_name} cannot be compared"
            )


def check_plain_names(names: Sequence[str]) -> None:
    """Raise if a column name is reserved for internal use or would need quoting."""
    for name in names:
        if not is_safe_column_name(name):
            raise InputError(
                f"the name {name} starts with __ or has a dot or a backquote"
            )


def check_source_keys(source: DataFrame, spec: MergeSpec) -> None:
    """Raise on null keys, and on duplicate keys if ``spec`` requires one row per key."""
    has_null_key = any_null(spec.keys)
    if spec.duplicates is Duplicates.REFUSE:
        key_counts = source.groupBy(*spec.keys).agg(F.count("*").alias("__rows"))
        nulls, duplicate_count = key_counts.agg(
            count_if(has_null_key), count_if(col("__rows") > 1)
        ).first()
    else:
        # Parquet answers this from its null count statistics, without scanning the key columns.
        nulls = not source.filter(has_null_key).isEmpty()
        duplicate_count = 0
    if nulls:
        raise InputError(
            f"the source has nulls in the key columns {', '.join(spec.keys)}"
        )
    if duplicate_count:
        raise RepeatedKeysError(
            f"the source has several rows for {duplicate_count} of its keys"
        )


def check_one_pass_rules(spec: MergeSpec) -> None:
    """Raise unless ``spec`` allows building history by comparing each row with the previous one."""
    closes_or_overwrites = spec.close_missing or spec.delete_marker or spec.refreshed
    if spec.change_rule is not ChangeRule.NULL_SAFE or closes_or_overwrites:
        raise InputError("these rules need the batches to be merged one after another")


def find_duplicate_keys(
    target: DataFrame, source: DataFrame, layout: Layout
) -> DataFrame:
    """Return duplicate source keys with their ``source_rows``, ``distinct_rows`` and ``open_rows``."""
    keys = list(layout.keys)
    row_counts = source.groupBy(*map(quoted, source.columns)).agg(
        F.count("*").alias("__copies")
    )
    duplicate_keys = (
        row_counts.groupBy(*keys)
        .agg(
            F.sum("__copies").alias("source_rows"), F.count("*").alias("distinct_rows")
        )
        .filter(col("source_rows") > 1)
    )
    open_counts = (
        target.filter(is_open(layout))
        .groupBy(*keys)
        .agg(F.count("*").alias("open_rows"))
    )
    return duplicate_keys.join(open_counts, keys, "left").fillna({"open_rows": 0})


def input_check_report(
    target: DataFrame, source: DataFrame, spec: MergeSpec, run_time: Time
) -> DataFrame:
    """Return one row per precondition, with ``check_name``, ``violations`` and ``passed``.

    Raises if the schemas do not match ``spec``, since the checks cannot run in that case.
    """
    check_schemas(target, source, spec)
    has_null_key = any_null(spec.keys)
    source_checks = {"source_null_key": has_null_key}
    if spec.order_by:
        source_checks["source_null_time"] = isnull(quoted(spec.ordering[0]))
    run_time_lit = time_literal(run_time, get_column_type(target, spec.start))
    target_checks = {
        "target_null_flag": isnull(spec.flag),
        "target_not_before_run": is_open(spec) & (col(spec.start) >= run_time_lit),
    }
    report = union_by_name(
        _count_violations(
            source, spec.keys, source_checks, {"source_repeated_key": ~has_null_key}
        ),
        _count_violations(
            target, spec.keys, target_checks, {"target_several_open": is_open(spec)}
        ),
    )
    return report.withColumn("passed", col("violations") == 0)


def _count_violations(
    df: DataFrame,
    keys: Sequence[str],
    row_checks: Mapping[str, Column],
    uniqueness_checks: Mapping[str, Column],
) -> DataFrame:
    """Count, in one scan, the rows matching each condition in ``row_checks`` and the keys with
    more than one row matching each condition in ``uniqueness_checks``."""
    per_key_counts = {
        name: count_if(condition) for name, condition in row_checks.items()
    }
    for name, condition in uniqueness_checks.items():
        per_key_counts[name] = (count_if(condition) > 1).cast("long")
    return (
        df.groupBy(*keys)
        .agg(*(count.alias(name) for name, count in per_key_counts.items()))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in per_key_counts))
        .unpivot([], list(per_key_counts), "check_name", "violations")
    )
