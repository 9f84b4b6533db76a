"""Preview what a merge would change, and why, without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from dimhist.functions.changes import changed_column_names, explode_value_pairs
from dimhist.functions.periods import is_open
from dimhist.functions.text import equal_after_normalisation
from dimhist.operators.checks import check_schemas
from dimhist.operators.merge import classify_by_rules, deduplicate_source
from dimhist.operators.point_in_time import current_versions
from dimhist.spec import ChangeRule, Layout, MergeSpec


def find_pending_changes(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Compare each key's latest source record with its current version.

    Returns one row per key and changed tracked column, with ``column_name``, ``old_value``,
    ``new_value`` and ``kind`` (SET, CLEARED or REPLACED).
    """
    value_pairs = explode_value_pairs(col("__old"), col("__new"), spec.tracked)
    old, new = col("old_value"), col("new_value")
    kind = when(old.isNull(), "SET").when(new.isNull(), "CLEARED").otherwise("REPLACED")
    changes = _find_changed_keys(target, source, spec).select(*spec.keys, value_pairs)
    return changes.filter("__differs").drop("__differs").withColumn("kind", kind)


def find_cosmetic_changes(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the keys that differ from their current version only by case, whitespace, Unicode form
    or empty string versus null, with the differing columns as ``changed_columns``."""
    old, new = col("__old"), col("__new")
    string_values = (
        [side[name].cast("string") for name in spec.tracked] for side in (old, new)
    )
    return (
        _find_changed_keys(target, source, spec)
        .filter(equal_after_normalisation(*string_values))
        .select(
            *spec.keys,
            changed_column_names(old, new, spec.tracked).alias("changed_columns"),
        )
    )


def find_rule_mismatches(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the keys whose ``null_safe_action`` and ``legacy_action`` differ."""
    rules = {
        "null_safe_action": ChangeRule.NULL_SAFE,
        "legacy_action": ChangeRule.LEGACY,
    }
    classified = classify_by_rules(target, source, spec, rules).select(
        *spec.keys, *rules
    )
    return classified.filter(col("null_safe_action") != col("legacy_action"))


def find_missing_keys(
    target: DataFrame, source: DataFrame, layout: Layout
) -> DataFrame:
    """Return the open keys missing from ``source``, with their ``open_rows`` and ``open_since``."""
    keys = list(layout.keys)
    open_keys = (
        target.filter(is_open(layout))
        .groupBy(*keys)
        .agg(count("*").alias("open_rows"), F.min(layout.start).alias("open_since"))
    )
    return open_keys.join(source.select(*keys).distinct(), keys, "anti")


def _find_changed_keys(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the keys whose tracked values changed, with their current and latest source values."""
    check_schemas(target, source, spec)
    tracked = struct(*spec.tracked)
    old = current_versions(target, spec).select(*spec.keys, tracked.alias("__old"))
    new = deduplicate_source(target, source, spec).select(
        *spec.keys, tracked.alias("__new")
    )
    return old.join(new, list(spec.keys)).filter(col("__old") != col("__new"))
