"""Change detection between two versions, each given as a struct of the compared columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dimhist.spec import ChangeRule


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(or_, conditions)


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(isnull(name) for name in names)


def differs(
    old: Column, new: Column, field_names: Sequence[str], rule: ChangeRule
) -> Column:
    """Return whether two structs with the given fields differ under ``rule``."""
    if rule is ChangeRule.NULL_SAFE:
        # Spark's struct field comparison is null-safe: null equals null and no other value.
        return old != new
    return any_of(
        coalesce(old[name] != new[name], old[name].isNull() & new[name].isNull())
        for name in field_names
    )


def changed_column_names(
    old: Column, new: Column, field_names: Sequence[str]
) -> Column:
    """Return an array of the ``field_names`` whose values differ between the two structs."""
    return array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in field_names))
    )


def explode_value_pairs(old: Column, new: Column, field_names: Sequence[str]) -> Column:
    """Unpivot two structs into one row per field: ``column_name``, ``old_value`` and ``new_value``
    as strings, plus a ``__differs`` flag that compares the values in their original type.
    """
    pairs = (
        struct(
            lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
            (~old[name].eqNullSafe(new[name])).alias("__differs"),
        )
        for name in field_names
    )
    return inline(array(*pairs))
