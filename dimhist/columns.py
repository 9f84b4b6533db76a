"""Helpers for column names and types. Names are compared case-insensitively, as in Spark."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from dimhist.errors import InputError

# Internal columns use this prefix to avoid name collisions with table columns.
RESERVED_PREFIX = "__"


def parse_names(names: str | Iterable[str]) -> tuple[str, ...]:
    """Parse names from an iterable or comma-separated string, dropping blanks and duplicates."""
    raw_names = names.split(",") if isinstance(names, str) else names
    unique_names: dict[str, str] = {}
    for name in filter(None, map(str.strip, raw_names)):
        unique_names.setdefault(name.lower(), name)
    return tuple(unique_names.values())


def without(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``excluded``, preserving order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def among(names: Iterable[str], allowed: Iterable[str]) -> list[str]:
    """Return the ``names`` that are also in ``allowed``, preserving order."""
    allowed_lower = {name.lower() for name in allowed}
    return [name for name in names if name.lower() in allowed_lower]


def quoted(name: str) -> str:
    """Escape and backtick-quote ``name`` so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_safe_column_name(name: str) -> bool:
    """Return whether ``name`` needs no quoting and cannot collide with an internal column."""
    return not (name.startswith(RESERVED_PREFIX) or "." in name or "`" in name)


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of the column ``name``."""
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field.dataType
    raise InputError(f"there is no column {name} among {', '.join(df.columns)}")


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise ``InputError`` if any column is missing. ``label`` identifies ``df`` in the message."""
    missing = without(parse_names(names), df.columns)
    if missing:
        raise InputError(f"the {label} lacks the columns {', '.join(missing)}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark supports ordering and equality comparisons on this type."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType | CalendarIntervalType)
