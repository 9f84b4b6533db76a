"""Conform DataFrames to a table's declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructField, StructType

from dimhist.columns import RESERVED_PREFIX, among, quoted, get_column_type, without
from dimhist.errors import InputError
from dimhist.functions.times import cast_in_utc


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null."""
    if extra_columns := without(df.columns, schema.names):
        raise InputError(f"the table lacks the columns {', '.join(extra_columns)}")

    def cast_column(field: StructField) -> Column:
        if not among([field.name], df.columns):
            return lit(None).cast(field.dataType)
        return cast_in_utc(
            col(quoted(field.name)), get_column_type(df, field.name), field.dataType
        )

    return df.select(*(cast_column(field).alias(field.name) for field in schema))


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the columns declared NOT NULL."""
    return [field.name for field in schema if not field.nullable]


def schema_after_write(
    declared_schema: StructType, df: DataFrame, partition_by: str | None
) -> StructType:
    """Return the schema of ``df`` without any internal partition column.

    NOT NULL constraints from ``declared_schema`` are preserved.
    """
    required = required_columns(declared_schema)
    return StructType(
        [
            StructField(
                field.name, field.dataType, nullable=not among([field.name], required)
            )
            for field in df.schema
            if not (
                field.name == partition_by and field.name.startswith(RESERVED_PREFIX)
            )
        ]
    )


def enforce_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a runtime check to ``df`` that fails the job if any of ``cols`` contains a null."""
    checks = {
        name: coalesce(quoted(name), raise_error(f"{name} must not be null"))
        for name in cols
    }
    return df.withColumns(checks) if checks else df
