"""Cast raw input to a staging table's schema and flag the rows that fail validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from dimhist.columns import require_columns, get_column_type
from dimhist.functions.changes import any_null
from dimhist.functions.times import TIME_TYPES, cast_in_utc, parse_strict_time

REJECT_REASON = "reject_reason"


def with_reject_reason(
    raw_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Add ``REJECT_REASON`` to the unmodified input. It is null for rows valid under ``schema``.

    The reason is NULL_KEY, or else BAD_TIME or BAD_VALUE for the first value that cannot be cast.
    """
    reason = when(any_null(keys), "NULL_KEY")
    for name, cast_value in _build_casts(raw_df, schema).items():
        reason_code = (
            "BAD_TIME" if isinstance(schema[name].dataType, TIME_TYPES) else "BAD_VALUE"
        )
        reason = reason.when(isnotnull(name) & cast_value.isNull(), reason_code)
    return raw_df.withColumn(REJECT_REASON, reason)


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types in ``schema``. Values that cannot be cast become null."""
    return raw_df.withColumns(_build_casts(raw_df, schema))


def _build_casts(raw_df: DataFrame, schema: StructType) -> dict[str, Column]:
    require_columns(raw_df, schema.names, "delivery")
    casts = {}
    for field in schema:
        value = col(field.name)
        source_type = get_column_type(raw_df, field.name)
        target_type = field.dataType
        if source_type == target_type:
            continue
        if isinstance(source_type, StringType) and target_type.typeName().startswith(
            "timestamp"
        ):
            value = parse_strict_time(value)
            source_type = TimestampNTZType()
        if isinstance(source_type, TIME_TYPES) and isinstance(target_type, TIME_TYPES):
            casts[field.name] = cast_in_utc(value, source_type, target_type)
        else:
            casts[field.name] = value.try_cast(target_type)
    return casts
