"""Conversions between DATE, TIMESTAMP_NTZ and TIMESTAMP values.

Timezone-naive values are interpreted as UTC. These functions avoid plain casts that would use the
session time zone instead and shift timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from dimhist.columns import get_column_type
from dimhist.errors import InputError

Time = str | datetime

TIME_TYPES = (TimestampNTZType, TimestampType, DateType)
MICROS_PER_DAY = 86_400_000_000

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Matches exactly YYYY-MM-DD HH:MM:SS in ASCII digits, from year 0001 onwards.
_STRICT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_time(value: Time) -> datetime:
    """Convert an ISO 8601 string or a ``datetime`` to a naive UTC datetime."""
    try:
        parsed = (
            value
            if isinstance(value, datetime)
            else datetime.fromisoformat(str(value).strip())
        )
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
    except (ValueError, OverflowError) as error:
        raise InputError(f"{value!r} cannot be read as a time") from error


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def time_literal(value: Time, data_type: DataType) -> Column:
    """Return ``value`` as a literal of the given date or timestamp type."""
    return lit(f"{parse_time(value).isoformat()}Z").cast(data_type.simpleString())


def to_micros(time_col: Column, data_type: DataType) -> Column:
    """Convert a column of type ``data_type`` to epoch microseconds."""
    if isinstance(data_type, TimestampType):
        return unix_micros(time_col)
    if isinstance(data_type, DateType):
        return unix_date(time_col) * MICROS_PER_DAY
    if isinstance(data_type, LongType):
        return time_col
    since_epoch = time_col.cast("timestamp_ntz") - expr(_EPOCH_SQL)
    return call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))


def column_to_micros(df: DataFrame, name: str) -> Column:
    """Convert the named date or timestamp column to epoch microseconds."""
    return to_micros(col(name), get_column_type(df, name))


def from_micros(micros: Column, data_type: DataType) -> Column:
    """Convert epoch microseconds to the given date or timestamp type."""
    if isinstance(data_type, TimestampType):
        return timestamp_micros(micros)
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH_SQL)).cast(data_type)


def cast_in_utc(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast ``value``, converting between temporal types in UTC instead of the session time zone."""
    if from_type == to_type:
        return value
    if isinstance(from_type, TIME_TYPES) and isinstance(to_type, TIME_TYPES):
        return from_micros(to_micros(value, from_type), to_type)
    return value.cast(to_type)


def to_utc_date(df: DataFrame, name: str) -> Column:
    """Return the UTC date of the named date or timestamp column."""
    data_type = get_column_type(df, name)
    if isinstance(data_type, TimestampNTZType):
        return col(name).cast("date")
    return cast_in_utc(col(name), data_type, DateType())


def parse_strict_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as TIMESTAMP_NTZ, returning null for any other input."""
    return when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def truncate_to_month(time_col: Column) -> Column:
    """Truncate a DATE or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(time_col.cast("date"), "month")


def truncate_to_hour(time_col: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of its hour."""
    return timestamp_add(
        "HOUR", hour(time_col), time_col.cast("date").cast("timestamp_ntz")
    )
