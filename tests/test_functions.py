"""Tests for timestamp and string column expressions in a non-UTC session time zone."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from dimhist import InputError
from dimhist.functions.months import Months
from dimhist.functions.text import equal_after_normalisation
from dimhist.functions.times import (
    cast_in_utc,
    truncate_to_hour,
    column_to_micros,
    parse_strict_time,
    parse_time,
)
from tests.helpers import create_df, collect_tuples

# The minimum and maximum timestamps, one just before the epoch, and one in a DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(9999, 12, 31, 23, 59, 59),
]


def test_parse_time_converts_timezone_aware_values_to_utc():
    india_time = datetime(2024, 1, 1, 5, 30, tzinfo=timezone(timedelta(hours=5.5)))

    assert (
        parse_time(india_time)
        == parse_time(" 2024-01-01T01:00+01:00")
        == datetime(2024, 1, 1)
    )


def test_timestamp_conversions_preserve_utc_instant(strained_spark):
    timestamps_df = create_df(
        strained_spark, "time timestamp_ntz", zip(EDGE_CASE_TIMESTAMPS)
    )
    instant = cast_in_utc(col("time"), TimestampNTZType(), TimestampType())

    converted_df = timestamps_df.select(
        instant,
        cast_in_utc(instant, TimestampType(), TimestampNTZType()),
        cast_in_utc(instant, TimestampType(), DateType()),
        truncate_to_hour(col("time")),
    )

    assert collect_tuples(converted_df) == [
        (time.replace(tzinfo=UTC), time, time.date(), datetime(*time.timetuple()[:4]))
        for time in EDGE_CASE_TIMESTAMPS
    ]


def test_strict_parsing_accepts_only_valid_timestamps_in_exact_format(strained_spark):
    valid = ["0001-01-01 00:00:00", "2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    # Synthetic inputs that differ only slightly from valid timestamps.
    invalid = [
        "0000-01-01 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "２０２４-01-01 00:00:00",
        "",
    ]
    texts_df = create_df(strained_spark, "text string", zip(valid + invalid))

    parsed = dict(
        collect_tuples(texts_df.select("text", parse_strict_time(col("text"))))
    )

    assert parsed == {
        text: datetime.fromisoformat(text) for text in valid
    } | dict.fromkeys(invalid)


def test_months_are_indexed_relative_to_range(strained_spark):
    months = Months(date(1969, 12, 15), date(1970, 2, 1))
    timestamps_df = create_df(
        strained_spark,
        "time timestamp_ntz",
        zip([*EDGE_CASE_TIMESTAMPS, datetime(1970, 1, 1)]),
    )
    micros = column_to_micros(timestamps_df, "time")

    indices_df = timestamps_df.select(
        months.number_at(micros), months.started_before(micros)
    )

    assert collect_tuples(indices_df) == [(-1, 0), (0, 1), (3, 3), (3, 3), (1, 1)]
    with pytest.raises(InputError, match="no months"):
        Months(date(2024, 2, 1), date(2024, 1, 31))


def test_normalisation_removes_only_cosmetic_differences(spark):
    cases = [
        (" zoe\N{COMBINING DIAERESIS} ", "ZOË", True),
        ("Straße", "STRASSE", True),
        ("ayr", " AYR", True),
        (" ", None, True),
        ("a\t", "a", False),
        ("Zoë", "Zoe", False),
        (None, "é", False),
    ]
    texts_df = create_df(
        spark, "one string, other string", [case[:2] for case in cases]
    )
    constant = lit("the same")

    result_df = texts_df.select(
        "*", equal_after_normalisation([col("one"), constant], [col("other"), constant])
    )

    assert collect_tuples(result_df) == cases
