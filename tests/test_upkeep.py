"""Tests that maintenance operations on stored dimensions are lossless and idempotent."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import TimestampNTZType
from dimhist.functions.periods import mark_open_versions
from dimhist.operators.integrity import audit, collapse, repair
from dimhist.operators.upkeep import convert_layout
from tests.helpers import assert_same_rows, day, create_df, stop, collect_tuples
from tests.towns import DIMENSION_SCHEMA, HIGH_DATE, TOWNS_SPEC, version


def test_audit_repair_and_collapse_treat_high_dates_as_null_end_dates(spark):
    high_date_spec = replace(TOWNS_SPEC, high_date=HIGH_DATE)

    def create_history_df(*rows):
        return mark_open_versions(
            create_df(spark, DIMENSION_SCHEMA, rows), high_date_spec
        )

    multiple_open_df = create_history_df(version("a", "Ayr", 0), version("a", "Ayr", 1))

    assert_same_rows(
        audit(multiple_open_df, high_date_spec),
        [("a", "SEVERAL_OPEN"), ("a", "OVERLAP")],
    )
    repaired_df = create_history_df(version("a", "Ayr", 0, 1), version("a", "Ayr", 1))
    assert_same_rows(repair(multiple_open_df, high_date_spec), repaired_df)
    assert_same_rows(
        collapse(repaired_df, high_date_spec).drop("fused_rows"),
        create_history_df(version("a", "Ayr", 0)),
    )


def test_convert_layout_replaces_all_high_dates_with_null(spark):
    high_date = datetime.fromisoformat(HIGH_DATE)
    current_flags = (True, False, None)
    rows = [
        ("a", "Ayr", None, day(0), valid_to, is_current)
        for valid_to in (high_date, day(1))
        for is_current in current_flags
    ]
    high_date_spec = replace(TOWNS_SPEC, high_date=HIGH_DATE)

    converted_df = convert_layout(
        create_df(spark, DIMENSION_SCHEMA, rows),
        high_date_spec,
        TOWNS_SPEC,
        TimestampNTZType(),
    )

    expected_rows = [(None, True)] * 2 + [(None, False)] * 2 + [(day(1), False)] * 2
    assert_same_rows(converted_df.select("valid_to", "is_current"), expected_rows)
