"""Tests for atomic merges between stored tables, which report a status or raise an error."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType
from dimhist.jobs.merges import merge_concurrent_writers
from dimhist.jobs.model import CUSTOMER_SPEC, read_input
from tests import brute_force
from tests.helpers import assert_same_rows, day, collect_dicts, collect_tuples
from tests.towns import (
    version,
)


def test_concurrent_writers_job_matches_sequential_merges(spark, dirty_dir):
    dimension_rows, staging_rows, feed_rows = (
        collect_dicts(read_input(spark, str(dirty_dir), name).drop("loaded_at"))
        for name in ("dim_customers", "stg_customers", "customer_feed")
    )
    expected_after_first = brute_force.reference_merge(
        dimension_rows, staging_rows, CUSTOMER_SPEC, day(0)
    )
    expected_after_second = brute_force.reference_merge(
        expected_after_first, feed_rows, CUSTOMER_SPEC, day(1)
    )

    commit_log_df = merge_concurrent_writers(spark, str(dirty_dir))

    assert_same_rows(
        commit_log_df.select("version", "attempts", "total_rows"),
        [(2, 1, len(expected_after_first)), (3, 2, len(expected_after_second))],
    )
    assert all(
        row["stored_versions"] >= row["inserted_rows"] > 0
        for row in collect_dicts(commit_log_df)
    )
