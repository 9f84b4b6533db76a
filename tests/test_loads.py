"""Tests that multi-step loads produce the same tables regardless of where they are interrupted."""

from datetime import datetime
from itertools import count

import pytest
from dimhist.jobs import JOBS
from dimhist.jobs.model import get_input_path, read_input
from tests.helpers import assert_same_rows, day, create_df, stop, collect_tuples
from tests.towns import version


def test_merge_batch_sequence_returns_sorted_rows(strained_spark, dirty_dir):
    dimension_df = JOBS["merge_batch_sequence"](strained_spark, str(dirty_dir))

    sort_keys = collect_tuples(dimension_df.select("customer_id", "valid_from"))
    assert sort_keys == sorted(sort_keys) != []


def test_persistent_row_count_drop_is_merged_and_flagged_once(
    spark, dirty_dir, tmp_path, caplog
):
    schema = read_input(
        spark, str(dirty_dir), "product_snapshots"
    ).schema.simpleString()
    snapshot_sizes = {
        datetime(2024, 7, day_of_month): size
        for day_of_month, size in enumerate([100, 85, 85, 85], 1)
    }
    rows = [
        (id, f"day {ts.day}", *[None] * 6, ts)
        for ts in snapshot_sizes
        for id in range(snapshot_sizes[ts])
    ]
    create_df(spark, schema, rows).write.parquet(
        get_input_path(str(tmp_path), "product_snapshots")
    )

    history_df = JOBS["merge_guarded_extracts"](spark, str(tmp_path))

    active_df = history_df.filter("is_active").select("product_id", "product_name")
    assert_same_rows(active_df, [(id, "day 4") for id in range(85)])
    flagged_df = history_df.filter("closed_by_suspect").select("valid_to").distinct()
    assert collect_tuples(flagged_df) == [(datetime(2024, 7, 2),)]
    assert caplog.text.count("is suspect") == 1


def test_dirty_history_without_corrections_restates_no_orders(
    spark, dirty_dir, empty_dir, tmp_path
):
    input_dirs = {
        "dim_customers": dirty_dir,
        "customer_orders": dirty_dir,
        "stg_customers": empty_dir,
    }
    for name, input_dir in input_dirs.items():
        (tmp_path / f"{name}.parquet").symlink_to(input_dir / f"{name}.parquet")

    assert JOBS["orders_restated_by_corrections"](spark, str(tmp_path)).isEmpty()
