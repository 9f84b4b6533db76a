"""Tests for sketch error bounds and the risk model's ranking quality on held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from dimhist.jobs import JOBS
from dimhist.jobs.model import CUSTOMER_SPEC, read_input
from dimhist.operators.change_risk import predict_change_risk
from dimhist.operators.sketches import find_heavy_hitters
from tests.helpers import assert_same_rows, day, create_df, collect_tuples
from tests.towns import DIMENSION_SCHEMA, TOWNS_SPEC, version

CUTOFF = datetime(2024, 4, 1)
HORIZON = datetime(2024, 7, 1)


@pytest.fixture(params=["sf0.1", "dirty_dir", "empty_dir"])
def data_dir(request, data_root):
    is_sample = request.param.startswith("sf")
    return str(
        data_root / request.param
        if is_sample
        else request.getfixturevalue(request.param)
    )


def rows_per_key_and_batch(spark, data_dir):
    batch_counts = defaultdict(Counter)
    feed_df = read_input(spark, data_dir, "customer_feed")
    for loaded_at, key in collect_tuples(feed_df.select("loaded_at", "customer_id")):
        batch_counts[loaded_at][key] += 1
    return batch_counts


def test_approx_key_counts_are_within_error_bounds(spark, data_dir):
    batch_counts = rows_per_key_and_batch(spark, data_dir)
    seen_keys = set()

    estimates = sorted(collect_tuples(JOBS["approx_batch_key_counts"](spark, data_dir)))

    assert [row[0] for row in estimates] == sorted(batch_counts)
    for loaded_at, source_rows, batch_keys, cumulative_keys in estimates:
        seen_keys.update(batch_counts[loaded_at])
        assert source_rows == batch_counts[loaded_at].total()
        assert batch_keys == pytest.approx(len(batch_counts[loaded_at]), rel=0.05)
        assert cumulative_keys == pytest.approx(len(seen_keys), rel=0.05)


def test_approx_hot_keys_are_within_error_bounds(spark, data_dir):
    batch_counts = rows_per_key_and_batch(spark, data_dir)

    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(JOBS["approx_hot_keys"](spark, data_dir))
    }

    for loaded_at, key_counts in batch_counts.items():
        total = key_counts.total()
        assert all(
            (loaded_at, key) in estimates
            for key in key_counts
            if key_counts[key] >= 0.01 * total
        )
    for (loaded_at, key), (batch_rows, est_rows) in estimates.items():
        assert batch_rows == batch_counts[loaded_at].total()
        assert batch_counts[loaded_at][key] >= 0.005 * batch_rows
        assert est_rows == pytest.approx(
            batch_counts[loaded_at][key], abs=0.005 * batch_rows
        )


def test_finds_heavy_hitters_at_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    key = when(row_id % 100 < 40, row_id % 100).otherwise(row_id + 100).cast("string")
    feed_df = spark.range(500_000).select(key.alias("key"), lit(1).alias("batch"))

    heavy_hitters = dict(
        collect_tuples(
            find_heavy_hitters(feed_df, "key", "batch", share=0.01).select(
                "key", "est_rows"
            )
        )
    )

    assert heavy_hitters == {
        str(key): pytest.approx(5000, abs=500) for key in range(40)
    }


def test_approx_lifetime_quantiles_are_within_error_bounds(spark, data_dir):
    lifetimes = defaultdict(list)
    dimension_df = read_input(spark, data_dir, "dim_customers")
    for state, start, end, is_current in collect_tuples(
        dimension_df.select("state", *CUSTOMER_SPEC.validity)
    ):
        if is_current is False and start and end and end > start:
            lifetimes["UNKNOWN" if state is None else state].append(
                (end - start) / timedelta(1)
            )

    estimates = collect_tuples(JOBS["approx_version_lifetimes"](spark, data_dir))

    assert sorted(row[0] for row in estimates) == sorted(lifetimes)
    for state, version_count, *quantiles in estimates:
        days = sorted(round(value, 8) for value in lifetimes[state])
        assert version_count == len(days)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(days, round(value, 8))
            upper_rank = bisect_right(days, round(value, 8))
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.01) * version_count
            assert upper_rank >= (probability - 0.01) * version_count


def compute_roc_auc(scores: dict, labels: dict) -> float:
    """Return the probability that a changed key outscores an unchanged one; ties count as half."""
    negative_scores = sorted(score for key, score in scores.items() if not labels[key])
    positive_ranks = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for key, score in scores.items()
        if labels[key]
    ]
    return sum(positive_ranks) / len(positive_ranks) / len(negative_scores)


def test_risk_model_matches_version_count_baseline_on_next_quarter(spark, data_dir):
    starts_by_key = defaultdict(set)
    dimension_df = read_input(spark, data_dir, "dim_customers")
    for key, start in collect_tuples(
        dimension_df.select("customer_id", "valid_from").dropna()
    ):
        starts_by_key[key].add(start)
    cohort = {key: times for key, times in starts_by_key.items() if min(times) < CUTOFF}
    labels = {
        key: any(CUTOFF <= time < HORIZON for time in cohort[key]) for key in cohort
    }

    predictions = collect_tuples(JOBS["change_risk_model"](spark, data_dir))

    assert_same_rows([row[:2] for row in predictions], labels.items())
    scores = {key: score for key, _, score in predictions}
    assert all(0 <= score <= 1 for score in scores.values())
    if len(cohort) > 1000:
        version_counts = {
            key: sum(time < CUTOFF for time in cohort[key]) for key in cohort
        }
        assert (
            compute_roc_auc(scores, labels)
            > compute_roc_auc(version_counts, labels) - 0.01
            > 0.5
        )


def test_risk_model_learns_from_recency_when_version_counts_are_equal(spark):
    rng = Random(0)
    rows = [("undated", "Ayr", None, None, None, None)]
    for key in range(400):
        if key % 2:
            starts = [-900, -800, -700, -600, *[40] * (rng.random() < 0.05)]
        else:
            starts = [-900, -200, -120, -30, *[40] * (rng.random() < 0.95)]
        rows += [version(str(key), None, start) for start in starts * 2]

    predictions = collect_tuples(
        predict_change_risk(
            create_df(spark, DIMENSION_SCHEMA, rows), TOWNS_SPEC, day(0)
        )
    )

    scores = {row[0]: row[2] for row in predictions}
    labels = {row[0]: row[1] for row in predictions}
    assert len(predictions) == 400
    assert compute_roc_auc(scores, labels) > 0.9


def test_risk_scores_have_no_future_data_leakage(spark, dirty_dir):
    dimension_df = read_input(spark, str(dirty_dir), "dim_customers")
    pre_cutoff_df = dimension_df.filter(f"valid_from < '{CUTOFF}'").select(
        "customer_id", "valid_from"
    )

    full_history_scores, pre_cutoff_scores = (
        dict(
            collect_tuples(
                predict_change_risk(df, CUSTOMER_SPEC, CUTOFF).drop("changed")
            )
        )
        for df in (dimension_df, pre_cutoff_df)
    )

    assert full_history_scores == pytest.approx(pre_cutoff_scores)


def test_risk_model_scores_history_without_changes(spark):
    dimension_df = create_df(
        spark,
        DIMENSION_SCHEMA,
        [version("old", "Ayr", -400), version("new", "Ayr", 80)],
    )

    predictions = collect_tuples(predict_change_risk(dimension_df, TOWNS_SPEC, day(91)))

    assert len(predictions) == 2
    assert all(not changed and 0 < score < 0.5 for _, changed, score in predictions)
