"""Profiling jobs for the customer feed: latest records, ties, late data, cardinality and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dimhist.jobs.model import CUSTOMER_SPEC, STAGING_SCHEMA, read_input
from dimhist.operators import feed, sketches
from dimhist.operators.latest import latest_per_key


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch to the latest row per customer, with a count of its source rows.

    These are the rows that merging the batches would use.
    """
    feed_df = _read_feed(spark, data_dir).select("loaded_at", *STAGING_SCHEMA.names)
    aggregations = {"source_rows": count("*")}
    return latest_per_key(
        feed_df, ["customer_id", "loaded_at"], ["last_updated_at"], aggregations
    )


def ambiguous_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting rows tied on the latest update timestamp in a batch.

    The merge breaks these ties by comparing values, which may not be what the source intended.
    """
    return feed.find_ambiguous_records(
        _read_feed(spark, data_dir), CUSTOMER_SPEC, "loaded_at"
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows that overwrite newer data because versions are ordered by load time.

    If there are many, rebuild the history by source time or apply them as backdated corrections.
    """
    stale_df = feed.find_stale_updates(
        _read_feed(spark, data_dir), CUSTOMER_SPEC, "loaded_at"
    )
    return stale_df.withColumnRenamed("previous_batch", "previous_loaded_at")


def approx_batch_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct customer counts for sizing merges."""
    return sketches.estimate_key_counts(
        _read_feed(spark, data_dir), CUSTOMER_SPEC.keys, "loaded_at"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers that account for at least 1% of a batch.

    These usually indicate shared accounts or a source that is stuck in a loop.
    """
    return sketches.find_heavy_hitters(
        _read_feed(spark, data_dir), "customer_id", "loaded_at", share=0.01
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_feed")
