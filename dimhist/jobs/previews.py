"""Dry runs that preview the nightly merges and validate their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhist.jobs.model import (
    CONTACT_SPEC,
    CUSTOMER_SPEC,
    NIGHTLY_RUN_TIME,
    read_input,
    prepare_warehouse,
)
from dimhist.operators import checks, merge, preview


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged customer as NEW, CHANGED or NO_CHANGE.

    The action is returned with the customer's latest staged row, which a new version would contain.
    """
    return merge.classify(*_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged customers per action, to size a merge before running it."""
    return merge.summarise(classify_changes(spark, data_dir))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending attribute changes per customer, with old and new values.

    Use this to investigate a merge that is larger than expected. New customers are excluded.
    """
    return preview.find_pending_changes(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC
    )


def cosmetic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose only changes are in case, whitespace, Unicode form or empty strings.

    A high count means that the source has changed its formatting and should be cleaned first.
    """
    return preview.find_cosmetic_changes(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC
    )


def change_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers for whom legacy change detection gives a false negative or false positive.

    This shows the impact of switching a dimension to the null-safe rule.
    """
    return preview.find_rule_mismatches(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC
    )


def expire_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing dimension rows, with outdated versions closed as in the merge."""
    return merge.expire_current(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the merge would insert for new and changed customers."""
    return merge.open_versions(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )


def merge_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that the merge would close and insert, for incremental replication."""
    changes = merge.change_set(
        *_read_dimension_and_batch(spark, data_dir), CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )
    table = prepare_warehouse(spark, data_dir).table("dim_customers_changes")
    table.create_from(changes)
    return table.read()


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active contacts absent from the extract, which closing missing keys would expire.

    Review these before treating an extract as a full snapshot.
    """
    dimension = read_input(spark, data_dir, "dim_contacts")
    extract = read_input(spark, data_dir, "stg_contacts")
    return preview.find_missing_keys(dimension, extract, CONTACT_SPEC)


def merge_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each merge precondition in the raw batch and the dimension.

    Unlike a merge, which fails on the first violation, this reports all of them.
    """
    dimension = read_input(spark, data_dir, "dim_customers")
    raw_batch = read_input(spark, data_dir, "raw_customers")
    return checks.input_check_report(
        dimension, raw_batch, CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )


def _read_dimension_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dimension = read_input(spark, data_dir, "dim_customers")
    return dimension, read_input(spark, data_dir, "stg_customers")
