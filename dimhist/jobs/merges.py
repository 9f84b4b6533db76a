"""Merge jobs, one per SCD Type 2 merge variant. Each runs on its own copy of the dimension."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dimhist.errors import MergeError, RepeatedKeysError
from dimhist.functions.times import column_to_micros, parse_time, micros_to_datetime
from dimhist.jobs.model import (
    CONTACT_SPEC,
    CONTACTS_RUN_TIME,
    CUSTOMER_SPEC,
    DIMENSION_SCHEMA,
    NIGHTLY_RUN_TIME,
    CUSTOMER_POSTAL_SPEC,
    SUBSCRIPTION_SPEC,
    read_input,
    prepare_warehouse,
)
from dimhist.operators.checks import find_duplicate_keys
from dimhist.parallel import run_concurrently
from dimhist.plans.merge import Merge, merge_by_name, merge_tables, reporting_errors
from dimhist.plans.runs import build_merge_log
from dimhist.sources.scratch import scratch_path
from dimhist.sources.views import scratch_database
from dimhist.spec import ChangeRule, Duplicates, MergeSpec

_ROWS_BY_STATE = """
    SELECT :read_no AS read_no, coalesce(state, 'UNKNOWN') AS state, count(*) AS total_rows,
           count_if(is_current) AS open_rows,
           count(DISTINCT if(is_current, customer_id, NULL)) AS open_customers
    FROM IDENTIFIER(:dimension) GROUP BY coalesce(state, 'UNKNOWN')"""


def merge_null_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged customers, closing changed versions and inserting new ones with a null end time.

    This is the nightly load. It uses the latest staged row per customer, leaves customers missing
    from the batch open, and returns the full dimension.
    """
    return _run_merge(spark, data_dir, "customers", CUSTOMER_SPEC)


def merge_untracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers, tracking name and postal address; email is stored but not tracked.

    This keeps a volatile column from bloating the history. Existing rows keep their email.
    """
    return _run_merge(spark, data_dir, "customers", CUSTOMER_POSTAL_SPEC)


def merge_no_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers without an ordering column, ranking duplicates by attribute values alone.

    Intended for sources with unreliable timestamps. Deduplication is deterministic.
    """
    return _run_merge(
        spark, data_dir, "customers", replace(CUSTOMER_SPEC, order_by=None)
    )


def merge_literal_null_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers using the legacy change rule, for compatibility with histories built with it.

    That rule ignores changes to and from null, and creates a version whenever both sides are null.
    """
    return _run_merge(
        spark,
        data_dir,
        "customers",
        replace(CUSTOMER_SPEC, change_rule=ChangeRule.LEGACY),
    )


def merge_carry_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers with schema evolution, adding source columns missing from the dimension.

    Here that adds ``last_updated_at``, which is null for all existing versions.
    """
    return _run_merge(
        spark, data_dir, "customers", replace(CUSTOMER_SPEC, add_new_columns=True)
    )


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subscriptions on the composite key of customer and product, copying shared columns.

    The source's own ``is_current`` is ignored. Columns missing from the source are null in new rows.
    """
    return _run_merge(spark, data_dir, "subscriptions", SUBSCRIPTION_SPEC)


def merge_high_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact extract into a dimension whose open versions end at a high date.

    The extract must have one row per customer. Only address and phone number are tracked.
    """
    return _run_merge(spark, data_dir, "contacts", CONTACT_SPEC, CONTACTS_RUN_TIME)


def merge_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact extract and close the contacts that are missing from it.

    Afterwards the open contacts match the source exactly. No rows are physically deleted.
    """
    return _run_merge(
        spark,
        data_dir,
        "contacts",
        replace(CONTACT_SPEC, close_missing=True),
        CONTACTS_RUN_TIME,
    )


def merge_refresh_untracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact extract and update the email in place on versions that stay open.

    Email is untracked, so it would otherwise keep its value from the last tracked change.
    """
    return _run_merge(
        spark,
        data_dir,
        "contacts",
        replace(CONTACT_SPEC, refreshed="email"),
        CONTACTS_RUN_TIME,
    )


def merge_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty customer dimension and load the first staged batch into it."""
    warehouse = prepare_warehouse(spark, data_dir, "stg_customers")
    target = warehouse.table("dim_customers")
    target.create(DIMENSION_SCHEMA)
    merge_tables(
        warehouse, "stg_customers", target.name, CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )
    return target.read()


def merge_reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a merge that requires one row per customer, and return any duplicate keys.

    A rejected merge is logged and leaves the dimension unchanged. Each key is returned with its
    counts of source rows, distinct source rows and open rows.
    """
    warehouse = prepare_warehouse(spark, data_dir, "stg_customers", "dim_customers")
    source = warehouse.table("stg_customers")
    target = warehouse.table("dim_customers")
    strict_spec = replace(CUSTOMER_SPEC, duplicates=Duplicates.REFUSE)
    try:
        merge_tables(warehouse, source.name, target.name, strict_spec, NIGHTLY_RUN_TIME)
    except MergeError as error:
        if not isinstance(error.__cause__, RepeatedKeysError):
            raise
    return find_duplicate_keys(target.read(), source.read(), strict_spec)


def merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch twice, an hour apart, and return counts showing the merge is idempotent."""
    warehouse = prepare_warehouse(spark, data_dir, "stg_customers", "dim_customers")
    initial_version = warehouse.table("dim_customers").version()
    run_times = [
        parse_time(NIGHTLY_RUN_TIME) + timedelta(hours=hours) for hours in (0, 1)
    ]
    results = [
        merge_tables(
            warehouse, "stg_customers", "dim_customers", CUSTOMER_SPEC, run_time
        )
        for run_time in run_times
    ]
    return build_merge_log(spark, results).select(
        (col("version") - initial_version).cast("int").alias("run_no"),
        "new_keys",
        "changed_keys",
        "unchanged_keys",
        "total_rows",
        "open_rows",
    )


def merge_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the nightly batch and a backfill of the entire feed into the dimension concurrently.

    Both writers start from the same snapshot. The nightly merge commits first; the backfill hits
    a commit conflict and retries against the new snapshot. Returns one row per writer with its
    attempts, published version, counts and ``stored_versions``, the number of rows in the final
    dimension that start at its run time.
    """
    target = prepare_warehouse(spark, data_dir, "dim_customers").table("dim_customers")
    feed_df = read_input(spark, data_dir, "customer_feed")
    last_load_micros = feed_df.agg(
        F.max(column_to_micros(feed_df, "loaded_at"))
    ).first()[0]
    backfill_run_time = (
        NIGHTLY_RUN_TIME
        if last_load_micros is None
        else micros_to_datetime(last_load_micros)
    )
    merges = [
        Merge(
            read_input(spark, data_dir, "stg_customers"),
            target,
            CUSTOMER_SPEC,
            NIGHTLY_RUN_TIME,
        ),
        Merge(feed_df, target, CUSTOMER_SPEC, backfill_run_time),
    ]
    merges.sort(key=lambda merge: parse_time(merge.run_time))
    with reporting_errors(target.name):
        prepared_merges = run_concurrently(spark, [merge.prepare for merge in merges])
        log_df = build_merge_log(
            spark, [merge.commit(retries=1) for merge in prepared_merges]
        )
    versions_by_run = target.read().groupBy(col("valid_from").alias("run_at"))
    version_counts_df = versions_by_run.agg(count("*").alias("stored_versions"))
    return log_df.join(version_counts_df, "run_at", "left").fillna(
        {"stored_versions": 0}
    )


def publish_dimension_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tables by catalog name and query the dimension from another session in plain SQL.

    The reader session uses only the catalog name. It counts rows, open rows and open customers by
    state before the merge (``read_no`` 1) and after it (2).
    """
    warehouse = prepare_warehouse(spark, data_dir, "stg_customers", "dim_customers")
    reader_session = spark.newSession()
    counts_path = scratch_path(spark, "reads")
    with scratch_database(spark) as database:
        source = f"{database}.stg_customers"
        target = f"{database}.dim_customers"
        warehouse.table("stg_customers").publish(source)
        warehouse.table("dim_customers").publish(target)

        def append_state_counts(read_no: int) -> None:
            counts_df = reader_session.sql(
                _ROWS_BY_STATE, {"read_no": read_no, "dimension": target}
            )
            counts_df.write.parquet(counts_path, mode="append")

        append_state_counts(1)
        merge_by_name(spark, source, target, CUSTOMER_SPEC, NIGHTLY_RUN_TIME)
        append_state_counts(2)
    return spark.read.parquet(counts_path)


def _run_merge(
    spark: SparkSession,
    data_dir: str,
    subject: str,
    spec: MergeSpec,
    run_time: str = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Merge ``stg_<subject>`` into ``dim_<subject>`` and return the updated dimension."""
    source = f"stg_{subject}"
    target = f"dim_{subject}"
    warehouse = prepare_warehouse(spark, data_dir, source, target)
    merge_tables(warehouse, source, target, spec, run_time)
    return warehouse.table(target).read()
