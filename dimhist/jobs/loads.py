"""Multi-step load jobs: staging, batch sequences and the nightly run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhist.columns import get_column_type
from dimhist.functions.times import time_literal
from dimhist.jobs.model import (
    CONTACT_SPEC,
    CONTACTS_RUN_TIME,
    CUSTOMER_CDC_SPEC,
    CUSTOMER_SPEC,
    DIMENSION_SCHEMA,
    NIGHTLY_RUN_TIME,
    PRODUCT_SPEC,
    STAGING_SCHEMA,
    SUBSCRIPTION_SPEC,
    read_input,
    prepare_warehouse,
)
from dimhist.operators.rebuild import history_from_extracts
from dimhist.plans.backlog import Backlog
from dimhist.plans.facts import FactLoad
from dimhist.plans.merge import merge_many, merge_tables
from dimhist.plans.runs import build_merge_log, read_merge_history
from dimhist.plans.staging import reload_staging
from dimhist.sources.table import Warehouse

logger = logging.getLogger(__name__)

# Source table, target table, merge spec and run time for each nightly merge.
NIGHTLY_MERGES = (
    ("stg_customers", "dim_customers", CUSTOMER_SPEC, NIGHTLY_RUN_TIME),
    ("stg_subscriptions", "dim_subscriptions", SUBSCRIPTION_SPEC, NIGHTLY_RUN_TIME),
    ("stg_contacts", "dim_contacts", CONTACT_SPEC, CONTACTS_RUN_TIME),
)

_KEY_COUNTS = ("new_keys", "changed_keys", "unchanged_keys")


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the staging table from the raw customer data and return every input row.

    Rows with a null customer ID or an unparseable timestamp are quarantined instead of failing
    the load. They are included in the result with their ``reject_reason``.
    """
    return _stage_raw_customers(prepare_warehouse(spark, data_dir), data_dir)


def raw_to_dimension_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and stage the raw customer data, then merge it into the customer dimension.

    Rejected rows are quarantined. Every step is idempotent, so an interrupted load can be rerun
    on the same ``warehouse_dir`` without cleanup.
    """
    warehouse = prepare_warehouse(spark, data_dir, "dim_customers", path=warehouse_dir)
    _stage_raw_customers(warehouse, data_dir)
    merge_tables(
        warehouse, "stg_customers", "dim_customers", CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )
    return warehouse.table("dim_customers").read()


def nightly_dimension_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers, subscriptions and contacts, and return each merge's status and key counts.

    If any merge fails, the run fails. A rerun adds no versions to the dimensions that succeeded.
    """
    table_names = (
        name for source, target, *_ in NIGHTLY_MERGES for name in (source, target)
    )
    results = merge_many(
        prepare_warehouse(spark, data_dir, *table_names), NIGHTLY_MERGES
    )
    return build_merge_log(spark, results).select("target", "status", *_KEY_COUNTS)


def merge_batch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from scratch by staging and merging the feed batch by batch.

    Each batch uses its ``loaded_at`` as the run time and is committed before the next is staged.
    Returns the final dimension ordered by ``customer_id`` and ``valid_from``.
    """
    backlog = _customer_backlog(prepare_warehouse(spark, data_dir, "customer_feed"))
    backlog.run()
    return backlog.target.read().orderBy("customer_id", "valid_from")


def published_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one dimension snapshot per feed batch and log the metrics of each run.

    The log is built from the commit history, so it is always consistent with the snapshots.
    """
    warehouse = prepare_warehouse(spark, data_dir, "customer_feed")
    backlog = _customer_backlog(warehouse)
    backlog.run()
    log_df = build_merge_log(
        spark, read_merge_history(backlog.target)
    ).withColumnRenamed("run_at", "loaded_at")
    log_table = warehouse.table("dim_customers_log")
    log_table.create_from(log_df)
    return log_table.read().select(
        "loaded_at", "source_rows", *_KEY_COUNTS, "total_rows", "open_rows"
    )


def merge_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the existing dimension, simulating a crash and restart midway.

    The first run stops at the worst point, after a batch is written but before it is committed.
    The second resumes from persisted state only and yields the same result as an uninterrupted run.
    """
    warehouse = prepare_warehouse(spark, data_dir, "customer_feed", "dim_customers")
    interrupted_backlog = _customer_backlog(warehouse)
    batches = interrupted_backlog.pending()
    for batch_index, batch in enumerate(batches):
        prepared_merge = interrupted_backlog.prepare(batch)
        if batch_index == len(batches) // 2:
            break
        prepared_merge.commit()

    restarted_backlog = _customer_backlog(Warehouse(spark, warehouse.path))
    restarted_backlog.run()
    return restarted_backlog.target.read()


def merge_backlog_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire feed into the existing dimension in one pass, keeping every version.

    The result matches a batch-by-batch merge, but the open rows are read only once.
    """
    backlog = _customer_backlog(
        prepare_warehouse(spark, data_dir, "customer_feed", "dim_customers")
    )
    backlog.run_at_once()
    return backlog.target.read()


def merge_snapshot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history from daily full extracts, tracking deletes and reinserts.

    A product missing from an extract is closed, and gets a new version if it reappears.
    """
    extracts_df = read_input(spark, data_dir, "product_snapshots")
    target = prepare_warehouse(spark, data_dir).table("dim_products")
    target.create_from(
        history_from_extracts(extracts_df, PRODUCT_SPEC, "snapshot_at"),
        PRODUCT_SPEC.flag,
    )
    return target.read()


def merge_guarded_extracts(
    spark: SparkSession, data_dir: str, max_shrinkage: float = 0.1
) -> DataFrame:
    """Merge the product extracts in order and flag versions closed by a possibly truncated one.

    An extract is suspect if it reduces the open row count by more than ``max_shrinkage``. It is
    still merged, since the drop may be legitimate. A warning is logged, and the versions it
    closed are flagged with ``closed_by_suspect`` for manual review.
    """
    warehouse = prepare_warehouse(spark, data_dir, "product_snapshots")
    extracts, staging, target = map(
        warehouse.table, ["product_snapshots", "stg_products", "dim_products"]
    )
    staging_schema = extracts.read().drop("snapshot_at").schema
    staging.create(staging_schema)
    target.create(PRODUCT_SPEC.dimension_schema(staging_schema))
    runs = Backlog(extracts, staging, target, PRODUCT_SPEC, "snapshot_at").run()

    history_df, suspect_run_times = target.read(), []
    for run in runs:
        if run.counts.shrinks_by_more_than(max_shrinkage):
            logger.warning("The extract of %s is suspect: %s", run.run_at, run.counts)
            suspect_run_times.append(
                time_literal(run.run_at, get_column_type(history_df, PRODUCT_SPEC.end))
            )
    return history_df.withColumn(
        "closed_by_suspect", col(PRODUCT_SPEC.end).isin(suspect_run_times)
    )


def merge_delete_markers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge a CDC feed batch by batch; a delete marker closes a customer without a new version.

    Each batch is one commit that writes only the changed customers. A rerun on the same
    ``warehouse_dir`` merges only the batches that have arrived since the last run.
    """
    warehouse = prepare_warehouse(
        spark, data_dir, "customer_changes", path=warehouse_dir
    )
    feed, staging, target = map(
        warehouse.table, ["customer_changes", "stg_customer_changes", "dim_customers"]
    )
    staging.ensure(feed.read().drop("loaded_at").schema)
    if not target.version():
        target.create_from(
            read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC.flag
        )
    Backlog(feed, staging, target, CUSTOMER_CDC_SPEC, "loaded_at").run()
    return target.read()


def order_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders into a fact table that references customer versions by surrogate key.

    Unknown customers are first added as inferred members. ``resolution`` marks each order as
    MATCHED, INFERRED or UNRESOLVED. Reruns on the same ``warehouse_dir`` are idempotent.
    """
    warehouse = prepare_warehouse(spark, data_dir, path=warehouse_dir)
    table_names = "customer_version_keys", "dim_customers_numbered", "fact_orders"
    fact_load = FactLoad(*map(warehouse.table, table_names), CUSTOMER_SPEC)
    orders_df = read_input(spark, data_dir, "customer_orders")
    fact_load.run(
        read_input(spark, data_dir, "dim_customers"),
        orders_df,
        "ordered_at",
        NIGHTLY_RUN_TIME,
    )
    return fact_load.target.read()


def _stage_raw_customers(warehouse: Warehouse, data_dir: str) -> DataFrame:
    staging = warehouse.table("stg_customers")
    staging.ensure(STAGING_SCHEMA)
    raw_df = read_input(warehouse.spark, data_dir, "raw_customers")
    return reload_staging(
        raw_df, staging, warehouse.table("rejected_customers"), CUSTOMER_SPEC.keys
    )


def _customer_backlog(warehouse: Warehouse) -> Backlog:
    staging = warehouse.table("stg_customers")
    target = warehouse.table("dim_customers")
    staging.ensure(STAGING_SCHEMA)
    target.ensure(DIMENSION_SCHEMA)
    return Backlog(
        warehouse.table("customer_feed"), staging, target, CUSTOMER_SPEC, "loaded_at"
    )
