"""Maintenance jobs that audit, repair and convert the dimensions. Each works on its own copy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import TimestampNTZType, TimestampType

from dimhist.columns import union_by_name
from dimhist.functions.times import from_micros, column_to_micros
from dimhist.jobs.model import (
    ATTRIBUTES,
    CONTACT_SPEC,
    CUSTOMER_CDC_SPEC,
    CUSTOMER_SPEC,
    NIGHTLY_RUN_TIME,
    PII_COLUMNS,
    read_input,
    prepare_warehouse,
)
from dimhist.jobs.previews import merge_change_set
from dimhist.operators.integrity import audit
from dimhist.operators.joins import KeyTable, with_membership
from dimhist.operators.latest import latest_per_key
from dimhist.operators.rebuild import (
    build_bitemporal_history,
    history_from_observations,
)
from dimhist.operators.upkeep import convert_layout
from dimhist.plans import upkeep
from dimhist.plans.erasure import erase
from dimhist.plans.merge import merge_tables
from dimhist.sources.table import Table
from dimhist.spec import Layout


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List integrity issues per customer: multiple open versions, gaps, overlaps, bad flags, etc.

    Run it after failed loads and manual edits. Customers with a valid history are omitted.
    """
    return audit(read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC)


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dimension without overlaps, quarantining each dropped row with a reason.

    Afterwards a plain point-in-time join matches at most one version. Gaps are not filled.
    """
    warehouse = prepare_warehouse(spark, data_dir, "dim_customers")
    target = warehouse.table("dim_customers")
    upkeep.repair_table(
        target, warehouse.table("dim_customers_quarantine"), CUSTOMER_SPEC
    )
    return target.read()


def collapse_redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dimension by collapsing adjacent or overlapping versions with equal attributes.

    Returns the new dimension, with the number of input rows per version in ``fused_rows``.
    """
    return upkeep.collapse_table(
        _copy_customer_dimension(spark, data_dir), CUSTOMER_SPEC
    )


def restore_dimension_to_time(
    spark: SparkSession, data_dir: str, last_run: str = "2024-03-06 02:00:00"
) -> DataFrame:
    """Undo all merges after ``last_run``, using the dimension's own history.

    Unlike rolling back to a snapshot, this works for runs whose snapshots have expired.
    """
    target = _copy_customer_dimension(spark, data_dir)
    upkeep.restore_table(target, CUSTOMER_SPEC, last_run)
    return target.read()


def archive_closed_versions(
    spark: SparkSession, data_dir: str, closed_before: str = "2024-01-01"
) -> DataFrame:
    """Move old closed versions to a monthly archive and return the union of both tables.

    ``archive_month`` is null for rows that remain in the live table.
    """
    warehouse = prepare_warehouse(spark, data_dir, "dim_customers")
    live = warehouse.table("dim_customers")
    archive = warehouse.table("dim_customers_archive")
    upkeep.archive_closed(live, archive, CUSTOMER_SPEC, closed_before)
    return union_by_name(live.read(), archive.read())


def late_correction_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged rows into the history at their event time, splitting existing versions.

    A merge would stamp them with its run time. This records when the changes actually happened.
    """
    target = _copy_customer_dimension(spark, data_dir)
    corrections = read_input(spark, data_dir, "stg_customers")
    upkeep.insert_table_corrections(
        target, corrections, CUSTOMER_SPEC, "last_updated_at"
    )
    return target.read()


def inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return placeholder versions for customers that have orders but no version yet.

    This prevents orphaned orders. The first merge that loads the customer closes the placeholder.
    """
    target = _copy_customer_dimension(spark, data_dir)
    orders = read_input(spark, data_dir, "customer_orders")
    return upkeep.add_placeholders(
        target, orders, CUSTOMER_SPEC, "ordered_at", NIGHTLY_RUN_TIME
    )


def replica_from_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a replica of the dimension using only the nightly change set."""
    replica = _copy_customer_dimension(spark, data_dir)
    upkeep.replicate(replica, merge_change_set(spark, data_dir), CUSTOMER_SPEC)
    return replica.read()


def version_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to the customer versions before and after the nightly merge.

    The result maps each ``version_key`` to a customer, start time and attributes. Distinct versions
    get different keys even if they share a start time; exact duplicates share a key.
    """
    warehouse = prepare_warehouse(spark, data_dir, "stg_customers", "dim_customers")
    target = warehouse.table("dim_customers")
    key_map = warehouse.table("customer_version_keys")
    upkeep.issue_version_keys(target.read(), key_map, CUSTOMER_SPEC)
    merge_tables(
        warehouse, "stg_customers", target.name, CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )
    upkeep.issue_version_keys(target.read(), key_map, CUSTOMER_SPEC)
    return key_map.read()


def history_by_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the feed by event time, so late rows are ordered correctly.

    Rows without an event time fall back to their load time.
    """
    load_order_spec = replace(CUSTOMER_SPEC, order_by="loaded_at")
    history = history_from_observations(
        _read_edits_by_event_time(spark, data_dir), load_order_spec
    )
    return _publish_dimension(
        data_dir, "dim_customers_by_edit", history.drop("loaded_at"), CUSTOMER_SPEC
    )


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bitemporal history, using event time as valid time and load time as system time.

    Filtering on ``known_from`` and ``known_to`` reproduces the history before a late row arrived.
    """
    edits = _read_edits_by_event_time(spark, data_dir)
    target = prepare_warehouse(spark, data_dir).table("dim_customers_bitemporal")
    target.create_from(build_bitemporal_history(edits, CUSTOMER_SPEC, "loaded_at"))
    return target.read()


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase PII from both dimensions for customers whose latest CDC event is a delete.

    Keys, states and validity periods are preserved, so facts still join to their versions. Returns
    the union of both tables, with the table name in ``target``. Rerunning with the same
    ``warehouse_dir`` resumes an interrupted erasure.
    """
    order_by = ["loaded_at", *CUSTOMER_CDC_SPEC.ordering]
    delete_marker = CUSTOMER_CDC_SPEC.delete_marker
    changes = read_input(spark, data_dir, "customer_changes").select(
        "customer_id", *order_by, delete_marker
    )
    latest_changes = latest_per_key(changes, ["customer_id"], order_by)
    deleted_keys = KeyTable.of(
        latest_changes.filter(col(delete_marker)).select("customer_id")
    )

    warehouse = prepare_warehouse(
        spark, data_dir, "dim_customers", "dim_contacts", path=warehouse_dir
    )
    customers = warehouse.table("dim_customers")
    contacts = warehouse.table("dim_contacts")
    erase(
        [customers, contacts],
        deleted_keys,
        PII_COLUMNS,
        warehouse.table("erasure_receipt"),
    )

    contacts_df = contacts.read().withColumnRenamed(
        CONTACT_SPEC.flag, CUSTOMER_SPEC.flag
    )
    for name in (CONTACT_SPEC.start, CONTACT_SPEC.end):
        contacts_df = contacts_df.withColumn(
            name, from_micros(column_to_micros(contacts_df, name), TimestampNTZType())
        )
    combined_df = union_by_name(
        customers.read().withColumn("target", lit(customers.name)),
        contacts_df.withColumn("target", lit(contacts.name)),
    )
    columns = (
        "target",
        "customer_id",
        *ATTRIBUTES,
        "phone_number",
        *CUSTOMER_SPEC.validity,
    )
    return with_membership(combined_df.select(*columns), deleted_keys, "erased")


def convert_to_high_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension in the contact layout: high-date ends and TIMESTAMP columns."""
    dimension = read_input(spark, data_dir, "dim_customers")
    converted = convert_layout(dimension, CUSTOMER_SPEC, CONTACT_SPEC, TimestampType())
    return _publish_dimension(
        data_dir, "dim_customers_high_date", converted, CONTACT_SPEC
    )


def convert_to_null_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact dimension in the customer layout: null ends and TIMESTAMP_NTZ columns."""
    dimension = read_input(spark, data_dir, "dim_contacts")
    converted = convert_layout(
        dimension, CONTACT_SPEC, CUSTOMER_SPEC, TimestampNTZType()
    )
    return _publish_dimension(
        data_dir, "dim_contacts_null_end", converted, CUSTOMER_SPEC
    )


def _copy_customer_dimension(spark: SparkSession, data_dir: str) -> Table:
    return prepare_warehouse(spark, data_dir, "dim_customers").table("dim_customers")


def _read_edits_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_input(spark, data_dir, "customer_feed")
    edits = feed.withColumn("valid_from", coalesce("last_updated_at", "loaded_at"))
    return edits.drop("last_updated_at")


def _publish_dimension(
    data_dir: str, table_name: str, dimension: DataFrame, layout: Layout
) -> DataFrame:
    """Write a new dimension, partitioned by the current flag as merges expect, and read it back."""
    table = prepare_warehouse(dimension.sparkSession, data_dir).table(table_name)
    table.create_from(dimension, partition_by=layout.flag)
    return table.read()
