"""Streaming jobs over the customer feed and orders. Each processes the available data, then stops.

Given a ``warehouse_dir``, a job stores its tables and checkpoint there, and the next call resumes
from that checkpoint, even after an interruption. Without one it starts from scratch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimhist.jobs.model import (
    CUSTOMER_SPEC,
    FEED_SCHEMA,
    ORDERS_SCHEMA,
    CUSTOMER_POSTAL_SPEC,
    get_input_path,
    read_input,
    prepare_warehouse,
)
from dimhist.operators.lookup import Lookup
from dimhist.settings import FILES_PER_DELIVERY
from dimhist.sources.table import Warehouse
from dimhist.streaming.deliveries import MicroBatch, read_stream, start_stream
from dimhist.streaming.enrichment import DailyTotalsSink
from dimhist.streaming.history import HistorySink
from dimhist.streaming.latest import LatestRowSink
from dimhist.streaming.monitor import FeedMonitorSink

_STREAM_SCHEMAS = {"customer_feed": FEED_SCHEMA, "customer_orders": ORDERS_SCHEMA}


def stream_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a customer dimension from the feed, tracking name and postal address.

    The result matches merging complete batches in order, regardless of how their rows arrive.
    """
    warehouse = prepare_warehouse(spark, data_dir, path=warehouse_dir)
    journal = warehouse.table("customer_journal")
    target = warehouse.table("dim_customers")
    sink = HistorySink(journal, target, CUSTOMER_POSTAL_SPEC, batch_column="loaded_at")
    _run_stream_to_completion(warehouse, data_dir, "customer_feed", sink)
    return target.read()


def stream_latest_per_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest source row per customer. Late-arriving rows never overwrite newer ones."""
    warehouse = prepare_warehouse(spark, data_dir, path=warehouse_dir)
    target = warehouse.table("latest_customers")
    sink = LatestRowSink(
        target, CUSTOMER_SPEC.keys, order_by=["last_updated_at", "loaded_at"]
    )
    _run_stream_to_completion(warehouse, data_dir, "customer_feed", sink)
    return target.read()


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the feed's rows, distinct edits and late arrivals per event-time hour.

    A row is late if loaded over 24 hours after its edit. Duplicates count as rows but not as edits.
    """
    warehouse = prepare_warehouse(spark, data_dir, path=warehouse_dir)
    seen_edits = warehouse.table("seen_edits")
    totals = warehouse.table("feed_hours")
    sink = FeedMonitorSink(
        seen_edits, totals, edit_time="last_updated_at", load_time="loaded_at"
    )
    _run_stream_to_completion(warehouse, data_dir, "customer_feed", sink)
    return totals.read()


def stream_order_enrichment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily order totals by the customer's state as of the order time.

    Orders with no valid customer version are written to a separate table.
    """
    warehouse = prepare_warehouse(spark, data_dir, path=warehouse_dir)
    totals = warehouse.table("daily_revenue")
    unmatched = warehouse.table("unmatched_orders")
    state_lookup = Lookup.of(
        read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC, ["state"]
    )
    sink = DailyTotalsSink(
        totals, unmatched, state_lookup.stored(), time="ordered_at", amount="amount"
    )
    _run_stream_to_completion(warehouse, data_dir, "customer_orders", sink)
    return totals.read().toDF("order_date", "state", "orders", "revenue")


def _run_stream_to_completion(
    warehouse: Warehouse,
    data_dir: str,
    input_name: str,
    sink: Callable[[MicroBatch], None],
) -> None:
    path = get_input_path(data_dir, input_name)
    schema = _STREAM_SCHEMAS[input_name]
    stream = read_stream(
        warehouse.spark, path, schema, FILES_PER_DELIVERY.of(warehouse.spark)
    )
    start_stream(
        stream, sink, f"{warehouse.path}/checkpoints/{input_name}"
    ).awaitTermination()
