"""Dimension queries: current versions, point-in-time snapshots and as-of joins for orders."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from dimhist.functions.text import coalesce_unknown
from dimhist.functions.times import truncate_to_month
from dimhist.jobs.model import (
    ATTRIBUTES,
    CONTACT_SPEC,
    CUSTOMER_SPEC,
    HIGH_DATE,
    SUBSCRIPTION_SPEC,
    read_input,
)
from dimhist.operators.lookup import Lookup, look_up
from dimhist.operators.overlap import overlap_join
from dimhist.operators.point_in_time import (
    current_versions,
    diff_versions,
    versions_as_of,
)
from dimhist.operators.rebuild import insert_corrections
from dimhist.parallel import run_concurrently
from dimhist.sources.scratch import materialize


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current version per customer, even if failed runs have left several open.

    Keeps the version with the latest ``valid_from``; ``open_rows`` counts the open versions.
    """
    return current_versions(read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC)


def customers_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2024-03-07 02:00:00"
) -> DataFrame:
    """Return the version of each customer that was valid at ``instant``.

    Use this to reproduce a past report. It filters on validity periods and ignores current flags.
    """
    return versions_as_of(
        read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC, instant
    )


def dimension_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "2024-01-01",
    later: str = "2024-07-01",
) -> DataFrame:
    """Return the customers that were added, removed or changed between two points in time.

    Only the two snapshots are compared, so a change that was reverted in between is not reported.
    """
    return diff_versions(
        read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC, earlier, later
    )


def orders_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid at order time.

    Each order appears once, even if the history is inconsistent, with nulls if no version matches.
    """
    customer_lookup = Lookup.of(
        read_input(spark, data_dir, "dim_customers"), CUSTOMER_SPEC, ATTRIBUTES
    )
    orders_df = read_input(spark, data_dir, "customer_orders").drop("product_id")
    return look_up(orders_df, "ordered_at", customer_lookup)


def orders_star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's state, phone number and plan in three dimensions as of order time.

    Each value comes with its version's start time, which can be used to join the other attributes.
    """
    lookup_builders = (
        partial(
            Lookup.of, read_input(spark, data_dir, table), spec, [column], start_alias
        )
        for table, spec, column, start_alias in (
            ("dim_customers", CUSTOMER_SPEC, "state", "customer_from"),
            ("dim_contacts", CONTACT_SPEC, "phone_number", "contact_from"),
            ("dim_subscriptions", SUBSCRIPTION_SPEC, "plan_code", "subscription_from"),
        )
    )
    lookups = run_concurrently(spark, lookup_builders)
    enriched_df = look_up(
        read_input(spark, data_dir, "customer_orders"), "ordered_at", *lookups
    )
    return enriched_df.select(
        "order_id", *(name for lookup in lookups for name in lookup.columns)
    )


def revenue_by_state_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders and revenue by the customer's state at order time and current state.

    Roll up by ``state_then`` for revenue as booked, or by ``state_now`` for current territories.
    """
    customers_df = read_input(spark, data_dir, "dim_customers")
    as_of_lookup = _state_lookup(customers_df, "state_then")
    current_lookup = Lookup.of_present(customers_df, CUSTOMER_SPEC, ["state"])
    orders_df = read_input(spark, data_dir, "customer_orders").filter(
        isnotnull("ordered_at")
    )
    return (
        look_up(orders_df, "ordered_at", as_of_lookup, current_lookup)
        .groupBy(
            truncate_to_month(col("ordered_at")).alias("month_start"),
            coalesce_unknown("state_then").alias("state_then"),
            coalesce_unknown("state").alias("state_now"),
        )
        .agg(count("*").alias("orders"), zeroifnull(F.sum("amount")).alias("revenue"))
    )


def orders_restated_by_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose state changes when the staged rows are applied as backdated corrections.

    Reports by state would have to restate these facts. Overlaps and ties are resolved the same way
    in the baseline and corrected histories, so only a staged row can change an order's state.
    """
    customers_df = read_input(spark, data_dir, "dim_customers")
    corrections_df = read_input(spark, data_dir, "stg_customers")

    def build_corrected_lookup(staged_df: DataFrame, state_alias: str) -> Lookup:
        history_df = insert_corrections(
            customers_df, staged_df, CUSTOMER_SPEC, "last_updated_at"
        )
        states_df = history_df.select(
            *CUSTOMER_SPEC.keys, "state", *CUSTOMER_SPEC.validity
        )
        return _state_lookup(materialize(states_df), state_alias)

    scenarios = {
        "booked_state": corrections_df.limit(0),
        "restated_state": corrections_df,
    }
    booked, restated = run_concurrently(
        spark, (partial(build_corrected_lookup, scenarios[n], n) for n in scenarios)
    )
    orders_df = read_input(spark, data_dir, "customer_orders").drop("product_id")
    return (
        look_up(orders_df, "ordered_at", booked, restated)
        .filter(~col("booked_state").eqNullSafe(col("restated_state")))
        .select(*orders_df.columns, "booked_state", "restated_state")
    )


def customer_contact_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping validity periods of each customer's customer and contact versions.

    This combines name, state and phone number into one history, although they change independently.
    """
    customers_df = read_input(spark, data_dir, "dim_customers")
    contacts_df = read_input(spark, data_dir, "dim_contacts")
    return overlap_join(
        customers_df.select(
            "customer_id", "customer_name", "state", *CUSTOMER_SPEC.validity
        ),
        replace(CUSTOMER_SPEC, high_date=HIGH_DATE),
        contacts_df.select("customer_id", "phone_number", *CONTACT_SPEC.validity),
        CONTACT_SPEC,
    )


def _state_lookup(customers_df: DataFrame, state_alias: str) -> Lookup:
    renamed_df = customers_df.withColumnRenamed("state", state_alias)
    return Lookup.of(
        renamed_df, CUSTOMER_SPEC, [state_alias], start_as=f"{state_alias}_since"
    )
