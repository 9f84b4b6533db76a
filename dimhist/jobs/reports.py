"""Reports and models built from the dimension histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, replace, when

from dimhist.functions.months import Months
from dimhist.functions.text import lower_ascii
from dimhist.jobs.model import CUSTOMER_SPEC, SUBSCRIPTION_SPEC, read_input
from dimhist.operators import reports, sketches
from dimhist.operators.change_risk import predict_change_risk
from dimhist.operators.linkage import find_linked_groups
from dimhist.operators.monthly import members_per_month, weighted_time_per_month
from dimhist.operators.ordering import ordered_history

COUNTED_MONTHS = Months(date(2023, 2, 1), date(2024, 7, 1))
BILLED_MONTHS = Months(date(2023, 1, 1), date(2024, 6, 1))

# Placeholder values for a missing email or phone number. They are excluded from record linkage.
PLACEHOLDERS = ("", "no-email@none.invalid", "+999000000000000")


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer dimension sorted by customer and start time, with row numbers.

    ``row_position`` is the global position and ``version_no`` the position within each customer.
    """
    return ordered_history(_read_customers(spark, data_dir), CUSTOMER_SPEC)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of attribute-level changes, flagging reverts to an earlier value.

    Frequent reverts suggest that two sources keep overwriting each other.
    """
    return reports.attribute_changes(_read_customers(spark, data_dir), CUSTOMER_SPEC)


def monthly_customers_by_state(
    spark: SparkSession, data_dir: str, months: Months = COUNTED_MONTHS
) -> DataFrame:
    """Count the customers in each state at the start of every month."""
    monthly_counts = members_per_month(
        _read_customers(spark, data_dir), CUSTOMER_SPEC, "state", months
    )
    return monthly_counts.withColumnRenamed("members", "customers")


def subscription_seat_time(
    spark: SparkSession, data_dir: str, months: Months = BILLED_MONTHS
) -> DataFrame:
    """Compute seat-days (seats multiplied by days in effect) per month and plan.

    The result is usage for pro rata billing, with the number of contributing subscriptions.
    """
    dimension = read_input(spark, data_dir, "dim_subscriptions")
    usage = weighted_time_per_month(
        dimension, SUBSCRIPTION_SPEC, "seats", "plan_code", months
    )
    return usage.withColumnsRenamed(
        {"weighted_days": "seat_days", "members": "subscriptions"}
    )


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and changed customers per past run, flagging runs far above the baseline.

    A flagged run often indicates a source formatting change and is a candidate for a restore.
    """
    return reports.summarize_run_activity(
        _read_customers(spark, data_dir), CUSTOMER_SPEC, compared_runs=28, factor=5
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of version lifetime per state."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return sketches.lifetime_quantiles(
        _read_customers(spark, data_dir), CUSTOMER_SPEC, "state", quantiles
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that may be the same entity, based on a shared email or phone number.

    Links are transitive and span the entire history. Every customer is returned with the minimum
    ID and the size of their connected component.
    """
    contacts = read_input(spark, data_dir, "dim_contacts")
    match_keys = (
        _extract_match_keys(_read_customers(spark, data_dir), "email")
        .union(_extract_match_keys(contacts, "email"))
        .union(_extract_match_keys(contacts, "phone_number"))
    )
    return find_linked_groups(match_keys, "customer_id", "held")


def change_risk_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01"
) -> DataFrame:
    """Predict each customer's probability of a new version in the quarter after the cutoff.

    Use it to prioritise whose details to verify. ``changed`` is the observed outcome.
    """
    return predict_change_risk(
        _read_customers(spark, data_dir), CUSTOMER_SPEC, cutoff, months=3
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dim_customers")


def _extract_match_keys(rows: DataFrame, column: str) -> DataFrame:
    """Select the customer ID and a normalised match key from ``column``, null for placeholders."""
    normalised = lower_ascii(replace(column, lit(" ")))
    match_key = when(
        ~normalised.isin(*PLACEHOLDERS), concat(lit(f"{column}:"), normalised)
    )
    return rows.select("customer_id", match_key.alias("held"))
