"""DuckDB SQL equivalents of the jobs in ``lookups``, run against the input tables."""

from dimhist.jobs.model import HIGH_DATE
from dimhist.jobs.model_sql import (
    ATTRIBUTES,
    CURRENT_VERSIONS,
    any_differs_sql,
    period_covers_sql,
    changed_attributes_sql,
    top_row_per_key_sql,
)
from dimhist.jobs.upkeep_sql import splice_corrections_sql


def _customers_as_of_sql(instant: str) -> str:
    valid_versions_sql = "dim_customers d WHERE " + period_covers_sql(
        f"TIMESTAMP '{instant}'"
    )
    return top_row_per_key_sql(
        valid_versions_sql, "customer_id", f"valid_from, {ATTRIBUTES}"
    )


def _version_per_order_sql(
    dimension: str, join_keys: str, validity_condition: str, order_by: str
) -> str:
    joined_sql = f"""(SELECT o.order_id, d.* FROM customer_orders o JOIN {dimension} d USING ({join_keys})
                 WHERE {validity_condition})"""
    return top_row_per_key_sql(joined_sql, "order_id", order_by)


STATE_PER_ORDER = _version_per_order_sql(
    "dim_customers", "customer_id", period_covers_sql("ordered_at"), "valid_from, state"
)
_CUSTOMER_PER_ORDER = _version_per_order_sql(
    "dim_customers",
    "customer_id",
    period_covers_sql("ordered_at"),
    f"valid_from, {ATTRIBUTES}",
)
_CONTACT_PER_ORDER = _version_per_order_sql(
    "dim_contacts",
    "customer_id",
    period_covers_sql("timezone('UTC', ordered_at)"),
    "valid_from, phone_number",
)
_PLAN_PER_ORDER = _version_per_order_sql(
    "dim_subscriptions",
    "customer_id, product_id",
    period_covers_sql("ordered_at", "effective_from", "effective_to"),
    "effective_from, plan_code",
)

CURRENT_CUSTOMERS = f"""
    SELECT customer_id, {ATTRIBUTES}, valid_from, open_rows
    FROM ({CURRENT_VERSIONS})
    JOIN (SELECT customer_id, count(*) AS open_rows FROM dim_customers WHERE is_current GROUP BY 1)
    USING (customer_id)"""

CUSTOMERS_AS_OF = f"""
    SELECT customer_id, {ATTRIBUTES}, valid_from FROM ({_customers_as_of_sql("2024-03-07 02:00:00")})"""

DIMENSION_DIFF = f"""
    SELECT coalesce(d.customer_id, w.customer_id) AS customer_id,
           CASE WHEN d.customer_id IS NULL THEN 'ADDED' WHEN w.customer_id IS NULL THEN 'REMOVED'
                ELSE 'CHANGED' END AS change_kind,
           if(change_kind = 'CHANGED', {changed_attributes_sql("d", "w")}, []) AS changed_columns
    FROM ({_customers_as_of_sql("2024-01-01")}) d
    FULL JOIN ({_customers_as_of_sql("2024-07-01")}) w ON d.customer_id = w.customer_id
    WHERE change_kind <> 'CHANGED' OR {any_differs_sql(ATTRIBUTES)}"""

ORDERS_AS_OF_CUSTOMER = f"""
    SELECT order_id, o.customer_id, ordered_at, amount, {ATTRIBUTES}, valid_from
    FROM customer_orders o LEFT JOIN ({_CUSTOMER_PER_ORDER}) USING (order_id)"""

ORDERS_STAR_LOOKUP = f"""
    SELECT order_id, c.state, c.valid_from AS customer_from,
           t.phone_number, t.valid_from AS contact_from,
           s.plan_code, s.effective_from AS subscription_from
    FROM customer_orders
    LEFT JOIN ({STATE_PER_ORDER}) c USING (order_id)
    LEFT JOIN ({_CONTACT_PER_ORDER}) t USING (order_id)
    LEFT JOIN ({_PLAN_PER_ORDER}) s USING (order_id)"""

_CURRENT_STATE = top_row_per_key_sql(
    "dim_customers WHERE is_current", "customer_id", "valid_from, state"
)

REVENUE_BY_STATE_THEN_AND_NOW = f"""
    SELECT date_trunc('month', ordered_at)::DATE AS month_start,
           coalesce(past.state, 'UNKNOWN') AS state_then,
           coalesce(present.state, 'UNKNOWN') AS state_now,
           count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM customer_orders o
    LEFT JOIN ({STATE_PER_ORDER}) past USING (order_id)
    LEFT JOIN ({_CURRENT_STATE}) present ON present.customer_id = o.customer_id
    WHERE ordered_at IS NOT NULL GROUP BY ALL"""

_BOOKED_STATE_PER_ORDER, _CORRECTED_STATE_PER_ORDER = (
    _version_per_order_sql(
        f"({splice_corrections_sql(staged)})",
        "customer_id",
        period_covers_sql("ordered_at"),
        "valid_from",
    )
    for staged in ("stg_customers WHERE false", "stg_customers")
)

ORDERS_RESTATED_BY_CORRECTIONS = f"""
    SELECT order_id, o.customer_id, ordered_at, amount,
           booked.state AS booked_state, restated.state AS restated_state
    FROM customer_orders o
    LEFT JOIN ({_BOOKED_STATE_PER_ORDER}) booked USING (order_id)
    LEFT JOIN ({_CORRECTED_STATE_PER_ORDER}) restated USING (order_id)
    WHERE booked.state IS DISTINCT FROM restated.state"""

CUSTOMER_CONTACT_TIMELINE = f"""
    SELECT DISTINCT customer_id, customer_name, state, phone_number,
           since AS valid_from, nullif(until, TIMESTAMP '{HIGH_DATE}') AS valid_to
    FROM (
        SELECT customer_id, customer_name, state, phone_number,
               greatest(c.valid_from, timezone('UTC', t.valid_from)) AS since,
               least(c.valid_to, timezone('UTC', t.valid_to), TIMESTAMP '{HIGH_DATE}') AS until
        FROM dim_customers c JOIN dim_contacts t USING (customer_id)
        WHERE c.valid_from IS NOT NULL AND t.valid_from IS NOT NULL
    ) WHERE since < until"""
