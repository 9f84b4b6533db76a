"""Expected results of the exact jobs in ``reports``, as DuckDB SQL over the input tables."""

from string import ascii_lowercase, ascii_uppercase

from dimhist.jobs import model
from dimhist.jobs.model_sql import ATTRIBUTES, period_covers_sql, top_row_per_key_sql

HISTORY_REPORT = """
    SELECT rank() OVER (ORDER BY customer_id, valid_from NULLS FIRST) AS row_position,
           rank() OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS version_no, *
    FROM dim_customers ORDER BY row_position"""

_DEDUPLICATED_VERSIONS = top_row_per_key_sql(
    "dim_customers WHERE valid_from IS NOT NULL", "customer_id, valid_from", ATTRIBUTES
)

ATTRIBUTE_CHANGE_LOG = f"WITH versions AS ({_DEDUPLICATED_VERSIONS})" + " UNION ALL ".join(
    f"""
    SELECT w.customer_id, w.valid_from AS changed_at, '{name}' AS column_name,
           d.{name} AS old_value, w.{name} AS new_value,
           EXISTS (SELECT 1 FROM versions e
                   WHERE e.customer_id = w.customer_id AND e.valid_from < w.valid_from
                     AND e.{name} IS NOT DISTINCT FROM w.{name}) AS is_return
    FROM versions w
    ASOF JOIN versions d ON d.customer_id = w.customer_id AND w.valid_from > d.valid_from
    WHERE d.{name} IS DISTINCT FROM w.{name}""" for name in model.ATTRIBUTES
)

_COVERED_MONTH_STARTS = f"""
    generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) m (instant)
    JOIN dim_customers d ON {period_covers_sql("instant")}"""

MONTHLY_CUSTOMERS_BY_STATE = f"""
    SELECT instant::DATE AS as_of, coalesce(state, 'UNKNOWN') AS state, count(*) AS customers
    FROM ({top_row_per_key_sql(_COVERED_MONTH_STARTS, "instant, customer_id", "valid_from, state")})
    GROUP BY ALL"""

_DEDUPLICATED_SUBSCRIPTIONS = top_row_per_key_sql(
    "dim_subscriptions WHERE effective_from IS NOT NULL",
    "customer_id, product_id, effective_from",
    "seats, plan_code, effective_to IS NULL, effective_to",
)

SUBSCRIPTION_SEAT_TIME = f"""
    WITH versions AS (
        SELECT *, least(effective_to, lead(effective_from) OVER (
            PARTITION BY customer_id, product_id ORDER BY effective_from)) AS until
        FROM ({_DEDUPLICATED_SUBSCRIPTIONS})
    ),
    shares AS (
        SELECT *, epoch_us(least(until, begin + INTERVAL 1 MONTH))
                  - epoch_us(greatest(effective_from, begin)) AS micros
        FROM versions,
             generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)
             m (begin)
    )
    SELECT begin::DATE AS month_start, coalesce(plan_code, 'UNKNOWN') AS plan_code,
           sum(coalesce(seats, 0) * micros::HUGEINT)::DOUBLE / 86400000000 AS seat_days,
           count(DISTINCT (customer_id, product_id)) AS subscriptions
    FROM shares WHERE micros > 0 GROUP BY ALL"""

UNUSUAL_RUNS = """
    WITH starts AS (
        SELECT DISTINCT customer_id, valid_from,
               valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first
        FROM dim_customers WHERE valid_from IS NOT NULL
    ),
    runs AS (
        SELECT valid_from AS run_at, count(*) FILTER (is_first) AS new_keys,
               count(*) FILTER (NOT is_first) AS changed_keys
        FROM starts GROUP BY valid_from
    )
    SELECT *, coalesce(changed_keys > 5 * usual_changed, false) AS unusual
    FROM (SELECT *, median(changed_keys::DOUBLE) OVER (
              ORDER BY run_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_changed
          FROM runs)"""

LINKED_CUSTOMER_GROUPS = f"""
    WITH RECURSIVE held AS (
        SELECT DISTINCT customer_id, kind,
               translate(replace(text, ' ', ''), '{ascii_uppercase}', '{ascii_lowercase}') AS value
        FROM (SELECT customer_id, 'email' AS kind, email AS text FROM dim_customers
              UNION ALL SELECT customer_id, 'email', email FROM dim_contacts
              UNION ALL SELECT customer_id, 'phone', phone_number FROM dim_contacts)
    ),
    links AS (
        SELECT a.customer_id AS one, b.customer_id AS other
        FROM held a JOIN held b USING (kind, value)
        WHERE value NOT IN ('', 'no-email@none.invalid', '+999000000000000')
    ),
    reach (customer_id, reached) AS (
        SELECT customer_id, customer_id FROM held
        UNION
        SELECT customer_id, other FROM reach JOIN links ON one = reached
    )
    SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
