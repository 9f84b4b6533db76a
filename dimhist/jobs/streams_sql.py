"""Expected final results of the jobs in ``streams``, as DuckDB SQL over the input tables."""

from dimhist.jobs.lookups_sql import STATE_PER_ORDER
from dimhist.jobs.model_sql import (
    ATTRIBUTES,
    LATEST_FEED_ROWS,
    top_row_per_key_sql,
    build_history_sql,
)

STREAM_MERGE = build_history_sql(
    f"SELECT *, loaded_at AS valid_from FROM ({LATEST_FEED_ROWS})",
    "customer_name, address, city, state, zip_code",
)

STREAM_LATEST_PER_KEY = top_row_per_key_sql(
    "(SELECT *, count(*) OVER (PARTITION BY customer_id) AS rows_seen FROM customer_feed)",
    "customer_id",
    f"last_updated_at, loaded_at, {ATTRIBUTES}",
)

STREAM_FEED_MONITOR = f"""
    SELECT date_trunc('hour', last_updated_at) AS hour_start, count(*) AS feed_rows,
           count(DISTINCT (customer_id, last_updated_at, {ATTRIBUTES})) AS edits,
           count(*) FILTER (loaded_at > last_updated_at + INTERVAL 24 HOUR) AS late_rows
    FROM customer_feed WHERE last_updated_at IS NOT NULL GROUP BY ALL"""

STREAM_ORDER_ENRICHMENT = f"""
    SELECT ordered_at::DATE AS order_date, coalesce(state, 'UNKNOWN') AS state,
           count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM customer_orders JOIN ({STATE_PER_ORDER}) USING (order_id) GROUP BY ALL"""
