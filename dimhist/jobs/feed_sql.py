"""DuckDB reference queries over the input tables for the non-approximate jobs in ``feed``."""

from dimhist.jobs.model_sql import ATTRIBUTES, LATEST_FEED_ROWS, any_differs_sql

LATEST_ROW_PER_KEY = f"""
    SELECT loaded_at, customer_id, {ATTRIBUTES}, last_updated_at, source_rows
    FROM ({LATEST_FEED_ROWS})
    JOIN (SELECT loaded_at, customer_id, count(*) AS source_rows FROM customer_feed GROUP BY ALL)
    USING (loaded_at, customer_id)"""

AMBIGUOUS_LATEST_ROWS = f"""
    SELECT loaded_at, customer_id, last_updated_at,
           count(*) AS tied_rows, count(DISTINCT [{ATTRIBUTES}]) AS variants
    FROM (SELECT * FROM customer_feed
          QUALIFY rank() OVER (PARTITION BY loaded_at, customer_id
                               ORDER BY last_updated_at DESC NULLS LAST) = 1)
    GROUP BY ALL HAVING variants > 1"""

STALE_OVERWRITES = f"""
    WITH winners AS ({LATEST_FEED_ROWS})
    SELECT * FROM (
        SELECT w.loaded_at, w.customer_id, w.last_updated_at,
               (SELECT max(f.last_updated_at) FROM customer_feed f
                WHERE f.customer_id = w.customer_id AND f.loaded_at < w.loaded_at) AS newest_before,
               d.loaded_at AS previous_loaded_at
        FROM winners w
        ASOF JOIN winners d ON d.customer_id = w.customer_id AND w.loaded_at > d.loaded_at
        WHERE {any_differs_sql(ATTRIBUTES)}
    ) WHERE last_updated_at < newest_before"""
