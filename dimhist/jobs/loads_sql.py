"""DuckDB SQL equivalents of the jobs in ``loads``, run against the input tables."""

from dimhist.jobs.model import HIGH_DATE
from dimhist.jobs.model_sql import (
    ATTRIBUTES,
    LATEST_FEED_ROWS,
    SUBSCRIPTION_ATTRIBUTES,
    LATEST_SUBSCRIPTION_ROWS,
    any_differs_sql,
    period_covers_sql,
    top_row_per_key_sql,
    build_history_sql,
    count_actions_sql,
    classify_changes_sql,
    merge_customers_sql,
)
from dimhist.jobs.upkeep_sql import INFERRED_MEMBERS, VERSION_ORDER

_STRICT_TIME_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

STAGING_RELOAD = f"""
    WITH parsed AS (
        SELECT *, CASE WHEN regexp_full_match(last_updated_at, '{_STRICT_TIME_PATTERN}')
                        AND last_updated_at NOT LIKE '0000%'
                       THEN TRY_CAST(last_updated_at AS TIMESTAMP) END AS parsed_time
        FROM raw_customers
    )
    SELECT row_id, customer_id, {ATTRIBUTES}, parsed_time AS last_updated_at,
           CASE WHEN customer_id IS NULL THEN 'NULL_KEY'
                WHEN parsed.last_updated_at IS NOT NULL AND parsed_time IS NULL THEN 'BAD_TIME'
           END AS reject_reason
    FROM parsed"""

_ACCEPTED_ROWS = f"({STAGING_RELOAD}) WHERE reject_reason IS NULL"

RAW_TO_DIMENSION_LOAD = merge_customers_sql(
    classify_changes_sql(
        top_row_per_key_sql(
            _ACCEPTED_ROWS, "customer_id", f"last_updated_at, {ATTRIBUTES}"
        )
    )
)

_SUBSCRIPTION_ACTIONS = classify_changes_sql(
    LATEST_SUBSCRIPTION_ROWS,
    "FROM dim_subscriptions WHERE is_current",
    any_differs_sql(SUBSCRIPTION_ATTRIBUTES),
    "d.customer_id = w.customer_id AND d.product_id = w.product_id",
)
_CONTACT_ACTIONS = classify_changes_sql(
    "FROM stg_contacts",
    "FROM dim_contacts WHERE is_active",
    any_differs_sql("address, phone_number"),
)

NIGHTLY_DIMENSION_RUN = f"""
    SELECT target, 'SCD Type 2 merge completed for target table: ' || target AS status,
           new_keys, changed_keys, unchanged_keys
    FROM (SELECT 'dim_customers' AS target, * FROM ({count_actions_sql(classify_changes_sql())})
          UNION ALL SELECT 'dim_subscriptions', * FROM ({count_actions_sql(_SUBSCRIPTION_ACTIONS)})
          UNION ALL SELECT 'dim_contacts', * FROM ({count_actions_sql(_CONTACT_ACTIONS)}))"""

MERGE_BATCH_SEQUENCE = build_history_sql(
    f"SELECT *, loaded_at AS valid_from FROM ({LATEST_FEED_ROWS})", ATTRIBUTES
)

PUBLISHED_VERSION_LOG = f"""
    WITH compared AS (
        SELECT loaded_at, [{ATTRIBUTES}] AS sent,
               lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS earlier
        FROM ({LATEST_FEED_ROWS})
    ),
    runs AS (
        SELECT loaded_at, count(*) FILTER (earlier IS NULL) AS new_keys,
               count(earlier) FILTER (earlier IS DISTINCT FROM sent) AS changed_keys,
               count(*) FILTER (earlier IS NOT DISTINCT FROM sent) AS unchanged_keys
        FROM compared GROUP BY loaded_at
    ),
    sizes AS (SELECT loaded_at, count(*) AS source_rows FROM customer_feed GROUP BY loaded_at)
    SELECT loaded_at, source_rows, new_keys, changed_keys, unchanged_keys,
           sum(new_keys + changed_keys) OVER (ORDER BY loaded_at)::BIGINT AS total_rows,
           sum(new_keys) OVER (ORDER BY loaded_at)::BIGINT AS open_rows
    FROM runs JOIN sizes USING (loaded_at)"""

MERGE_RESUME_AFTER_STOP = f"""
    WITH compared AS (
        SELECT *, lag([{ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS earlier
        FROM ({LATEST_FEED_ROWS})
    ),
    opened AS (
        SELECT * FROM compared w
        WHERE CASE WHEN earlier IS NOT NULL THEN earlier IS DISTINCT FROM [{ATTRIBUTES}]
                   ELSE (SELECT bool_or({any_differs_sql(ATTRIBUTES)}) FROM dim_customers d
                         WHERE d.customer_id = w.customer_id AND d.is_current) IS NOT FALSE END
    ),
    first_opened AS (SELECT customer_id, min(loaded_at) AS run_at FROM opened GROUP BY customer_id)
    SELECT d.* REPLACE (
        if(is_current AND run_at IS NOT NULL, run_at, valid_to) AS valid_to,
        if(is_current AND run_at IS NOT NULL, false, is_current) AS is_current)
    FROM dim_customers d LEFT JOIN first_opened USING (customer_id)
    UNION ALL
    SELECT customer_id, {ATTRIBUTES}, loaded_at,
           lead(loaded_at) OVER later, lead(loaded_at) OVER later IS NULL
    FROM opened WINDOW later AS (PARTITION BY customer_id ORDER BY loaded_at)"""

MERGE_BACKLOG_AT_ONCE = MERGE_RESUME_AFTER_STOP

_PRODUCT_ATTRIBUTES = "product_name, category, list_price, weight_kg, tags, box"

MERGE_SNAPSHOT_SEQUENCE = f"""
    WITH extracts AS (
        SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
        FROM (SELECT DISTINCT snapshot_at FROM product_snapshots)
    ),
    listed AS (
        SELECT DISTINCT ON (product_id, snapshot_at) *
        FROM product_snapshots JOIN extracts USING (snapshot_at)
    ),
    unchanged AS (
        SELECT d.product_id, d.snapshot_at, d.next_at
        FROM listed d JOIN listed w ON d.product_id = w.product_id AND d.next_at = w.snapshot_at
        WHERE NOT {any_differs_sql(_PRODUCT_ATTRIBUTES)}
    ),
    lasts AS (SELECT * FROM listed ANTI JOIN unchanged USING (product_id, snapshot_at)),
    versions AS (
        SELECT f.*, (SELECT min(l.next_at) FROM lasts l
                     WHERE l.product_id = f.product_id AND l.snapshot_at >= f.snapshot_at) AS ended
        FROM listed f
        ANTI JOIN unchanged u ON u.product_id = f.product_id AND u.next_at = f.snapshot_at
    )
    SELECT product_id, {_PRODUCT_ATTRIBUTES}, description, snapshot_at AS valid_from,
           coalesce(ended, TIMESTAMP '{HIGH_DATE}') AS valid_to, ended IS NULL AS is_active
    FROM versions"""

MERGE_GUARDED_EXTRACTS = f"""
    WITH suspects AS (
        SELECT snapshot_at, count(DISTINCT product_id) AS products,
               lag(products) OVER (ORDER BY snapshot_at) AS earlier
        FROM product_snapshots GROUP BY snapshot_at QUALIFY earlier - products > 0.1 * earlier
    )
    SELECT *, valid_to IN (SELECT snapshot_at FROM suspects) AS closed_by_suspect
    FROM ({MERGE_SNAPSHOT_SEQUENCE})"""

_LATEST_CHANGES_PER_BATCH = top_row_per_key_sql(
    "customer_changes", "loaded_at, customer_id", "last_updated_at, change_id"
)

MERGE_DELETE_MARKERS = f"""
    WITH winners AS (
        SELECT *, if(__deleted, [], [{ATTRIBUTES}]) AS sent FROM ({_LATEST_CHANGES_PER_BATCH})
    ),
    compared AS (
        SELECT *, lag(sent) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS earlier
        FROM winners
    ),
    turns AS (
        SELECT *, lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS next_turn
        FROM compared w
        WHERE CASE WHEN __deleted THEN true
                   WHEN earlier IS NOT NULL THEN earlier IS DISTINCT FROM sent
                   ELSE (SELECT bool_or({any_differs_sql(ATTRIBUTES)}) FROM dim_customers d
                         WHERE d.customer_id = w.customer_id AND d.is_current) IS NOT FALSE END
    ),
    first_turns AS (SELECT customer_id, min(loaded_at) AS run_at FROM turns GROUP BY customer_id)
    SELECT d.* REPLACE (
        if(is_current AND run_at IS NOT NULL, run_at, valid_to) AS valid_to,
        if(is_current AND run_at IS NOT NULL, false, is_current) AS is_current)
    FROM dim_customers d LEFT JOIN first_turns USING (customer_id)
    UNION ALL
    SELECT customer_id, {ATTRIBUTES}, loaded_at, next_turn, next_turn IS NULL
    FROM turns WHERE __deleted IS NOT TRUE"""

ORDER_FACT_LOAD = f"""
    WITH numbered AS (
        SELECT *, dense_rank() OVER (ORDER BY {VERSION_ORDER}) AS number FROM dim_customers
    ),
    matches AS (
        SELECT order_id, max(number) AS matched
        FROM customer_orders JOIN numbered d USING (customer_id)
        WHERE {period_covers_sql("ordered_at")} GROUP BY order_id
    ),
    placeholders AS (
        SELECT customer_id, (SELECT coalesce(max(number), 0) FROM numbered)
                            + row_number() OVER (ORDER BY customer_id) AS inferred
        FROM ({INFERRED_MEMBERS})
    )
    SELECT o.*, coalesce(matched, inferred) AS version_key,
           CASE WHEN matched IS NOT NULL THEN 'MATCHED' WHEN inferred IS NOT NULL THEN 'INFERRED'
                ELSE 'UNRESOLVED' END AS resolution
    FROM customer_orders o
    LEFT JOIN matches USING (order_id) LEFT JOIN placeholders USING (customer_id)"""
