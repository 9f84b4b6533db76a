"""DuckDB SQL fragments shared by the queries of several jobs.

The queries favour simplicity over performance: they use pairwise joins that the jobs must avoid.
"""

from dimhist.jobs import model

ATTRIBUTES = ", ".join(model.ATTRIBUTES)
NIGHTLY_RUN = f"TIMESTAMP '{model.NIGHTLY_RUN_TIME}'"
CONTACTS_RUN = f"TIMESTAMPTZ '{model.CONTACTS_RUN_TIME}+00'"
HIGH_DATE_UTC = f"TIMESTAMPTZ '{model.HIGH_DATE}+00'"


def top_row_per_key_sql(source: str, keys: str, order_by: str) -> str:
    """Select the top row per key by the comma-separated ``order_by``, descending, nulls last."""
    ranking = ", ".join(f"{term} DESC NULLS LAST" for term in order_by.split(", "))
    return f"""
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {ranking}) = 1"""


def any_differs_sql(columns: str, left: str = "d", right: str = "w") -> str:
    """Test, null-safely, if two aliased rows differ in any of the comma-separated ``columns``."""
    predicates = (
        f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in columns.split(", ")
    )
    return f"({' OR '.join(predicates)})"


def changed_attributes_sql(left: str, right: str) -> str:
    """Build an expression listing the attributes that differ between two aliased rows."""
    case_exprs = (
        f"CASE WHEN {any_differs_sql(name, left, right)} THEN '{name}' END"
        for name in model.ATTRIBUTES
    )
    return f"list_filter([{', '.join(case_exprs)}], lambda name: name IS NOT NULL)"


def period_covers_sql(
    timestamp: str, start: str = "d.valid_from", end: str = "d.valid_to"
) -> str:
    """Test if ``timestamp`` falls within ``[start, end)``. A null end is unbounded."""
    return f"({start} <= {timestamp} AND ({end} IS NULL OR {end} > {timestamp}))"


def build_history_sql(observations: str, tracked_columns: str) -> str:
    """Build SCD2 history from customer observations that are unique per key and ``valid_from``."""
    return f"""
        WITH changes AS (
            SELECT * FROM ({observations})
            WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
            QUALIFY lag([{tracked_columns}]) OVER w IS DISTINCT FROM [{tracked_columns}]
        )
        SELECT customer_id, {ATTRIBUTES}, valid_from,
               lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
        FROM changes
        WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)"""


ANY_DIFFERS_BY_LEGACY_RULE = " OR ".join(
    f"(d.{name} IS NULL AND w.{name} IS NULL) OR coalesce(d.{name} <> w.{name}, false)"
    for name in model.ATTRIBUTES
)
LATEST_STAGED_ROWS = top_row_per_key_sql(
    "stg_customers", "customer_id", f"last_updated_at, {ATTRIBUTES}"
)
LATEST_FEED_ROWS = top_row_per_key_sql(
    "customer_feed", "loaded_at, customer_id", f"last_updated_at, {ATTRIBUTES}"
)
CURRENT_VERSIONS = top_row_per_key_sql(
    "dim_customers WHERE is_current", "customer_id", f"valid_from, {ATTRIBUTES}"
)
SUBSCRIPTION_ATTRIBUTES = "plan_code, seats, monthly_fee, auto_renew"
LATEST_SUBSCRIPTION_ROWS = top_row_per_key_sql(
    "stg_subscriptions",
    "customer_id, product_id",
    f"last_updated_at, {SUBSCRIPTION_ATTRIBUTES}",
)


def classify_changes_sql(
    latest_rows: str = LATEST_STAGED_ROWS,
    open_rows: str = "SELECT * FROM dim_customers WHERE is_current",
    differs: str = any_differs_sql(ATTRIBUTES),
    join_condition: str = "d.customer_id = w.customer_id",
) -> str:
    """Label each deduplicated source row with its ``action``: NEW, CHANGED or NO_CHANGE."""
    matches = f"SELECT 1 FROM ({open_rows}) d WHERE {join_condition}"
    return f"""
        SELECT w.*, CASE WHEN NOT EXISTS ({matches}) THEN 'NEW'
                         WHEN EXISTS ({matches} AND ({differs})) THEN 'CHANGED'
                         ELSE 'NO_CHANGE' END AS action
        FROM ({latest_rows}) w"""


def count_actions_sql(classified_rows: str) -> str:
    """Count the keys per action, as a single row."""
    return f"""
        SELECT count(*) FILTER (action = 'NEW') AS new_keys,
               count(*) FILTER (action = 'CHANGED') AS changed_keys,
               count(*) FILTER (action = 'NO_CHANGE') AS unchanged_keys
        FROM ({classified_rows})"""


def merge_customers_sql(classified_rows: str, insert_columns: str = ATTRIBUTES) -> str:
    """Select the customer dimension after the nightly merge has applied ``classified_rows``."""
    return f"""
        WITH labels AS ({classified_rows}),
        marked AS (
            SELECT d.*, coalesce(d.is_current AND l.action = 'CHANGED', false) AS closes
            FROM dim_customers d LEFT JOIN labels l USING (customer_id)
        )
        SELECT * EXCLUDE (closes) REPLACE (
            if(closes, {NIGHTLY_RUN}, valid_to) AS valid_to,
            if(closes, false, is_current) AS is_current)
        FROM marked
        UNION ALL BY NAME
        SELECT customer_id, {insert_columns}, {NIGHTLY_RUN} AS valid_from, true AS is_current
        FROM labels WHERE action <> 'NO_CHANGE'"""
