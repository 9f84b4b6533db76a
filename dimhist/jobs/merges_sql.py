"""DuckDB SQL equivalents of the jobs in ``merges``, run against the input tables."""

from dimhist.jobs.model_sql import (
    ANY_DIFFERS_BY_LEGACY_RULE,
    ATTRIBUTES,
    CONTACTS_RUN,
    HIGH_DATE_UTC,
    NIGHTLY_RUN,
    LATEST_STAGED_ROWS,
    SUBSCRIPTION_ATTRIBUTES,
    LATEST_SUBSCRIPTION_ROWS,
    any_differs_sql,
    top_row_per_key_sql,
    count_actions_sql,
    classify_changes_sql,
    merge_customers_sql,
)


def _merge_contacts_sql(missing_closes: str = "false", email: str = "d.email") -> str:
    return f"""
        WITH marked AS (
            SELECT d.* EXCLUDE (email),
                   coalesce(d.is_active, false) AND if(
                       w.customer_id IS NULL, {missing_closes},
                       {any_differs_sql("address, phone_number")}) AS closes,
                   {email} AS email
            FROM dim_contacts d LEFT JOIN stg_contacts w ON d.customer_id = w.customer_id
        )
        SELECT customer_id, address, phone_number, email, valid_from,
               if(closes, {CONTACTS_RUN}, valid_to) AS valid_to,
               if(closes, false, is_active) AS is_active
        FROM marked
        UNION ALL
        SELECT customer_id, address, phone_number, email, {CONTACTS_RUN}, {HIGH_DATE_UTC}, true
        FROM stg_contacts
        WHERE customer_id NOT IN (SELECT customer_id FROM marked WHERE is_active AND NOT closes)"""


MERGE_NULL_END = merge_customers_sql(classify_changes_sql())

MERGE_UNTRACKED_COLUMNS = merge_customers_sql(
    classify_changes_sql(
        differs=any_differs_sql("customer_name, address, city, state, zip_code")
    )
)

MERGE_NO_TIMESTAMP = merge_customers_sql(
    classify_changes_sql(
        top_row_per_key_sql("stg_customers", "customer_id", ATTRIBUTES)
    )
)

MERGE_LITERAL_NULL_RULE = merge_customers_sql(
    classify_changes_sql(differs=ANY_DIFFERS_BY_LEGACY_RULE)
)

MERGE_CARRY_NEW_COLUMNS = merge_customers_sql(
    classify_changes_sql(), f"{ATTRIBUTES}, last_updated_at"
)

MERGE_COMPOSITE_KEY = f"""
    WITH winners AS ({LATEST_SUBSCRIPTION_ROWS}),
    verdicts AS (
        SELECT customer_id, product_id, bool_or({any_differs_sql(SUBSCRIPTION_ATTRIBUTES)}) AS changed
        FROM dim_subscriptions d JOIN winners w USING (customer_id, product_id)
        WHERE d.is_current GROUP BY ALL
    )
    SELECT d.* REPLACE (
        if(is_current AND changed, {NIGHTLY_RUN}, effective_to) AS effective_to,
        if(is_current AND changed, false, is_current) AS is_current)
    FROM dim_subscriptions d LEFT JOIN verdicts USING (customer_id, product_id)
    UNION ALL
    SELECT customer_id, product_id, {SUBSCRIPTION_ATTRIBUTES}, NULL, {NIGHTLY_RUN}, NULL, true
    FROM winners LEFT JOIN verdicts USING (customer_id, product_id)
    WHERE changed IS NOT FALSE"""

MERGE_HIGH_DATE = _merge_contacts_sql()

MERGE_CLOSE_MISSING = _merge_contacts_sql(missing_closes="true")

MERGE_REFRESH_UNTRACKED = _merge_contacts_sql(
    email="if(d.is_active AND w.customer_id IS NOT NULL AND NOT closes, w.email, d.email)"
)

MERGE_INITIAL_LOAD = f"""
    SELECT customer_id, {ATTRIBUTES}, {NIGHTLY_RUN} AS valid_from,
           NULL::TIMESTAMP AS valid_to, true AS is_current
    FROM ({LATEST_STAGED_ROWS})"""

MERGE_REJECT_DUPLICATES = """
    SELECT customer_id, count(*) AS source_rows, count(DISTINCT s) AS distinct_rows,
           (SELECT count(*) FROM dim_customers d
            WHERE d.customer_id = s.customer_id AND d.is_current) AS open_rows
    FROM stg_customers s GROUP BY customer_id HAVING count(*) > 1"""

MERGE_REPLAY = f"""
    WITH merged AS ({MERGE_NULL_END}),
    runs AS (
        SELECT 1 AS run_no, * FROM ({count_actions_sql(classify_changes_sql())})
        UNION ALL
        SELECT 2, * FROM ({count_actions_sql(classify_changes_sql(open_rows="FROM merged WHERE is_current"))})
    )
    SELECT *, (SELECT count(*) FROM merged) AS total_rows,
           (SELECT count(*) FROM merged WHERE is_current) AS open_rows
    FROM runs"""

PUBLISH_DIMENSION_BY_NAME = f"""
    SELECT read_no, coalesce(state, 'UNKNOWN') AS state, count(*) AS total_rows,
           count(*) FILTER (is_current) AS open_rows,
           count(DISTINCT customer_id) FILTER (is_current) AS open_customers
    FROM (SELECT 1 AS read_no, * FROM dim_customers UNION ALL SELECT 2, * FROM ({MERGE_NULL_END}))
    GROUP BY ALL"""
