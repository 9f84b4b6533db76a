"""Expected results of the jobs in ``previews``, as DuckDB SQL over the input tables."""

from dimhist.jobs import model
from dimhist.jobs.model_sql import (
    ANY_DIFFERS_BY_LEGACY_RULE,
    ATTRIBUTES,
    CURRENT_VERSIONS,
    NIGHTLY_RUN,
    LATEST_STAGED_ROWS,
    any_differs_sql,
    changed_attributes_sql,
    classify_changes_sql,
)

_CURRENT_STAGED_JOIN = (
    f"({CURRENT_VERSIONS}) d JOIN ({LATEST_STAGED_ROWS}) w USING (customer_id)"
)


def _normalise_attributes_sql(alias: str) -> str:
    # DuckDB's case mapping is one-to-one, so expand the sharp s (uppercase "SS") explicitly.
    normalised = (
        f"nullif(nfc_normalize(upper(replace(trim({alias}.{name}, ' '), 'ß', 'ss'))), '')"
        for name in model.ATTRIBUTES
    )
    return f"[{', '.join(normalised)}]"


CLASSIFY_CHANGES = classify_changes_sql()

MERGE_SUMMARY = f"""
    SELECT action, count(customer_id) AS keys
    FROM (VALUES ('NEW'), ('CHANGED'), ('NO_CHANGE')) actions (action)
    LEFT JOIN ({CLASSIFY_CHANGES}) USING (action)
    GROUP BY action"""

CHANGED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT customer_id, '{name}' AS column_name, d.{name} AS old_value, w.{name} AS new_value,
           CASE WHEN d.{name} IS NULL THEN 'SET' WHEN w.{name} IS NULL THEN 'CLEARED'
                ELSE 'REPLACED' END AS kind
    FROM {_CURRENT_STAGED_JOIN} WHERE {any_differs_sql(name)}"""
    for name in model.ATTRIBUTES
)

COSMETIC_CHANGES = f"""
    SELECT customer_id, {changed_attributes_sql("d", "w")} AS changed_columns
    FROM {_CURRENT_STAGED_JOIN}
    WHERE {any_differs_sql(ATTRIBUTES)}
      AND {_normalise_attributes_sql("d")} IS NOT DISTINCT FROM {_normalise_attributes_sql("w")}"""

CHANGE_RULE_DISAGREEMENTS = f"""
    SELECT customer_id, safe.action AS null_safe_action, legacy.action AS legacy_action
    FROM ({CLASSIFY_CHANGES}) safe
    JOIN ({classify_changes_sql(differs=ANY_DIFFERS_BY_LEGACY_RULE)}) legacy USING (customer_id)
    WHERE safe.action <> legacy.action"""

EXPIRE_CURRENT = f"""
    SELECT d.* REPLACE (
        if(is_current AND action = 'CHANGED', {NIGHTLY_RUN}, valid_to) AS valid_to,
        if(is_current AND action = 'CHANGED', false, is_current) AS is_current)
    FROM dim_customers d LEFT JOIN ({CLASSIFY_CHANGES}) USING (customer_id)"""

OPEN_VERSIONS = f"""
    SELECT customer_id, {ATTRIBUTES}, {NIGHTLY_RUN} AS valid_from,
           NULL::TIMESTAMP AS valid_to, true AS is_current
    FROM ({CLASSIFY_CHANGES}) WHERE action <> 'NO_CHANGE'"""

MERGE_CHANGE_SET = f"""
    WITH labels AS ({CLASSIFY_CHANGES})
    SELECT 'CLOSE' AS op, d.* REPLACE ({NIGHTLY_RUN} AS valid_to, false AS is_current)
    FROM dim_customers d JOIN labels USING (customer_id)
    WHERE d.is_current AND action = 'CHANGED'
    UNION ALL
    SELECT 'INSERT', customer_id, {ATTRIBUTES}, {NIGHTLY_RUN}, NULL, true
    FROM labels WHERE action <> 'NO_CHANGE'"""

MISSING_KEYS = """
    SELECT customer_id, count(*) AS open_rows, min(valid_from) AS open_since
    FROM dim_contacts ANTI JOIN stg_contacts USING (customer_id)
    WHERE is_active GROUP BY customer_id"""

MERGE_INPUT_CHECKS = f"""
    SELECT check_name, violations, violations = 0 AS passed
    FROM (
        SELECT 'source_null_key', count(*) FROM raw_customers WHERE customer_id IS NULL
        UNION ALL
        SELECT 'source_repeated_key', count(*) FROM (
            SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1)
        UNION ALL
        SELECT 'source_null_time', count(*) FROM raw_customers WHERE last_updated_at IS NULL
        UNION ALL
        SELECT 'target_several_open', count(*) FROM (
            SELECT 1 FROM dim_customers WHERE is_current GROUP BY customer_id HAVING count(*) > 1)
        UNION ALL
        SELECT 'target_null_flag', count(*) FROM dim_customers WHERE is_current IS NULL
        UNION ALL
        SELECT 'target_not_before_run', count(*) FROM dim_customers
        WHERE is_current AND valid_from >= {NIGHTLY_RUN}
    ) checks (check_name, violations)"""
