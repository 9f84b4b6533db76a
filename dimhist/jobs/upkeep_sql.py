"""Expected results of the jobs in ``upkeep``, as DuckDB SQL over the input tables."""

from dimhist.jobs import model
from dimhist.jobs.model_sql import (
    ATTRIBUTES,
    HIGH_DATE_UTC,
    NIGHTLY_RUN,
    period_covers_sql,
    top_row_per_key_sql,
    build_history_sql,
    classify_changes_sql,
    merge_customers_sql,
)

_HAS_VALID_PERIOD = (
    "(valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from))"
)

DIMENSION_INTEGRITY_AUDIT = f"""
    WITH proper AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id,
               max(valid_from) OVER (PARTITION BY customer_id) AS last_start
        FROM dim_customers WHERE {_HAS_VALID_PERIOD}
    )
    SELECT customer_id, 'SEVERAL_OPEN' AS issue
    FROM dim_customers GROUP BY customer_id HAVING count(*) FILTER (is_current) > 1
    UNION
    SELECT customer_id, 'NO_OPEN'
    FROM dim_customers GROUP BY customer_id HAVING count(*) FILTER (is_current) = 0
    UNION
    SELECT customer_id, 'BAD_FLAG'
    FROM dim_customers WHERE is_current IS DISTINCT FROM (valid_to IS NULL)
    UNION
    SELECT customer_id, 'BAD_PERIOD' FROM dim_customers WHERE NOT {_HAS_VALID_PERIOD}
    UNION
    SELECT customer_id, 'OVERLAP' FROM proper d JOIN proper w USING (customer_id)
    WHERE d.id <> w.id AND {period_covers_sql("w.valid_from")}
    UNION
    SELECT customer_id, 'GAP' FROM proper w
    WHERE valid_to < last_start AND NOT EXISTS (
        SELECT 1 FROM proper d WHERE d.customer_id = w.customer_id AND {period_covers_sql("w.valid_to")})
    UNION
    SELECT customer_id, 'REPEATED_ROW'
    FROM (SELECT *, count(*) AS copies FROM dim_customers GROUP BY ALL) WHERE copies > 1"""

_DEDUPLICATED_VALID_VERSIONS = top_row_per_key_sql(
    f"dim_customers WHERE {_HAS_VALID_PERIOD}",
    "customer_id, valid_from",
    f"valid_to IS NULL, valid_to, {ATTRIBUTES}",
)

DIMENSION_REPAIR = f"""
    SELECT *, valid_to IS NULL AS is_current FROM (
        SELECT customer_id, {ATTRIBUTES}, valid_from, least(valid_to, lead(valid_from) OVER (
            PARTITION BY customer_id ORDER BY valid_from)) AS valid_to
        FROM ({_DEDUPLICATED_VALID_VERSIONS}))"""

COLLAPSE_REDUNDANT_VERSIONS = f"""
    WITH proper AS (SELECT *, [customer_id, {ATTRIBUTES}] AS content
                    FROM dim_customers WHERE {_HAS_VALID_PERIOD}),
    heads AS (
        SELECT DISTINCT content, valid_from AS began FROM proper w
        WHERE NOT EXISTS (SELECT 1 FROM proper d
                          WHERE d.content IS NOT DISTINCT FROM w.content
                            AND d.valid_from < w.valid_from
                            AND (d.valid_to IS NULL OR d.valid_to >= w.valid_from))
    ),
    members AS (
        SELECT *, (SELECT max(began) FROM heads h
                   WHERE h.content IS NOT DISTINCT FROM p.content AND began <= valid_from) AS began
        FROM proper p
    )
    SELECT customer_id, {ATTRIBUTES}, began AS valid_from,
           if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to,
           bool_or(is_current) IS TRUE AS is_current, count(*) AS fused_rows
    FROM members GROUP BY customer_id, {ATTRIBUTES}, began
    UNION ALL
    SELECT *, 1 FROM dim_customers WHERE NOT {_HAS_VALID_PERIOD}"""

_RESTORE_POINT = "TIMESTAMP '2024-03-06 02:00:00'"

RESTORE_DIMENSION_TO_TIME = f"""
    SELECT * REPLACE (if(valid_to > {_RESTORE_POINT}, NULL, valid_to) AS valid_to,
                      if(valid_to > {_RESTORE_POINT}, true, is_current) AS is_current)
    FROM dim_customers WHERE valid_from IS NULL OR valid_from <= {_RESTORE_POINT}"""

ARCHIVE_CLOSED_VERSIONS = """
    SELECT *, CASE WHEN NOT is_current AND valid_to < TIMESTAMP '2024-01-01'
                   THEN date_trunc('month', valid_to)::DATE END AS archive_month
    FROM dim_customers"""


def splice_corrections_sql(corrections: str) -> str:
    """Select the customer history with ``corrections`` inserted at their event time."""
    events = f"""(
        SELECT customer_id, {ATTRIBUTES}, valid_from, valid_to, false AS staged FROM dim_customers
        UNION ALL
        SELECT customer_id, {ATTRIBUTES}, last_updated_at, NULL, true FROM {corrections}
    ) WHERE valid_from IS NOT NULL"""
    deduplicated_events = top_row_per_key_sql(
        events,
        "customer_id, valid_from",
        f"staged, {ATTRIBUTES}, valid_to IS NULL, valid_to",
    )
    return f"""
    WITH pieces AS (
        SELECT * REPLACE (least(valid_to, lead(valid_from) OVER w) AS valid_to)
        FROM ({deduplicated_events}) WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    ),
    marked AS (
        SELECT *, lag(valid_to) OVER w IS DISTINCT FROM valid_from
                  OR lag([{ATTRIBUTES}]) OVER w IS DISTINCT FROM [{ATTRIBUTES}] AS breaks
        FROM pieces WHERE {_HAS_VALID_PERIOD} WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    ),
    numbered AS (
        SELECT *, count_if(breaks) OVER (PARTITION BY customer_id ORDER BY valid_from) AS version
        FROM marked
    )
    SELECT customer_id, {ATTRIBUTES}, min(valid_from) AS valid_from,
           if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to,
           count(valid_to) < count(*) AS is_current
    FROM numbered GROUP BY customer_id, {ATTRIBUTES}, version"""


LATE_CORRECTION_SPLICE = splice_corrections_sql("stg_customers")

_NULL_ATTRIBUTES = ", ".join(f"NULL::VARCHAR AS {name}" for name in model.ATTRIBUTES)

INFERRED_MEMBERS = f"""
    SELECT customer_id, {_NULL_ATTRIBUTES}, coalesce(min(ordered_at), {NIGHTLY_RUN}) AS valid_from,
           NULL::TIMESTAMP AS valid_to, true AS is_current
    FROM customer_orders ANTI JOIN dim_customers USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REPLICA_FROM_CHANGE_SET = merge_customers_sql(classify_changes_sql())

VERSION_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in ("valid_from", "customer_id", *model.ATTRIBUTES)
)

VERSION_SURROGATE_KEYS = f"""
    WITH sightings AS (
        SELECT *, false AS merged FROM dim_customers
        UNION ALL
        SELECT *, true FROM ({merge_customers_sql(classify_changes_sql())})
    )
    SELECT row_number() OVER (ORDER BY min(merged), {VERSION_ORDER}) AS version_key,
           customer_id, valid_from, {ATTRIBUTES}
    FROM sightings GROUP BY customer_id, valid_from, {ATTRIBUTES}"""

_EDITS_BY_EVENT_TIME = (
    "(SELECT *, coalesce(last_updated_at, loaded_at) AS valid_from FROM customer_feed)"
)

HISTORY_BY_SOURCE_TIME = build_history_sql(
    top_row_per_key_sql(
        _EDITS_BY_EVENT_TIME, "customer_id, valid_from", f"loaded_at, {ATTRIBUTES}"
    ),
    ATTRIBUTES,
)

_EDITS_KNOWN_PER_RUN = top_row_per_key_sql(
    f"{_EDITS_BY_EVENT_TIME} JOIN runs ON loaded_at <= run_at",
    "run_at, customer_id, valid_from",
    f"loaded_at, {ATTRIBUTES}",
)

BITEMPORAL_HISTORY = f"""
    WITH runs AS (
        SELECT run_at, row_number() OVER w AS run_no, lead(run_at) OVER w AS next_run
        FROM (SELECT DISTINCT loaded_at AS run_at FROM customer_feed) WINDOW w AS (ORDER BY run_at)
    ),
    changes AS (
        SELECT * FROM ({_EDITS_KNOWN_PER_RUN})
        WINDOW w AS (PARTITION BY run_at, customer_id ORDER BY valid_from)
        QUALIFY lag([{ATTRIBUTES}]) OVER w IS DISTINCT FROM [{ATTRIBUTES}]
    ),
    versions AS (
        SELECT *, lead(valid_from) OVER w AS valid_to
        FROM changes WINDOW w AS (PARTITION BY run_at, customer_id ORDER BY valid_from)
    ),
    in_series AS (
        SELECT *, run_no - row_number() OVER (
            PARTITION BY customer_id, {ATTRIBUTES}, valid_from, valid_to ORDER BY run_no) AS series
        FROM versions
    )
    SELECT customer_id, {ATTRIBUTES}, valid_from, valid_to, min(run_at) AS known_from,
           if(count(next_run) = count(*), max(next_run), NULL) AS known_to
    FROM in_series GROUP BY customer_id, {ATTRIBUTES}, valid_from, valid_to, series"""

_LAST_CHANGES = top_row_per_key_sql(
    "customer_changes", "customer_id", "loaded_at, last_updated_at, change_id"
)
_PII_ERASURE_EXPRS = ", ".join(
    f"if(erased, NULL, {name}) AS {name}" for name in model.PII_COLUMNS
)

ERASE_DELETED_CUSTOMERS = f"""
    WITH stored AS (
        SELECT 'dim_customers' AS target, * FROM dim_customers
        UNION ALL BY NAME
        SELECT 'dim_contacts' AS target, customer_id, address, phone_number, email,
               timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to,
               is_active AS is_current
        FROM dim_contacts
    )
    SELECT * REPLACE ({_PII_ERASURE_EXPRS}) FROM (
        SELECT target, customer_id, {ATTRIBUTES}, phone_number, valid_from, valid_to, is_current,
               customer_id IN (SELECT customer_id FROM ({_LAST_CHANGES}) WHERE __deleted) AS erased
        FROM stored)"""

CONVERT_TO_HIGH_DATE = f"""
    SELECT customer_id, {ATTRIBUTES}, timezone('UTC', valid_from) AS valid_from,
           if(is_current, {HIGH_DATE_UTC}, timezone('UTC', valid_to)) AS valid_to,
           is_current IS TRUE AS is_active
    FROM dim_customers"""

CONVERT_TO_NULL_END = f"""
    SELECT customer_id, address, phone_number, email, timezone('UTC', valid_from) AS valid_from,
           if(is_active OR valid_to >= {HIGH_DATE_UTC}, NULL, timezone('UTC', valid_to)) AS valid_to,
           is_active IS TRUE AS is_current
    FROM dim_contacts"""
