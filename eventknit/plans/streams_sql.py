"""Reference SQL queries for the final results of the `streams` plans."""

from eventknit.plans.rules_sql import (
    CONTEXT_AT_CLOSING,
    CORRELATED_LOGS,
    LAST_MIDNIGHT,
    LATEST_ARRIVAL,
    LOGS,
    SLOTS,
    build_correlation_ctes,
    render_per_slot,
)

STREAM_COMPLETED = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, {SLOTS}, closed_at, log_id AS closing_log_id
FROM labelled WHERE status = 'complete' AND step_no = n_accepted"""

STREAM_EXPIRED = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, {SLOTS}, missing_types, closed_at
FROM transactions WHERE status = 'expired'"""

STREAM_STATE_SNAPSHOT = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, status <> 'pending' AS is_closed,
    {render_per_slot("if(is_closed, NULL, {slot}) AS {slot}")},
    if(is_closed, NULL, missing_types) AS missing_types,
    if(is_closed, NULL, last_ts + INTERVAL 2 MINUTE) AS expires_at
FROM transactions"""

_NEXT_OF_EACH_TYPE = render_per_slot(
    "min(step_no) FILTER (event_type = '{type}') OVER from_here"
)

STREAM_RETENTION = f"""
WITH RECURSIVE {LOGS},
steps AS (
    SELECT transaction_id, event_type, ts, row_number() OVER in_order AS step_no,
        coalesce(lead(ts) OVER in_order > ts + INTERVAL 2 MINUTE, true) AS then_quiet
    FROM log_events WINDOW in_order AS (PARTITION BY transaction_id ORDER BY ts, log_id)
),
ahead AS (
    SELECT *, min(step_no) FILTER (then_quiet) OVER from_here AS quiet_step,
        [{_NEXT_OF_EACH_TYPE}] AS type_steps
    FROM steps WINDOW from_here AS (PARTITION BY transaction_id ORDER BY step_no DESC)
),
reach AS (
    SELECT *, len([s FOR s IN type_steps IF s <= quiet_step])::INT AS n_types,
        if(n_types = 5, list_max(type_steps), quiet_step) AS last_step
    FROM ahead
),
if_opened_here AS (
    SELECT r.transaction_id, r.step_no, r.ts AS first_ts, n_types,
        last_step - r.step_no + 1 AS n_accepted,
        if(n_types = 5, s.ts, s.ts + INTERVAL 2 MINUTE) AS closed_at
    FROM reach r JOIN steps s ON s.transaction_id = r.transaction_id AND s.step_no = last_step
),
chained AS MATERIALIZED (
    SELECT o.*, s.step_no AS reopening_step
    FROM if_opened_here o
    ASOF LEFT JOIN (SELECT transaction_id, ts, min(step_no) AS step_no FROM steps GROUP BY ALL) s
        ON s.transaction_id = o.transaction_id AND closed_at + INTERVAL 1 HOUR < s.ts
),
opened AS (
    SELECT * FROM chained WHERE step_no = 1
    UNION ALL
    SELECT c.* FROM opened o
    JOIN chained c ON c.transaction_id = o.transaction_id AND c.step_no = o.reopening_step
)
SELECT transaction_id, first_ts, if(n_types = 5, 'complete', 'expired') AS status, closed_at,
    n_accepted, n_types
FROM opened WHERE n_types = 5 OR closed_at < ({LATEST_ARRIVAL})"""

_BY_EVENT_TIME = build_correlation_ctes(
    """SELECT * REPLACE (event_ts AS ts) FROM log_events
    WHERE arrived_at <= event_ts + INTERVAL 10 MINUTE""",
    "SELECT max(event_ts) FROM logs",
)

STREAM_OUT_OF_ORDER = f"""
WITH {LOGS}, {_BY_EVENT_TIME}
SELECT transaction_id, status, {SLOTS}, closed_at FROM transactions WHERE status <> 'pending'"""

STREAM_RESTART_NEW_TIMEOUT = f"""
WITH {LOGS},
first_run AS (
    WITH {build_correlation_ctes(f"FROM log_events WHERE ts <= ({LAST_MIDNIGHT})", LAST_MIDNIGHT)}
    SELECT transaction_id, status, 1 AS run_no, n_types, last_ts
    FROM transactions WHERE status <> 'pending'
),
{build_correlation_ctes("FROM log_events", LATEST_ARRIVAL, ttl_seconds="300")}
SELECT * FROM first_run
UNION ALL
SELECT transaction_id, status, 2, n_types, last_ts
FROM transactions ANTI JOIN first_run USING (transaction_id) WHERE status <> 'pending'"""

STREAM_LATE_EVENTS = f"""
WITH {CORRELATED_LOGS}
SELECT log_id, transaction_id, event_type, arrived_at,
    if(status = 'complete', 'after_complete', 'after_expiry') AS reason,
    event_type NOT IN types AS was_missing
FROM labelled WHERE NOT accepted"""

_MISSING_SO_FAR = render_per_slot(
    "if(bool_or(event_type = '{type}') OVER so_far, NULL, '{type}')"
)

STREAM_STALL_WARNINGS = f"""
WITH {CORRELATED_LOGS}
SELECT log_id, transaction_id, ts + INTERVAL 1 MINUTE AS warn_at,
    concat_ws(',', {_MISSING_SO_FAR}) AS missing_types
FROM labelled WINDOW so_far AS (PARTITION BY transaction_id ORDER BY step_no)
QUALIFY accepted AND types_so_far < 5
    AND coalesce(lead(ts) OVER so_far, ({LATEST_ARRIVAL})) > warn_at"""

STREAM_OUTCOME_WINDOWS = f"""
WITH {CORRELATED_LOGS}
SELECT time_bucket(INTERVAL 5 MINUTE, closed_at) AS period_start,
    count(*) FILTER (status = 'complete') AS n_complete,
    count(*) FILTER (status = 'expired') AS n_expired, n_expired / count(*) AS expired_share
FROM transactions WHERE status <> 'pending' GROUP BY 1"""

STREAM_LATEST_UPSERT = f"""
WITH {LOGS}
SELECT transaction_id, event_type, payload, arrived_at, log_id
FROM logs WHERE transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id, event_type ORDER BY arrived_at DESC, log_id DESC)"""

STREAM_ENRICHED_RESULTS = f"""
WITH {CORRELATED_LOGS}, {CONTEXT_AT_CLOSING}
SELECT transaction_id, status, closed_at, tenant_id, channel, tier
FROM at_closing LEFT JOIN tenants USING (tenant_id)"""
