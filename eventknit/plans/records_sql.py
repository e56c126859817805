"""Reference SQL for the plans in `records`."""

from eventknit.plans.rules_sql import (
    CONTEXTS,
    CORRELATED_LOGS,
    LAST_MIDNIGHT,
    LATEST_ARRIVAL,
    LOGS,
    SLOTS,
    TYPES,
    build_correlation_ctes,
    json_object_or_null,
    render_per_slot,
)

TRANSACTION_STATUS = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, status, {SLOTS}, missing_types, last_ts, closed_at FROM transactions"""

STATUS_AS_OF = f"""
WITH {LOGS}, {build_correlation_ctes(f"FROM log_events WHERE ts <= ({LAST_MIDNIGHT})", LAST_MIDNIGHT)}
SELECT transaction_id, status, {SLOTS}, missing_types, last_ts, closed_at FROM transactions"""

COMPLETED_TRANSACTIONS = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, {SLOTS}, first_ts, closed_at FROM transactions WHERE status = 'complete'"""

EXPIRED_TRANSACTIONS = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, {SLOTS}, n_types, missing_types, last_ts, closed_at
FROM transactions WHERE status = 'expired'"""

LATEST_PAYLOAD_PER_TYPE = f"""
WITH {LOGS}
SELECT transaction_id,
    {render_per_slot("last(payload ORDER BY ts, log_id) FILTER (event_type = '{type}') AS {slot}")},
    count(DISTINCT event_type)::INT AS n_types, n_types = 5 AS has_all_types,
    concat_ws(',', {render_per_slot("if(bool_or(event_type = '{type}'), NULL, '{type}')")})
        AS missing_types,
    max(ts) AS last_ts
FROM log_events GROUP BY transaction_id"""

WORKER_STATUS_TABLE = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, is_closed, {SLOTS}, n_types, last_ts
FROM ({LATEST_PAYLOAD_PER_TYPE})
    JOIN (SELECT transaction_id, status <> 'pending' AS is_closed FROM transactions)
    USING (transaction_id)"""

LATE_EVENTS = f"""
WITH {CORRELATED_LOGS}
SELECT log_id, transaction_id, event_type, payload, arrived_at,
    if(status = 'complete', 'after_complete', 'after_expiry') AS reason, closed_at,
    epoch_us(arrived_at) - epoch_us(closed_at) AS late_us
FROM labelled WHERE NOT accepted"""

OUTCOME_LOG = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, closed_at, if(status = 'complete', 'INFO', 'WARNING') AS log_level,
    if(status = 'complete', 'Combined Values for ', 'EXPIRED transaction: ') || transaction_id
        AS log_text
FROM transactions WHERE status <> 'pending'"""

STATE_HISTORY = f"""
WITH {CORRELATED_LOGS}
SELECT log_id, transaction_id, event_type, step_no AS version_no, types_so_far::INT AS n_types,
    if(accepted AND types_so_far < 5, 'pending', status) AS status, ts AS valid_from,
    lead(ts) OVER (PARTITION BY transaction_id ORDER BY step_no) AS valid_to
FROM labelled"""

COMBINE_NESTED_PAYLOADS = f"""
WITH {CORRELATED_LOGS},
slots AS (
    SELECT transaction_id, status, payload, {json_object_or_null("payload")} AS body
    FROM labelled WHERE accepted AND status <> 'pending'
    QUALIFY step_no = max(step_no) OVER (PARTITION BY transaction_id, event_type)
),
fields AS (
    SELECT *,
        if(json_type(body, '$.took_ms') LIKE '%BIGINT', body ->> '$.took_ms', NULL) AS took_ms,
        if(json_type(body, '$.code') LIKE '%BIGINT', body ->> '$.code', NULL) AS code,
        if(json_type(body, '$.detail.desk') = 'VARCHAR', body ->> '$.detail.desk', NULL) AS desk
    FROM slots
)
SELECT transaction_id, status, count(body)::INT AS n_nested,
    (count(*) - count(payload))::INT AS n_null, (count(payload) - count(body))::INT AS n_text,
    sum(took_ms::BIGINT)::BIGINT AS total_took_ms, max(code::BIGINT) AS max_code,
    coalesce(string_agg(DISTINCT desk, ',' ORDER BY desk), '') AS desks
FROM fields GROUP BY transaction_id, status"""

_EVENTS_WITH_FLOW = f"""
    SELECT *, arrived_at AS ts,
        coalesce(list_sort(list_distinct(expected_types)), {TYPES}) AS flow_types
    FROM logs LEFT JOIN contexts USING (transaction_id) LEFT JOIN flow_specs USING (flow_name)
    WHERE transaction_id IS NOT NULL AND list_contains(flow_types, event_type)"""

_CORRELATED_FLOWS = build_correlation_ctes(
    _EVENTS_WITH_FLOW,
    LATEST_ARRIVAL,
    ttl_seconds="coalesce(ttl_minutes, 2) * 60",
    expected="flow_types",
)

CORRELATE_BY_FLOW = f"""
WITH {LOGS}, {CONTEXTS}, {_CORRELATED_FLOWS}
SELECT transaction_id, flow_name, status, n_types, missing_types, closed_at
FROM transactions LEFT JOIN contexts USING (transaction_id)"""

_ACTIONS = {
    name: f"{name}_value" for name in ("click", "error", "purchase", "signup", "view")
}

_USER_EVENTS = f"""
    SELECT user_id AS transaction_id, event_type, props AS payload, ts, event_id FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN {list(_ACTIONS)}"""

_CORRELATED_USERS = build_correlation_ctes(
    _USER_EVENTS,
    "SELECT max(ts) FROM events",
    order="ts, event_id, event_type, payload NULLS FIRST",
    ttl_seconds="86400",
    expected=str(list(_ACTIONS)),
    slots=_ACTIONS,
)

CORRELATE_USER_EVENTS = f"""
WITH {_CORRELATED_USERS}
SELECT transaction_id AS user_id, status, {", ".join(_ACTIONS.values())}, missing_types, closed_at,
    c_name, c_mktsegment
FROM transactions LEFT JOIN customer ON c_custkey = transaction_id"""

DAILY_USER_COMPLETENESS = f"""
SELECT transaction_id AS user_id, ts::DATE AS event_date,
    count(DISTINCT event_type)::INT AS n_types, n_types = 5 AS has_all_types,
    string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS seen_types,
    concat_ws(',', {render_per_slot("if(bool_or(event_type = '{type}'), NULL, '{type}')", slots=_ACTIONS)})
        AS missing_types
FROM ({_USER_EVENTS}) GROUP BY 1, 2"""
