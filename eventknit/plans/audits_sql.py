"""Reference SQL for the `audits` queries."""

from eventknit.plans.rules_sql import (
    CORRELATED_LOGS,
    LATEST_ARRIVAL,
    LOGS,
    build_correlation_ctes,
)

EVENT_ACCOUNTING = f"""
WITH {CORRELATED_LOGS},
deliveries AS (SELECT log_id, count(*) AS n FROM service_logs GROUP BY log_id)
SELECT l.arrived_at::DATE AS arrival_date, l.event_type, sum(n)::BIGINT AS n_rows,
    sum(n - 1)::BIGINT AS n_copies, count(*) FILTER (accepted IS NULL) AS n_rejected,
    count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted AND status = 'complete') AS n_after_complete,
    count(*) FILTER (NOT accepted AND status = 'expired') AS n_after_expiry
FROM logs l JOIN deliveries USING (log_id) LEFT JOIN labelled USING (log_id) GROUP BY 1, 2"""

REPEATED_TYPE_AUDIT = f"""
WITH {LOGS}
SELECT transaction_id, event_type, count(*) AS n_events, count(DISTINCT [payload]) AS n_payloads,
    first(payload ORDER BY ts, log_id) AS first_payload,
    last(payload ORDER BY ts, log_id) AS last_payload, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_events GROUP BY 1, 2 HAVING n_events > 1"""

REUSED_TRANSACTION_IDS = f"""
WITH {CORRELATED_LOGS},
bursts AS (
    SELECT *, 1 + count(*) FILTER (gap_us > 120000000)
        OVER (PARTITION BY transaction_id ORDER BY step_no) AS burst_no
    FROM ordered
)
SELECT transaction_id, burst_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
    count(DISTINCT event_type)::INT AS n_types, n_types = 5 AS is_full_set
FROM bursts GROUP BY transaction_id, burst_no
QUALIFY max(burst_no) OVER (PARTITION BY transaction_id) > 1"""

_CORRELATED_BY_NORMALIZED_ID = build_correlation_ctes(
    "SELECT * REPLACE (lower(trim(transaction_id, ' ')) AS transaction_id) FROM log_events",
    LATEST_ARRIVAL,
)

SPLIT_TRANSACTION_IDS = f"""
WITH {CORRELATED_LOGS}, wholes AS (WITH {_CORRELATED_BY_NORMALIZED_ID} FROM transactions)
SELECT w.transaction_id AS tidy_id, count(*) AS n_spellings,
    count(*) FILTER (t.status = 'complete') AS n_complete,
    count(*) FILTER (t.status = 'expired') AS n_expired, w.status AS merged_status
FROM transactions t JOIN wholes w ON w.transaction_id = lower(trim(t.transaction_id, ' '))
GROUP BY ALL HAVING n_spellings > 1"""

HOT_TRANSACTIONS = f"""
WITH {LOGS}
SELECT transaction_id, row_number() OVER (ORDER BY count(*) DESC, transaction_id)::INT AS rank_no,
    count(*) AS n_events, count(*) / sum(count(*)) OVER () AS event_share,
    count(DISTINCT event_type)::INT AS n_types, count(DISTINCT instance_id) AS n_instances,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM logs WHERE transaction_id IS NOT NULL GROUP BY transaction_id QUALIFY rank_no <= 100"""
