"""Reference SQL queries for the `workers` plans."""

from eventknit.plans.rules_sql import (
    CORRELATED_LOGS,
    EVENT_MESSAGES,
    LATEST_ARRIVAL,
    LOGS,
    RECORD_FIELDS,
    RESULT_MESSAGES,
    SLOTS,
    build_correlation_ctes,
    json_object_or_null,
    render_per_slot,
)

_CORRELATED_MESSAGES = build_correlation_ctes(
    "SELECT *, topic[8:] AS event_type, body ->> '$.log' AS payload, broker_ts AS ts FROM valid",
    "SELECT max(broker_ts) FROM messages",
    order="ts, topic, partition_no, msg_offset",
)

AGGREGATE_TOPICS_STREAM = f"""
WITH {EVENT_MESSAGES}, {_CORRELATED_MESSAGES}
SELECT transaction_id,
    if(status = 'complete', 'Events_Aggregated', 'Events_Expired') AS result_topic, {SLOTS}, last_ts
FROM transactions WHERE status <> 'pending'"""

AGGREGATE_TOPICS_BACKFILL = f"""
WITH {EVENT_MESSAGES}, {_CORRELATED_MESSAGES}
SELECT transaction_id, status, {SLOTS}, n_types, last_ts, closed_at FROM transactions"""

BACKFILL_THEN_GO_LIVE = f"""
WITH {EVENT_MESSAGES}, {_CORRELATED_MESSAGES},
cut AS (SELECT date_trunc('day', max(broker_ts))::TIMESTAMP AS cut FROM messages),
kinds AS (
    SELECT transaction_id, arg_max_null(json_type(body, '$.log'), step_no) AS kind
    FROM walked WHERE accepted GROUP BY transaction_id, event_type
)
SELECT transaction_id,
    if(status = 'complete', 'Events_Aggregated', 'Events_Expired') AS result_topic,
    if(closed_at < cut OR closed_at = cut AND status = 'complete', 'backfill', 'live') AS sent_by,
    {SLOTS}, n_types, count(*) FILTER (kind = 'OBJECT')::INT AS n_objects, last_ts
FROM transactions JOIN kinds USING (transaction_id), cut WHERE status <> 'pending' GROUP BY ALL"""

_DEDUPLICATED_RECORDS = f"""
    records AS (
        SELECT transaction_id, if(topic = 'Events_Aggregated', 'complete', 'expired') AS status,
            {RECORD_FIELDS}
        FROM valid
        QUALIFY 1 = row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY topic, broker_ts DESC, partition_no DESC, msg_offset DESC)
    )"""

PERSIST_RESULT_TOPICS = f"""
WITH {RESULT_MESSAGES}, {_DEDUPLICATED_RECORDS}
SELECT transaction_id, status, {SLOTS}, last_ts FROM records"""

PUBLISH_AGGREGATE_PERSIST = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, status, {SLOTS}, last_ts FROM transactions WHERE status <> 'pending'"""

MERGE_DAILY_INCREMENTS = f"""
WITH {CORRELATED_LOGS}
SELECT transaction_id, status, {SLOTS}, n_accepted, count(*) FILTER (NOT accepted) AS n_late,
    last_ts
FROM labelled GROUP BY ALL"""

_LATEST_PER_TYPE = render_per_slot(
    "bool_or(event_type = '{type}') AS got_{type}, "
    "last(payload ORDER BY ts, log_id) FILTER (event_type = '{type}') AS new_{type}"
)
_MERGED_SLOTS = render_per_slot("if(got_{type}, new_{type}, {slot}) AS {slot}")
_MERGED_TYPES = render_per_slot("coalesce(got_{type} OR has_{type}, false)::INT", " + ")

REPAIR_STORED_PARTIALS = f"""
WITH {LOGS}, {RESULT_MESSAGES}, {_DEDUPLICATED_RECORDS},
stragglers AS (SELECT transaction_id, {_LATEST_PER_TYPE} FROM log_events GROUP BY transaction_id)
SELECT transaction_id, {_MERGED_SLOTS}, {render_per_slot("has_{type}::INT", " + ")} AS n_types_before,
    {_MERGED_TYPES} AS n_types_after
FROM records LEFT JOIN stragglers USING (transaction_id) WHERE status = 'expired'"""

_HAS_ALL_TYPES = render_per_slot(
    "(has_{type} IS TRUE OR bool_or(event_type = '{type}') OVER in_order)", " AND "
)

RESUME_FROM_SAVED_STATE = f"""
WITH {LOGS},
saved AS (
    SELECT transaction_id, {RECORD_FIELDS},
        json_extract(body, '$.completed')::VARCHAR = 'true' AS is_closed
    FROM (SELECT transaction_id, {json_object_or_null("state_json")} AS body FROM saved_states)
    WHERE last_ts IS NOT NULL
),
ordered AS (
    SELECT log_events.*, {_HAS_ALL_TYPES} AS has_all_types,
        epoch_us(ts) - epoch_us(coalesce(lag(ts) OVER in_order, last_ts, ts)) AS gap_us
    FROM log_events LEFT JOIN saved USING (transaction_id)
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY ts, log_id)
),
accepted AS (
    SELECT * FROM ordered
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY ts, log_id)
    QUALIFY max(gap_us) OVER in_order <= 120000000 AND sum(has_all_types::INT) OVER in_order <= 1
),
news AS (
    SELECT transaction_id, {_LATEST_PER_TYPE}, bool_or(has_all_types) AS is_complete, max(ts) AS new_ts
    FROM accepted GROUP BY transaction_id
)
SELECT transaction_id, if(is_complete, 'complete', 'expired') AS status, {_MERGED_SLOTS},
    coalesce(new_ts, saved.last_ts) AS last_ts, saved.last_ts IS NOT NULL AS resumed
FROM saved FULL JOIN news USING (transaction_id)
WHERE is_closed IS NOT TRUE
    AND (is_complete OR coalesce(new_ts, saved.last_ts) + INTERVAL 2 MINUTE < ({LATEST_ARRIVAL}))"""
