"""Reference SQL for the plans in `messages`."""

from eventknit.plans.rules_sql import (
    EVENT_MESSAGES,
    RESULT_MESSAGES,
    json_object_or_null,
)

DECODE_MESSAGES = f"""
WITH {EVENT_MESSAGES}
SELECT topic, partition_no, msg_offset, transaction_id, topic[8:] AS event_type,
    body ->> '$.log' AS payload, broker_ts
FROM valid"""

QUARANTINE_MESSAGES = f"""
WITH {EVENT_MESSAGES}
SELECT topic, partition_no, msg_offset, reason, msg_key, msg_value, broker_ts
FROM messages WHERE reason IS NOT NULL"""

# All columns of `rekey_topic_messages` except the new partition, which is hash-based.
NUMBERED_MESSAGES = f"""
WITH {EVENT_MESSAGES}
SELECT topic, partition_no, msg_offset, transaction_id, encode(transaction_id) AS new_key,
    row_number() OVER (
        PARTITION BY transaction_id ORDER BY broker_ts, topic, partition_no, msg_offset) AS seq_no,
    msg_value, broker_ts
FROM valid"""

ARCHIVE_TOPIC_MESSAGES = f"""
WITH {EVENT_MESSAGES}
SELECT broker_ts::DATE AS broker_date, topic, partition_no, count(*) AS n_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM messages GROUP BY ALL"""

MESSAGE_KEY_AUDIT = f"""
WITH {EVENT_MESSAGES}
SELECT topic,
    CASE WHEN msg_key IS NULL THEN 'missing'
         WHEN msg_key = encode(transaction_id) THEN 'bare'
         WHEN try(json_type(decode(msg_key))) = 'VARCHAR'
             AND try(json_extract_string(decode(msg_key), '$')) = transaction_id THEN 'quoted'
         ELSE 'other' END AS key_form,
    count(*) AS n_messages, count(DISTINCT transaction_id) AS n_transactions
FROM valid GROUP BY ALL"""

PARTITION_SPREAD_AUDIT = f"""
WITH {EVENT_MESSAGES}
SELECT n_partitions, count(*) AS n_transactions
FROM (SELECT count(DISTINCT partition_no) AS n_partitions FROM valid GROUP BY transaction_id)
GROUP BY n_partitions"""

OFFSET_GAP_AUDIT = f"""
WITH {EVENT_MESSAGES}
SELECT topic, partition_no, lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing,
    lag(broker_ts) OVER by_offset AS before_ts, broker_ts AS after_ts
FROM messages
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0"""

DOUBLE_EMISSION_AUDIT = f"""
WITH {RESULT_MESSAGES}
SELECT transaction_id, if(count(DISTINCT topic) = 2, 'both_topics', 'same_topic') AS finding,
    count(*) FILTER (topic = 'Events_Aggregated') AS n_aggregated,
    count(*) FILTER (topic = 'Events_Expired') AS n_expired,
    count(DISTINCT msg_value) AS n_versions,
    min(broker_ts) AS first_sent, max(broker_ts) AS last_sent
FROM valid GROUP BY transaction_id HAVING count(*) > 1"""

RECONCILE_STATE_WITH_RESULTS = f"""
WITH {RESULT_MESSAGES},
states AS (
    SELECT transaction_id, {json_object_or_null("state_json")} AS state,
        count(broker_ts) AS n_sent, max(broker_ts) AS last_sent
    FROM saved_states LEFT JOIN valid USING (transaction_id) GROUP BY ALL
),
flagged AS (
    SELECT *, coalesce(json_extract(state, '$.completed')::VARCHAR = 'true', false) AS is_closed
    FROM states
)
SELECT transaction_id,
    CASE WHEN state IS NULL THEN 'unreadable'
         WHEN is_closed AND n_sent = 0 THEN 'closed_not_sent'
         WHEN NOT is_closed AND n_sent > 0 THEN 'sent_not_closed' END AS finding,
    n_sent, last_sent
FROM flagged WHERE finding IS NOT NULL"""
