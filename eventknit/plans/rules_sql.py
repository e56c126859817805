"""The correlation and decoding rules as DuckDB common table expressions (CTEs).

They are written for clarity, not for scale, and share no logic with the Spark code. Timestamps
are timezone-naive UTC.
"""

from __future__ import annotations

SLOT_BY_TYPE = {
    f"Type{letter}": f"events_type{letter.lower()}_value" for letter in "ABCDE"
}
SLOTS = ", ".join(SLOT_BY_TYPE.values())
TYPES = str(list(SLOT_BY_TYPE))


def render_per_slot(
    template: str, separator: str = ", ", slots: dict[str, str] = SLOT_BY_TYPE
) -> str:
    """Render `template` for each `{type}`, with its `{slot}` and the slot's JSON `{path}`."""
    return separator.join(
        template.format(
            type=name, slot=slot, path=f"""'$."events-{name.lower()}_value"'"""
        )
        for name, slot in slots.items()
    )


def build_correlation_ctes(
    events_sql: str,
    as_of_sql: str,
    order: str = "ts, log_id",
    ttl_seconds: str = "120",
    expected: str = TYPES,
    slots: dict[str, str] = SLOT_BY_TYPE,
) -> str:
    """Build the `transactions` and `labelled` CTEs from an event query with a `ts` time column."""
    latest_payload = (
        "arg_max_null(payload, step_no) FILTER (event_type = '{type}') AS {slot}"
    )
    return f"""
    ordered AS (
        SELECT *, {ttl_seconds} * 1000000::BIGINT AS ttl_us, {expected} AS expected,
            row_number() OVER in_order AS step_no,
            epoch_us(ts) - lag(epoch_us(ts)) OVER in_order AS gap_us,
            row_number() OVER (PARTITION BY transaction_id, event_type ORDER BY {order}) = 1
                AS is_new_type
        FROM ({events_sql})
        WINDOW in_order AS (PARTITION BY transaction_id ORDER BY {order})
    ),
    walked AS (
        SELECT *, sum(is_new_type::INT) OVER so_far AS types_so_far,
            coalesce(max(gap_us) OVER so_far, 0) <= ttl_us
                AND sum(is_new_type::INT) OVER so_far - is_new_type::INT < len(expected)
                AS accepted
        FROM ordered
        WINDOW so_far AS (PARTITION BY transaction_id ORDER BY step_no)
    ),
    gathered AS (
        SELECT transaction_id, ttl_us, expected, {render_per_slot(latest_payload, slots=slots)},
            list(event_type ORDER BY step_no) FILTER (is_new_type) AS types,
            count(*) AS n_accepted, min(ts) AS first_ts, max(ts) AS last_ts
        FROM walked WHERE accepted GROUP BY ALL
    ),
    transactions AS (
        SELECT * EXCLUDE (ttl_us, expected, as_of), len(types)::INT AS n_types,
            coalesce(array_to_string([t FOR t IN expected IF t NOT IN types], ','), '')
                AS missing_types,
            epoch_us(last_ts) - epoch_us(first_ts) AS duration_us,
            CASE WHEN len(types) = len(expected) THEN 'complete'
                 WHEN last_ts + to_microseconds(ttl_us) < as_of THEN 'expired'
                 ELSE 'pending' END AS status,
            CASE status WHEN 'complete' THEN last_ts
                        WHEN 'expired' THEN last_ts + to_microseconds(ttl_us) END AS closed_at
        FROM (SELECT *, ({as_of_sql}) AS as_of FROM gathered)
    ),
    labelled AS (SELECT * FROM walked JOIN transactions USING (transaction_id))"""


def build_validation_ctes(table: str, topics: str) -> str:
    """Build the `messages` CTE (deduplicated, with a rejection `reason`) and its `valid` subset."""
    return f"""
    texts AS (
        SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts),
            try(decode(msg_value)) AS text
        FROM {table}
    ),
    messages AS (
        SELECT *, {json_object_or_null("text")} AS body, body ->> '$.transaction' AS transaction_id,
            CASE WHEN topic NOT IN ({topics}) THEN 'unexpected_topic'
                 WHEN body IS NULL THEN 'malformed'
                 WHEN json_type(body, '$.transaction') IS DISTINCT FROM 'VARCHAR'
                 THEN 'no_transaction' END AS reason
        FROM texts
    ),
    valid AS (SELECT * FROM messages WHERE reason IS NULL)"""


def json_object_or_null(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


RECORD_FIELDS = f"""
    {render_per_slot("body ->> {path} AS {slot}, json_exists(body, {path}) AS has_{type}")},
    CASE WHEN regexp_full_match(body ->> '$.timestamp', '[0-9-]{{10}}T[0-9:]{{8}}([.][0-9]+)?')
         THEN try_cast(body ->> '$.timestamp' AS TIMESTAMP) END AS last_ts"""

LOGS = f"""
    logs AS (
        SELECT DISTINCT * REPLACE (
            make_timestamp(epoch_us(event_ts)) AS event_ts,
            make_timestamp(epoch_us(arrived_at)) AS arrived_at)
        FROM service_logs
    ),
    log_events AS (
        SELECT *, arrived_at AS ts FROM logs
        WHERE transaction_id IS NOT NULL AND event_type IN {TYPES}
    )"""

LATEST_ARRIVAL = "SELECT max(arrived_at) FROM logs"
LAST_MIDNIGHT = "SELECT date_trunc('day', max(arrived_at))::TIMESTAMP FROM logs"

CORRELATED_LOGS = f"{LOGS}, {build_correlation_ctes('FROM log_events', LATEST_ARRIVAL)}"

EVENT_MESSAGES = build_validation_ctes(
    "topic_messages", render_per_slot("'Events-{type}'")
)
RESULT_MESSAGES = build_validation_ctes(
    "result_messages", "'Events_Aggregated', 'Events_Expired'"
)

CONTEXTS = """
    contexts AS (
        SELECT * FROM txn_contexts
        QUALIFY context_id = max(context_id) OVER (PARTITION BY transaction_id)
    )"""

CONTEXT_AT_CLOSING = """
    at_closing AS (
        SELECT t.transaction_id, status, closed_at, tenant_id, flow_name, channel
        FROM transactions t LEFT JOIN txn_contexts c
            ON c.transaction_id = t.transaction_id AND epoch_us(recorded_at) <= epoch_us(closed_at)
        WHERE status <> 'pending'
        QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY context_id DESC) = 1
    )"""
