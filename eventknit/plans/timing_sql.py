"""Reference SQL queries for the `timing` plans."""

from eventknit.plans.rules_sql import (
    CORRELATED_LOGS,
    LATEST_ARRIVAL,
    LOGS,
    build_correlation_ctes,
)

COMPLETION_LATENCY = f"""
WITH {CORRELATED_LOGS},
hours AS (
    SELECT date_trunc('hour', closed_at) AS hour_start, count(*) AS n_complete,
        list(duration_us ORDER BY duration_us) AS durations
    FROM transactions WHERE status = 'complete' GROUP BY 1
)
SELECT hour_start, n_complete, durations[(50 * n_complete + 99) // 100] AS p50_us,
    durations[(95 * n_complete + 99) // 100] AS p95_us,
    durations[(99 * n_complete + 99) // 100] AS p99_us,
    durations[n_complete] AS max_us, list_avg(durations) AS mean_us
FROM hours"""

TYPE_HANDOFF_DELAYS = f"""
WITH {CORRELATED_LOGS},
handoffs AS (
    SELECT *, lag(event_type) OVER (PARTITION BY transaction_id ORDER BY step_no) AS from_type
    FROM labelled WHERE accepted
)
SELECT from_type, event_type AS to_type, count(*) AS n_handoffs,
    count(*) FILTER (types_so_far = 5) AS n_completing,
    avg(gap_us) AS mean_us, max(gap_us) AS max_us
FROM handoffs WHERE step_no > 1 GROUP BY ALL"""

TIMEOUT_WHAT_IF = f"WITH {LOGS}" + " UNION ALL ".join(f"""(
    WITH {build_correlation_ctes("FROM log_events", LATEST_ARRIVAL, ttl_seconds=str(60 * minutes))}
    SELECT {minutes} AS ttl_minutes, count(*) FILTER (status = 'complete') AS n_complete,
        count(*) FILTER (status = 'expired') AS n_expired,
        count(*) FILTER (status = 'pending') AS n_pending,
        (SELECT count(*) FROM labelled WHERE NOT accepted) AS n_late,
        avg(epoch_us(closed_at) - epoch_us(first_ts)) / 1e6 AS mean_open_seconds
    FROM transactions)""" for minutes in (1, 2, 5, 10, 30, 60))

SERVICE_SILENCES = f"""
WITH {LOGS},
ranked AS (
    SELECT DISTINCT event_type, ts, count(*) OVER (ORDER BY ts) AS n_through,
        rank() OVER (ORDER BY ts) - 1 AS n_before
    FROM log_events
)
SELECT event_type, ts AS silent_from, lead(ts) OVER by_time AS silent_until,
    epoch_us(silent_until) - epoch_us(ts) AS silence_us,
    lead(n_before) OVER by_time - n_through AS n_other_events
FROM ranked WINDOW by_time AS (PARTITION BY event_type ORDER BY ts)
QUALIFY silence_us > 120000000"""

EXPIRIES_DURING_SILENCES = f"""
WITH {CORRELATED_LOGS}, silences AS ({SERVICE_SILENCES})
SELECT event_type, silent_from, silent_until, count(transaction_id) AS n_expired,
    count(*) FILTER (n_types = 4) AS n_sole_cause
FROM silences LEFT JOIN transactions ON closed_at > silent_from AND closed_at < silent_until
    AND status = 'expired' AND event_type NOT IN types
GROUP BY ALL"""

DELIVERY_LAG_BY_INSTANCE = f"""
WITH {LOGS},
lags AS (
    SELECT instance_id, epoch_us(arrived_at) - epoch_us(event_ts) AS lag_us,
        max(event_ts) OVER (PARTITION BY instance_id ORDER BY arrived_at, log_id) > event_ts
            AS is_overtaken
    FROM logs
)
SELECT instance_id, service_name, count(*) AS n_events,
    count(*) FILTER (lag_us < 0) AS n_clock_ahead,
    count(*) FILTER (lag_us > 120000000) AS n_over_timeout,
    count(*) FILTER (is_overtaken) AS n_overtaken,
    list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] AS median_lag_us, max(lag_us) AS max_lag_us
FROM lags LEFT JOIN service_instances USING (instance_id) GROUP BY 1, 2"""

_BY_EVENT_TIME = build_correlation_ctes(
    "SELECT * REPLACE (event_ts AS ts) FROM log_events",
    "SELECT max(event_ts) FROM logs",
)

CLOCK_CHOICE_DIFFERENCES = f"""
WITH {CORRELATED_LOGS}, by_event_time AS (WITH {_BY_EVENT_TIME} FROM transactions)
SELECT transaction_id, a.status AS arrival_status, e.status AS event_status,
    a.missing_types AS arrival_missing, e.missing_types AS event_missing
FROM transactions a JOIN by_event_time e USING (transaction_id)
WHERE a.status <> e.status OR a.missing_types <> e.missing_types"""
