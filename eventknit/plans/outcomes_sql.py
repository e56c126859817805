"""Reference SQL for the plans in `outcomes`."""

from eventknit.plans.rules_sql import CORRELATED_LOGS

HOURLY_EXPIRY_ALERTS = f"""
WITH {CORRELATED_LOGS},
hours AS (
    SELECT date_trunc('hour', closed_at) AS hour_start, count(*) AS n_closed,
        count(*) FILTER (status = 'expired') AS n_expired
    FROM transactions WHERE status <> 'pending' GROUP BY 1
)
SELECT *, n_expired / n_closed AS expired_share,
    sum(n_expired) OVER day_before / sum(n_closed) OVER day_before AS baseline_share,
    coalesce(2 * n_expired * sum(n_closed) OVER day_before
        > 3 * n_closed * sum(n_expired) OVER day_before, false) AS is_alert
FROM hours
WINDOW day_before AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""

MISSING_TYPE_PATTERNS = f"""
WITH {CORRELATED_LOGS},
expired AS (
    SELECT transaction_id, missing_types, n_types, max(types_so_far) AS n_ever
    FROM labelled WHERE status = 'expired' GROUP BY ALL
)
SELECT missing_types, count(*) AS n_expired, count(*) / sum(count(*)) OVER () AS pattern_share,
    count(*) FILTER (n_ever = 5) AS n_all_came,
    count(*) FILTER (n_ever > n_types AND n_ever < 5) AS n_some_came,
    count(*) FILTER (n_ever = n_types) AS n_none_came
FROM expired GROUP BY missing_types"""

TYPE_ORDER_PATTERNS = f"""
WITH {CORRELATED_LOGS}
SELECT array_to_string(types, '>') AS type_order, status, count(*) AS n_transactions,
    count(*) / sum(count(*)) OVER () AS pattern_share, types = list_sort(types) AS in_order
FROM transactions GROUP BY types, status"""

COMPLETION_ODDS_BY_PROGRESS = f"""
WITH {CORRELATED_LOGS}
SELECT array_to_string(list_sort(types[:types_so_far::INT]), ',') AS seen_types,
    count(*) AS n_reached, count(*) FILTER (status = 'complete') AS n_complete,
    n_complete / n_reached AS complete_share,
    avg(epoch_us(last_ts) - epoch_us(ts)) FILTER (status = 'complete') AS mean_remaining_us
FROM labelled WHERE accepted AND is_new_type AND types_so_far < 5 AND status <> 'pending'
GROUP BY 1"""

LOG_PATTERNS_BY_OUTCOME = f"""
WITH {CORRELATED_LOGS}
SELECT event_type,
    regexp_replace(split_part(payload, chr(10), 1), '[0-9]+', '#', 'g') AS log_pattern,
    count(DISTINCT transaction_id) FILTER (status = 'complete') AS n_complete,
    count(DISTINCT transaction_id) FILTER (status = 'expired') AS n_expired,
    n_expired / (n_complete + n_expired) AS expired_share
FROM labelled WHERE accepted AND status <> 'pending' AND NOT starts_with(payload, '{{')
GROUP BY 1, 2"""

OPEN_BACKLOG_BY_MINUTE = f"""
WITH {CORRELATED_LOGS},
moments AS (
    SELECT first_ts AS ts, true AS opens FROM transactions
    UNION ALL
    SELECT closed_at, false FROM transactions WHERE status <> 'pending'
),
minutes AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (opens) AS n_opened,
        count(*) FILTER (NOT opens) AS n_closed
    FROM moments GROUP BY 1
)
SELECT *, (sum(n_opened - n_closed) OVER so_far)::BIGINT AS n_open,
    (sum(n_closed) OVER so_far)::BIGINT AS n_remembered
FROM minutes WINDOW so_far AS (ORDER BY minute_start)"""
